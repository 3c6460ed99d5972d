"""Tests for the physical plan properties that reports need in order to scale."""

import re

import pytest

from tallybook.plans.catalog import get_all_reports
from tests.support import settings

REPORTS = get_all_reports()


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            REPORTS[name](spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "monthly_kpi_scorecard",
        "weekly_revenue_and_aov",
        "event_name_counts",
        "purchase_count_reconciliation",
        "closed_funnel_by_item",
        "buyer_mix_by_segment",
        "customer_activity_comparison",
        "landing_page_conversion",
        "weekly_cohort_index",
        "single_cohort_retention",
        "mrr_bridge_monthly",
        "approx_retail_profile",
    ],
)
def test_multi_metric_reports_scan_source_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name, unread",
    [
        ("weekly_conversion", "string_value|float_value|items"),
        ("country_summary", "string_value|float_value|purchase_revenue_in_usd"),
        ("events_missing_session", "string_value|float_value"),
        ("flatten_events", "string_value|item_name|price"),
        ("monthly_kpi_scorecard", "event_params|items"),
        ("funnel_item_flags", "event_params|quantity|price"),
        ("closed_funnel_by_item", "event_params|quantity|price"),
        ("weekly_item_activity", "event_params|item_name|price"),
        ("buyer_item_spend", "event_params|item_name"),
        ("landing_page_conversion", "float_value|items"),
        ("listing_category_rows", "description|weekly_visits"),
    ],
)
def test_scans_prune_unused_columns_and_nested_fields(plan_of, name, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert schemas and not re.search(unread, " ".join(schemas))


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("buyers_by_channel", "LessThanOrEqual(event_date,20201230)"),
        ("channel_conversion_daily", "GreaterThanOrEqual(event_date,20210101)"),
        ("top_buyers_by_revenue", "EqualTo(event_name,purchase)"),
        ("rolling_post_mean", "EqualTo(event,post)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name", ["top_users_by_purchases", "retail_largest_lines", "retail_top_customers"]
)
def test_top_n_applies_limit_per_partition(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


@pytest.mark.parametrize("name", ["top_above_group_mean", "retail_product_rankings"])
def test_top_n_per_group_applies_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name, most", [("nest_user_day_events", 2), ("user_day_event_pages", 5)]
)
def test_nesting_limits_shuffles_and_avoids_global_sort(
    as_if_large, plan_of, name, most
):
    """Two exchanges per plan shuffle event rows. Any others shuffle only one count per visitor and minute."""
    plan = plan_of(name)
    assert plan.count("Exchange") <= most and "rangepartitioning" not in plan
    assert all("web_events" in scan for scan in re.findall("FileScan.*", plan))
