"""Example-based tests for business metric definitions and for options that the catalog reports don't use."""

import re
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybook.analytics import (
    ads,
    buyers,
    channels,
    eventlog,
    funnels,
    lifetime,
    listings,
    retail,
    revenue,
    sessions,
    shop,
)
from tallybook.operators import cohorts, profiling
from tallybook.operators.comparisons import top_above_mean, with_speed_comparisons
from tallybook.plans.catalog import get_all_reports
from tallybook.sources.events import USER, read_events
from tallybook.sources.tables import read_table
from tests.odd_tables import event, param
from tests.support import assert_rows_equal

REPORTS = get_all_reports()
DAY = "2021-01-04"


def payment(month, amount, game="g"):
    payment_date = date(2022, month, 9)
    return {
        "user_id": "a",
        "game_name": game,
        "payment_date": payment_date,
        "revenue_amount_usd": Decimal(amount),
    }


class TestRevenue:
    @staticmethod
    def changes(ledger):
        return ledger.filter("revenue_type <> 'MRR'").select(
            F.month("revenue_month"), "revenue_type", "amount"
        )

    def test_ledger_classifies_every_mrr_movement_type(self, table):
        payments = [
            payment(1, 10),
            payment(2, 15),
            payment(3, 12),
            payment(5, 20),
            payment(6, 20),
        ]
        expected = [
            (1, revenue.NEW, 10),
            (2, revenue.EXPANSION, 5),
            (3, revenue.CONTRACTION, -3),
            (4, revenue.CHURNED, -12),
            (5, revenue.REACTIVATION, 20),
            (7, revenue.CHURNED, -20),
        ]
        assert_rows_equal(
            self.changes(revenue.revenue_ledger(table("game_payments", payments))),
            expected,
        )

    def test_switching_games_is_not_churn_when_ledger_is_keyed_by_user(self, table):
        payments = table(
            "game_payments", [payment(1, 10, "chess"), payment(2, 10, "go")]
        )
        user_ledger = revenue.revenue_ledger(payments, keys=["user_id"])
        assert_rows_equal(
            self.changes(user_ledger), [(1, revenue.NEW, 10), (3, revenue.CHURNED, -10)]
        )

    def test_mrr_bridge_reconciles_every_month(self, spark, odd_dir):
        bridge_rows = revenue.mrr_bridge(
            revenue.revenue_ledger(read_table(spark, odd_dir, "game_payments"))
        ).collect()
        assert bridge_rows and all(sum(row[1:-1]) == row.mrr for row in bridge_rows)

    def test_opening_mrr_is_zero_after_gap(self, table):
        bridge = revenue.mrr_bridge(
            revenue.revenue_ledger(
                table("game_payments", [payment(1, 10), payment(5, 7)])
            )
        )
        assert_rows_equal(
            bridge.select(F.month("revenue_month"), "opening_mrr"),
            [(1, 0), (2, 10), (5, 0), (6, 7)],
        )


class TestShop:
    def test_ids_that_collide_when_concatenated_are_distinct_sessions(self, events_of):
        visits = [
            event(user, "x", DAY, session_id)
            for user, session_id in [("1.1", 23), ("1.12", 3), ("1.1", None), (None, 3)]
        ]
        assert shop.segment_summary(events_of(visits)).first().sessions == 2

    def test_scorecard_total_weights_periods_equally(self, events_of):
        first_week = [event("a", "session_start", DAY)] * 3 + [
            event("a", "purchase", DAY, amount=10.25)
        ] * 2
        second_week = [
            event("b", "session_start", "2021-01-11"),
            event("b", "purchase", "2021-01-11", amount=4.5),
        ]
        scorecard = shop.kpi_scorecard(
            events_of(
                [*first_week, *second_week, event("c", "session_start", "2021-01-20")]
            ),
            "week",
            "all",
        )
        expected = [
            ("2021-01-03", 66.67, 10.0, 100.0),
            ("2021-01-10", 100.0, 5.0, 0.0),
            ("all", 83.34, 7.5, 50.0),
        ]
        assert_rows_equal(
            scorecard.select("period", "conversion_pct", "aov", "repeat_pct"), expected
        )

    def test_revenue_per_item_row_and_per_event(self, events_of):
        events = events_of(
            [
                event(
                    "a",
                    "purchase",
                    DAY,
                    amount=30.0,
                    items=[{"quantity": 1, "price": 10.0}] * 3,
                )
            ]
        )
        assert_rows_equal(
            shop.item_activity(events, "day").select("item_row_revenue", "revenue"),
            [(90.0, 30.0)],
        )
        assert_rows_equal(
            buyers.item_spend(events), [("a", 3, 30.0, 30.0, 90.0, 100.0)]
        )

    def test_overall_funnel_counts_steps_across_items(self, events_of):
        steps = [("select_item", "hat"), ("view_item", "cap"), ("purchase", "cap")]
        events = events_of(
            [event("a", name, DAY, items=[{"item_name": item}]) for name, item in steps]
        )
        expected = [
            ("all", None, 1, 1, 0, 0),
            ("item", "hat", 1, 0, 0, 0),
            ("item", "cap", 0, 0, 0, 0),
        ]
        assert_rows_equal(funnels.closed_item_funnel(events), expected)

    def test_duplicate_session_start_does_not_double_count_purchases(self, events_of):
        def make_session_start(time, page):
            event_params = [
                param("ga_session_id", int_value=1),
                param("page_location", f"https://shop.example/{page}"),
            ]
            return event(
                "a", "session_start", f"{DAY}T{time}", event_params=event_params
            )

        events = events_of(
            [
                make_session_start("10:00", "later"),
                make_session_start("09:00", "sooner"),
                event("a", "purchase", DAY, 1),
            ]
        )
        assert_rows_equal(
            sessions.landing_page_conversion(events), [("sooner", 1, 1, 100.0)]
        )

    def test_path_collapses_consecutive_duplicates_and_ends_at_first_purchase(
        self, events_of
    ):
        visits = enumerate(["cpc", "cpc", None, "cpc", "email"], 1)
        session_starts = [
            event("a", "session_start", f"2021-01-0{day}", medium=medium)
            for day, medium in visits
        ]
        purchases = [
            event("a", "purchase", DAY),
            event("a", "purchase", "2021-01-09"),
            event("b", "purchase", DAY),
        ]
        paths = channels.paths_to_purchase(events_of(session_starts + purchases))
        assert_rows_equal(paths, [("cpc > (unknown) > cpc", 1), (None, 1)])

    def test_report_time_defaults_to_now(self, events_of):
        start_time = datetime.now(timezone.utc)
        row = eventlog.with_report_time_columns(
            events_of([event("a", "x", DAY)]), "event_ts", "Asia/Tokyo"
        ).first()
        report_time = row.report_local_ts.replace(
            tzinfo=timezone(timedelta(hours=9))
        ).astimezone(timezone.utc)
        assert start_time <= report_time <= datetime.now(timezone.utc)
        assert (row.report_date, row.previous_date) == (
            report_time.date(),
            report_time.date() - timedelta(1),
        )


class TestBuyers:
    def test_pareto_share_includes_ties_at_cutoff(self, events_of):
        amounts = zip("abcde", [40.0, 40.0, 10.0, 5.0, 5.0])
        events = events_of(
            [event(user, "purchase", DAY, amount=amount) for user, amount in amounts]
        )
        assert_rows_equal(
            lifetime.pareto_share(events), [(5, 1, 40.0, 2, 80.0, 100.0, 80.0)]
        )
        assert lifetime.pareto_share(events, top_percent=50).first().share_pct == 90.0
        assert lifetime.pareto_share(events.filter(col(USER) < "c")).isEmpty()

    def test_middle_ntile_is_empty_with_few_buyers(self, events_of):
        amounts = zip("abcd", [9.0, 3.0, 6.0, None])
        events = events_of(
            [event(user, "purchase", DAY, amount=amount) for user, amount in amounts]
        )
        assert_rows_equal(
            lifetime.ltv_distribution(events), [(4, 18.0, None, 6.0, None, 3.0)]
        )

    def test_ltv_features_with_explicit_as_of_date(self, events_of):
        events = events_of(
            [
                event("a", "purchase", DAY, amount=1.25),
                event("a", "purchase", "2021-01-01"),
            ]
        )
        features = lifetime.ltv_features(
            events, as_of=date(2021, 1, 10), min_frequency=1
        )
        assert_rows_equal(features, [("a", 1, 6, 9, 1.3, 1.25)])

    def test_customer_card_and_purchase_history_filter_by_buyer(self, events_of):
        purchases = [
            event(user, "purchase", f"2021-01-0{n}", amount=n - 1.0)
            for user in "ab"
            for n in (3, 1, 2)
        ]
        events = events_of(purchases)
        [card] = buyers.customer_cards(events, ["b"]).collect()
        assert [(entry.entry_no, entry.ltv) for entry in card.purchases] == [
            (1, 1.0),
            (2, 2.0),
        ]
        assert_rows_equal(
            buyers.purchase_history(events, "b", k=2).select("place", "revenue"),
            [(1, 2.0), (2, 1.0)],
        )

    @pytest.mark.parametrize("period", ["day", "iso_week", "month"])
    def test_retained_users_never_exceed_cohort_size(self, spark, odd_dir, period):
        events = read_events(spark, odd_dir)
        matrix = cohorts.retention_matrix(events, USER, "event_ts", period, 4).collect()
        assert (
            sum(row[1] for row in matrix)
            == events.dropna(subset=[USER, "event_ts"]).select(USER).distinct().count()
        )
        assert all(row[1] == max(row[1:]) for row in matrix)

    @pytest.mark.parametrize("kind", ["string", "date", "timestamp_ntz"])
    def test_cohort_index_supports_timezone_naive_types(self, spark, kind):
        visits = spark.createDataFrame(
            [("a", "2023-02-28"), ("a", "2023-03-01")], ["user", "day"]
        )
        index = cohorts.cohort_index(
            visits.withColumn("day", col("day").cast(kind)), "user", "day", "month"
        )
        assert_rows_equal(
            index.select("first_month", "month_number"),
            [(date(2023, 2, 1), 0), (date(2023, 2, 1), 1)],
        )


class TestAds:
    @pytest.fixture
    def links(self, odd_tables):
        return [
            (platform, ad)
            for platform in ("social", "search")
            for ad in odd_tables[f"{platform}_ads_daily"]
        ]

    def test_decoded_tags_match_python_reference(self, spark, odd_dir, links):
        expected = []
        for platform, ad in links:
            match = re.search("utm_campaign=([^&#$]+)", ad["url_parameters"] or "")
            expected.append(
                (
                    platform,
                    ad["ad_date"],
                    match and match[1],
                    match and unquote(match[1]),
                )
            )
        assert_rows_equal(REPORTS["ad_campaign_tags_decoded"](spark, odd_dir), expected)

    def test_url_parameters_match_python_reference(self, spark, odd_dir, links):
        counts = Counter()
        for platform, ad in links:
            pairs = [
                pair.partition("=")
                for pair in (ad["url_parameters"] or "").split("#")[0].split("&")
            ]
            counts.update(
                {
                    (platform, name, unquote(value))
                    for name, separator, value in pairs
                    if name and separator
                }
            )
        assert_rows_equal(
            REPORTS["ad_link_parameters"](spark, odd_dir),
            [(*key, count) for key, count in counts.items()],
        )

    @pytest.mark.parametrize("distinct, spend", [(True, 20), (False, 40)])
    def test_nan_tag_becomes_null_only_after_deduplication(
        self, table, distinct, spend
    ):
        source = table(
            "search_ads_daily",
            [{"url_parameters": "utm_campaign=NaN", "spend": 10}, {"spend": 10}],
        )
        performance = ads.ad_performance(
            ads.union_ad_sources([ads.with_campaign_tag(source)] * 2, distinct),
            by=["tag"],
        )
        assert_rows_equal(
            performance.select("tag", "spend", "ctr", "romi"),
            [(None, spend, None, -1.0)],
        )


class TestTables:
    @pytest.mark.parametrize("text_order, median", [(False, 9.5), (True, 51.0)])
    def test_delimited_median_sorts_numerically_unless_text_order_is_set(
        self, spark, text_order, median
    ):
        df = spark.createDataFrame(
            [("10| 9|x",), ("100|2",), ("",), (None,)], "numbers string"
        )
        result = listings.delimited_median(df, "numbers", "|", text_order)
        assert_rows_equal(result.drop("median_rounded"), [(4, 1, median)])

    def test_rank_by_id_parity_supports_even_ids(self, table):
        records = [
            {"listing_id": n, "description": "", "rating": float(n)}
            for n in range(-2, 3)
        ]
        ranked = listings.rank_by_id_parity(
            table("business_listings", records), odd=False
        )
        assert_rows_equal(
            ranked.select("place", "listing_id"), [(1, 2), (2, 0), (3, -2)]
        )

    def test_harmonic_and_arithmetic_mean_speeds_differ(self, spark):
        runs = spark.createDataFrame(
            [(10.0,), (25.0,), (40.0,), (0.0,), (None,)], "seconds double"
        )
        comparisons = with_speed_comparisons(runs, "seconds", 100).drop(
            "seconds", "speed"
        )
        expected = [
            (4.0, 5.5, True, 10.0, True),
            (4.0, 5.5, True, None, False),
            (4.0, 5.5, False, None, False),
        ]
        assert_rows_equal(comparisons, expected)

    def test_top_above_mean_boundary_with_negative_or_fractional_mean(self, spark):
        records = [("level", 0.1)] * 3 + [
            ("returns", amount) for amount in (-0.01, -0.01, -0.02)
        ]
        result = top_above_mean(
            spark.createDataFrame(records, "g string, amount double"),
            "g",
            "amount",
            k=1,
        )
        assert_rows_equal(result, [("level", 1, 0.1, 3), ("returns", 1, -0.01, 2)])

    def test_rank_by_sales_returns_worst_sellers(self, table):
        transactions = table(
            "store_transactions",
            [{"store_nbr": n, "tot_sales": n % 2 + 0.5} for n in range(5)],
        )
        assert_rows_equal(
            retail.rank_by_sales(transactions, "store_nbr", 2, worst=True),
            [(1, 0, 1, 0.5), (2, 2, 1, 0.5)],
        )

    def test_cardinality_supports_arbitrary_schema(self, spark):
        df = spark.createDataFrame([(1, ""), (1, ""), (2, None)], "a int, b string")
        assert_rows_equal(
            profiling.cardinality(df), [("a", 2, 3, 2, 2), ("b", 1, 3, 2, 2)]
        )
