"""Test named reports on small inputs against results calculated by hand from their definitions."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallybook.analytics.channels import filter_to_first_purchase
from tallybook.plans.catalog import run_report
from tests.odd_tables import event, write_tables
from tests.support import assert_rows_equal

# A Sunday, the Saturday that ends its week, and the Sunday after.
SUNDAY = "2021-01-03"
SATURDAY = "2021-01-09"
NEXT_SUNDAY = "2021-01-10"
WEEK = date(2021, 1, 3)
NEXT_WEEK = date(2021, 1, 10)
JULY_FIRST_EXCEL_SERIAL = 44378
LOYALTY_CARDS = [
    {"lylty_card_nbr": card, "lifestage": "old", "premium_customer": tier}
    for card, tier in [(1, "x"), (2, None)]
]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: run_report(
        spark, name, write_tables(tmp_path, tables, files=1)
    )


def line(sales, store=1, day=0, card=1, quantity=1, product="tea"):
    columns = (
        "date_serial",
        "store_nbr",
        "lylty_card_nbr",
        "prod_name",
        "prod_qty",
        "tot_sales",
    )
    return dict(
        zip(
            columns,
            (JULY_FIRST_EXCEL_SERIAL + day, store, card, product, quantity, sales),
        )
    )


def make_user_event(user, event_name, timestamp):
    return {
        "user_id": user,
        "event": event_name,
        "event_timestamp": datetime.fromisoformat(timestamp),
    }


def test_buyer_mix_by_segment(report):
    visits = [
        ("a", "purchase", "FR"),
        ("a", "page_view", "DE"),
        ("b", "purchase", "PL"),
        ("c", "page_view", "FR"),
    ]
    visits += [
        ("d", "page_view", "FR"),
        ("d", "page_view", "DE"),
        ("e", "page_view", "FR"),
    ]
    events = [
        event(user, name, SUNDAY, geo={"country": country}, device={"category": "pc"})
        for user, name, country in visits
    ]
    expected = [
        ("country", "FR", 1, 3, 50.0, 75.0, 33.33),
        ("device", "pc", 2, 3, 100.0, 100.0, 66.67),
    ]
    assert_rows_equal(report("buyer_mix_by_segment", web_events=events), expected)


def test_customer_activity_comparison(report):
    user_amounts = [
        ("a", 0.0),
        ("a", 5.0),
        ("a", 5.0),
        ("a", 9.0),
        ("b", 0.0),
        ("b", 0.0),
        ("c", None),
    ]
    events = [
        event(user, "page_view", SUNDAY, amount=amount) for user, amount in user_amounts
    ]
    expected = [
        ("customers", 1, 3.0, 50.0, 50.0),
        ("non customers", 2, 2.0, None, 50.0),
    ]
    assert_rows_equal(
        report("customer_activity_comparison", web_events=events), expected
    )


def test_cohort_ltv_weekly(report):
    purchases = [
        ("a", SATURDAY, 10.0),
        ("a", NEXT_SUNDAY, 20.0),
        ("b", SUNDAY, 5.0),
        ("c", NEXT_SUNDAY, 7.0),
    ]
    events = [
        event(user, "purchase", day, amount=amount) for user, day, amount in purchases
    ]
    expected = [(WEEK, 2, 0.5, 17.5, 8.75), (NEXT_WEEK, 1, 0.0, 7.0, 0.0)]
    assert_rows_equal(report("cohort_ltv_weekly", web_events=events), expected)


def test_channel_conversion_daily(report):
    steps = [
        ("a", 1, "add_to_cart"),
        ("a", 2, "add_to_cart"),
        ("a", 2, "add_to_cart"),
        ("b", 1, "purchase"),
    ]
    events = [
        event(user, name, SUNDAY, session, "ads") for user, session, name in steps
    ]
    events.append(event("c", "purchase", "2020-12-31", 1, "ads"))
    expected = [(WEEK, None, "ads", None, 3, 2, 3, 0, 1, 150.0, 0.0, 50.0)]
    assert_rows_equal(report("channel_conversion_daily", web_events=events), expected)


def test_channel_session_conversion(report):
    events = [event(user, "session_start", SUNDAY, 1, "ads") for user in "aabc"]
    events += [event(user, "purchase", SATURDAY, 1, "mail") for user in "aad"]
    expected = [(WEEK, None, "ads", None, 3, 0, 0, 1, 0.0, 0.0, 33.33)]
    assert_rows_equal(report("channel_session_conversion", web_events=events), expected)


def test_landing_path_conversion(report):
    session_starts = [
        ("a", SUNDAY, "/tea/green?x=1"),
        ("a", SATURDAY, "/late"),
        ("b", SUNDAY, "/tea/green#top"),
    ]
    events = [
        event(user, "session_start", day, 1, device={"category": "pc"})
        for user, day, _ in session_starts
    ]
    for start_event, (_, _, path) in zip(events, session_starts):
        start_event["event_params"].append(
            {
                "key": "page_location",
                "value": {"string_value": f"https://shop.example{path}"},
            }
        )
    events += [event("a", "purchase", SATURDAY, 1)] * 2
    assert_rows_equal(
        report("landing_path_conversion", web_events=events),
        [("/tea/green", "pc", 2, 1, 50.0)],
    )


def test_weekly_revenue_and_aov(report):
    transactions = [
        ("purchase", SUNDAY, 10.0),
        ("purchase", SATURDAY, None),
        ("refund", SUNDAY, -3.0),
    ]
    events = [
        event("a", name, day, amount=amount)
        for name, day, amount in [*transactions, ("purchase", NEXT_SUNDAY, 10.0)]
    ]
    expected = [(WEEK, 7.0, 2, 3.5, 6.67), (NEXT_WEEK, 10.0, 1, 10.0, 6.67)]
    assert_rows_equal(report("weekly_revenue_and_aov", web_events=events), expected)


def test_purchase_count_reconciliation(report):
    events = [
        event(user, name, SUNDAY, 1, amount=5.0)
        for user, name in zip("abc", ["purchase", "purchase", "x"])
    ]
    events.append(event("d", "add_to_cart", SUNDAY, 2, amount=0.0, ecommerce=None))
    counts = dict(report("purchase_count_reconciliation", web_events=events).collect())
    assert counts == {
        "event_value_in_usd": 4,
        "ecommerce.purchase_revenue": 3,
        "ecommerce.purchase_revenue_event_purchase": 2,
        "user_ltv.revenue": 1,
    }


def test_revenue_churn_by_segment(report):
    payment_rows = [("a", "chess", 1, 10), ("a", "go", 2, 4), ("b", "chess", 1, 30)]
    payments = [
        {
            "user_id": user,
            "game_name": game,
            "payment_date": date(2022, month, 5),
            "revenue_amount_usd": Decimal(usd),
        }
        for user, game, month, usd in payment_rows
    ]
    profiles = [
        {"user_id": user, "language": "uk", "has_older_device_model": False}
        for user in "aab"
    ]
    expected = [
        (date(2022, 1, 1), "uk", False, 2, 40, 20.0, 1, 30, 50.0),
        (date(2022, 2, 1), "uk", False, 1, 4, 4.0, 1, 4, 100.0),
    ]
    assert_rows_equal(
        report(
            "revenue_churn_by_segment", game_payments=payments, game_paid_users=profiles
        ),
        expected,
    )


def test_single_cohort_retention(report):
    active_users_by_day = {
        "2022-02-28": "ad",
        "2022-03-01": "aabc",
        "2022-05-31": "abd",
    }
    events = [
        make_user_event(user, "login", day)
        for day, users in active_users_by_day.items()
        for user in users
    ]
    expected = [(2, 1, 0.33, "33.00%"), (3, 3, 1.0, "100.00%"), (5, 2, 0.67, "67.00%")]
    result_df = report("single_cohort_retention", product_events=events)
    assert_rows_equal(
        result_df, [(date(2022, month, 1), *metrics) for month, *metrics in expected]
    )


def test_rolling_post_mean(report):
    events = [
        make_user_event("a", "post", f"2022-01-0{day}") for day in (1, 2, 2, 5, 5, 6)
    ] + [make_user_event("a", "login", SUNDAY)]
    expected = [
        (1, 1, 1.0, 1.0),
        (2, 2, 1.5, 1.5),
        (5, 2, 1.67, 2.0),
        (6, 1, 1.67, 1.5),
    ]
    result_df = report("rolling_post_mean", product_events=events)
    assert_rows_equal(
        result_df, [("a", date(2022, 1, day), *metrics) for day, *metrics in expected]
    )


def test_retail_sales_dips_and_peaks(report):
    transactions = [line(10.0), line(10.0), line(15.0, day=2), line(8.0, day=40)]
    expected = [
        (date(2021, 7, 1), 10.0, None, None),
        (date(2021, 7, 2), 0.0, 10.0, 0.0),
        (date(2021, 7, 3), 15.0, 5.0, 3.0),
        (date(2021, 8, 10), 8.0, None, None),
    ]
    assert_rows_equal(
        report(
            "retail_sales_dips_and_peaks",
            store_transactions=transactions,
            loyalty_cards=LOYALTY_CARDS,
        ),
        expected,
    )


def test_retail_store_ranking(report):
    transactions = [line(float(min(store, 10)), store) for store in range(1, 12)] + [
        line(99.0, store=1, card=404)
    ]
    ranking_df = report(
        "retail_store_ranking",
        store_transactions=transactions,
        loyalty_cards=LOYALTY_CARDS,
    )
    expected = [
        (1, 1.0, 11, 1, False, True),
        (10, 10.0, 1, 10, True, True),
        (11, 10.0, 2, 11, True, False),
    ]
    assert_rows_equal(ranking_df.filter("store_nbr IN (1, 10, 11)"), expected)


def test_retail_sales_drivers(report):
    transactions = [
        line(4.0, quantity=2),
        line(2.0, day=1),
        line(10.0, card=2),
        line(None),
        line(1.0, quantity=None),
    ]
    drivers_df = report(
        "retail_sales_drivers",
        store_transactions=transactions,
        loyalty_cards=LOYALTY_CARDS,
    )
    chain_wide_metrics = (2, 4, 16.0, 1.5, 4 / 3, 4.0, 1.0, 1.0, 1.0)
    segments = [("lifestage", "old"), ("product", "tea"), ("store", "1")]
    tier_row = ("tier", "x", 1, 3, 6.0, 2.0, 1.5, 2.0, 4 / 3, 1.125, 0.5)
    assert_rows_equal(
        drivers_df,
        [tier_row, *((*segment, *chain_wide_metrics) for segment in segments)],
    )


def test_category_review_summary(report):
    listing_rows = [
        ("bar;cafe;bar", 2.0, 3),
        ("bar;", 5.0, 3),
        ("cafe", None, 9),
        ("inn", 4.0, -1),
    ]
    columns = "listing_id", "categories", "rating", "review_count"
    listings = [
        dict(zip(columns, (listing_id, *row)))
        for listing_id, row in enumerate(listing_rows)
    ]
    expected = [("bar", 2, 6, 3.5), ("cafe", 2, 12, 2.0), ("inn", 1, 0, None)]
    assert_rows_equal(
        report("category_review_summary", business_listings=listings), expected
    )


def test_items_bought_together(report):
    baskets = [["tea", "cup", "tea"], ["cup", "tea"], ["cup"], ["jam"], [None], []]
    events = [
        event(None, "purchase", SUNDAY, items=[{"item_name": name} for name in basket])
        for basket in baskets
    ]
    assert_rows_equal(
        report("items_bought_together", web_events=events),
        [("cup", "tea", 2, 3, 2, 2 / 3, 1.0, 4 / 3)],
    )


def test_onboarding_journey_times(report):
    events = [
        make_user_event(user, "registration", "2022-01-31 12:00") for user in "aabcd"
    ]
    verifications = [
        ("a", "01-31 12:00"),
        ("b", "01-31 11:00"),
        ("b", "02-01 12:30"),
        ("c", "01-30 00:00"),
    ]
    events += [
        make_user_event(user, "email-verification", f"2022-{time}")
        for user, time in verifications
    ]
    events += [
        make_user_event(user, "profile-completion", "2022-01-31 15:00")
        for user in "abc"
    ]
    journey_df = report("onboarding_journey_times", product_events=events).drop(
        "cohort_month", "step"
    )
    reached_steps = [
        (1, 4, None, 100.0, None),
        (2, 2, 50.0, 50.0, 12.25),
        (3, 1, 50.0, 25.0, 3.0),
    ]
    assert_rows_equal(
        journey_df,
        [
            *reached_steps,
            (4, 0, 0.0, 0.0, None),
            (5, 0, None, 0.0, None),
            (6, 0, None, 0.0, None),
        ],
    )


def test_filter_to_first_purchase_drops_later_events_and_non_buyers(events_of):
    events = [
        event(user, "session_start", day)
        for user in "ab"
        for day in (SUNDAY, NEXT_SUNDAY)
    ]
    events += [event("a", "purchase", day) for day in (SATURDAY, NEXT_SUNDAY)]
    filtered_df = filter_to_first_purchase(events_of(events))
    assert_rows_equal(
        filtered_df.select("user_pseudo_id", "event_name"),
        [("a", "session_start"), ("a", "purchase")],
    )


def test_survival_excludes_censored_subscriptions_from_churn(report):
    months_by_user = {
        "lapsed": [1],
        "returned": [1, 2, 4],
        "loyal": [2, 3, 4],
        "recent": [3, 4],
    }
    payment_rows = [
        (user, date(2022, month, 9))
        for user, months in months_by_user.items()
        for month in months
    ]
    payments = [
        {"user_id": user, "payment_date": day, "revenue_amount_usd": Decimal(8)}
        for user, day in payment_rows
    ]
    expected_curve = [
        (1, 5, 1, 1, 8.0, 1.0, 8.0),
        (2, 3, 1, 1, 8.0, 0.75, 14.0),
        (3, 1, 0, 1, 8.0, 0.375, 17.0),
    ]
    assert_rows_equal(
        report("subscription_survival", game_payments=payments).drop("game_name"),
        expected_curve,
    )


def test_missing_adset_name_makes_exclusivity_null_only_on_same_day(report):
    def make_ad_records(*placements):
        columns = "ad_date", "campaign_id", "campaign_name", "adset_id", "adset_name"
        return [
            dict(zip(columns, (date(2021, 1, day), "c", "Sale", name, name)))
            for day, name in placements
        ]

    result_df = report(
        "ad_platform_exclusives",
        social_ads_daily=make_ad_records((1, "a"), (2, "unknown"), (3, "a")),
        search_ads_daily=make_ad_records((1, "a"), (1, "b"), (2, "b")),
        social_adsets=[{"adset_id": "a", "adset_name": "a"}],
        social_campaigns=[{"campaign_id": "c", "campaign_name": "Sale"}],
    )
    expected_social = [(1, "a", False), (2, None, None), (3, "a", True)]
    expected_search = [(1, "a", False), (1, "b", True), (2, "b", None)]
    assert_rows_equal(
        result_df.selectExpr("day(ad_date)", "adset_name", "exclusive"),
        expected_social + expected_search,
    )
