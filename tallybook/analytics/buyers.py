"""Buyer rankings, spend and comparisons with non-buyers. `events` is the flattened events DataFrame throughout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    posexplode,
    try_divide,
    when,
)

from tallybook.functions.columns import ascending, descending, all_not_null, arg_max
from tallybook.functions.dates import (
    utc_day,
    utc_minute,
    utc_time_of_day,
    whole_days_between,
)
from tallybook.functions.exact import (
    cents,
    cents_to_amount,
    percent,
    rounded_ratio,
    scaled_ratio,
)
from tallybook.operators.joins import with_totals
from tallybook.operators.nesting import nest_in_pages
from tallybook.operators.ordering import top_rows
from tallybook.operators.rows import with_empty_groups
from tallybook.sources.events import (
    PURCHASE,
    USER,
    filter_buyer_purchases,
    count_named_events,
    has_event_name,
)
from tallybook.storage import materialize


def top_buyers(events: DataFrame, by: str = "revenue", k: int = 20) -> DataFrame:
    """Return the top `k` buyers by "revenue" or "purchases", with both metrics. Ties are broken by ascending id."""
    buyers = (
        filter_buyer_purchases(events)
        .groupBy(USER)
        .agg(
            cents_to_amount(F.sum(cents("revenue"))).alias("revenue"),
            count("*").alias("purchases"),
        )
    )
    return top_rows(buyers, descending(by) + ascending(USER), k)


def top_visitors_by_purchases(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` visitors by purchase count. Non-buyers are ranked with a count of 0."""
    visitors = (
        events.filter(all_not_null(USER))
        .groupBy(USER)
        .agg(count_named_events(PURCHASE).alias("purchases"))
    )
    return top_rows(visitors, descending("purchases") + ascending(USER), k)


def purchase_history(
    events: DataFrame, buyer_id: Column | str, k: int = 20
) -> DataFrame:
    """Return a buyer's `k` most recent purchases, with their items."""
    fields = ["event_ts", "session_id", "revenue", "ltv", "items"]
    purchases = (
        filter_buyer_purchases(events)
        .filter(col(USER) == buyer_id)
        .select(USER, *fields)
    )
    return top_rows(
        purchases, descending("event_ts", "revenue", "ltv", "session_id"), k
    )


def purchase_value_summary(events: DataFrame, threshold: int = 100) -> DataFrame:
    """Return one row with the maximum lifetime value, the maximum purchase revenue and the user for each.

    The row also counts purchases with a lifetime value strictly above and strictly below `threshold`.
    """
    return events.filter(has_event_name(PURCHASE)).agg(
        arg_max(USER, "ltv").alias("max_ltv_user"),
        F.max("ltv").alias("max_ltv"),
        arg_max(USER, "revenue").alias("max_revenue_user"),
        F.max("revenue").alias("max_revenue"),
        count_if(col("ltv") > threshold).alias(f"above_{threshold}"),
        count_if(col("ltv") < threshold).alias(f"below_{threshold}"),
    )


def item_spend(events: DataFrame) -> DataFrame:
    """Return quantity, item value (quantity * price), revenue and share of total item value per buyer.

    `revenue` counts each purchase once, while item_row_revenue counts it once per line item.
    """
    items = arrays_zip(
        col("items.quantity").alias("units"), col("items.price").alias("price")
    )
    line_items = filter_buyer_purchases(events).select(
        USER, cents("revenue").alias("cents"), posexplode(items).alias("entry", "item")
    )
    buyer_totals = line_items.groupBy(USER).agg(
        F.sum("item.units").alias("quantity"),
        F.sum(col("item.units") * cents("item.price")).alias("item_cents"),
        F.sum(when(col("entry") == 0, col("cents"))).alias("event_cents"),
        F.sum("cents").alias("entry_cents"),
    )
    buyers = materialize(buyer_totals, "item-spend")
    return with_totals(
        buyers, buyers.agg(F.sum("item_cents").alias("all_item_cents"))
    ).select(
        USER,
        "quantity",
        cents_to_amount("item_cents").alias("item_value"),
        cents_to_amount("event_cents").alias("revenue"),
        cents_to_amount("entry_cents").alias("item_row_revenue"),
        try_divide(col("item_cents") * 100.0, "all_item_cents").alias("share_pct"),
    )


def customer_activity(events: DataFrame) -> DataFrame:
    """Compare user counts and events per user for customers and non-customers, with one row per group.

    Each event is classified by its own lifetime value, so a visitor who converts appears in both groups.
    """
    user_type = (
        when(col("ltv") != 0, "customers").otherwise("non customers").alias("user_type")
    )
    visitors = (
        events.filter(all_not_null("ltv"))
        .groupBy(user_type, USER)
        .agg(count("event_name").alias("events"))
    )
    group_totals = (
        with_empty_groups(
            visitors, {"user_type": "customers"}, {"user_type": "non customers"}
        )
        .groupBy("user_type")
        .agg(count(USER).alias("users"), F.sum("events").alias("events"))
    )
    global_window = Window.partitionBy()
    other_users = F.sum("users").over(global_window) - col("users")
    return group_totals.select(
        "user_type",
        "users",
        rounded_ratio("events", "users", 0).alias("events_per_user"),
        when(col("user_type") == "customers", percent("users", other_users)).alias(
            "customers_per_100"
        ),
        percent(
            F.min("users").over(global_window), F.max("users").over(global_window)
        ).alias("smaller_per_100"),
    )


def buyer_segment_breakdown(
    events: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Break down buyers and non-buyers by segment for each `label: column` in `dimensions`.

    Buyers are counted in the segments they purchased in, and non-buyers in every segment they visited. Shares use
    the dimension's full total, although only non-null segments with both buyers and non-buyers are returned.
    """
    # Aggregate first so each user's window partition holds distinct segments rather than raw events.
    user_segments = (
        events.filter(all_not_null(USER))
        .groupBy(USER, *dimensions.values())
        .agg(count_named_events(PURCHASE).alias("purchases"))
        .withColumn(
            "never_buys", F.sum("purchases").over(Window.partitionBy(USER)) == 0
        )
        .filter(col("never_buys") | (col("purchases") > 0))
    )
    dimension_cols = [col(name).alias(label) for label, name in dimensions.items()]
    segments = (
        user_segments.unpivot(
            [USER, "never_buys"], dimension_cols, "dimension", "segment"
        )
        .distinct()
        .groupBy("dimension", "segment")
        .agg(
            count_if(~col("never_buys")).alias("buyers"),
            count_if("never_buys").alias("non_buyers"),
        )
    )
    dimension_window = Window.partitionBy("dimension")
    shares = {
        "buyer_share_pct": percent("buyers", F.sum("buyers").over(dimension_window)),
        "non_buyer_share_pct": percent(
            "non_buyers", F.sum("non_buyers").over(dimension_window)
        ),
        "buyers_per_100_non_buyers": percent("buyers", "non_buyers"),
    }
    return segments.withColumns(shares).filter(
        all_not_null("segment") & (col("buyers") > 0) & (col("non_buyers") > 0)
    )


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """Return each buyer's minimum lag in whole days from first touch to purchase, with the mean over all buyers."""
    lags = (
        filter_buyer_purchases(events)
        .filter(all_not_null("event_ts", "first_touch_ts"))
        .groupBy(USER)
        .agg(F.min(whole_days_between("first_touch_ts", "event_ts")).alias("lag_days"))
    )
    return with_totals(
        lags,
        lags.agg(scaled_ratio(F.sum("lag_days"), count("*")).alias("avg_lag_days")),
    )


def customer_cards(
    events: DataFrame, buyer_ids: Sequence[str] | None = None, page_size: int = 1_000
) -> DataFrame:
    """Collect each customer's purchases into a sorted array with time, session, device, country, value and channel.

    Purchases with a zero or null lifetime value are excluded. Histories longer than `page_size` purchases
    are paginated across multiple rows.
    """
    purchases = filter_buyer_purchases(events).filter(col("ltv") != 0)
    if buyer_ids is not None:
        purchases = purchases.filter(col(USER).isin(*buyer_ids))
    time_cols = {
        "purchase_date": utc_day("event_ts"),
        "purchase_time": utc_time_of_day("event_ts"),
        "first_touch_date": utc_day("first_touch_ts"),
    }
    detail_cols = [
        "session_id",
        "device_category",
        "country",
        "ltv",
        "revenue",
        "campaign",
        "source",
    ]
    dated_purchases = purchases.withColumns(time_cols)
    return nest_in_pages(
        dated_purchases,
        [USER],
        [*time_cols, *detail_cols],
        "purchases",
        utc_minute("event_ts"),
        page_size,
    )
