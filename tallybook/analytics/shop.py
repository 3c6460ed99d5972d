"""E-commerce KPIs by period and segment. `events` is the flattened event DataFrame."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    when,
)

from tallybook.functions.columns import all_not_null
from tallybook.functions.dates import utc_period
from tallybook.functions.exact import (
    cents,
    cents_to_amount,
    divide_money,
    percent,
    scaled_ratio,
)
from tallybook.sources.events import (
    ADD_TO_CART,
    PURCHASE,
    SESSION,
    SESSION_START,
    USER,
    VIEW_ITEM,
    count_named_events,
    count_events_by_name,
    has_event_name,
)

FUNNEL_COUNTS = {
    "session_starts": SESSION_START,
    "item_views": VIEW_ITEM,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
}


def purchase_cents(amount_col: str) -> Column:
    """Return the amount in cents for purchase events, and null for all other events."""
    return when(has_event_name(PURCHASE), cents(amount_col))


def kpi_scorecard(
    events: DataFrame, period: str = "month", total_label: str = "total"
) -> DataFrame:
    """Compute revenue, funnel counts, conversion, average order value, repeat rate, cart abandonment and mean LTV.

    Returns one row per period with a purchase, plus a total row. The total row sums revenue and counts,
    but its rates are unweighted means of the rounded per-period rates.
    """
    # The buyer key is null for non-purchase events, so partial aggregation collapses them by period before the shuffle.
    per_buyer = (
        events.filter(all_not_null("event_ts"))
        .withColumns(
            {"value": purchase_cents("event_value"), "spent": purchase_cents("ltv")}
        )
        .groupBy(
            utc_period("event_ts", period).alias("start"),
            when(has_event_name(PURCHASE), col(USER)).alias("buyer"),
        )
        .agg(
            *count_events_by_name(FUNNEL_COUNTS),
            F.sum("value").alias("value"),
            count("value").alias("values"),
            F.sum("spent").alias("ltv"),
            count("spent").alias("ltvs"),
        )
    )
    purchases = F.sum("purchases")
    cart_adds = F.sum("cart_adds")
    repeat_buyers = count_if(all_not_null("buyer") & (col("values") > 1))
    # Keep rounded metrics as integers (hundredths, except for aov) so that their means are also exact.
    per_period = per_buyer.groupBy("start").agg(
        *(F.sum(name).alias(name) for name in ("value", *FUNNEL_COUNTS)),
        scaled_ratio(purchases, F.sum("session_starts"), 4).alias("conversion_pct"),
        scaled_ratio(F.sum("value"), F.sum("values") * 100).alias("aov"),
        scaled_ratio(repeat_buyers, count("buyer"), 4).alias("repeat_pct"),
        scaled_ratio(cart_adds - purchases, cart_adds, 4).alias("abandonment_pct"),
        scaled_ratio(F.sum("ltv"), F.sum("ltvs")).alias("avg_ltv"),
    )

    def average_scaled_metric(name: str) -> Column:
        return (scaled_ratio(F.sum(name), count(name)) / 100).alias(name)

    scorecard = (
        per_period.filter(col("purchases") > 0)
        .rollup("start")
        .agg(
            coalesce(col("start").cast("string"), lit(total_label)).alias("period"),
            cents_to_amount(F.sum("value")).alias("revenue"),
            *(F.sum(name).alias(name) for name in FUNNEL_COUNTS),
            average_scaled_metric("conversion_pct"),
            avg("aov").alias("aov"),
            *map(average_scaled_metric, ("repeat_pct", "abandonment_pct", "avg_ltv")),
        )
    )
    return scorecard.drop("start")


def conversion_by_period(events: DataFrame, period: str = "week") -> DataFrame:
    """Compute sessions, purchases and purchases per 100 sessions. A session counts in every period it has events in."""
    return (
        events.filter(all_not_null("event_ts"))
        .groupBy(utc_period("event_ts", period).alias(f"{period}_start"))
        .agg(
            count_distinct(*SESSION).alias("sessions"),
            count_named_events(PURCHASE).alias("purchases"),
        )
        .withColumn("conversion_pct", percent("purchases", "sessions", 1))
    )


def average_order_value(events: DataFrame) -> DataFrame:
    """Return one row with revenue, purchases and aov. Purchases with a null amount count in the denominator."""
    revenue = F.sum(cents("revenue"))
    purchases = count("*")
    return events.filter(has_event_name(PURCHASE)).agg(
        cents_to_amount(revenue).alias("revenue"),
        purchases.alias("purchases"),
        divide_money(revenue, purchases).alias("aov"),
    )


def revenue_by_period(events: DataFrame, period: str = "week") -> DataFrame:
    """Compute revenue, purchases and average order value per period, plus the overall average order value.

    Period revenue includes all event types. overall_aov matches `average_order_value`, so it
    uses only purchases, including those with a null timestamp.
    """
    period_col = f"{period}_start"
    per_period = events.groupBy(utc_period("event_ts", period).alias(period_col)).agg(
        F.sum(cents("revenue")).alias("all_cents"),
        F.sum(purchase_cents("revenue")).alias("purchase_cents"),
        count_named_events(PURCHASE).alias("purchases"),
    )
    # A global window over the few per-period rows avoids a second scan of the events.
    global_window = Window.partitionBy()
    overall_aov = divide_money(
        F.sum("purchase_cents").over(global_window),
        F.sum("purchases").over(global_window),
    )
    return per_period.select(
        period_col,
        cents_to_amount("all_cents").alias("revenue"),
        "purchases",
        divide_money("all_cents", "purchases").alias(f"{period}_aov"),
        overall_aov.alias("overall_aov"),
    ).filter(all_not_null(period_col))


def segment_summary(events: DataFrame, by: str = "country") -> DataFrame:
    """Aggregate revenue, distinct sessions and purchases for each value of `by`, including null."""
    return events.groupBy(by).agg(
        cents_to_amount(F.sum(cents("revenue"))).alias("revenue"),
        count_distinct(*SESSION).alias("sessions"),
        count_named_events(PURCHASE).alias("purchases"),
    )


def item_activity(events: DataFrame, period: str = "week") -> DataFrame:
    """Aggregate users, purchases, revenue and units per period for events that have items.

    The item_row metrics count an event once per item, matching tools that read the unnested events.
    The other metrics count each event once.
    """
    item_rows = events.filter(all_not_null("event_ts")).select(
        utc_period("event_ts", period).alias(f"{period}_start"),
        USER,
        has_event_name(PURCHASE).alias("is_purchase"),
        cents("revenue").alias("cents"),
        posexplode("items.quantity").alias("entry", "units"),
    )
    is_first_item = col("entry") == 0
    return item_rows.groupBy(f"{period}_start").agg(
        count(USER).alias("item_row_users"),
        count_if("is_purchase").alias("item_row_purchases"),
        cents_to_amount(F.sum("cents")).alias("item_row_revenue"),
        count_distinct(USER).alias("users"),
        count_if(is_first_item & col("is_purchase")).alias("purchases"),
        cents_to_amount(F.sum(when(is_first_item, col("cents")))).alias("revenue"),
        F.sum("units").alias("quantity"),
    )
