"""Detect abandoned carts with a stream-stream join of cart adds and purchases, using a watermark to evict state.

An event-level join would match each of an active user's adds with every purchase in the following day, so both sides
are pre-aggregated into hourly windows. Each window of adds then joins to one row per later window, containing its first
purchase. Purchases within the same window are matched in a single pass over its sorted events.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    col,
    collect_set,
    datediff,
    element_at,
    explode,
    first,
    get,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    window,
    window_time,
)

from tallybook.functions.columns import all_not_null, coalesce_zero
from tallybook.functions.dates import MICROS_PER_DAY, utc_day
from tallybook.functions.timeline import MICROSECOND
from tallybook.sources.events import ADD_TO_CART, PURCHASE, USER, has_event_name
from tallybook.streaming.replay import replay
from tallybook.streaming.sinks import LiveLog

# The watermark starts at the Unix epoch, so shift event time forward to avoid dropping pre-1970 events as late.
_EVENT_TIME_OFFSET_MICROS = 2_000 * 365 * MICROS_PER_DAY
# Allow one hour for partially covered windows and one for daylight saving transitions when adding a day.
_WATERMARK_MARGIN = timedelta(hours=2)


@dataclass(frozen=True)
class CartRules:
    """Items not purchased within `patience` are abandoned. A shard may lag the event by up to `days_late` days."""

    patience: timedelta = timedelta(hours=24)
    days_late: int = 2


def abandoned_carts(
    events: DataFrame, root: str, rules: CartRules = CartRules()
) -> LiveLog:
    """Emit one row per user, cart_ts and item_name, with the first purchase_ts within the timeout or `abandoned` set.

    `events` contains flattened events: either a stream whose shards arrive in date order, or a batch DataFrame that is
    replayed in full. A row is written once no on-time event can change it. Late events and those with a null user or
    timestamp are dropped, duplicates count once, and one purchase may match multiple adds.
    """
    is_on_time = datediff("event_date", utc_day("event_ts")).between(0, rules.days_late)
    item_name = explode("items.item_name").alias("item_name")
    is_purchase = has_event_name(PURCHASE).alias("is_purchase")
    item_events = events.filter(
        has_event_name(ADD_TO_CART, PURCHASE) & all_not_null(USER) & is_on_time
    )
    item_events = item_events.select(
        "event_date", USER, item_name, "event_ts", is_purchase
    ).filter(all_not_null("item_name"))
    stream = (
        item_events
        if item_events.isStreaming
        else replay(item_events, col("event_date"), "event_ts")
    )
    return LiveLog(_compute_cart_outcomes(stream, rules), root)


def _compute_cart_outcomes(item_events: DataFrame, rules: CartRules) -> DataFrame:
    shifted_df = item_events.withColumn(
        "clock", timestamp_micros(unix_micros("event_ts") + _EVENT_TIME_OFFSET_MICROS)
    )
    watermarked_df = shifted_df.withWatermark("clock", f"{rules.days_late + 1} days")

    def aggregate_by_hour(agg_expr: Column, *column_names: str) -> DataFrame:
        hourly_df = watermarked_df.groupBy(
            USER, "item_name", window("clock", "1 hour")
        ).agg(agg_expr.alias("figure"))
        return hourly_df.select(
            USER, "item_name", window_time("window"), "figure"
        ).toDF(*column_names)

    sorted_events = sort_array(collect_set(struct("event_ts", "is_purchase")))
    carts = aggregate_by_hour(sorted_events, USER, "item_name", "hour", "marks")
    first_purchase = F.min(when(col("is_purchase"), col("event_ts")))
    purchases = aggregate_by_hour(
        first_purchase, "buyer", "bought_item", "bought_hour", "bought_ts"
    )

    join_interval = lit(rules.patience + _WATERMARK_MARGIN)
    keys_match = (col(USER) == col("buyer")) & (col("item_name") == col("bought_item"))
    within_interval = (col("bought_hour") > col("hour")) & (
        col("bought_hour") <= col("hour") + join_interval
    )
    later_purchase = struct(
        F.min("bought_ts").alias("event_ts"), lit(True).alias("is_purchase")
    )
    joined_df = (
        carts.filter(array_contains("marks.is_purchase", False))
        .join(
            purchases.filter(all_not_null("bought_ts")),
            keys_match & within_interval,
            "left",
        )
        .groupBy(USER, "item_name", "hour")
        .agg(array_append(first("marks"), later_purchase).alias("marks"))
    )
    within_timeout = (
        unix_micros("next_purchase") - unix_micros("cart_ts")
        <= rules.patience // MICROSECOND
    )
    return (
        _with_next_purchase(joined_df)
        .select(
            USER,
            "cart_ts",
            "item_name",
            when(within_timeout, col("next_purchase")).alias("purchase_ts"),
        )
        .withColumn("abandoned", ~all_not_null("purchase_ts"))
    )


def _with_next_purchase(hourly_df: DataFrame) -> DataFrame:
    """Return one row per cart add with its cart_ts and next_purchase. `marks` must be sorted and end in a purchase."""
    purchase_positions = array_compact(
        transform("marks", lambda event, index: when(event["is_purchase"], index + 1))
    )

    def get_preceding_adds(position: Column, index: Column) -> Column:
        prev_position = coalesce_zero(get("stops", index - 1))
        add_timestamps = F.slice(
            "times", prev_position + 1, position - prev_position - 1
        )
        return struct(
            add_timestamps.alias("adds"),
            element_at("times", position).alias("next_purchase"),
        )

    indexed_df = hourly_df.withColumns(
        {"stops": purchase_positions, "times": col("marks.event_ts")}
    )
    adds_by_purchase = indexed_df.select(
        USER, "item_name", inline(transform("stops", get_preceding_adds))
    )
    return adds_by_purchase.withColumn("cart_ts", explode("adds"))
