"""Read the web event log and flatten it into the DataFrame used by all event reports."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    timestamp_micros,
)

from tallybook.functions.columns import all_not_null
from tallybook.functions.dates import parse_compact_date
from tallybook.functions.params import PARAMS_COLUMN, SESSION_ID, int_param
from tallybook.sources.tables import read_table

USER = "user_pseudo_id"
# Session IDs are not unique across users, so sessions need a composite key.
SESSION = (USER, "session_id")

# Event names sent by the tracker.
SESSION_START = "session_start"
PAGE_VIEW = "page_view"
SELECT_ITEM = "select_item"
VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
BEGIN_CHECKOUT = "begin_checkout"
ADD_SHIPPING_INFO = "add_shipping_info"
ADD_PAYMENT_INFO = "add_payment_info"
PURCHASE = "purchase"


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range from {self.first} to {self.last} holds no days"
            )


def shard_name(day: date) -> str:
    """Format a date as yyyyMMdd, matching the log's event_date column."""
    return day.isoformat().replace("-", "")


def filter_by_day_range(raw_events: DataFrame, day_range: DayRange) -> DataFrame:
    """Filter the nested log to rows whose event_date is a valid date within the range.

    The range predicate uses the raw string column so that it is pushed down to prune files and partitions.
    """
    shard = col("event_date")
    return raw_events.filter(
        shard.between(shard_name(day_range.first), shard_name(day_range.last))
        & parse_compact_date(shard).isNotNull()
    )


def flatten(raw_events: DataFrame) -> DataFrame:
    """Flatten each event into one typed row, retaining the item and parameter arrays.

    This is a pure projection, so column pruning lets reports read only the columns they use.
    """
    return raw_events.select(
        USER,
        timestamp_micros("event_timestamp").alias("event_ts"),
        parse_compact_date("event_date").alias("event_date"),
        timestamp_micros("user_first_touch_timestamp").alias("first_touch_ts"),
        int_param(SESSION_ID).alias("session_id"),
        "event_name",
        col("event_value_in_usd").alias("event_value"),
        col("ecommerce.purchase_revenue").alias("revenue"),
        col("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
        col("user_ltv.revenue").alias("ltv"),
        col("geo.country").alias("country"),
        col("device.category").alias("device_category"),
        col("traffic_source.source").alias("source"),
        col("traffic_source.medium").alias("medium"),
        col("traffic_source.name").alias("campaign"),
        item_count().alias("item_count"),
        "items",
        PARAMS_COLUMN,
    )


def read_events(
    spark: SparkSession, data_dir: str, day_range: DayRange | None = None
) -> DataFrame:
    """Read flattened events from a data directory, optionally limited to the shards in `day_range`."""
    raw_events = read_table(spark, data_dir, "web_events")
    return flatten(
        filter_by_day_range(raw_events, day_range) if day_range else raw_events
    )


def item_count() -> Column:
    """Return the size of an event's items array. Counting one nested field avoids reading the others."""
    return coalesce(array_size("items.quantity"), lit(0))


def has_event_name(*event_names: str) -> Column:
    """Return a predicate matching events with any of the given names."""
    return col("event_name").isin(*event_names)


def count_named_events(event_name: str) -> Column:
    """Return an aggregate expression that counts events with the given name."""
    return count_if(has_event_name(event_name))


def count_events_by_name(event_names_by_alias: Mapping[str, str]) -> list[Column]:
    """Return one count aggregate for each `column alias: event name` entry."""
    return [
        count_named_events(event_name).alias(alias)
        for alias, event_name in event_names_by_alias.items()
    ]


def filter_buyer_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-null user ID."""
    return events.filter(has_event_name(PURCHASE) & all_not_null(USER))
