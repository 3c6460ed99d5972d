"""Event log profiling and data quality checks. `events` is the flattened events DataFrame throughout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    current_timestamp,
    date_sub,
    grouping,
    inline,
    lit,
    size,
    struct,
    timestamp_micros,
    when,
)

from tallybook.functions.columns import all_not_null, total
from tallybook.functions.dates import utc_day, utc_minute, to_local_timestamp
from tallybook.functions.params import float_param, has_param, int_param, string_param
from tallybook.operators.joins import with_totals
from tallybook.operators.nesting import nest, nest_in_pages
from tallybook.operators.rows import with_empty_groups
from tallybook.sources.events import (
    PURCHASE,
    SESSION,
    USER,
    DayRange,
    count_events_by_name,
    item_count,
    has_event_name,
)
from tallybook.sources.shards import SHARD_DATE_COLUMN


def event_counts(events: DataFrame, date_range: DayRange) -> DataFrame:
    """Count events, distinct users and events within `date_range`.

    Results are reported per event name (scope "name") and overall (scope "all").
    """
    in_range = (
        col("event_date").between(date_range.first, date_range.last).alias("in_range")
    )
    per_user = (
        events.select(USER, "event_name", in_range)
        .groupingSets([[USER, "event_name"], [USER]], USER, "event_name")
        .agg(
            when(grouping("event_name") == 1, "all").otherwise("name").alias("scope"),
            F.count("*").alias("events"),
            count_if("in_range").alias("in_range"),
        )
    )
    return (
        with_empty_groups(per_user, {"scope": "all", "events": 0, "in_range": 0})
        .groupBy("scope", "event_name")
        .agg(
            F.sum("events").alias("event_count"),
            F.count(USER).alias("users"),
            F.sum("in_range").alias("events_in_range"),
        )
    )


def user_event_counts(events: DataFrame, event_names: Mapping[str, str]) -> DataFrame:
    """Return one row per visitor, with a count column for each `column name: event name` in `event_names`."""
    return (
        events.filter(all_not_null(USER))
        .groupBy(USER)
        .agg(*count_events_by_name(event_names))
    )


def reconcile_purchase_counts(events: DataFrame) -> DataFrame:
    """Count purchases using each monetary field in the log, with one row per method.

    The last method counts each distinct (non-zero lifetime value, session id) pair as one purchase.
    """
    has_spend = col("ltv") != 0
    ltv_session_counts = events.groupBy(
        when(has_spend, col("ltv")).alias("spent"),
        when(has_spend, col("session_id")).alias("session"),
    ).agg(
        F.count("event_value").alias("valued"),
        F.count("revenue").alias("with_revenue"),
        count_if(all_not_null("revenue") & has_event_name(PURCHASE)).alias(
            "purchases_with_revenue"
        ),
    )
    methods = {
        "event_value_in_usd": total("valued"),
        "ecommerce.purchase_revenue": total("with_revenue"),
        "ecommerce.purchase_revenue_event_purchase": total("purchases_with_revenue"),
        "user_ltv.revenue": F.count("session"),
    }
    method_structs = [
        struct(lit(method).alias("method"), count.alias("purchase_count"))
        for method, count in methods.items()
    ]
    return ltv_session_counts.agg(array(*method_structs).alias("methods")).select(
        inline("methods")
    )


def audit_flag_value_types(events: DataFrame, key: str) -> DataFrame:
    """Count events per session where the flag parameter `key` is 1, by value type (string, integer and float)."""
    return (
        events.filter(all_not_null(*SESSION))
        .groupBy(*SESSION)
        .agg(
            count_if(string_param(key) == "1").alias("string_ones"),
            count_if(int_param(key) == 1).alias("int_ones"),
            count_if(float_param(key) == 1).alias("float_ones"),
        )
    )


def find_missing_int_param(event_log: DataFrame, key: str) -> DataFrame:
    """Return events with no integer value for the parameter `key`, with the cause: "no_key" or "no_int_value"."""
    cause = when(has_param(key), "no_int_value").otherwise("no_key")
    return event_log.filter(int_param(key).isNull()).withColumn("cause", cause)


def shard_summary(shards: DataFrame) -> DataFrame:
    """Count rows, distinct users, late-arriving rows and item rows per shard of the nested event log."""
    is_late = utc_day(timestamp_micros("event_timestamp")) < col(SHARD_DATE_COLUMN)
    return shards.groupBy(SHARD_DATE_COLUMN).agg(
        F.count("*").alias("row_count"),
        count_distinct(USER).alias("users"),
        count_if(is_late).alias("late_rows"),
        F.sum(item_count()).alias("item_rows"),
    )


def user_day_events(
    events: DataFrame,
    detail_cols: Sequence[str] = ("event_name",),
    page_size: int | None = None,
) -> DataFrame:
    """Collect each event's timestamp and `detail_cols` into a sorted event_list, with one row per UTC day and visitor.

    If `page_size` is set, longer lists are split across rows numbered by `page`. Use this when one
    visitor's daily events (e.g. from a shared kiosk) may not fit in a single row.
    """
    dated_events = events.filter(all_not_null(USER, "event_ts")).withColumn(
        "event_day", utc_day("event_ts")
    )
    keys = ["event_day", USER]
    fields = ["event_ts", *detail_cols]
    if page_size is None:
        nested = nest(dated_events, keys, fields, "event_list", utc_minute("event_ts"))
    else:
        nested = nest_in_pages(
            dated_events, keys, fields, "event_list", utc_minute("event_ts"), page_size
        )
        keys.append("page")
    return nested.select(
        *keys, size("event_list").cast("long").alias("event_count"), "event_list"
    )


def with_report_time_columns(
    df: DataFrame, timestamp_col: str, timezone: str, as_of_latest_row: bool = False
) -> DataFrame:
    """Add each row's local_ts in `timezone`, plus the report's UTC date, previous date and local timestamp.

    The report time defaults to the current timestamp. Set `as_of_latest_row` to use the maximum of
    `timestamp_col` instead, which makes the output deterministic.
    """

    def build_report_columns(report_ts: Column) -> list[Column]:
        return [
            utc_day(report_ts).alias("report_date"),
            date_sub(utc_day(report_ts), 1).alias("previous_date"),
            to_local_timestamp(report_ts, timezone).alias("report_local_ts"),
        ]

    localized = df.withColumn("local_ts", to_local_timestamp(timestamp_col, timezone))
    if as_of_latest_row:
        return with_totals(
            localized, df.agg(*build_report_columns(F.max(timestamp_col)))
        )
    return localized.select("*", *build_report_columns(current_timestamp()))
