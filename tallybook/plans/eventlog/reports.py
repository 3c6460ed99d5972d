"""Ingest, flatten, reshape and audit the web event log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybook.analytics import eventlog, properties
from tallybook.functions.params import PARAMS_COLUMN, SESSION_ENGAGED, SESSION_ID
from tallybook.jobs.active_users import upsert_daily_sketches, read_active_users
from tallybook.jobs.daily_totals import merge_shards, read_daily_totals
from tallybook.jobs.dashboard import refresh_dashboard
from tallybook.jobs.extract import publish_extract
from tallybook.operators.sketches import heavy_hitters
from tallybook.plans import settings
from tallybook.sources.events import (
    PAGE_VIEW,
    SESSION_START,
    USER,
    DayRange,
    read_events,
    filter_by_day_range,
)
from tallybook.sources.shards import load_shards, read_quarantine, read_shards
from tallybook.sources.tables import read_table, table_path
from tallybook.storage import create_scratch_folder


def event_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log as daily shards, then summarize each shard and the quarantine (null shard_date)."""
    output_dir = create_scratch_folder(spark, "shards")
    load_shards(
        read_table(spark, data_dir, "web_events"), output_dir, delivery="history"
    )
    return eventlog.shard_summary(
        read_shards(spark, output_dir).union(read_quarantine(spark, output_dir))
    )


def flatten_events(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return one flat row per event with typed dates and timestamps, session ID and item count."""
    return (
        read_events(spark, data_dir, days)
        .drop("items", PARAMS_COLUMN)
        .withColumnRenamed(USER, "user_id")
    )


def bi_event_extract(
    spark: SparkSession, data_dir: str, days: DayRange = settings.YEAR_2021
) -> DataFrame:
    """Publish and return the funnel event extract for BI tools (default period: 2021)."""
    path = f"{create_scratch_folder(spark, 'extract')}/events"
    return publish_extract(read_table(spark, data_dir, "web_events"), path, days)


def dashboard_tables_refresh(
    spark: SparkSession, data_dir: str, days: DayRange = settings.YEAR_2020
) -> DataFrame:
    """Publish the four dashboard tables and return their row counts (default period: 2020)."""
    output_dir = create_scratch_folder(spark, "dashboard")
    return refresh_dashboard(
        spark, table_path(data_dir, "web_events"), output_dir, days
    )


def late_event_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return daily totals per event name, passing each run the full log up to its cutoff."""
    raw_events = read_table(spark, data_dir, "web_events")
    output_dir = create_scratch_folder(spark, "daily-totals")
    for cutoff_date in settings.BACKFILL_CUTOFF_DATES:
        merge_shards(
            filter_by_day_range(raw_events, DayRange(date.min, cutoff_date)), output_dir
        )
    merge_shards(raw_events, output_dir)
    return read_daily_totals(spark, output_dir)


def event_name_counts(
    spark: SparkSession, data_dir: str, days: DayRange = settings.YEAR_2020
) -> DataFrame:
    """Count events and distinct visitors per event name and overall, plus events within `days` (default: 2020)."""
    return eventlog.event_counts(read_events(spark, data_dir), days)


def user_visit_counts(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Count page views and session starts per visitor."""
    event_names_by_column = {"page_views": PAGE_VIEW, "session_starts": SESSION_START}
    return eventlog.user_event_counts(
        read_events(spark, data_dir, days), event_names_by_column
    )


def purchase_count_reconciliation(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Count purchases using each of four monetary fields to expose discrepancies between them."""
    return eventlog.reconcile_purchase_counts(read_events(spark, data_dir, days))


def engaged_slot_audit(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Report whether the tracker sent each session's engagement flag as a string, integer or float."""
    return eventlog.audit_flag_value_types(
        read_events(spark, data_dir, days), SESSION_ENGAGED
    )


def events_missing_session(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return events excluded from session reports by a missing session ID, with the cause."""
    raw_events = read_table(spark, data_dir, "web_events")
    missing_id_df = eventlog.find_missing_int_param(
        filter_by_day_range(raw_events, days) if days else raw_events, SESSION_ID
    )
    return missing_id_df.select(
        "event_date", "event_timestamp", "event_name", USER, "cause"
    )


def nest_user_day_events(
    spark: SparkSession, data_dir: str, days: DayRange = settings.FIRST_DAYS_OF_2021
) -> DataFrame:
    """Collect events into an ordered array per visitor and day (default period: 1-5 January 2021)."""
    return eventlog.user_day_events(read_events(spark, data_dir, days))


def user_day_event_pages(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Nest events by visitor and day in pages of 100 to bound row size for high-volume visitors."""
    return eventlog.user_day_events(read_events(spark, data_dir, days), page_size=100)


def report_clock_stamp(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Convert event times to the report time zone and add a report date based on the latest event timestamp."""
    events = read_events(spark, data_dir, days).select(USER, "event_name", "event_ts")
    return eventlog.with_report_time_columns(
        events, "event_ts", settings.REPORT_TIME_ZONE, as_of_latest_row=True
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Estimate daily, weekly, monthly and overall active visitors from stored daily sketches."""
    output_dir = create_scratch_folder(spark, "user-sketches")
    upsert_daily_sketches(read_events(spark, data_dir, days), output_dir)
    return read_active_users(spark, output_dir)


def approx_heavy_users(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Find visitors with at least 1% of all events, such as kiosks and bots, that skew per-user metrics."""
    heavy_users = heavy_hitters(
        read_events(spark, data_dir, days), USER, settings.HEAVY_VISITOR_SHARE
    )
    return heavy_users.withColumnsRenamed(
        {"row_count": "event_count", "total_rows": "total_events"}
    )


def event_property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List properties and data types per event type, from parameters and JSON payloads (including malformed ones)."""
    payload_props = properties.profile_json_payload(
        read_table(spark, data_dir, "events"), "event_type", "props"
    )
    parameter_props = properties.parameter_properties(
        read_table(spark, data_dir, "web_events")
    )
    props_with_source = payload_props.select(lit("events").alias("source_table"), "*")
    return props_with_source.union(parameter_props.select(lit("web_events"), "*"))
