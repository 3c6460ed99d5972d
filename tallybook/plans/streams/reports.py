"""File-source streaming queries that run until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.events import flatten, read_events
from tallybook.sources.tables import read_table, stream_table
from tallybook.storage import create_scratch_folder
from tallybook.streaming import rollups
from tallybook.streaming.carts import abandoned_carts
from tallybook.streaming.onboarding import stalled_onboardings


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(stream_table(spark, data_dir, "web_events"))


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly funnel counts and revenue from the event stream."""
    return rollups.hourly_funnel(
        _read_event_stream(spark, data_dir),
        create_scratch_folder(spark, "hourly-funnel"),
    ).catch_up()


def stream_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each session's time span, events, purchases and engagement time from the event stream."""
    return rollups.session_rollup(
        _read_event_stream(spark, data_dir), create_scratch_folder(spark, "sessions")
    ).catch_up()


def stream_buyer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed purchases and aggregate purchase count and spend per buyer."""
    return rollups.buyer_totals(
        _read_event_stream(spark, data_dir),
        create_scratch_folder(spark, "buyer-totals"),
    ).catch_up()


def stream_retail_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed transaction lines and aggregate sales by life stage and spending tier."""
    transactions = stream_table(spark, data_dir, "store_transactions")
    cards = read_table(spark, data_dir, "loyalty_cards")
    return rollups.segment_sales(
        transactions, cards, create_scratch_folder(spark, "segment-sales")
    ).catch_up()


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay shards in date order and return each cart item, flagging those not purchased within a day."""
    return abandoned_carts(
        read_events(spark, data_dir), create_scratch_folder(spark, "carts")
    ).catch_up()


def stream_stalled_onboardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and emit an alert whenever a user who has not yet paid makes no progress for three days."""
    activity = read_table(spark, data_dir, "product_events")
    return stalled_onboardings(
        activity, create_scratch_folder(spark, "onboardings")
    ).catch_up()
