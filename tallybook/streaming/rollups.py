"""Streaming aggregations over events and transaction lines. Late rows are always included.

Each function takes a streaming DataFrame and the root directory of its output table. `events` is the flattened events
DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tallybook.analytics.retail import (
    CARD_KEY,
    SEGMENT_COLUMNS,
    TRANSACTION_COLUMNS,
    sales_aggregations,
)
from tallybook.analytics.shop import FUNNEL_COUNTS, purchase_cents
from tallybook.functions.columns import all_not_null, total
from tallybook.functions.dates import utc_hour
from tallybook.functions.exact import cents_to_amount, sum_money
from tallybook.functions.params import ENGAGEMENT_TIME, int_param
from tallybook.operators.partitioning import fits_broadcast
from tallybook.operators.rows import empty_dataframe
from tallybook.sources.batched import BatchedTable, Transform, upsert_by_keys
from tallybook.sources.events import (
    PURCHASE,
    SESSION,
    USER,
    filter_buyer_purchases,
    count_named_events,
    count_events_by_name,
)
from tallybook.storage import cached
from tallybook.streaming.sinks import LiveTable, deduplicate_stream


def _build_running_totals(
    totals: DataFrame, root: str, keys: Sequence[str]
) -> LiveTable:
    """Keep running totals in streaming state and upsert the changed rows in each micro-batch."""
    table = BatchedTable(
        totals.sparkSession, root, totals.schema, upsert_by_keys(*keys)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.put(batch_df, batch_id):
            # State is only committed once the whole batch has been evaluated.
            batch_df.write.format("noop").mode("append").save()

    return LiveTable(totals, table, write_batch)


def _build_distinct_totals(
    stream: DataFrame, root: str, to_totals: Transform, aggregate: Transform
) -> LiveTable:
    """Deduplicate the stream and write partial aggregates of each micro-batch's new rows, to be merged on read.

    `to_totals` maps input rows to the table's columns, and `aggregate` reduces the result to one row per key.
    """
    spark = stream.sparkSession
    table = BatchedTable(
        spark,
        root,
        aggregate(to_totals(empty_dataframe(spark, stream.schema))).schema,
        aggregate,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Deduplication state is only committed once the whole batch has been evaluated.
            batch_df.count()
            table.put(aggregate(to_totals(batch_df)), batch_id)

    return LiveTable(deduplicate_stream(stream), table, write_batch)


def hourly_funnel(events: DataFrame, root: str) -> LiveTable:
    """Aggregate session starts, item views, cart adds, purchases and revenue per UTC hour."""
    totals = (
        events.filter(all_not_null("event_ts"))
        .groupBy(utc_hour("event_ts").alias("hour_start"))
        .agg(
            *count_events_by_name(FUNNEL_COUNTS),
            cents_to_amount(total(purchase_cents("event_value"))).alias("revenue")
        )
    )
    return _build_running_totals(totals, root, ["hour_start"])


def session_rollup(events: DataFrame, root: str) -> LiveTable:
    """Aggregate first and last timestamps, event count, purchases and engagement time per session.

    Inactivity gaps never split a session.
    """
    totals = (
        events.filter(all_not_null(*SESSION))
        .groupBy(*SESSION)
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("event_count"),
            count_named_events(PURCHASE).alias("purchases"),
            total(int_param(ENGAGEMENT_TIME)).alias("engagement_msec"),
        )
    )
    return _build_running_totals(totals, root, SESSION)


def buyer_totals(events: DataFrame, root: str) -> LiveTable:
    """Aggregate purchase count, revenue, and first and last purchase timestamps per buyer.

    Events with the same buyer, timestamp and value are treated as duplicate deliveries of one purchase.
    """

    def to_totals(purchases: DataFrame) -> DataFrame:
        event_ts = col("event_ts")
        metrics = {
            "purchases": lit(1),
            "revenue": col("event_value"),
            "first_ts": event_ts,
            "last_ts": event_ts,
        }
        return purchases.withColumns(metrics)

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(USER).agg(
            F.sum("purchases").alias("purchases"),
            sum_money("revenue").alias("revenue"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )

    purchases = (
        filter_buyer_purchases(events)
        .filter(all_not_null("event_ts"))
        .select(USER, "event_ts", "event_value")
    )
    return _build_distinct_totals(purchases, root, to_totals, aggregate)


def segment_sales(transactions: DataFrame, cards: DataFrame, root: str) -> LiveTable:
    """Aggregate distinct transaction lines and sales per life stage and spending tier. `cards` is a static table."""
    segments = cards.select(CARD_KEY, *SEGMENT_COLUMNS).filter(
        all_not_null(CARD_KEY, *SEGMENT_COLUMNS)
    )

    def to_totals(lines: DataFrame) -> DataFrame:
        # For small batches, prefilter with a broadcast semi-join to avoid shuffling the whole customer table.
        join_keys = lines.select(CARD_KEY)
        lookup = (
            segments.join(broadcast(join_keys), CARD_KEY, "left_semi")
            if fits_broadcast(join_keys)
            else segments
        )
        # Pre-aggregate to one row per card so that a hot key cannot skew the join.
        return (
            lines.groupBy(CARD_KEY)
            .agg(*sales_aggregations())
            .join(lookup.distinct(), CARD_KEY)
        )

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("line_count").alias("line_count"),
            sum_money("total_sales").alias("total_sales"),
        ]
        return df.groupBy(*SEGMENT_COLUMNS).agg(*agg_exprs)

    lines = transactions.filter(all_not_null(CARD_KEY)).select(*TRANSACTION_COLUMNS)
    return _build_distinct_totals(lines, root, to_totals, aggregate)
