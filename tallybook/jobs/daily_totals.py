"""Daily event totals, updated incrementally by shard. Late events count toward the day they occurred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    when,
)
from pyspark.sql.types import StructType

from tallybook.functions.columns import all_not_null
from tallybook.functions.dates import utc_day
from tallybook.functions.exact import sum_money
from tallybook.sources.batched import BatchedTable
from tallybook.sources.events import flatten, shard_name
from tallybook.storage import cached

_KEYS = ("event_day", "event_name")
# Each row lists its source shards, so the totals and the load state are updated in a single write.
_TABLE_SCHEMA = """
    event_day date, event_name string, event_count bigint, late_events bigint, revenue double, shards array<date>
"""


def totals_table(spark: SparkSession, root: str) -> BatchedTable:
    """Return the totals table, where each batch contains the increments from one run's shards."""
    return BatchedTable(
        spark, root, StructType.fromDDL(_TABLE_SCHEMA), _aggregate_totals
    )


def merge_shards(raw_events: DataFrame, root: str) -> None:
    """Merge new shards from `raw_events` into the totals at `root`. Each input shard must be complete.

    Previously loaded shards (at most one per calendar day) are filtered out at the scan to avoid rereading them.
    """
    table = totals_table(raw_events.sparkSession, root)
    loaded_shards = (
        table.read()
        .select(explode("shards").alias("shard"))
        .agg(collect_set("shard"))
        .first()[0]
    )
    events = flatten(
        raw_events.filter(
            ~col("event_date").isin([shard_name(day) for day in loaded_shards])
        )
    )
    shard_totals = (
        events.filter(all_not_null("event_ts", "event_date"))
        .groupBy(utc_day("event_ts").alias("event_day"), "event_name", "event_date")
        .agg(count("*").alias("event_count"), sum_money("revenue").alias("revenue"))
        .withColumn(
            "late_events",
            when(col("event_date") > col("event_day"), col("event_count")).otherwise(0),
        )
        .withColumn("shards", array("event_date"))
        .drop("event_date")
    )
    with cached(_aggregate_totals(shard_totals)) as totals:
        if not totals.isEmpty():
            table.add(totals, "shards")


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(
        F.sum("event_count").alias("event_count"),
        F.sum("late_events").alias("late_events"),
        sum_money("revenue").alias("revenue"),
        F.flatten(collect_list("shards")).alias("shards"),
    )


def read_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return the event count, late event count, revenue and latest source shard per event_day and event_name."""
    return (
        totals_table(spark, root)
        .read()
        .withColumn("last_shard", array_max("shards"))
        .drop("shards")
    )
