"""Estimate active users over any period from stored daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union_agg, lit
from pyspark.sql.types import StructType

from tallybook.functions.columns import all_not_null
from tallybook.functions.dates import period_start, utc_day
from tallybook.operators.sketches import distinct_estimate, distinct_sketch
from tallybook.sources.batched import BatchedTable
from tallybook.sources.events import USER


def sketch_table(spark: SparkSession, root: str) -> BatchedTable:
    """Return the sketch table, which is merged on read into one sketch per day."""
    return BatchedTable(
        spark, root, StructType.fromDDL("day date, sketch binary"), _union_sketches
    )


def upsert_daily_sketches(events: DataFrame, root: str) -> None:
    """Merge the users in `events` into the sketch for each UTC day. Reprocessing events is idempotent."""
    sketches = (
        events.filter(all_not_null(USER, "event_ts"))
        .groupBy(utc_day("event_ts").alias("day"))
        .agg(distinct_sketch(USER).alias("sketch"))
    )
    sketch_table(events.sparkSession, root).add(sketches, "sketches")


def _union_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("day").agg(hll_union_agg("sketch").alias("sketch"))


def read_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Return estimated distinct `users` per `grain` ("day", "week", "month" or "all") and period_start."""
    period_starts = [
        period_start("day", period).alias(period) for period in ("day", "week", "month")
    ]
    return (
        sketch_table(spark, root)
        .read()
        .unpivot(
            ["sketch"],
            [*period_starts, lit(None).cast("date").alias("all")],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(distinct_estimate("sketch").alias("users"))
    )
