"""Date-partitioned storage for the event log, with a quarantine for rows without a valid date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, to_json, when
from pyspark.sql.types import StructType

from tallybook.functions.dates import parse_compact_date
from tallybook.operators.joins import lookup_join
from tallybook.operators.rows import empty_dataframe
from tallybook.sources.batched import BATCH, add_batch, batch_path, list_batches
from tallybook.sources.events import DayRange
from tallybook.sources.schemas import SCHEMAS, require_schema
from tallybook.storage import exists, list_folder

SHARD_DATE_COLUMN = "shard_date"


def load_shards(
    raw_events: DataFrame, root: str, delivery: str, daily_files: bool = False
) -> None:
    """Load a delivery of nested events unchanged, atomically and in a single pass.

    Each date in the delivery supersedes that date's existing partition; other dates are unaffected. Rows without
    a valid date go to the append-only quarantine, which deduplicates redelivered rows on read.
    Set `daily_files` to skip the shuffle when each input file contains roughly one day.
    """
    require_schema(raw_events.schema, SCHEMAS["web_events"])
    dated_df = raw_events.withColumn(
        SHARD_DATE_COLUMN, parse_compact_date("event_date")
    )
    output_df = dated_df.withColumn(
        "status",
        when(col(SHARD_DATE_COLUMN).isNull(), "quarantined").otherwise("accepted"),
    )
    if not daily_files:
        # Rebalancing writes a small date partition as one file and splits a large one across tasks.
        output_df = output_df.hint("rebalance", SHARD_DATE_COLUMN)
    add_batch(output_df, root, delivery, partition_by=["status", SHARD_DATE_COLUMN])


def read_shards(
    spark: SparkSession, root: str, day_range: DayRange | None = None
) -> DataFrame:
    """Read each date's latest partition, optionally within `day_range`, as nested events with a shard_date column."""
    latest_paths = {}
    for batch in list_batches(spark, root):
        accepted_dir = f"{batch_path(root, batch)}/status=accepted"
        for name in list_folder(spark, accepted_dir):
            latest_paths[
                date.fromisoformat(name.removeprefix(f"{SHARD_DATE_COLUMN}="))
            ] = f"{accepted_dir}/{name}"
    paths = [
        path
        for day, path in latest_paths.items()
        if day_range is None or day_range.first <= day <= day_range.last
    ]
    return _read_partition_dirs(spark, root, paths)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the quarantined rows, which have a null shard_date.

    Rows are deduplicated across deliveries by content hash, regardless of delivery name. Each row is returned
    as many times as its maximum count in any single delivery.
    """
    paths = (
        f"{batch_path(root, batch)}/status=quarantined"
        for batch in list_batches(spark, root)
    )
    paths = [path for path in paths if exists(spark, path)]
    if len(paths) < 2:
        return _read_partition_dirs(spark, root, paths)
    quarantined_df = _read_partition_dirs(spark, root, paths, BATCH)
    columns = quarantined_df.drop(BATCH).columns
    quarantined_df = quarantined_df.withColumn(
        "content", sha2(to_json(struct(*columns)), 256)
    )
    batch_counts = quarantined_df.groupBy("content", BATCH).count()
    max_count_batches = batch_counts.groupBy("content").agg(
        F.max(struct("count", BATCH))[BATCH].alias("fullest")
    )
    return (
        lookup_join(quarantined_df, max_count_batches, "content")
        .filter(col(BATCH) == col("fullest"))
        .select(*columns)
    )


def _read_partition_dirs(
    spark: SparkSession, root: str, paths: list[str], *partition_columns: str
) -> DataFrame:
    schema = StructType.fromDDL(f"{SCHEMAS['web_events']}, {SHARD_DATE_COLUMN} date")
    if not paths:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*paths)
        .select(*schema.names, *partition_columns)
    )
