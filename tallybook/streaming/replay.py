"""Replay historical data through a watermarked stream.

A table's files may not be in event-time order, in which case a watermark would drop most rows as late. A stream also
waits for more data, so it would never finalize the last few days. A replay orders the rows and appends an
end-of-stream sentinel to solve both problems.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, xxhash64

from tallybook.operators.partitioning import task_count
from tallybook.sources.tables import stream_files
from tallybook.storage import set_mtimes_in_name_order, create_scratch_folder

REPLAY_BATCHES = 3

# In epoch seconds, well after the year 9999.
_END_OF_STREAM_SECONDS = 260_000_000_000


def replay(
    df: DataFrame,
    arrival_order: Column,
    time_col: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream `df` in roughly `num_batches` micro-batches, ordered by `arrival_order`, which must not be null.

    The last row is a sentinel whose `time_col` advances any watermark past all other rows. Its string columns are
    empty and the rest are null. A table populated by a replay is therefore final and cannot be resumed by a live stream.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(df.sparkSession, 'replay')}/files"
    empty_strings = (
        lit("").alias(name) for name, dtype in df.dtypes if dtype == "string"
    )
    sentinel_df = spark.range(1, numPartitions=1).select(
        timestamp_seconds(lit(_END_OF_STREAM_SECONDS)).alias(time_col), *empty_strings
    )
    replay_df = df.withColumn("_arrival", arrival_order).unionByName(
        sentinel_df, allowMissingColumns=True
    )
    sort_keys = col("_arrival").asc_nulls_last(), xxhash64(*df.columns)
    replay_df.repartitionByRange(max(task_count(spark), num_batches), *sort_keys).drop(
        "_arrival"
    ).write.parquet(path)
    return stream_files(
        spark,
        path,
        df.schema,
        ceil(set_mtimes_in_name_order(spark, path) / num_batches),
    )
