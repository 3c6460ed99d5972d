"""DataFrame size estimation and partitioning helpers."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on file sizes and statistics, without evaluating it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all tasks before a step with high fan-out or per-row cost.

    The partition count is explicit because AQE would otherwise coalesce the small input into one partition.
    """
    return df.repartition(task_count(df.sparkSession), *keys)
