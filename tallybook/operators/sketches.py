"""Distinct counts, quantiles and heavy hitters from fixed-size sketches, with minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from tallybook.functions.columns import all_not_null

# HyperLogLog: 2**14 registers take 16 KB and have a standard error of 0.8%.
DISTINCT_LOG_REGISTERS = 14
# KLL: this size takes about 200 KB and has a rank error within 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192
# Number of intermediate groups that sketches are merged into before the final merge.
MERGE_GROUPS = 256
HEAVY_HITTER_BUCKETS = 8_192


def distinct_sketch(value_col: str) -> Column:
    """Aggregate a column's distinct non-null values into an HLL sketch that can be stored and merged."""
    # Hash first to support every data type and to count empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(
        when(all_not_null(value_col), xxhash64(value_col)), DISTINCT_LOG_REGISTERS
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Aggregate a column of HLL sketches into an approximate distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def quantile_sketch(value_col: str) -> Column:
    """Aggregate a numeric column's non-null values into a mergeable KLL sketch."""
    return kll_sketch_agg_double(col(value_col).cast("double"), QUANTILE_SKETCH_SIZE)


def quantile_estimates(sketch_col: str, fractions: Sequence[float]) -> Column:
    """Aggregate KLL sketches into an array of quantiles, without interpolation. Returns null if all sketches are empty."""
    merged_sketch = kll_merge_agg_double(sketch_col, QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_double(merged_sketch, lit(list(fractions)))
    return when(kll_sketch_get_n_double(merged_sketch) > 0, quantiles)


def group_for_merge(df: DataFrame) -> GroupedData:
    """Group input partitions so that a global aggregate is merged in two stages.

    With a single stage, one task would receive a sketch from every scan task.
    """
    return df.groupBy((spark_partition_id() % MERGE_GROUPS).alias("_merge_group"))


def percentiles(df: DataFrame, value_col: str) -> DataFrame:
    """Return approximate percentiles 1 to 99 as (pct, value_count, `value_col`) rows, or no rows if there are no values."""
    partials_df = group_for_merge(df).agg(
        count(value_col).alias("value_count"),
        quantile_sketch(value_col).alias("sketch"),
    )
    quantiles = quantile_estimates("sketch", [pct / 100 for pct in range(1, 100)])
    summary_df = partials_df.agg(
        F.sum("value_count").alias("value_count"), quantiles.alias("cuts")
    )
    exploded_df = summary_df.select(
        "value_count", posexplode("cuts").alias("index", value_col)
    )
    return exploded_df.select((col("index") + 1).alias("pct"), "value_count", value_col)


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return the keys that account for at least `share` of the rows with a non-null key, with row_count and total_rows.

    The first pass counts rows per hash bucket. A key can only reach the threshold if its bucket does, so the second
    pass counts only the keys in those buckets. The result is exact, and the long tail of keys is never shuffled.
    """
    bucketed_df = df.filter(all_not_null(key)).select(
        key, pmod(xxhash64(key), lit(HEAVY_HITTER_BUCKETS)).alias("_bucket")
    )
    is_heavy = col("row_count") / col("total_rows") >= share
    # At most 1 / share buckets can reach the threshold.
    heavy_buckets_df = (
        bucketed_df.groupBy("_bucket")
        .agg(count("*").alias("row_count"))
        .withColumn("total_rows", F.sum("row_count").over(Window.partitionBy()))
        .filter(is_heavy)
        .select("_bucket", "total_rows")
    )
    return (
        bucketed_df.join(broadcast(heavy_buckets_df), "_bucket")
        .groupBy(key)
        .agg(count("*").alias("row_count"), F.max("total_rows").alias("total_rows"))
        .filter(is_heavy)
    )
