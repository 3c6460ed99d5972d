"""Multi-column IN and NOT IN with SQL's three-valued logic, implemented as an equi-join.

For nullable columns, Spark broadcasts the entire other table and compares every pair of rows. However, two rows only
need comparing on the columns that are non-null in both. This module tags each row with a bitmask of its non-null
columns, then probes the other table once per distinct bitmask for a row that matches on the shared non-null columns.

Both joins are forced to shuffle regardless of size. Spark would estimate their size from the materialized distinct
rows, which compress to a few bytes each, and would collect millions of rows on the driver to broadcast them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, struct, when, xxhash64

from tallybook.operators.joins import hot_keys, salted_join
from tallybook.storage import materialize

# Cost grows with the number of distinct bitmasks. This limit allows up to 65,536.
MAX_COLUMNS = 16


def with_membership(
    df: DataFrame, other: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return each row of `df` once, with the result of `(columns) IN (other)` in `output_col`.

    The result is true if a row of `other` matches on all columns with no nulls. It is false if `other` is empty or
    every row differs on a column that is non-null in both. Otherwise it is null. Duplicates in `other` have no effect.
    """
    if not 0 < len(columns) <= MAX_COLUMNS:
        raise ValueError(
            f"rows are compared on 1 to {MAX_COLUMNS} columns, not {len(columns)}"
        )
    values = struct(*columns).alias("_values")
    mask = sum(
        col(column).isNotNull().cast("int") * 2**bit
        for bit, column in enumerate(columns)
    ).alias("_known")
    tagged = [
        side.select(values, mask, lit(is_probe).alias("_asks"))
        for side, is_probe in ((df, True), (other, False))
    ]
    distinct_rows = materialize(DataFrame.union(*tagged).distinct(), "membership")
    probe_rows = distinct_rows.filter(col("_asks"))
    lookup_rows = distinct_rows.filter(~col("_asks"))
    mask_aggs = (
        collect_set(when(col("_asks") == is_probe, col("_known")))
        for is_probe in (True, False)
    )
    probe_masks, lookup_masks = distinct_rows.agg(*mask_aggs).first()

    def with_masked_keys(rows: DataFrame, masks: list[int]) -> DataFrame:
        common_mask = col("_known").bitwiseAND(col("_pattern"))
        masked_cols = (
            _mask_column(column, common_mask.bitwiseAND(2**bit) != 0)
            for bit, column in enumerate(columns)
        )
        exploded = rows.withColumn("_pattern", explode(lit(masks).cast("array<int>")))
        return exploded.withColumn("_common", struct(*masked_cols))

    key = ["_pattern", "_common"]
    probes = with_masked_keys(probe_rows, lookup_masks)
    lookup_keys = (
        with_masked_keys(lookup_rows, probe_masks)
        .select("_known", "_common")
        .toDF(*key)
        .distinct()
    )
    is_exact_match = col("_known").bitwiseAND(col("_pattern")) == 2 ** len(columns) - 1
    matches = _merged(probes, lookup_keys, key, "inner")
    match_flags = matches.groupBy("_values").agg(
        F.max(is_exact_match).alias("_certain")
    )

    # Join on a struct so that rows with null values still match their result.
    rows = df.withColumn("_values", values)
    joined = _merged(rows, match_flags, ["_values"], "left")
    match_flag = col("_certain")
    return joined.select(
        *df.columns,
        when(match_flag.isNull(), False).when(match_flag, True).alias(output_col),
    )


def not_in(df: DataFrame, other: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter `df` by SQL's `(columns) NOT IN (other)`. Rows whose membership is unknown are dropped."""
    return (
        with_membership(df, other, columns, "_member")
        .filter(~col("_member"))
        .drop("_member")
    )


def _merged(facts: DataFrame, lookup: DataFrame, key: list[str], how: str) -> DataFrame:
    """Run a salted sort-merge join. The key is prefixed with its hash, as numbers sort much faster than structs."""
    facts, lookup = (
        side.withColumn("_hash", xxhash64(*key)) for side in (facts, lookup)
    )
    key = ["_hash", *key]
    return salted_join(facts, lookup, key, hot_keys(facts, key), how, merge=True).drop(
        "_hash"
    )


def _mask_column(column: str, is_included: Column) -> Column:
    return when(is_included, col("_values")[column]).alias(column)
