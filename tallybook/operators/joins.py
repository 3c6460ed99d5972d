"""Skew-resistant joins for data where a single key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import AtomicType

from tallybook.functions.columns import descending, all_not_null
from tallybook.operators.partitioning import fits_broadcast, repartition_evenly
from tallybook.storage import cached, materialize

# Only this many of the most frequent keys are salted. Any other key holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100_000
# Approximate sample size per salt for estimating key frequencies. Affects partition balance, never the result.
SAMPLES_PER_SALT = 100

# A single column name or a sequence of column names.
Key = str | Sequence[str]

_REPLICA_FLAGS = ("_left_replica", "_right_replica")


def key_columns(key: Key) -> list[str]:
    """Normalize a key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Key,
    how: str = "inner",
    raw_facts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table, using a broadcast join if the lookup is small enough and a salted join otherwise.

    If `facts` is expensive to compute, pass its source table as `raw_facts` to detect hot keys from that instead.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key_columns(key), how)
    return salted_join(
        facts,
        lookup,
        key,
        hot_keys(facts if raw_facts is None else raw_facts, key),
        how,
    )


def hot_keys(df: DataFrame, key: Key, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of `salts` each needs.

    The small result is materialized eagerly so that both sides of a join see the same keys.
    """
    key_cols = key_columns(key)
    fraction = min(1.0, SAMPLES_PER_SALT / rows_per_salt)
    hot_df = (
        df.select(*key_cols)
        .filter(all_not_null(*key_cols))
        .sample(fraction, seed=0)
        .groupBy(*key_cols)
        .agg(ceil(count("*") / (fraction * rows_per_salt)).cast("int").alias("salts"))
        .filter(col("salts") > 1)
        .orderBy(*descending("salts"))
        .limit(MAX_HOT_KEYS)
    )
    with cached(hot_df):
        return hot_df.limit(0) if hot_df.isEmpty() else materialize(hot_df, "hot-keys")


def split_hot_keys(
    df: DataFrame, key: Key, rows_per_task: int = ROWS_PER_SALT
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with `hot_keys`. The latter is None if no key is hot."""
    hot_df = hot_keys(df, key, rows_per_task)
    if hot_df.isEmpty():
        return df, None
    regular, skewed = (
        df.join(broadcast(hot_df), key_columns(key), how)
        for how in ("left_anti", "left_semi")
    )
    return regular.select(*df.columns), skewed.select(*df.columns)


def _deterministic_salt(
    df: DataFrame, key_cols: Sequence[str], num_salts: Column
) -> Column:
    """Derive a salt from a row's values and input partition, so a retried task sends rows to the same partitions."""
    atomic_cols = [
        col(field.name) for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    row_hash = F.hash(spark_partition_id(), *atomic_cols)
    # Rows with a null key never match, so they can go to any partition.
    return (
        when(~all_not_null(*key_cols), row_hash)
        .when(num_salts > 1, pmod(row_hash, num_salts))
        .otherwise(0)
    )


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Key,
    hot_df: DataFrame,
    how: str = "inner",
    merge: bool = False,
) -> DataFrame:
    """Inner or left join that salts each of the `hot_keys` to spread its fact rows over as many tasks as needed.

    Only lookup rows with hot keys are replicated. To also keep unmatched lookup rows, use `full_join`.
    `merge` forces a sort-merge join, so neither side is broadcast regardless of Spark's size estimate.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    key_cols = key_columns(key)
    hot_df = broadcast(hot_df.withColumnRenamed("salts", "_salts"))
    num_salts = coalesce("_salts", lit(1))
    salted = facts.join(hot_df, key_cols, "left").withColumn(
        "_salt", _deterministic_salt(facts, key_cols, num_salts)
    )
    replicated = lookup.join(hot_df, key_cols, "left").withColumn(
        "_salt", _explode_salts(num_salts)
    )
    if merge:
        replicated = replicated.hint("merge")
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*key_cols, "_salt"], how)
        .drop("_salt")
    )


def grid_join(
    left: DataFrame, right: DataFrame, key: Key, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Inner join that salts keys which are hot on either or both sides.

    Each hot key is partitioned into a grid. A left row is replicated across one grid row and a right row across one
    grid column, so every pair is joined exactly once.
    """
    key_cols = key_columns(key)
    hot_dfs = [hot_keys(side, key, rows_per_salt) for side in (left, right)]
    if all(hot_df.isEmpty() for hot_df in hot_dfs):
        return left.join(right, key_cols)
    return _join_grid_cells(left, right, key_cols, *hot_dfs, "inner").drop(
        *_REPLICA_FLAGS
    )


def full_join(
    left: DataFrame, right: DataFrame, key: Key, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Full outer join that salts hot keys like `grid_join` and adds in_left and in_right flags.

    Spark can't split skewed partitions of a full outer join itself. A row is replicated only if its key is known to
    exist on the other side, so a replica with no match in its grid cell is not an unmatched row.
    Null keys never match and are spread over all tasks. Duplicate rows are preserved on both sides.
    """
    hot_dfs = (hot_keys(side, key, rows_per_salt) for side in (left, right))
    return (
        _join_grid_cells(left, right, key_columns(key), *hot_dfs, "full")
        .filter(all_not_null(*_REPLICA_FLAGS) | ~coalesce(*_REPLICA_FLAGS))
        .withColumns(
            {
                name: all_not_null(flag)
                for name, flag in zip(("in_left", "in_right"), _REPLICA_FLAGS)
            }
        )
        .drop(*_REPLICA_FLAGS)
    )


def _join_grid_cells(
    left: DataFrame,
    right: DataFrame,
    key_cols: list[str],
    left_hot: DataFrame,
    right_hot: DataFrame,
    how: str,
) -> DataFrame:
    """Join both sides on key and grid cell. _REPLICA_FLAGS mark rows that are also replicated to other cells."""
    left_salts = left_hot.withColumnRenamed("salts", "_lines")
    right_salts = right_hot.withColumnRenamed("salts", "_columns")
    grid = broadcast(left_salts.join(right_salts, key_cols, "full"))

    def salt_and_replicate(
        side: DataFrame, salt_axis: str, replica_axis: str, flag: str
    ) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_axis, replica_axis)
        )
        return (
            side.join(grid, key_cols, "left")
            .withColumns(
                {
                    salt_axis: _deterministic_salt(side, key_cols, num_salts),
                    flag: num_replicas > 1,
                }
            )
            .withColumn(replica_axis, _explode_salts(num_replicas))
            .drop("_lines", "_columns")
        )

    left_flag, right_flag = _REPLICA_FLAGS
    sides = salt_and_replicate(left, "_line", "_column", left_flag), salt_and_replicate(
        right, "_column", "_line", right_flag
    )
    return DataFrame.join(*sides, [*key_cols, "_line", "_column"], how).drop(
        "_line", "_column"
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery instead of a join."""
    totals_struct = totals.select(struct(*totals.columns)).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")


def cross_join_dates(df: DataFrame, dates_df: DataFrame, date_col: str) -> DataFrame:
    """Repeat each row for every distinct date in `dates_df`.

    The distinct dates are collected into a single array, which stays small regardless of the size of `dates_df`.
    """
    dates = (
        dates_df.select(date_col).distinct().agg(collect_list(date_col).alias("_days"))
    )
    return with_totals(repartition_evenly(df, *df.columns), dates).select(
        *df.columns, explode("_days").alias(date_col)
    )
