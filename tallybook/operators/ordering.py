"""Positions, running totals and carried values along one order, without a single-task sort.

A window over a whole table, or over a group that holds much of it, runs in one task. Here the rows
are range-partitioned instead, each range is worked on by itself, and only a one-row summary per range
passes between them. The results are exact; the sampled range boundaries affect only the balance.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tallybook.functions.columns import all_not_null, coalesce_zero
from tallybook.functions.exact import integer_divide
from tallybook.operators.partitioning import task_count
from tallybook.storage import materialize

SEQUENCE = "_sequence"
RANGE = "_range"

# monotonically_increasing_id uses this many low bits for the row number, with the partition ID above them.
_ROW_BITS = 33


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based rank in `place`. Each task emits only its local top `k`."""
    rank = row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(k).select(rank, "*")


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per group, ranked in `place`. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def sort_into_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add SEQUENCE, an ID that increases with `order_by`, and RANGE, the ID of the row's range partition.

    The result is materialized because range boundaries are resampled, and can change, each time a plan runs.
    """
    # Set the partition count explicitly because AQE coalesces by compressed size, a poor proxy for row count.
    # Using the input partition ID as the last key lets a long run of tied rows span several ranges.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(task_count(df.sparkSession), *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, monotonically_increasing_id().alias(SEQUENCE))
    )
    return materialize(sorted_df, "sorted").withColumn(
        RANGE, shiftright(SEQUENCE, _ROW_BITS).cast("int")
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based global row number and, optionally, the total row count in `count_col`."""
    sorted_df = sort_into_ranges(df, order_by)
    position_in_range = col(SEQUENCE) % 2**_ROW_BITS + 1
    preceding_window = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        sorted_df.groupBy(RANGE)
        .count()
        .select(
            RANGE,
            coalesce_zero(F.sum("count").over(preceding_window)).alias("_offset"),
            F.sum("count").over(Window.partitionBy()).alias("_count"),
        )
    )
    position = col("_offset") + position_in_range
    count_exprs = [col("_count").alias(count_col)] if count_col else []
    # `offsets_df` has one row per range, so it is safe to broadcast.
    return sorted_df.join(broadcast(offsets_df), RANGE).select(
        *df.columns, position.alias(output_col), *count_exprs
    )


def rows_in_first_tiles(row_count: Column, num_tiles: int, first_n: int) -> Column:
    """Return the number of rows in the first `first_n` of `num_tiles` ntile buckets. Larger buckets come first."""
    return integer_divide(row_count, num_tiles) * first_n + least(
        row_count % num_tiles, lit(first_n)
    )


def with_tile(
    df: DataFrame, order_by: Sequence[Column], num_tiles: int, output_col: str = "tile"
) -> DataFrame:
    """Assign the sorted rows to `num_tiles` consecutive buckets, numbered from 1, as ntile does."""
    row_index = col("_position") - 1
    row_count = col("_rows")
    base_size = integer_divide(row_count, num_tiles)
    num_large_tiles = row_count % num_tiles
    tile = when(
        row_index < num_large_tiles * (base_size + 1),
        integer_divide(row_index, base_size + 1),
    ).otherwise(integer_divide(row_index - num_large_tiles, base_size))
    return with_position(df, order_by, "_position", "_rows").select(
        *df.columns, (tile + 1).cast("int").alias(output_col)
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    carries: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group. Scales to groups of any size.

    Each column X in `sums` adds X_before, its sum over the preceding rows, and X_total, its sum over the
    group. Each entry NEW: X in `carries` adds NEW, the last non-null X among the preceding rows.
    The result also includes the columns added by `sort_into_ranges`.
    """
    carries = carries or {}
    sorted_df = sort_into_ranges(df, [*by, *order_by])
    # A slice is the part of a group that falls in one range partition.
    slice_window = Window.partitionBy(*by, RANGE)
    preceding_window = slice_window.orderBy(SEQUENCE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = slice_window.orderBy(SEQUENCE).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    slice_exprs, group_exprs = {}, {}
    for name in sums:
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        slice_exprs |= {
            before_col: F.sum(name).over(preceding_window),
            total_col: F.sum(name).over(full_window),
        }
        group_exprs[before_col] = coalesce_zero(f"_{before_col}") + coalesce_zero(
            before_col
        )
        group_exprs[total_col] = coalesce(f"_{total_col}", total_col, lit(0))
    for name, source in carries.items():
        slice_exprs[name] = last(source, ignorenulls=True).over(preceding_window)
        group_exprs[name] = coalesce(name, f"_{name}")

    offsets_df = _slice_offsets(sorted_df, by, sums, carries)
    # Wrap the join key in a struct so that null group keys still match.
    return (
        sorted_df.repartitionById(task_count(df.sparkSession), RANGE)
        .withColumns({**slice_exprs, "_slice": struct(*by, RANGE)})
        .join(broadcast(offsets_df), "_slice", "left")
        .select(
            *sorted_df.columns,
            *(expr.alias(name) for name, expr in group_exprs.items()),
        )
    )


def _slice_offsets(
    sorted_df: DataFrame,
    by: Sequence[str],
    sums: Sequence[str],
    carries: Mapping[str, str],
) -> DataFrame:
    """Compute the running offsets, group totals and carried values each slice needs from the rest of its group.

    A group that spans several slices must be the first group in some range. Only those groups are aggregated,
    which yields at most two rows per range.
    """
    if by:
        first_groups_df = sorted_df.filter(col(SEQUENCE) % 2**_ROW_BITS == 0).select(
            struct(*by).alias("_leading")
        )
        sorted_df = sorted_df.join(
            broadcast(first_groups_df), struct(*by) == col("_leading"), "left_semi"
        )
    slices_df = sorted_df.groupBy(*by, RANGE).agg(
        *(F.sum(name).alias(f"_{name}") for name in sums),
        *(
            max_by(source, when(all_not_null(source), col(SEQUENCE))).alias(f"_{name}")
            for name, source in carries.items()
        ),
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = slices_df.select(
        struct(*by, RANGE).alias("_slice"),
        count("*").over(group_window).alias("_slices"),
        *(
            F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_before")
            for name in sums
        ),
        *(
            F.sum(f"_{name}").over(group_window).alias(f"_{name}_total")
            for name in sums
        ),
        *(
            last(f"_{name}", ignorenulls=True).over(preceding_window).alias(f"_{name}")
            for name in carries
        ),
    )
    return offsets_df.filter(col("_slices") > 1)
