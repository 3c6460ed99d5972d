"""Interval overlap joins, implemented as binned equi-joins.

Time is binned at several levels, each four times coarser than the previous one. A span is assigned to the finest level
whose bins are longer than it, so it covers at most two bins regardless of its length. Two spans are joined at the
coarser of their levels, and the pair is deduplicated by keeping it only in the bin where the overlap starts. Because
the bin is part of the join key, a hot key is partitioned by time. A bin that is still skewed, because a span is very
long or many rows share a timestamp, is split across tasks with a grid join.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    try_subtract,
)

from tallybook.functions.columns import all_not_null
from tallybook.functions.timeline import Timeline
from tallybook.operators.joins import (
    ROWS_PER_SALT,
    Key,
    grid_join,
    key_columns,
    lookup_join,
)

JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")

# A level is the number of low bits dropped from a tick to get its bin. At the last level, two bins cover all time.
_LEVEL_STEP, _LAST_LEVEL = 2, 63


class Span(NamedTuple):
    """Names of an interval's start and end columns, both inclusive. A point in time uses the same column for both."""

    first: str
    last: str

    @classmethod
    def point(cls, column: str) -> "Span":
        """Create a span for a single point in time."""
        return cls(column, column)


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: Key,
    left_span: Span,
    right_span: Span,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join rows with equal keys and overlapping spans. Use `Span.point` on one side for a range join.

    Span columns may be dates, timestamps or integers. The key may be empty; non-key columns need distinct names.
    Rows with a null key or bound, or a span that ends before it starts, never match. Duplicate rows are preserved.
    `how` is one of JOIN_TYPES, as in DataFrame.join. `rows_per_task` controls which bins are split and does not
    affect the result.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    if how in ("left_semi", "left_anti"):
        spans = right.select(*_key_and_span_columns(key, right_span)).distinct()
        aggs = [count("*").alias("_partners")]
        match_counts = with_overlap_totals(
            left, spans, key, left_span, right_span, aggs, rows_per_task
        )
        return match_counts.filter(
            all_not_null("_partners") == (how == "left_semi")
        ).drop("_partners")
    parts = [_pairs(left, right, key, left_span, right_span, rows_per_task)]
    if how in ("left", "full"):
        parts.append(
            overlap_join(
                left, right, key, left_span, right_span, "left_anti", rows_per_task
            )
        )
    if how in ("right", "full"):
        parts.append(
            overlap_join(
                right, left, key, right_span, left_span, "left_anti", rows_per_task
            )
        )
    return reduce(
        lambda acc, part: acc.unionByName(part, allowMissingColumns=True), parts
    )


def with_overlap_totals(
    left: DataFrame,
    right: DataFrame,
    key: Key,
    left_span: Span,
    right_span: Span,
    aggs: Sequence[Column],
    rows_per_task: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return each left row once, with aggregates over its overlapping right rows, or nulls if there are none.

    Aggregates may also reference the left key and span. The left side is deduplicated on those for the overlap join.
    """
    group_cols = _key_and_span_columns(key, left_span)
    pairs = _pairs(
        left.select(*group_cols).distinct(),
        right,
        key,
        left_span,
        right_span,
        rows_per_task,
    )
    totals = pairs.groupBy(group_cols).agg(*aggs)
    return lookup_join(left, totals, group_cols, "left").select(
        *left.columns, *totals.columns[len(group_cols) :]
    )


def _key_and_span_columns(key: Key, span: Span) -> list[str]:
    return list(dict.fromkeys([*key_columns(key), *span]))


def _pairs(
    left: DataFrame,
    right: DataFrame,
    key: Key,
    left_span: Span,
    right_span: Span,
    rows_per_task: int,
) -> DataFrame:
    timeline = Timeline.of(
        *((left, name) for name in left_span), *((right, name) for name in right_span)
    )
    left, right = _with_span_bounds(
        left, left_span, timeline, "_left"
    ), _with_span_bounds(right, right_span, timeline, "_right")
    left_levels = _collect_levels(left, left_span, "_left")
    right_levels = _collect_levels(right, right_span, "_right")
    lhs, rhs = col("_left"), col("_right")
    overlap_start = greatest(lhs["first"], rhs["first"])
    binned_sides = _explode_bins(left, lhs, right_levels), _explode_bins(
        right, rhs, left_levels
    )
    return (
        grid_join(*binned_sides, [*key_columns(key), "_level", "_bin"], rows_per_task)
        .filter(overlap_start <= least(lhs["last"], rhs["last"]))
        .filter(
            (col("_level") == greatest(lhs["level"], rhs["level"]))
            & (col("_bin") == _bin(overlap_start))
        )
        .drop("_left", "_right", "_level", "_bin")
    )


def _with_span_bounds(
    df: DataFrame, span: Span, timeline: Timeline, bounds_col: str
) -> DataFrame:
    """Filter to rows with a valid span and add a struct of its first tick, last tick and bin level."""
    first, last = map(timeline.ticks, span)
    level = lit(0)
    if span.first != span.last:
        bit_length = length(F.bin(try_subtract(last, first)))
        level = least(
            ceil(bit_length / _LEVEL_STEP) * _LEVEL_STEP, lit(_LAST_LEVEL)
        ).cast("int")
    bounds = struct(first.alias("first"), last.alias("last"), level.alias("level"))
    return df.filter(first <= last).withColumn(bounds_col, bounds)


def _collect_levels(df: DataFrame, span: Span, bounds_col: str) -> list[int]:
    """Collect the distinct bin levels to the driver. There are at most 33."""
    return (
        [0]
        if span.first == span.last
        else df.agg(collect_set(col(bounds_col)["level"])).first()[0]
    )


def _bin(tick: Column) -> Column:
    return call_function("shiftright", tick, col("_level"))


def _explode_bins(
    df: DataFrame, bounds: Column, other_levels: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per bin it covers, at every level where it can match the other side."""
    levels = array(
        *(greatest(bounds["level"], lit(level)) for level in other_levels)
    ).cast("array<int>")
    with_levels = df.withColumn("_level", explode(array_distinct(levels)))
    return with_levels.withColumn(
        "_bin", explode(sequence(_bin(bounds["first"]), _bin(bounds["last"])))
    )
