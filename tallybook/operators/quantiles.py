"""Exact medians and quantiles from cumulative weights.

Spark's exact percentile collects every distinct value of a group in one task. These operators instead build
a frequency table, compute its cumulative weights in parallel, and select the result with a regular aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, lit, when

from tallybook.functions.columns import ascending, all_not_null, total
from tallybook.functions.exact import decimal_midpoint, integer_divide
from tallybook.operators.ordering import with_running_aggregates

# A frequency table has one row per value with its WEIGHT. `with_cumulative_weights` adds the other two columns.
WEIGHT = "weight"
WEIGHT_BEFORE = "weight_before"
WEIGHT_TOTAL = "weight_total"


def build_frequency_table(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each distinct combination of `columns` with its row count as WEIGHT."""
    return df.groupBy(*columns).agg(F.count("*").alias(WEIGHT))


def with_cumulative_weights(
    frequency_df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add WEIGHT_BEFORE and WEIGHT_TOTAL to a frequency table, as required by the aggregates below."""
    return with_running_aggregates(
        frequency_df, ascending(value_col), by, sums=[WEIGHT]
    )


def contains_position(position: Column) -> Column:
    """Return whether this row's cumulative weight range contains the 1-based `position`."""
    return (col(WEIGHT_BEFORE) < position) & (
        position <= col(WEIGHT_BEFORE) + col(WEIGHT)
    )


def weight_between(lower: Column, upper: Column) -> Column:
    """Count this row's observations with a position between `lower` (exclusive) and `upper` (inclusive)."""
    overlap = least(col(WEIGHT_BEFORE) + col(WEIGHT), upper) - greatest(
        col(WEIGHT_BEFORE), lower
    )
    return greatest(overlap, lit(0))


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate for the value of the observation at the 1-based `position`."""
    return F.max(when(contains_position(position), col(value_col)))


def middle_values(value_col: str) -> tuple[Column, Column]:
    """Return aggregates for the lower and upper medians, which are equal when the total weight is odd."""
    count = col(WEIGHT_TOTAL)
    return value_at(value_col, integer_divide(count + 1, 2)), value_at(
        value_col, integer_divide(count, 2) + 1
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values when the total weight is even."""
    low, high = middle_values(value_col)
    return decimal_midpoint(low.cast("double"), high.cast("double"))


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate for the linearly interpolated value at 0-based rank fraction * (n - 1)."""
    rank = (col(WEIGHT_TOTAL) - 1) * fraction
    low = value_at(value_col, floor(rank) + 1)
    high = value_at(value_col, ceil(rank) + 1)
    return low + (high - low) * F.max(rank - floor(rank))


def weighted_median(
    df: DataFrame, value_col: str, weight_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute total_weight and the median of `value_col` per group, using `weight_col` as a frequency weight.

    Rows with a null value or without a positive weight are ignored. Weights are never expanded into rows.
    """
    valid_df = df.filter(all_not_null(value_col) & (col(weight_col) > 0))
    frequency_df = valid_df.groupBy(*by, value_col).agg(F.sum(weight_col).alias(WEIGHT))
    cumulative_df = with_cumulative_weights(frequency_df, value_col, by)
    return cumulative_df.groupBy(*by).agg(
        total(WEIGHT).alias("total_weight"), median(value_col).alias("median")
    )
