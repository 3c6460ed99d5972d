"""Time series operators: gap filling, rolling windows and date differences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from tallybook.functions.dates import months_and_days_between
from tallybook.functions.exact import rounded_ratio
from tallybook.operators.ordering import with_running_aggregates


def backfill(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add row_no, the row number in ascending order, and `output_col`, the row's value or the next non-null value.

    Handles any number of consecutive nulls. Nulls after a group's last non-null value stay null.
    """
    reverse_order = [col(name).desc_nulls_first() for name in order_by]
    running_df = with_running_aggregates(
        df.withColumn("_rows", lit(1)),
        reverse_order,
        by,
        sums=["_rows"],
        carries={"_next": value_col},
    )
    row_no = col("_rows_total") - col("_rows_before")
    return running_df.select(
        *df.columns,
        row_no.alias("row_no"),
        coalesce(value_col, "_next").alias(output_col),
    )


def trailing_rows(date_col: str, num_rows: int, by: Sequence[str]) -> WindowSpec:
    """Return a window over the current row and the preceding `num_rows` - 1 rows, regardless of date gaps."""
    return (
        Window.partitionBy(*by)
        .orderBy(unix_date(date_col))
        .rowsBetween(1 - num_rows, 0)
    )


def trailing_days(
    date_col: str, num_days: int, by: Sequence[str], lag: int = 0
) -> WindowSpec:
    """Return a window over `num_days` calendar days, ending `lag` days before the current row's date."""
    return (
        Window.partitionBy(*by)
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - num_days - lag, -lag)
    )


def rolling_mean(value_col: str, window: WindowSpec, scale: int = 2) -> Column:
    """Return the mean of an integer column over `window`, rounded exactly to `scale` decimal places."""
    return rounded_ratio(
        F.sum(value_col).over(window), count(value_col).over(window), scale
    )


def fill_short_gaps(
    daily_df: DataFrame,
    date_col: str,
    value_col: str,
    max_gap_days: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Zero-fill the missing days in gaps of at most `max_gap_days`. `daily_df` must have one row per group and day."""
    days_to_next = datediff(
        lead(date_col).over(Window.partitionBy(*by).orderBy(date_col)), date_col
    )
    spans_df = daily_df.withColumn(
        "_days", when(days_to_next <= max_gap_days + 1, days_to_next).otherwise(1)
    )
    return spans_df.withColumn(
        "_offset", explode(sequence(lit(0), col("_days") - 1))
    ).select(
        *by,
        date_add(date_col, "_offset").alias(date_col),
        when(col("_offset") == 0, col(value_col)).otherwise(0).alias(value_col),
    )


def with_date_gaps(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Add the difference between two dates as total_days, and as whole_months plus leftover_days."""
    months, days = months_and_days_between(start_col, end_col)
    return df.withColumns(
        {
            "total_days": datediff(end_col, start_col),
            "whole_months": months,
            "leftover_days": days,
        }
    )
