"""Cohort and retention analysis for any activity table.

`user_col` and `time_col` name the input columns; `time_col` may be a timestamp or a date.
Output columns are named after the period: "week" gives active_week, first_week and week_number.

Every function first aggregates activity to one row per user and period. Each user's window partition is
therefore bounded by the number of periods, even if that user produced most of the rows.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from tallybook.functions.columns import all_not_null
from tallybook.functions.dates import column_to_date, period_start, periods_between
from tallybook.functions.exact import percent, scaled_ratio
from tallybook.operators.rows import COPIES, repeat_rows


def _column_names(period: str) -> tuple[str, str, str]:
    return f"active_{period}", f"first_{period}", f"{period}_number"


def active_periods(
    activity: DataFrame,
    user_col: str,
    time_col: str,
    period: str,
    members: DataFrame | None = None,
) -> DataFrame:
    """Return one row per user and active period, with the user's first period and the offset from it.

    `copies` is the number of activity rows in each group. If given, `members` restricts the result to those users.
    """
    active_col, cohort_col, offset_col = _column_names(period)
    user_periods = (
        activity.filter(all_not_null(user_col, time_col))
        .groupBy(
            user_col,
            period_start(column_to_date(activity, time_col), period).alias(active_col),
        )
        .agg(count("*").alias(COPIES))
    )
    if members is not None:
        user_periods = user_periods.join(
            members.select(user_col).distinct(), user_col, "left_semi"
        )
    cohorts = user_periods.withColumn(
        cohort_col, F.min(active_col).over(Window.partitionBy(user_col))
    )
    return cohorts.withColumn(
        offset_col, periods_between(cohort_col, active_col, period)
    )


def cohort_index(
    activity: DataFrame,
    user_col: str,
    time_col: str,
    period: str,
    members: DataFrame | None = None,
) -> DataFrame:
    """Return one row per activity row, labelled with its period, the user's first period and the offset from it.

    Labels are computed once per user and period and then replicated, which avoids joining back to the
    full activity table on a skewed user key.
    """
    return repeat_rows(active_periods(activity, user_col, time_col, period, members))


def retention_matrix(
    activity: DataFrame, user_col: str, time_col: str, period: str, num_periods: int
) -> DataFrame:
    """Return one row per cohort, with active user counts for its first `num_periods` (w0, w1, ... for weeks)."""
    _, cohort_col, offset_col = _column_names(period)
    counts = [
        count_if(col(offset_col) == offset).alias(f"{period[0]}{offset}")
        for offset in range(num_periods)
    ]
    return (
        active_periods(activity, user_col, time_col, period)
        .groupBy(cohort_col)
        .agg(*counts)
    )


def retention_triangle(
    activity: DataFrame,
    user_col: str,
    time_col: str,
    period: str,
    members: DataFrame | None = None,
) -> DataFrame:
    """Return users, cohort_size and retention_pct for each cohort and period offset with activity."""
    _, cohort_col, offset_col = _column_names(period)
    user_periods = active_periods(activity, user_col, time_col, period, members)
    counts = user_periods.groupBy(cohort_col, offset_col).agg(count("*").alias("users"))
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("users").over(Window.partitionBy(cohort_col))
    )
    return with_cohort_size.withColumn("retention_pct", percent("users", "cohort_size"))


def cohort_retention(
    activity: DataFrame, user_col: str, time_col: str, period: str, cohort_date: date
) -> DataFrame:
    """Return per-period retention for all users, new or returning, active in the period containing `cohort_date`.

    Earlier periods are included. The rate has two decimal places, so the text shows whole percentages, e.g. "67.00%".
    """
    active_col, _, _ = _column_names(period)
    in_cohort_period = col(active_col) == period_start(lit(cohort_date), period)
    counts = (
        active_periods(activity, user_col, time_col, period)
        .withColumn(
            "in_cohort", F.max(in_cohort_period).over(Window.partitionBy(user_col))
        )
        .filter("in_cohort")
        .groupBy(active_col)
        .agg(count("*").alias("users"))
    )
    # The unpartitioned window has only one row per period, and the maximum count is the cohort size.
    rates = counts.withColumn(
        "_percent", scaled_ratio("users", F.max("users").over(Window.partitionBy()), 2)
    )
    return rates.select(
        *counts.columns,
        (col("_percent") / 100).alias("retention_rate"),
        concat(col("_percent").cast("string"), lit(".00%")).alias("retention_text"),
    )
