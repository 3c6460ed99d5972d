"""Cohort, retention, onboarding and activity reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.analytics import activity, funnels, lifetime
from tallybook.operators import cohorts
from tallybook.plans.settings import RETENTION_WEEKS, TRACKED_COHORT_MONTH
from tallybook.sources.events import USER, DayRange, read_events
from tallybook.sources.tables import read_table


def weekly_cohort_index(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return each shop event with its week, the visitor's cohort week and the offset in weeks."""
    return cohorts.cohort_index(
        read_events(spark, data_dir, days), USER, "event_ts", "week"
    )


def weekly_retention_matrix(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Count active visitors in each weekly cohort for weeks 0 through 13."""
    return cohorts.retention_matrix(
        read_events(spark, data_dir, days), USER, "event_ts", "week", RETENTION_WEEKS
    )


def cohort_ltv_weekly(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return customer lifetime, revenue per buyer and lifetime value by weekly first-purchase cohort."""
    return lifetime.cohort_ltv(read_events(spark, data_dir, days), "week")


def single_cohort_retention(
    spark: SparkSession, data_dir: str, month: date = TRACKED_COHORT_MONTH
) -> DataFrame:
    """Return the share of accounts active in `month` (default: March 2022) also active in each of the other months."""
    events = read_table(spark, data_dir, "product_events")
    return cohorts.cohort_retention(
        events, "user_id", "event_timestamp", "month", month
    )


def monthly_cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid user's events with the activity month, cohort month and offset in months."""
    paid_users = read_table(spark, data_dir, "game_paid_users")
    return activity.with_cohort_month_index(
        read_table(spark, data_dir, "product_events"), paid_users
    )


def monthly_retention_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each monthly cohort of paid users in each subsequent month."""
    events = read_table(spark, data_dir, "product_events")
    paid_users = read_table(spark, data_dir, "game_paid_users")
    return cohorts.retention_triangle(
        events, "user_id", "event_timestamp", "month", paid_users
    )


def onboarding_step_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot onboarding event counts to one row per month and one column per step."""
    return funnels.pivot_step_counts(
        read_table(spark, data_dir, "product_events"), "event_timestamp", "event"
    )


def onboarding_journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return onboarding drop-off and step durations for each monthly cohort of new accounts."""
    return funnels.cohort_funnel_metrics(read_table(spark, data_dir, "product_events"))


def rolling_post_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling averages of daily posts per account over three posting days and three calendar days."""
    return activity.rolling_post_averages(read_table(spark, data_dir, "product_events"))
