"""User activity metrics. `activity` has the columns user_id, event and event_timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff

from tallybook.functions.columns import all_not_null
from tallybook.functions.dates import utc_day
from tallybook.functions.exact import integer_divide
from tallybook.operators.cohorts import cohort_index
from tallybook.operators.series import rolling_mean, trailing_days, trailing_rows


def rolling_post_averages(
    activity: DataFrame, window_size: int = 3, post_event: str = "post"
) -> DataFrame:
    """Return daily post counts per user, with rolling means over the last `window_size` posting and calendar days.

    Days without posts are excluded from both means rather than counted as 0.
    """
    daily_posts = (
        activity.filter(
            (col("event") == post_event) & all_not_null("user_id", "event_timestamp")
        )
        .groupBy("user_id", utc_day("event_timestamp").alias("post_date"))
        .agg(count("*").alias("posts"))
    )
    return daily_posts.withColumns(
        {
            f"mean_{window_size}_rows": rolling_mean(
                "posts", trailing_rows("post_date", window_size, ["user_id"])
            ),
            f"mean_{window_size}_days": rolling_mean(
                "posts", trailing_days("post_date", window_size, ["user_id"])
            ),
        }
    )


def with_cohort_month_index(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Return each member's activity rows with their first active month and the offset from that month.

    month_number counts calendar months. thirty_day_number counts full 30-day periods between the two month
    starts, as spreadsheet cohort reports often do, so March is month 0 for a February cohort.
    """
    indexed_activity = cohort_index(
        activity, "user_id", "event_timestamp", "month", members
    )
    thirty_day_periods = integer_divide(datediff("active_month", "first_month"), 30)
    return indexed_activity.withColumn(
        "thirty_day_number", thirty_day_periods.cast("int")
    )
