"""Product activity of payers before and after their payments.

`payments` has user_id, payment_date and revenue_amount_usd, and `activity` has user_id, event and event_timestamp.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    last_day,
    least,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from tallybook.analytics.revenue import monthly_revenue
from tallybook.functions.columns import all_not_null
from tallybook.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day
from tallybook.operators.asof import asof_join
from tallybook.operators.intervals import Span, with_overlap_totals
from tallybook.operators.sessionize import with_session_numbers
from tallybook.storage import materialize


def activity_around_payments(
    payments: DataFrame, activity: DataFrame, days: int = 7
) -> DataFrame:
    """Aggregate the payer's events in the `days` UTC days before and after each payment, excluding the payment date.

    Adds events_before, events_after, active_days_after, first_after_ts and last_after_ts. An event counts toward every
    payment whose window contains it. With no matching events, counts are 0 and timestamps are null.
    """
    daily_activity = (
        activity.filter(all_not_null("user_id", "event_timestamp"))
        .groupBy("user_id", utc_day("event_timestamp").alias("day"))
        .agg(
            count("*").alias("events"),
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
        )
    )
    payment_windows = payments.withColumns(
        {"_from": date_sub("payment_date", days), "_to": date_add("payment_date", days)}
    )
    days_since_payment = datediff("day", "_from") - days

    def when_after_payment(name: str) -> Column:
        return when(days_since_payment > 0, col(name))

    aggs = [
        F.sum(when(days_since_payment < 0, col("events"))).alias("events_before"),
        F.sum(when_after_payment("events")).alias("events_after"),
        count(when_after_payment("day")).cast("int").alias("active_days_after"),
        F.min(when_after_payment("first_ts")).alias("first_after_ts"),
        F.max(when_after_payment("last_ts")).alias("last_after_ts"),
    ]
    aggregated = with_overlap_totals(
        payment_windows,
        daily_activity,
        "user_id",
        Span("_from", "_to"),
        Span.point("day"),
        aggs,
    )
    return aggregated.drop("_from", "_to").fillna(
        0, ["events_before", "events_after", "active_days_after"]
    )


def last_event_before_payments(
    payments: DataFrame, activity: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Add the payer's last_event before each UTC payment date, its last_event_ts and its hours_before that date.

    Timestamp ties resolve to the first event by name. All three columns are null if no event falls within `lookback`.
    """
    midnight_micros = unix_date("payment_date").cast("bigint") * MICROS_PER_DAY
    events = activity.select("user_id", "event", "event_timestamp").toDF(
        "user_id", "last_event", "last_event_ts"
    )
    payments_with_ts = payments.withColumn("_moment", timestamp_micros(midnight_micros))
    matched = asof_join(
        payments_with_ts,
        events,
        "user_id",
        "_moment",
        "last_event_ts",
        tolerance=lookback,
        same_time=False,
    )
    hours_before = (midnight_micros - unix_micros("last_event_ts")) / MICROS_PER_HOUR
    return matched.drop("_moment").withColumn("hours_before", hours_before)


def payer_dormancy(
    payments: DataFrame, activity: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute `revenue` and usage for each payer's intervals of consecutive paid months (paid_from to paid_to).

    A streak spans active UTC days with no gap longer than `max_gap`. `streaks` counts those overlapping the paid
    interval, engaged_days counts paid days inside a streak, and dormant_days counts the remaining paid days.
    """

    def merge_intervals(
        intervals: DataFrame, gap: timedelta, *extra_aggs: Column
    ) -> DataFrame:
        grouped = with_session_numbers(
            intervals, "user_id", "first", gap, end="last"
        ).groupBy("user_id", "session_no")
        return materialize(
            grouped.agg(
                F.min("first").alias("first"), F.max("last").alias("last"), *extra_aggs
            ),
            "runs",
        )

    monthly = monthly_revenue(payments, ["user_id"]).withColumnRenamed(
        "revenue_month", "first"
    )
    paid = merge_intervals(
        monthly.withColumn("last", last_day("first")),
        timedelta(days=1),
        F.sum("amount").alias("revenue"),
    )
    paid = paid.drop("session_no").withColumnsRenamed(
        {"first": "paid_from", "last": "paid_to"}
    )
    active_days = activity.select(
        "user_id",
        *(utc_day("event_timestamp").alias(bound) for bound in ("first", "last"))
    )

    overlap_days = (
        datediff(least("last", "paid_to"), greatest("first", "paid_from")) + 1
    )
    aggs = [count("*").alias("streaks"), F.sum(overlap_days).alias("engaged_days")]
    spans = Span("paid_from", "paid_to"), Span("first", "last")
    usage = with_overlap_totals(
        paid, merge_intervals(active_days, max_gap), "user_id", *spans, aggs
    ).fillna(0)
    return usage.withColumn(
        "dormant_days", datediff("paid_to", "paid_from") + 1 - col("engaged_days")
    )
