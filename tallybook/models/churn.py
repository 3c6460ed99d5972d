"""Churn prediction: the probability that a payer makes no payment next month, given payment history and profile."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    row_number,
    trunc,
    when,
    year,
)

from tallybook.analytics.revenue import deduplicate_profiles
from tallybook.functions.columns import all_not_null
from tallybook.models.logistic import fit_logistic_regression, stepped_log
from tallybook.operators.joins import with_totals
from tallybook.storage import materialize

VALID_AGE_RANGE = (10, 100)


def payer_months(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate payments by payer and month across games, adding history features and a `lapsed` flag."""
    months = (
        payments.filter(all_not_null("user_id", "payment_date", "revenue_amount_usd"))
        .groupBy("user_id", trunc("payment_date", "month").alias("revenue_month"))
        .agg(
            F.sum("revenue_amount_usd").alias("amount"),
            count("*").alias("payments"),
            (F.min(F.hash("game_name")) < F.max(F.hash("game_name"))).alias(
                "several_games"
            ),
        )
        .join(deduplicate_profiles(profiles), "user_id", "left")
    )
    user_window = Window.partitionBy("user_id").orderBy("revenue_month")
    month_index = year("revenue_month") * 12 + F.month("revenue_month")
    history_columns = {
        "paid_months": row_number().over(user_window),
        "known_months": month_index - F.min(month_index).over(user_window) + 1,
        "renewed": lag(month_index).over(user_window).eqNullSafe(month_index - 1),
        "previous_amount": lag("amount").over(user_window),
        "lapsed": ~lead(month_index).over(user_window).eqNullSafe(month_index + 1),
    }
    return months.withColumns(history_columns)


def _build_features() -> list[Column]:
    amount = col("amount")
    paid_months = col("paid_months")
    age_bucket = when(col("age").between(*VALID_AGE_RANGE), floor(col("age") / 10))
    return [
        *map(
            stepped_log,
            (paid_months, col("known_months") - paid_months, col("payments"), amount),
        ),
        paid_months == 1,
        col("renewed"),
        col("several_games"),
        amount <= 0,
        (amount < col("previous_amount")).eqNullSafe(True),
        col("has_older_device_model").eqNullSafe(True),
        coalesce(age_bucket, lit(0)),
        age_bucket.isNull(),
    ]


def predict_churn_risk(
    payments: DataFrame, profiles: DataFrame, test_from: date
) -> DataFrame:
    """Return amount, paid_months to date, the `churned` label, fold and predicted `risk` per payer and paid month.

    The model is fit on the "train" fold, the months before `test_from`. The last month's label is null because its
    outcome is not yet known.
    """
    months = materialize(payer_months(payments, profiles), "payer-months")
    month = col("revenue_month")
    labeled = with_totals(
        months, months.agg(F.max(month).alias("last_month"))
    ).withColumns(
        {
            "churned": when(month < col("last_month"), col("lapsed")),
            "fold": when(month < test_from, "train").otherwise("test"),
        }
    )
    risk = fit_logistic_regression(
        labeled.filter((col("fold") == "train") & all_not_null("churned")),
        _build_features(),
        "churned",
    )
    return labeled.select(
        "user_id", month, "amount", "paid_months", "churned", "fold", risk.alias("risk")
    )
