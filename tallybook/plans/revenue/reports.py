"""Payment and recurring revenue reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from tallybook.analytics import payer_activity, revenue
from tallybook.functions.columns import ascending, coalesce_zero
from tallybook.jobs.ledger import merge_payment_batch, read_ledger
from tallybook.models.churn import predict_churn_risk
from tallybook.plans.settings import FIRST_CHURN_TEST_MONTH
from tallybook.sources.schemas import SCHEMAS
from tallybook.sources.serial import append_with_serial, create_table, drop_table
from tallybook.sources.tables import read_table
from tallybook.storage import create_scratch_folder

PAYMENT_REGISTER = "tallybook_payment_register"
BILLING_DAY_RANGES = ((1, 10), (11, 20), (21, 31))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_payments")


def revenue_movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and revenue movements per subscription, with the payer's language, device and age."""
    return revenue.revenue_ledger(
        _read_payments(spark, data_dir), read_table(spark, data_dir, "game_paid_users")
    )


def mrr_bridge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month MRR changes into new, reactivation, expansion, contraction and churn."""
    return revenue.mrr_bridge(revenue.revenue_ledger(_read_payments(spark, data_dir)))


def revenue_churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payer count, revenue per payer and churn by month, language and device age."""
    profiles = read_table(spark, data_dir, "game_paid_users")
    return revenue.churn_by_segment(
        _read_payments(spark, data_dir),
        profiles,
        ["language", "has_older_device_model"],
    )


def payer_churn_risk(
    spark: SparkSession, data_dir: str, month: date = FIRST_CHURN_TEST_MONTH
) -> DataFrame:
    """Predict monthly churn risk per payer, training on data before `month` (default: October 2022)."""
    profiles = read_table(spark, data_dir, "game_paid_users")
    return predict_churn_risk(
        _read_payments(spark, data_dir), profiles, test_from=month
    )


def payer_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's tenure, both as total days and as months plus days."""
    return revenue.payer_tenure(_read_payments(spark, data_dir))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival curves and revenue per subscription by game, treating active subscriptions as right-censored."""
    return revenue.survival_curves(_read_payments(spark, data_dir))


def payment_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payer's product activity in the week before and the week after each payment."""
    activity = read_table(spark, data_dir, "product_events")
    return payer_activity.activity_around_payments(
        _read_payments(spark, data_dir), activity
    )


def payment_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to the payer's latest event in the preceding 30 days."""
    activity = read_table(spark, data_dir, "product_events")
    return payer_activity.last_event_before_payments(
        _read_payments(spark, data_dir), activity
    )


def subscription_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's engaged and dormant days for each period of consecutive paid months."""
    return payer_activity.payer_dormancy(
        _read_payments(spark, data_dir), read_table(spark, data_dir, "product_events")
    )


def revenue_ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one payment batch per billing day range and return the ledger. Each batch restates published months."""
    payments = _read_payments(spark, data_dir)
    output_dir = create_scratch_folder(spark, "ledger")
    for start_day, end_day in BILLING_DAY_RANGES:
        merge_payment_batch(
            payments.filter(dayofmonth("payment_date").between(start_day, end_day)),
            output_dir,
            f"days-{start_day}-{end_day}",
        )
    return read_ledger(spark, output_dir)


def serial_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the payment register with gapless IDs, appending charges first, then refunds and all other rows."""
    payments = _read_payments(spark, data_dir)
    drop_table(spark, PAYMENT_REGISTER)
    schema = f"payment_id bigint, {SCHEMAS['game_payments']}"
    create_table(
        spark,
        PAYMENT_REGISTER,
        schema,
        create_scratch_folder(spark, "payment-register"),
    )
    order_by = ascending("payment_date", "user_id", "game_name", "revenue_amount_usd")
    is_charge = coalesce_zero("revenue_amount_usd") > 0
    for batch_df in (payments.filter(is_charge), payments.filter(~is_charge)):
        append_with_serial(batch_df, PAYMENT_REGISTER, "payment_id", order_by)
    return spark.table(PAYMENT_REGISTER)
