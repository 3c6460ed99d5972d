"""A revenue ledger table, updated incrementally from payment batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct
from pyspark.sql.types import StructType

from tallybook.analytics.revenue import (
    MRR,
    SUBSCRIPTION_KEYS,
    monthly_revenue,
    compute_mrr_movements,
)
from tallybook.sources.batched import BatchedTable, upsert_by_keys

_TABLE_SCHEMA = "revenue_month date, user_id string, game_name string, revenue_type string, amount decimal(28,2)"


def ledger_table(spark: SparkSession, root: str) -> BatchedTable:
    """Return the ledger table, where each batch upserts the subscription months that it restates."""
    return BatchedTable(
        spark,
        root,
        StructType.fromDDL(_TABLE_SCHEMA),
        upsert_by_keys(*SUBSCRIPTION_KEYS, "revenue_month"),
    )


def merge_payment_batch(payments: DataFrame, root: str, batch_name: str) -> None:
    """Merge payments into the ledger at `root`, unless a batch with this name has already been merged.

    Affected months are restated from the stored MRR rows and the new payments, so a late payment also
    removes any churn or reactivation that it invalidates. Earlier payments are not reread, and other
    months are not rewritten.
    """
    new_revenue = monthly_revenue(payments).withColumn(
        "revenue_type", lit(None).cast("string")
    )
    subscription_key = struct(*SUBSCRIPTION_KEYS)

    def filter_affected_mrr(ledger_df: DataFrame) -> DataFrame:
        batch_keys = new_revenue.select(subscription_key.alias("delivered"))
        mrr_rows = ledger_df.filter(col("revenue_type") == MRR)
        return mrr_rows.join(
            batch_keys, subscription_key == col("delivered"), "left_semi"
        )

    table = ledger_table(payments.sparkSession, root)
    if not table.holds(batch_name):
        table.add(
            _restate_movements(
                table.read(filter_affected_mrr).unionByName(new_revenue)
            ),
            batch_name,
        )


def _restate_movements(revenue: DataFrame) -> DataFrame:
    """Recompute MRR movements for each month paid in this batch and the next paid month, which depends on it.

    Payments are append-only, so restating a month never removes all of its rows.
    """
    is_new_revenue = col("revenue_type").isNull()
    monthly = (
        revenue.filter(is_new_revenue | (col("revenue_type") == MRR))
        .groupBy(*SUBSCRIPTION_KEYS, "revenue_month")
        .agg(F.sum("amount").alias("amount"), F.max(is_new_revenue).alias("delivered"))
    )
    prev_in_batch = lag("delivered").over(
        Window.partitionBy(*SUBSCRIPTION_KEYS).orderBy("revenue_month")
    )
    return compute_mrr_movements(
        monthly.withColumn("restated", col("delivered") | prev_in_batch)
    ).filter("restated")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Read the ledger as of the last committed batch."""
    return ledger_table(spark, root).read()
