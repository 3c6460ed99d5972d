"""Buyer reports: rankings, comparisons, lifetime value (LTV) and forecasts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from tallybook.analytics import buyers, lifetime
from tallybook.models.forecast import forecast_buyers
from tallybook.models.segments import assign_value_segments
from tallybook.operators.sketches import percentiles
from tallybook.plans.settings import HOLDOUT_MONTH
from tallybook.sources.events import USER, DayRange, read_events


def top_users_by_purchases(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the top 20 visitors by purchase count, ranking non-buyers with a count of 0."""
    return buyers.top_visitors_by_purchases(read_events(spark, data_dir, days))


def top_buyers_by_purchases(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the top 20 buyers by purchase count, with their revenue."""
    return buyers.top_buyers(read_events(spark, data_dir, days), by="purchases")


def top_buyers_by_revenue(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the top 20 buyers by revenue, with their purchase counts."""
    return buyers.top_buyers(read_events(spark, data_dir, days), by="revenue")


def top_buyer_history(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    buyer: Column | str | None = None,
) -> DataFrame:
    """Return a buyer's 20 latest purchases with their items. Defaults to the top buyer by revenue."""
    events = read_events(spark, data_dir, days)
    if buyer is None:
        buyer = buyers.top_buyers(events, by="revenue", k=1).select(USER).scalar()
    return buyers.purchase_history(events, buyer)


def customer_purchase_cards(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return each customer's ordered purchase history, with time, location, amount and channel."""
    return buyers.customer_cards(read_events(spark, data_dir, days))


def purchase_extremes(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the maximum LTV and purchase value with their buyers, and purchase counts above and below 100."""
    return buyers.purchase_value_summary(read_events(spark, data_dir, days))


def buyer_item_spend(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return units purchased, item value and share of total item value per buyer."""
    return buyers.item_spend(read_events(spark, data_dir, days))


def customer_activity_comparison(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Compare user counts and activity between customers and visitors with no spend to date."""
    return buyers.customer_activity(read_events(spark, data_dir, days))


def buyer_mix_by_segment(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Break down buyers and non-buyers by country and by device category."""
    return buyers.buyer_segment_breakdown(
        read_events(spark, data_dir, days),
        {"country": "country", "device": "device_category"},
    )


def time_to_first_purchase(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the days from first visit to first purchase per buyer, with the overall mean."""
    return buyers.time_to_first_purchase(read_events(spark, data_dir, days))


def ltv_forecast_inputs(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return LTV model features for each repeat buyer: frequency, recency, tenure and spend."""
    return lifetime.ltv_features(read_events(spark, data_dir, days))


def ltv_distribution(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Summarize LTV for the top 20% of buyers and the remaining 80%, including the mean and medians."""
    return lifetime.ltv_distribution(read_events(spark, data_dir, days))


def buyer_ltv_tiles(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Assign each buyer to one of 100 equal-sized LTV buckets for value-based audience selection."""
    return lifetime.ltv_tiles(read_events(spark, data_dir, days))


def pareto_revenue_share(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the revenue share of the top 20% of buyers to check the 80/20 rule."""
    return lifetime.pareto_share(read_events(spark, data_dir, days))


def approx_ltv_percentiles(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Estimate percentiles 1-99 of buyer LTV, using a sketch to avoid a sort."""
    ltv_df = lifetime.buyer_ltv(read_events(spark, data_dir, days))
    return percentiles(ltv_df, "ltv").withColumnRenamed("value_count", "buyers")


def buyer_value_segments(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Cluster buyers into four segments and return each buyer's recency, frequency, spend and segment."""
    return assign_value_segments(read_events(spark, data_dir, days))


def ltv_forecast(
    spark: SparkSession, data_dir: str, days: DayRange = HOLDOUT_MONTH
) -> DataFrame:
    """Return forecast and actual purchases per existing buyer for a period (default: January 2021)."""
    history_end = days.first - timedelta(days=1)
    return forecast_buyers(
        read_events(spark, data_dir), history_end, (days.last - history_end).days
    )
