"""Shop-level KPI scorecard, revenue, conversion and item funnel reports."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallybook.analytics import baskets, funnels, shop
from tallybook.plans.settings import YEAR_2020
from tallybook.sources.events import DayRange, read_events


def monthly_kpi_scorecard(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return shop KPIs for each month with a purchase, plus a total row."""
    return shop.kpi_scorecard(read_events(spark, data_dir, days), "month")


def weekly_conversion(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the weekly conversion rate as purchases per 100 sessions."""
    return shop.conversion_by_period(read_events(spark, data_dir, days), "week")


def average_order_value(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return total revenue, purchase count and average order value."""
    return shop.average_order_value(read_events(spark, data_dir, days))


def weekly_revenue_and_aov(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return weekly revenue and average order value (AOV), with the overall AOV."""
    return shop.revenue_by_period(read_events(spark, data_dir, days), "week")


def weekly_item_activity(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return weekly visitors, purchases, revenue and units for events that contain items."""
    return shop.item_activity(read_events(spark, data_dir, days), "week")


def country_summary(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return revenue, session count and purchase count by country."""
    return shop.segment_summary(read_events(spark, data_dir, days), "country")


def funnel_item_flags(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = YEAR_2020,
    item: Column | str | None = None,
) -> DataFrame:
    """Return item-level funnel events with step flags for dashboards (default period: 2020)."""
    return funnels.item_flags(read_events(spark, data_dir, days), item=item)


def closed_funnel_by_item(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = YEAR_2020,
    item: Column | str | None = None,
) -> DataFrame:
    """Count visitors in the closed funnel from selection to purchase, per item and overall (default period: 2020)."""
    return funnels.closed_item_funnel(read_events(spark, data_dir, days), item=item)


def items_bought_together(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return pairs of items purchased together, with their lift."""
    return baskets.item_affinities(read_events(spark, data_dir, days))
