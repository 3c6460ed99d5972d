"""Combine reports for a given period, item, buyer and cohort into one table."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from tallybook.analytics.buyers import top_buyers
from tallybook.analytics.funnels import ITEM_STEPS, most_purchased_item
from tallybook.plans.catalog import run_report
from tallybook.plans.settings import HOLIDAY_SEASON, SUMMER_COHORT_MONTH
from tallybook.sources.events import USER, DayRange, read_events

_METRIC_COLUMNS = ("report", "label", "figure")


def report_request_run(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = HOLIDAY_SEASON,
    item: Column | str | None = None,
    buyer: Column | str | None = None,
    month: date = SUMMER_COHORT_MONTH,
) -> DataFrame:
    """Union the channel, item funnel, buyer history and cohort retention reports.

    Defaults to the holiday season, the most purchased item, the second-ranked buyer by purchase count
    and the June 2022 cohort.
    """
    events = read_events(spark, data_dir)
    if item is None:
        item = most_purchased_item(events).scalar()
    if buyer is None:
        buyer = (
            top_buyers(events, by="purchases", k=2)
            .filter(col("place") == 2)
            .select(USER)
            .scalar()
        )

    def run_tagged_report(name: str, **kwargs) -> DataFrame:
        return run_report(spark, name, data_dir, **kwargs).withColumn(
            "report", lit(name)
        )

    channels = run_tagged_report("buyers_by_channel", days=days)
    funnel = run_tagged_report("closed_funnel_by_item", days=days, item=item).filter(
        col("scope") == "all"
    )
    history = run_tagged_report("top_buyer_history", buyer=buyer)
    cohort = run_tagged_report("single_cohort_retention", month=month)
    report_dfs = [
        channels.selectExpr(
            "report", "medium AS label", "campaign", "source", "buyers AS figure"
        ),
        funnel.unpivot(
            "report",
            [col(name).alias(step) for name, step in ITEM_STEPS.items()],
            "label",
            "figure",
        ),
        history.select(
            "report", col("place").cast("string"), unix_micros("event_ts")
        ).toDF(*_METRIC_COLUMNS),
        cohort.select(
            "report", col("active_month").cast("string").substr(1, 7), "users"
        ).toDF(*_METRIC_COLUMNS),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
