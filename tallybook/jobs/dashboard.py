"""Build the four tables used by the shop's dashboards."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallybook.analytics.buyers import time_to_first_purchase
from tallybook.analytics.channels import buyers_by_channel
from tallybook.analytics.funnels import item_flags
from tallybook.operators.cohorts import cohort_index
from tallybook.sources.events import USER, DayRange, flatten, filter_by_day_range
from tallybook.sources.tables import read_with_schema_check
from tallybook.storage import register_folder_inputs, publish_missing


def refresh_dashboard(
    spark: SparkSession, log_path: str, folder: str, days: DayRange
) -> DataFrame:
    """Publish the dashboard tables in `folder`, and return each table's name (`report`) and stored row_count.

    The item funnel and buyers by channel cover `days`; time to first purchase and cohorts use the full log.
    Each folder stores one refresh: a rerun writes only the missing tables.
    A rerun with a different log or date range is rejected.
    """
    raw_events = read_with_schema_check(spark, log_path, "web_events")
    register_folder_inputs(spark, folder, events=raw_events, days=days)
    events = flatten(raw_events)
    events_in_range = flatten(filter_by_day_range(raw_events, days))
    builders = {
        "funnel_item_flags": lambda: item_flags(events_in_range),
        "buyers_by_channel": lambda: buyers_by_channel(events_in_range),
        "time_to_first_purchase": lambda: time_to_first_purchase(events),
        "weekly_cohort_index": lambda: cohort_index(events, USER, "event_ts", "week"),
    }
    tables = publish_missing(spark, folder, builders)
    counts = (
        table.agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, counts)
