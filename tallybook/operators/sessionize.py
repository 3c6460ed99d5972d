"""Gap-based sessionization by merging the time intervals that rows cover.

Spark's session_window sends all rows of a key to one task. This module avoids that for hot keys by pre-aggregating
their rows into one interval per time slot. Slots are as long as the inactivity gap, so a slot cannot contain a session
boundary. Only those intervals are merged in order, and the session numbers are then joined back to the rows by slot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    pmod,
    try_subtract,
)

from tallybook.functions.columns import all_not_null
from tallybook.functions.timeline import Duration, Timeline
from tallybook.operators.joins import (
    ROWS_PER_SALT,
    Key,
    key_columns,
    lookup_join,
    split_hot_keys,
)
from tallybook.storage import materialize


def with_session_numbers(
    df: DataFrame,
    key: Key,
    start: str,
    gap_duration: Duration,
    end: str | None = None,
    output_col: str = "session_no",
    rows_per_task: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add a 1-based session number in time order within each key, dropping rows with a null key or start.

    A row begins a new session if it starts more than `gap_duration` after all preceding rows have ended. Times may be
    dates, timestamps or integers, and a row without an `end` after its start has zero duration. Rows with the same
    start share a session, and duplicates are kept. `rows_per_task` sets the hot-key threshold and does not affect
    the result.
    """
    key_cols = key_columns(key)
    timeline = Timeline.of((df, start), (df, end or start))
    start_ticks = timeline.ticks(start)
    gap_ticks = timeline.length(gap_duration)
    end_ticks = greatest(start_ticks, timeline.ticks(end or start))
    intervals_df = df.filter(all_not_null(*key_cols, start)).withColumns(
        {"_first": start_ticks, "_last": end_ticks}
    )

    def assign_sessions(input_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*key_cols).orderBy("_first")
        max_previous_end = F.max("_last").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = coalesce(
            try_subtract("_first", max_previous_end) > gap_ticks, lit(True)
        )
        return input_df.withColumn("_begins", is_new_session).withColumn(
            output_col, count_if("_begins").over(key_window).cast("int")
        )

    regular_df, hot_df = split_hot_keys(intervals_df, key, rows_per_task)
    sessions_df = assign_sessions(regular_df).select(*df.columns, output_col)
    if hot_df is None:
        return sessions_df
    slot_key = [*key_cols, "_slot"]
    hot_df = materialize(
        hot_df.withColumn("_slot", col("_first") - pmod("_first", lit(gap_ticks + 1))),
        "hot-sessions",
    )
    slots_df = assign_sessions(
        hot_df.groupBy(*slot_key).agg(
            F.min("_first").alias("_first"), F.max("_last").alias("_last")
        )
    )
    lookup_df = materialize(slots_df.select(*slot_key, output_col), "session-slots")
    return sessions_df.union(
        lookup_join(hot_df, lookup_df, slot_key).select(*df.columns, output_col)
    )
