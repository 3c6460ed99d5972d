"""Find the gaps between possibly overlapping spans of a text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from tallybook.functions.columns import coalesce_zero


def find_span_gaps(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return `gaps` (the start and end of the gap before each run of overlapping spans) and `last_end` per `key`."""
    preceding_rows = (
        Window.partitionBy(key)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_end = col("_covered")
    gap = when(
        covered_end <= col(start),
        struct(covered_end.alias("start"), col(start).alias("end")),
    )
    return (
        spans.withColumn("_covered", coalesce_zero(F.max(end).over(preceding_rows)))
        .groupBy(key)
        .agg(sort_array(collect_list(gap)).alias("gaps"), F.max(end).alias("last_end"))
    )
