"""Data profiling: summary statistics, cardinality and join key coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tallybook.functions.columns import all_not_null, total
from tallybook.operators import sketches
from tallybook.operators.ordering import with_running_aggregates
from tallybook.operators.quantiles import (
    WEIGHT,
    WEIGHT_TOTAL,
    build_frequency_table,
    quantile,
)
from tallybook.operators.rows import COPIES, count_copies, with_empty_groups

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _group_by_column_name(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    return with_empty_groups(df, *({"column_name": name} for name in columns)).groupBy(
        "column_name"
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per numeric column with its count, mean, sample stddev, min, max and exact interpolated quartiles."""
    columns = columns or numeric_columns(df)
    unpivoted_df = df.select(*(col(name).cast("double") for name in columns)).unpivot(
        [], columns, "column_name", "value"
    )
    frequency_df = build_frequency_table(
        unpivoted_df.filter(all_not_null("value")), "column_name", "value"
    )
    value, weight = col("value"), col(WEIGHT)
    cumulative_df = with_running_aggregates(
        frequency_df.withColumn("mass", value * weight),
        [value],
        ["column_name"],
        sums=[WEIGHT, "mass"],
    )

    # Center on the mean for numerical stability: a raw sum of squares loses precision on large values like card numbers.
    approx_mean = col("mass_total") / col(WEIGHT_TOTAL)
    count = F.sum(weight)
    residual_sum = F.sum((value - approx_mean) * weight)
    sum_of_squares = (
        F.sum((value - approx_mean) ** 2 * weight) - residual_sum**2 / count
    )
    return _group_by_column_name(cumulative_df, columns).agg(
        total(weight).alias("value_count"),
        (F.max(approx_mean) + residual_sum / count).alias("mean"),
        when(count > 1, sqrt(greatest(sum_of_squares, lit(0)) / (count - 1))).alias(
            "std_dev"
        ),
        F.min(value).alias("minimum"),
        *(
            quantile("value", fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        F.max(value).alias("maximum"),
    )


def describe_approximately(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Profile each numeric column in one pass: exact count, min and max, and approximate distinct count and quartiles."""

    def summarize_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.min(name).cast("double").alias("minimum"),
            F.max(name).cast("double").alias("maximum"),
            sketches.distinct_sketch(name).alias("distinct"),
            sketches.quantile_sketch(name).alias("distribution"),
        )

    columns = columns or numeric_columns(df)
    summaries = array(*map(summarize_column, columns))
    partials_df = (
        sketches.group_for_merge(df)
        .agg(summaries.alias("summaries"))
        .select(inline("summaries"))
    )
    quartiles = sketches.quantile_estimates("distribution", list(QUARTILES.values()))
    return _group_by_column_name(partials_df, columns).agg(
        total("value_count").alias("value_count"),
        sketches.distinct_estimate("distinct").alias("distinct_values"),
        F.min("minimum").alias("minimum"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("maximum").alias("maximum"),
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-null distinct count, plus the table's row and column counts."""
    return cardinality_from_counts(count_copies(df))


def cardinality_from_counts(counts_df: DataFrame) -> DataFrame:
    """Compute `cardinality` from deduplicated rows that have their occurrence count in `copies`."""
    columns = [name for name in counts_df.columns if name != COPIES]
    distinct_counts = [
        struct(
            lit(name).alias("column_name"),
            count_distinct(name).alias("distinct_values"),
        )
        for name in columns
    ]
    summary_df = counts_df.agg(
        array(*distinct_counts).alias("columns"),
        total(COPIES).alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )
    return summary_df.select(
        inline("columns"),
        "row_count",
        "distinct_rows",
        lit(len(columns)).alias("column_count"),
    )


def key_coverage(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Return a one-row summary of matched, unmatched and duplicate join keys, without running the join."""
    combined_df = left_df.select(join_key, lit(True).alias("is_left")).union(
        right_df.select(join_key, lit(False))
    )
    key_counts_df = combined_df.groupBy(join_key).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )
    in_left = all_not_null(join_key) & (col("left_rows") > 0)
    in_right = all_not_null(join_key) & (col("right_rows") > 0)
    return key_counts_df.agg(
        count_if(in_left).alias("left_keys"),
        count_if(in_right).alias("right_keys"),
        count_if(in_left & in_right).alias("matched_keys"),
        count_if(in_left & ~in_right).alias("left_only"),
        count_if(in_right & ~in_left).alias("right_only"),
        count_if(in_right & (col("right_rows") > 1)).alias("repeated_right_keys"),
        total(when(~in_right, col("left_rows"))).alias("unmatched_left_rows"),
    )
