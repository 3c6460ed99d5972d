"""Row-level operators: count duplicates, repeat rows and add placeholder rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from tallybook.operators.partitioning import repartition_evenly

COPIES = "copies"


def count_copies(df: DataFrame, count_col: str = COPIES) -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def repeat_rows(
    df: DataFrame, count_col: str = COPIES, run_length: int = 50_000
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column.

    Large counts are first split into runs of at most `run_length` and repartitioned, so no single task has to
    emit all the copies of one row.
    """
    other_cols = [name for name in df.columns if name != count_col]
    run_starts = sequence(lit(0), col(count_col) - 1, lit(run_length))
    runs_df = repartition_evenly(
        df.filter(col(count_col) > 0).withColumn("_start", explode(run_starts)),
        *other_cols,
        "_start",
    )
    rows_in_run = least(col(count_col) - col("_start"), lit(run_length)).cast("int")
    return runs_df.select(
        *other_cols, explode(array_repeat(lit(True), rows_in_run)).alias("_copy")
    ).drop("_copy")


def expand_duplicates(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` - 1 times, restoring every occurrence except the first."""
    return repeat_rows(counts_df.withColumn(COPIES, col(COPIES) - 1))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the rows that deduplication would drop. A row that occurs n times is returned n - 1 times."""
    return expand_duplicates(count_copies(df))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so unions and joins with it are optimized away."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def with_empty_groups(df: DataFrame, *groups: Mapping[str, object]) -> DataFrame:
    """Add a null placeholder row for each group key, so a subsequent groupBy includes groups that have no data."""
    keys = [
        struct(*(lit(value).alias(name) for name, value in group.items()))
        for group in groups
    ]
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*keys))
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)
