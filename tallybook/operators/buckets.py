"""Bucketed joins, for joining a wide table repeatedly while shuffling it only once.

The table is written bucketed by the join key, so Spark only needs to shuffle the other side of each join.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallybook.operators.joins import ROWS_PER_SALT, hot_keys, salted_join
from tallybook.operators.partitioning import task_count
from tallybook.storage import block_folder


@contextmanager
def bucketed(df: DataFrame, key: str, purpose: str) -> Iterator[DataFrame]:
    """Yield `df` as a scratch table bucketed by `key`, with one bucket per task. The table is dropped on exit."""
    spark = df.sparkSession
    table_name = f"tallybook_scratch_{uuid.uuid4().hex}"
    num_buckets = min(
        task_count(spark), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with block_folder(spark, purpose) as scratch_dir:
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table_name, "parquet", path=f"{scratch_dir}/rows", compression="zstd"
        )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def bucket_join(
    facts: DataFrame, table: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Inner join materialized facts to a `bucketed` table. On the table's side, only hot-key rows are shuffled."""
    hot_df = hot_keys(facts, key, rows_per_salt)
    if hot_df.isEmpty():
        return facts.join(table, key)
    hot_bc = hot_df.hint("broadcast")
    hot_matches = salted_join(
        facts.join(hot_bc, key, "left_semi"),
        table.join(hot_bc, key, "left_semi"),
        key,
        hot_df,
    )
    return (
        facts.join(hot_bc, key, "left_anti").join(table, key).unionByName(hot_matches)
    )
