"""Filter and deduplicate rows by ID, broadcasting small ID sets to avoid shuffling the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

# Maximum number of IDs to broadcast. Above this, both sides of the join are shuffled.
BROADCAST_IDS = 1_000_000


def hashed_fraction(name: str) -> Column:
    """Hash a column to a value in [0, 1), so that sampling is deterministic across task retries."""
    return pmod(xxhash64(name), lit(2**52)) / 2**52


def _prepare_join_keys(ids_df: DataFrame, key: str) -> DataFrame:
    keys_df = ids_df.select(key)
    return (
        broadcast(keys_df) if keys_df.count() <= BROADCAST_IDS else keys_df.distinct()
    )


def keep_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `ids_df`, which should be materialized because it is read twice."""
    return df.join(_prepare_join_keys(ids_df, key), key, "left_semi").select(df["*"])


def drop_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is null or not in `ids_df` (the complement of `keep_ids`)."""
    return df.join(_prepare_join_keys(ids_df, key), key, "left_anti").select(df["*"])


def deduplicate_by_id(df: DataFrame, key: str, content: str) -> DataFrame:
    """Deduplicate by `key`, keeping one row with the maximum `content` value. Rows with a null key are dropped."""
    keyed_df = df.filter(col(key).isNotNull())
    duplicate_keys_df = (
        keyed_df.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    if duplicate_keys_df.isEmpty():
        return keyed_df
    deduped_df = (
        keep_ids(keyed_df, duplicate_keys_df, key)
        .groupBy(key)
        .agg(max_by(struct("*"), struct(content)).alias("_row"))
    )
    return drop_ids(keyed_df, duplicate_keys_df, key).union(deduped_df.select("_row.*"))
