"""Shared utilities for exact and approximate vector search: sharding vectors, routing queries and merging hits."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallybook.llm.ids import deduplicate_by_id
from tallybook.operators.ordering import top_rows_per_group
from tallybook.operators.partitioning import repartition_evenly
from tallybook.storage import materialize

# A task searches one shard for one block of about this many queries.
QUERIES_PER_BLOCK = 32_768
MIN_SHARDS = 4
# Factor by which each wave grows the total number of shards a query has searched.
WAVE_GROWTH = 16

# Searches one shard for a block of queries, and returns arrays of query ids, vector ids and scores.
ShardSearch = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Returns the hits of one wave, given its probes (query-shard pairs) and the fraction of shards each query probes.
WaveSearch = Callable[[DataFrame, float], DataFrame]


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return vec_id, vector and dimensions for rows with a non-null id and a non-empty vector of finite values.

    Rows are deduplicated by id first, keeping the greatest vector.
    """
    vectors = df.select(
        col(id_column).cast("bigint").alias("vec_id"),
        col(vector_column).alias("vector"),
    )
    is_finite = forall(
        "vector", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    valid_vectors = deduplicate_by_id(vectors, "vec_id", "vector").where(
        is_finite & (size("vector") > 0)
    )
    return valid_vectors.withColumn("dimensions", size("vector"))


def shard_count(num_rows: int, rows_per_shard: int) -> int:
    """Return the number of shards needed for at most about `rows_per_shard` rows each."""
    return max(ceil(num_rows / rows_per_shard), MIN_SHARDS)


def assign_shard(num_shards: int) -> Column:
    """Assign a shard by hashing vec_id, so duplicate vectors are spread across all shards."""
    return pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")


def explode_shards(num_shards: int) -> Column:
    """Explode each row into one row per shard number."""
    return explode(sequence(lit(0), lit(num_shards - 1)))


def as_matrix(table: pa.Table) -> np.ndarray:
    """Convert the equal-length vectors of a non-empty table to a 2D array."""
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def search_shards(
    index: DataFrame,
    probes: DataFrame,
    num_blocks: int,
    search: ShardSearch,
    score_type: str,
) -> DataFrame:
    """Search each query-shard pair in `probes` and return the query_id, vec_id and score of the hits."""
    schema = DataType.fromDDL(f"query_id bigint, vec_id bigint, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def search_block(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not shard.num_rows or not queries.num_rows:
            return arrow_schema.empty_table()
        return pa.table(list(search(shard, queries)), schema=arrow_schema)

    keys = ("dimensions", "shard", "block")
    num_blocks = max(num_blocks, 1)
    replicated_index = repartition_evenly(
        index.withColumn("block", explode_shards(num_blocks)), *keys
    )
    query_blocks = repartition_evenly(
        probes.withColumn("block", pmod(F.hash("vec_id"), lit(num_blocks))), *keys
    )
    return (
        replicated_index.groupBy(*keys)
        .cogroup(query_blocks.groupBy(*keys))
        .applyInArrow(search_block, schema)
    )


def search_in_waves(
    queries: DataFrame,
    search: WaveSearch,
    k: int,
    num_shards: int,
    first_wave: int,
    wave_growth: int,
) -> DataFrame:
    """Return `best_hits` for materialized queries, searching `first_wave` shards and then the rest in growing waves.

    Each query carries its kth best score so far in `floor`, and shards prune hits below that threshold. It rises
    with each wave, so the number of hits per query grows only logarithmically with the number of shards.
    """
    if k < 1 or wave_growth < 2:
        raise ValueError(
            f"needs k >= 1 and wave_growth >= 2, not {k} and {wave_growth}"
        )

    def search_wave(wave_queries: DataFrame, start: int, end: int) -> DataFrame:
        # Offset from each query's own shard so that every wave balances load across all shards.
        steps = wave_queries.withColumn("step", explode_shards(end - start))
        probes = steps.withColumn(
            "shard", (assign_shard(num_shards) + start + col("step")) % num_shards
        ).drop("step")
        return search(probes, (end - start) / num_shards)

    num_searched = min(first_wave, num_shards)
    hits = search_wave(
        queries.withColumn("floor", lit(None).cast("double")), 0, num_searched
    )
    while num_searched < num_shards:
        top_hits = materialize(best_hits(hits, k), "best-hits")
        wave_end = min(num_searched * wave_growth, num_shards)
        thresholds = top_hits.where(col("rank") == k).select(
            "query_id", col("score").cast("double")
        )
        new_hits = search_wave(
            queries.join(thresholds.toDF("vec_id", "floor"), "vec_id", "left"),
            num_searched,
            wave_end,
        )
        hits = top_hits.drop("rank").union(new_hits)
        num_searched = wave_end
    return best_hits(hits, k)


def get_score_thresholds(probes: pa.Table) -> np.ndarray:
    """Return the minimum hit score for each query, or -inf if it has none."""
    return probes["floor"].fill_null(-np.inf).to_numpy()


def best_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's top `k` hits, breaking ties by lowest vec_id."""
    ranked = top_rows_per_group(hits, ["query_id"], [desc("score"), asc("vec_id")], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` hits present in `retrieved`, or 1 if `exact` is empty."""
    joined = exact.join(
        retrieved.select("query_id", "vec_id", lit(1.0).alias("found")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(coalesce(avg(coalesce("found", lit(0.0))), lit(1.0))).first()[0]
