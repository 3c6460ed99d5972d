"""Exact top-k search by inner product, with a ball tree per shard.

Each query searches one shard first, then the remaining shards in progressively larger waves. Its current kth score is
passed to the next wave as a threshold, below which nodes are pruned and hits are discarded.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from tallybook.llm.ball_tree import build_ball_tree, search_ball_tree
from tallybook.llm.vector_shards import (
    QUERIES_PER_BLOCK,
    WAVE_GROWTH,
    as_matrix,
    get_score_thresholds,
    assign_shard,
    search_in_waves,
    search_shards,
    shard_count,
    select_valid_vectors,
)
from tallybook.storage import materialize

SHARD_ROWS = 32_768
_QUERY_BATCH_SIZE = 2_048


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
    wave_growth: int = WAVE_GROWTH,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for up to `k` vectors with the largest inner product per query.

    Ties are broken by ascending vec_id. A query never matches its own id or vectors of a different dimension.
    If both inputs have integer vectors, scores are exact bigints and the job fails if they could overflow; otherwise
    scores are doubles. Inputs are filtered with `select_valid_vectors`, and the result is empty if no rows remain.
    """
    all_int = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    score_type = "bigint" if all_int else "double"
    index, query_df = (
        materialize(
            select_valid_vectors(df, id_column, vector_column), "vectors"
        ).withColumn("vector", col("vector").cast(f"array<{score_type}>"))
        for df in (vectors, queries)
    )
    num_shards = shard_count(index.count(), shard_rows)
    num_blocks = ceil(query_df.count() / block_queries)
    index, search = index.withColumn("shard", assign_shard(num_shards)), partial(
        _search_shard, k=k
    )

    def search_wave(routed_queries: DataFrame, fraction: float) -> DataFrame:
        return search_shards(
            index, routed_queries, ceil(num_blocks * fraction), search, score_type
        )

    return search_in_waves(
        query_df, search_wave, k, num_shards, first_wave=1, wave_growth=wave_growth
    )


def _search_shard(
    shard: pa.Table, asked: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Sort by id so that breaking ties by row index is equivalent to breaking them by id.
    shard = shard.sort_by("vec_id")
    vectors, queries = as_matrix(shard), as_matrix(asked)
    root = build_ball_tree(vectors, np.arange(len(vectors)))
    score_type = vectors.dtype
    if score_type.kind == "i":
        score_bound = root.longest * np.linalg.norm(queries, axis=1).max()
        if score_bound >= 2**62:
            raise OverflowError(
                "inner products of these vectors may not fit in 64 bits"
            )
        if score_bound < 2**52:
            # In this range float64 represents the sums exactly, and its matrix multiplication is much faster.
            vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    thresholds = get_score_thresholds(asked)
    self_rows = (
        pc.index_in(asked["vec_id"], shard["vec_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    batches = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
    top_k = [
        search_ball_tree(
            root, vectors, queries[batch], k, thresholds[batch], self_rows[batch]
        )
        for batch in batches
    ]
    rows = np.vstack([result.rows for result in top_k])
    scores = np.vstack([result.scores for result in top_k])
    is_hit = rows >= 0
    query_ids = np.repeat(asked["vec_id"].to_numpy(), is_hit.sum(axis=1))
    return (
        query_ids,
        shard["vec_id"].to_numpy()[rows[is_hit]],
        scores[is_hit].astype(score_type),
    )
