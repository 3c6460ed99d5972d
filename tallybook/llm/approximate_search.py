"""Approximate nearest neighbours by inner product, with one small-world graph per shard and merged results."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists

from tallybook.llm.small_world import BATCH_SIZE, build_layers, search_layers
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

SHARD_ROWS = 8_192
# Maximum number of neighbours per node in each layer.
DEGREE = 32


def build_graph_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    beam: int = 64,
) -> DataFrame:
    """Build a graph index over the non-zero vectors from `select_valid_vectors`.

    The index is a table that can be persisted and searched later. It has one row per node: dimensions, shard, node,
    vec_ids (the ids in the shard that share this exact vector), vector and neighbours, a flat array of DEGREE node
    ids for each layer containing the node, bottom layer first.
    """
    valid_df = materialize(
        _nonzero_vectors(vectors, id_column, vector_column), "vectors"
    )
    num_shards = shard_count(valid_df.count(), shard_rows)
    sharded_df = valid_df.withColumn("shard", assign_shard(num_shards)).repartitionById(
        num_shards, "shard"
    )
    vector_type = valid_df.schema["vector"].dataType.simpleString()
    schema = f"dimensions int, shard int, node int, vec_ids array<bigint>, vector {vector_type}, neighbours array<int>"

    def build_graph(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, max(beam, DEGREE))

    return materialize(
        sharded_df.groupBy("dimensions", "shard").applyInArrow(build_graph, schema),
        "graph-index",
    )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int = 128,
    block_queries: int = QUERIES_PER_BLOCK,
    wave_growth: int = WAVE_GROWTH,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for up to `k` approximate nearest neighbours of each query.

    A wider `beam` improves recall. Scores are double-precision inner products of the original vectors, with ties
    broken by ascending vec_id. A query never matches its own id or vectors of a different dimension. Invalid and
    zero-vector queries return no rows, and an empty index gives an empty result.
    `wave_growth` controls how many hits are shuffled and does not affect the result.
    """
    query_df = materialize(
        _nonzero_vectors(queries, id_column, vector_column), "queries"
    )
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = ceil(query_df.count() / block_queries)
    search = partial(_search_shard, k=k, beam=max(beam, 2 * k + 2))

    def search_wave(routed_queries: DataFrame, fraction: float) -> DataFrame:
        return search_shards(
            index, routed_queries, ceil(num_blocks * fraction), search, "double"
        )

    # A score threshold filters hits but doesn't shorten graph traversal, so a single-shard first wave isn't worthwhile.
    return search_in_waves(
        query_df,
        search_wave,
        k,
        num_shards,
        first_wave=wave_growth,
        wave_growth=wave_growth,
    )


def _nonzero_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return select_valid_vectors(df, id_column, vector_column).filter(
        exists("vector", lambda component: component != 0)
    )


def _scale_to_float32(matrix: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to [-1, 1] so products can't overflow, then cast to float32, which is sufficient for graph traversal."""
    return (matrix / np.abs(matrix).max(axis=axis, keepdims=True)).astype(np.float32)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], lengths.cumsum()]).astype(np.int32), values
    )


def _build_shard(shard: pa.Table, beam: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    _, first_rows, inverse = np.unique(
        as_matrix(shard), axis=0, return_index=True, return_inverse=True
    )
    # Use a fixed seed so that task retries build the same graph.
    order = np.random.default_rng(0).permutation(len(first_rows))
    nodes = shard.take(first_rows[order])
    row_to_node = np.argsort(order)[inverse.ravel()]
    layers = build_layers(_scale_to_float32(as_matrix(nodes)), DEGREE, beam)[::-1]
    source_nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
    ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    neighbours = np.vstack(layers)[np.argsort(source_nodes, kind="stable")].ravel()
    return pa.table(
        {
            "dimensions": nodes["dimensions"],
            "shard": nodes["shard"],
            "node": np.arange(len(order), dtype=np.int32),
            "vec_ids": _to_list_array(ids, np.bincount(row_to_node)),
            "vector": nodes["vector"],
            "neighbours": _to_list_array(
                neighbours, np.bincount(source_nodes) * DEGREE
            ),
        }
    )


def _unpack_layers(nodes: pa.Table) -> list[np.ndarray]:
    neighbours = nodes["neighbours"].combine_chunks()
    adjacency = neighbours.flatten().to_numpy().reshape(-1, DEGREE)
    layer_counts = neighbours.value_lengths().to_numpy() // DEGREE
    offsets = layer_counts.cumsum() - layer_counts
    return [
        adjacency[offsets[layer_counts > level] + level]
        for level in reversed(range(layer_counts.max()))
    ]


def _search_shard(
    nodes: pa.Table, asked: pa.Table, k: int, beam: int
) -> tuple[np.ndarray, ...]:
    nodes = nodes.sort_by("node")
    asked = asked.sort_by("vec_id")
    vectors = as_matrix(nodes).astype(np.float64)
    queries = as_matrix(asked).astype(np.float64)
    graph_vectors = _scale_to_float32(vectors)
    layers = _unpack_layers(nodes)
    # Only the k smallest ids of a duplicated vector can be returned; keep one extra in case of a self-match.
    smallest_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
    hits, thresholds = [], get_score_thresholds(asked)
    for start in range(0, len(queries), BATCH_SIZE):
        batch = queries[start : start + BATCH_SIZE]
        batch_ids = asked["vec_id"][start : start + BATCH_SIZE].to_numpy()
        nearest, approx = search_layers(
            graph_vectors, layers, _scale_to_float32(batch, axis=1), beam
        )
        candidates = np.take_along_axis(
            nearest, np.argsort(-approx, axis=1, kind="stable")[:, : 2 * k + 2], axis=1
        )
        query_rows = np.nonzero(candidates >= 0)[0]
        candidates = candidates[candidates >= 0]
        scores = (vectors[candidates] * batch[query_rows]).sum(axis=1)
        keep_mask = ~(scores < thresholds[start + query_rows])
        query_rows = query_rows[keep_mask]
        candidates = candidates[keep_mask]
        scores = scores[keep_mask]

        id_lists = smallest_ids.take(candidates)
        ids = id_lists.flatten().to_numpy()
        id_counts = id_lists.value_lengths().to_numpy()
        query_ids = np.repeat(batch_ids[query_rows], id_counts)
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((ids, -scores, query_ids))
        order = order[ids[order] != query_ids[order]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
        hits.append((query_ids[top_k], ids[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*hits)))
