"""Tests for exact and approximate vector search against a brute-force reference."""

import numpy as np
import pandas as pd
import pytest

from tallybook.llm import approximate_search, exact_search
from tallybook.llm.approximate_search import (
    DEGREE,
    build_graph_index,
    search_graph_index,
)
from tallybook.llm.ball_tree import build_ball_tree, search_ball_tree
from tallybook.llm.exact_search import exact_top_k
from tallybook.llm.queries import (
    approximate_embedding_neighbours,
    exact_embedding_neighbours,
)
from tallybook.llm.vector_shards import recall, search_shards
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, rows

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    (100, None),
    (200, [1.0, None]),
    (300, [NAN, 1.0]),
    (400, [-INFINITY, 1.0]),
    (500, []),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(vectors: dict, query_ids, k):
    hits = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        scores = (
            (np.array(list(candidates.values())) * query).sum(axis=1).tolist()
            if candidates
            else []
        )
        top_k = sorted(zip(candidates, scores), key=lambda hit: (-hit[1], hit[0]))[:k]
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return hits


def make_embeddings_df(spark, vectors, element_type="double"):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(vectors), f"vec_id bigint, embedding array<{element_type}>"
        ).coalesce(3)
    )


def load_sample_vectors(data_dir):
    table = pd.read_parquet(f"{data_dir}/embeddings.parquet")
    return {
        vec_id: vector.astype(float)
        for vec_id, vector in zip(table.vec_id, table.embedding)
    }


def capture_search_batches(monkeypatch, module):
    """Patch the module's `search_shards` and return a list that collects the hits from each shard batch."""
    batches = []

    def search_shards_spy(*args):
        batches.append(search_shards(*args))
        return batches[-1]

    monkeypatch.setattr(module, "search_shards", search_shards_spy)
    return batches


class TestExact:
    def test_matches_brute_force_on_sample_embeddings(self, spark, large_dir):
        vectors = {
            vec_id: np.floor(256 * vector).astype(int)
            for vec_id, vector in load_sample_vectors(large_dir).items()
        }
        expected = brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
        )
        assert_rows_equal(exact_embedding_neighbours(spark, large_dir), expected)

    @pytest.mark.parametrize("growth", [3, 16])
    def test_ties_and_duplicate_vectors_across_shards_batches_and_query_blocks(
        self, as_if_large, growth
    ):
        matrix = np.random.default_rng(0).integers(-2, 3, (3_000, 4))
        matrix[::3] = [2, 1, 0, 0]
        vectors = dict(enumerate(matrix.tolist(), -500))
        df = make_embeddings_df(as_if_large, vectors.items(), "int")
        actual = exact_top_k(
            df,
            df.where("vec_id % 25 = 0"),
            7,
            shard_rows=400,
            block_queries=50,
            wave_growth=growth,
        )
        assert_rows_equal(actual, brute_force_top_k(vectors, range(-500, 2_500, 25), 7))

    def test_rising_score_threshold_prunes_hits_in_later_batches(
        self, spark, monkeypatch
    ):
        batches = capture_search_batches(monkeypatch, exact_search)
        vectors = dict(
            enumerate(np.random.default_rng(0).integers(-99, 100, (3_200, 8)).tolist())
        )
        df = make_embeddings_df(spark, vectors.items(), "int")
        query_ids = range(0, 3_200, 50)
        k = 5
        actual = exact_top_k(
            df, df.where("vec_id % 50 = 0"), k, shard_rows=50, wave_growth=4
        )
        assert_rows_equal(actual, brute_force_top_k(vectors, query_ids, k))
        # With a threshold from just one shard, each of the last batch's 48 shards would return about k hits per query.
        assert len(batches) == 4 and batches[-1].count() < 5 * k * len(query_ids)

    def test_scores_beyond_double_precision_stay_exact(self, spark):
        vectors = {0: [2**30, 1], 1: [2**30, 2], 2: [2**30, 3]}
        df = make_embeddings_df(spark, vectors.items(), "bigint")
        assert_rows_equal(
            exact_top_k(df, df, 1), brute_force_top_k(vectors, vectors, 1)
        )

    def test_handles_edge_case_rows_and_fewer_than_k_candidates(self, spark, tmp_path):
        valid_vectors = {
            0: [1.0, -0.001],
            1: [0.0, 0.0],
            2: [0.5, 2.0],
            50: [1.0, 1.0, 1.0],
        }
        df = make_embeddings_df(
            spark, [*valid_vectors.items(), *INVALID_VECTORS, (2, [0.5, 2.0])], "float"
        )
        df.write.parquet(f"{tmp_path}/embeddings.parquet")
        assert_rows_equal(
            exact_embedding_neighbours(spark, str(tmp_path)),
            [(0, 1, 2, 256 * 128 - 512), (0, 2, 1, 0)],
        )

    def test_empty_table_returns_no_hits(self, spark):
        assert exact_top_k(
            make_embeddings_df(spark, []), make_embeddings_df(spark, [(1, [1.0])]), 3
        ).isEmpty()

    def test_bounds_and_shared_threshold_prune_most_dot_products_on_clustered_vectors(
        self,
    ):
        rng = np.random.default_rng(0)
        vectors = np.repeat(rng.normal(size=(32, 16)), 256, axis=0) + rng.normal(
            0, 0.02, (8_192, 16)
        )
        root = build_ball_tree(vectors, np.arange(8_192))
        queries = vectors[::128]
        no_exclusions = np.full(64, -1)
        baseline = search_ball_tree(
            root, vectors, queries, 3, np.full(64, -np.inf), no_exclusions
        )
        assert (baseline.rows == np.argsort(-queries @ vectors.T, axis=1)[:, :3]).all()
        with_threshold = search_ball_tree(
            root, vectors, queries, 3, baseline.scores[:, -1] - 1e-9, no_exclusions
        )
        assert (
            with_threshold.rows == baseline.rows
        ).all() and with_threshold.scored < baseline.scored < 0.3 * 64 * 8_192


class TestApproximate:
    def test_recall_and_exact_scores_on_sample_embeddings(self, spark, large_dir):
        vectors = load_sample_vectors(large_dir)
        expected = brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        actual = rows(approximate_embedding_neighbours(spark, large_dir))
        assert [hit[:2] for hit in actual] == [hit[:2] for hit in sorted(expected)]
        assert all(
            abs(score - vectors[query_id] @ vectors[neighbour_id]) < 1e-14
            for query_id, _, neighbour_id, score in actual
        )
        assert len(
            {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
        ) > 0.98 * len(expected)

    def test_recall_with_varying_norms_duplicate_vectors_and_dense_cluster(
        self, as_if_large, tmp_path
    ):
        rng = np.random.default_rng(0)
        matrix = rng.normal(size=(12_000, 32)) * rng.uniform(0.5, 2, (12_000, 1))
        matrix[::3], matrix[1::9] = matrix[0], matrix[1] + rng.normal(
            0, 0.01, (1_334, 32)
        )
        df = make_embeddings_df(as_if_large, enumerate(matrix.tolist()))
        build_graph_index(df).write.parquet(str(tmp_path / "index"))
        index = as_if_large.read.parquet(str(tmp_path / "index"))
        queries = df.where("vec_id % 40 = 0")
        assert_rows_equal(index.selectExpr("explode(vec_ids)"), df.select("vec_id"))
        assert {row[0] for row in index.selectExpr("size(neighbours)").collect()} == {
            DEGREE,
            2 * DEGREE,
            3 * DEGREE,
        }
        assert (
            recall(
                search_graph_index(index, queries, 10, block_queries=200),
                exact_top_k(df, queries, 10),
            )
            > 0.95
        )

    def test_batching_prunes_hits_without_changing_results_even_with_ties(
        self, spark, monkeypatch
    ):
        df = make_embeddings_df(
            spark,
            enumerate(np.random.default_rng(0).integers(-9, 10, (3_200, 6)).tolist()),
            "int",
        )
        index = build_graph_index(df, shard_rows=200)
        queries = df.where("vec_id % 50 = 0")
        batches = capture_search_batches(monkeypatch, approximate_search)
        single_batch_result = search_graph_index(index, queries, 5, wave_growth=16)
        assert_rows_equal(
            search_graph_index(index, queries, 5, wave_growth=2), single_batch_result
        )
        single_batch_count, *multi_batch_counts = (hits.count() for hits in batches)
        assert (
            len(multi_batch_counts) == 4
            and sum(multi_batch_counts) < 0.4 * single_batch_count
        )

    def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(self, spark):
        valid_vectors = {
            0: [1.0, -1.0],
            1: [1e30, 1e-30],
            2: [0.5, 2.0],
            3: [0.5, 2.0],
            4: [-1.0, 0.0],
            5: [1.0, 1.0, 1.0],
        }
        df = make_embeddings_df(
            spark,
            [
                *valid_vectors.items(),
                *INVALID_VECTORS,
                (6, [0.0, -0.0]),
                (2, [0.5, 2.0]),
            ],
        )
        assert_rows_equal(
            search_graph_index(build_graph_index(df), df, 20),
            brute_force_top_k(valid_vectors, valid_vectors, 20),
        )

    def test_empty_table_returns_no_hits(self, spark):
        assert search_graph_index(
            build_graph_index(make_embeddings_df(spark, [])),
            make_embeddings_df(spark, [(1, [1.0])]),
            3,
        ).isEmpty()
