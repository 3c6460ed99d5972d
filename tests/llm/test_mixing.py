"""Tests for temperature-based source mixing: weights meet their targets and samples follow the weights."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tallybook.llm.mixing import MixtureConfig, mix_sources, mixing_schedule
from tallybook.llm.queries import document_mixture
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows_equal

SOURCES = ["hot"] * 1_500 + ["middle"] * 400 + [""] * 70 + [None] * 30
LENGTHS = [1 + i * 7 % 20 for i in range(len(SOURCES))]
TOKENS_BY_SOURCE = Counter(
    source for source, length in zip(SOURCES, LENGTHS) for _ in range(length)
)


@pytest.fixture
def docs(as_if_large):
    return with_conflicting_columns(
        documents(as_if_large, [["word"] * length for length in LENGTHS], SOURCES)
    )


def entropy(sizes):
    probabilities = np.array(list(sizes)) / sum(sizes)
    return -(probabilities * np.log(probabilities)).sum()


def test_weights_reach_target_entropy_and_samples_fill_quotas(docs):
    samples = mixing_schedule(
        docs, MixtureConfig(evenness=0.5, max_epochs=50, budget=0.8, block_tokens=100)
    ).collect()
    weights, [exponent] = {row.source: row.weight for row in samples}, {
        row.exponent for row in samples
    }
    total = sum(size**exponent for size in TOKENS_BY_SOURCE.values())
    assert weights == pytest.approx(
        {source: size**exponent / total for source, size in TOKENS_BY_SOURCE.items()}
    )
    assert (
        0
        <= entropy(weights.values())
        - (entropy(TOKENS_BY_SOURCE.values()) + np.log(4)) / 2
        < 1e-4
    )

    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    sample_counts = Counter(row.doc_id for row in samples)
    for source, weight in weights.items():
        sampled_tokens = sum(row.n_tokens for row in samples if row.source == source)
        assert (
            abs(sampled_tokens - weight * 0.8 * sum(LENGTHS)) <= max(LENGTHS) / 2 + 0.5
        )
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, doc_source in enumerate(SOURCES)
                    if doc_source == source
                ]
            )
            <= 1
        )
    first_half = Counter(
        row.source for row in samples if row.position < 0.5 for _ in range(row.n_tokens)
    )
    assert first_half["hot"] / first_half.total() == pytest.approx(
        weights["hot"], abs=0.1
    )


def test_samples_match_scanning_each_permuted_source_up_to_quota(docs):
    samples = mixing_schedule(
        docs, MixtureConfig(budget=1.5, block_tokens=100)
    ).collect()
    expected = []
    for source, weight in {row.source: row.weight for row in samples}.items():
        epochs, remaining_tokens = divmod(
            round(weight * 1.5 * sum(LENGTHS)), TOKENS_BY_SOURCE[source]
        )
        rank = xxhash64(lit(0), "doc_id")
        source_key = lit("" if source is None else f"={source}")
        block = xxhash64(
            lit(0),
            source_key,
            lit(epochs).cast("bigint"),
            pmod(rank, lit(-(-TOKENS_BY_SOURCE[source] // 100))),
        )
        for *_, doc_id in sorted(
            docs.filter(docs.source.eqNullSafe(source))
            .select(block, rank, "doc_id")
            .collect()
        ):
            expected += [
                (doc_id, epoch)
                for epoch in range(epochs + (LENGTHS[doc_id] / 2 <= remaining_tokens))
            ]
            remaining_tokens -= LENGTHS[doc_id]
    assert_rows_equal([(row.doc_id, row.epoch) for row in samples], expected)


def test_max_epochs_overrides_target_entropy(docs):
    weights = dict(
        mixing_schedule(docs, MixtureConfig(evenness=1, max_epochs=2))
        .select("source", "weight")
        .collect()
    )
    assert (
        1.999
        < max(
            weight * sum(LENGTHS) / TOKENS_BY_SOURCE[source]
            for source, weight in weights.items()
        )
        <= 2
    )


def test_mixed_rows_match_schedule_regardless_of_partitioning(docs):
    mixed_df = mix_sources(docs.repartition(5), MixtureConfig(block_tokens=500))
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df.select("doc_id"),
        mixing_schedule(docs, MixtureConfig(block_tokens=500)).select("doc_id"),
    )
    assert (
        not mix_sources(docs, MixtureConfig(block_tokens=500, seed=1))
        .exceptAll(mixed_df)
        .isEmpty()
    )


def test_proportional_mix_samples_edge_case_rows_once_per_epoch(spark):
    non_empty_rows = [(1, "a b"), (1, "a b"), (None, "c"), (2, "long " * 300_000)]
    docs = documents(
        spark, [*non_empty_rows, (3, None), (4, " \n")], ["x", "x", None, "y", "z", "z"]
    )
    assert_rows_equal(
        mix_sources(docs, MixtureConfig(evenness=0, budget=2)).select("doc_id", "text"),
        non_empty_rows * 2,
    )


def test_sources_with_equal_precomputed_token_counts_are_unchanged(spark):
    docs = documents(spark, ["a b c", "abcde"], ["x", "y"])
    assert_rows_equal(mix_sources(docs, MixtureConfig(tokens_column="n_chars")), docs)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert mixing_schedule(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        MixtureConfig(budget=5, max_epochs=4)


def test_sample_mixture_preserves_corpus_token_count(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("text").collect()
    )
    sampled_tokens = (
        document_mixture(spark, sample_dir).agg(F.sum("n_tokens")).first()[0]
    )
    assert sampled_tokens == pytest.approx(
        sum(len(row.text.split()) for row in rows), rel=0.02
    )
