"""Tests for the corpus pipeline stages. The toxic text and credentials in the test data are synthetic."""

from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from tallybook.llm.credentials import MASK
from tallybook.llm.queries import VOCABULARY_FILE
from tallybook.llm.tokenization import decode_tokens
from tallybook.llm.vocabulary import Vocabulary
from tallybook.storage import materialize
from tests.llm.corpus import (
    documents,
    replace_words,
    make_unique_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, inject_failure


def stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, data_dir), name)
    return results


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    original = make_unique_words("original", 200)
    edge_case_rows = [
        (1, original),
        (1, original),
        (2, replace_words(original, {50})),
        (3, "You stupid idiot, you pathetic moron."),
        (4, "log in with password=k9Vq2xTz71 please"),
        (5, None),
        (6, ""),
        (None, "a row without an id"),
    ]
    filler_rows = [
        (doc_id, make_unique_words(doc_id, 100)) for doc_id in range(10, 90)
    ] + [(90, make_unique_words("long", 20_000))]
    docs = with_conflicting_columns(
        documents(
            spark,
            edge_case_rows + filler_rows,
            [None] * len(edge_case_rows) + ["hot"] * len(filler_rows),
        )
    )
    results = stage_results(spark, docs, sample_dir)

    assert all(result.columns == docs.columns for result in list(results.values())[:-1])
    assert ids(docs) - ids(results["toxicity"]) == {3: 1}
    assert ids(results["toxicity"]) - ids(results["near_duplicates"]) == {1: 1, 2: 1}
    masked_df = results["secrets"].exceptAll(results["near_duplicates"])
    assert ids(results["secrets"]) == ids(results["near_duplicates"])
    assert_rows_equal(
        masked_df.select("doc_id", "text", "n_chars"),
        [(4, f"log in with {MASK} please", 27)],
    )
    sample_counts = ids(results["mixing"])
    assert (
        min(sample_counts[1], sample_counts[4], sample_counts[None]) > 1
        and sample_counts[5] == sample_counts[6] == 0
    )
    assert all(sample_counts[doc_id] <= 1 for doc_id, _ in filler_rows)
    decoded = decode_tokens("token_ids", Vocabulary.from_file(VOCABULARY_FILE)).cast(
        "string"
    )
    assert_rows_equal(
        results["tokenization"].select("doc_id", decoded),
        results["mixing"].select("doc_id", "text"),
    )


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, large_dir, tmp_path, monkeypatch
):
    first_stage = Mock(return_value=documents(spark, ["kept"]))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", first_stage), ("last", lambda _, docs, __: inject_failure(docs))],
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    corpus_pipeline.STAGES[-1] = ("last", corpus_pipeline.tokenize)
    assert (
        ids(corpus_pipeline.run(spark, sample_dir, str(tmp_path))) == {0: 1}
        and first_stage.call_count == 1
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, large_dir, str(tmp_path))


def test_drops_toxic_sample_documents_and_keeps_most_others(spark, large_dir):
    retained_ids = ids(corpus_pipeline.run(spark, large_dir).where("n_tokens > 0"))
    labels = spark.read.parquet(f"{large_dir}/labels.parquet").toPandas()
    retention_rates = labels.doc_id.isin(retained_ids).groupby(labels.toxic).mean()
    assert retention_rates[1] == pytest.approx(0, abs=0.06) and retention_rates[0] > 0.8
