"""Tests for language identification: the n-gram kernel, edge cases and held-out accuracy."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallybook.llm.language_id import (
    fit_language_model,
    identify_language,
    iter_ngram_matrices,
)
from tallybook.llm.queries import document_languages
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows_equal

EXAMPLES = [
    ("en", "the weather is nice and the children are playing outside"),
    ("en", "this is what they thought about the whole thing"),
    ("de", "das wetter ist schön und die kinder spielen draußen"),
    ("de", "ich weiß nicht was sie sich dabei gedacht haben"),
    ("uk", "погода гарна і діти граються надворі"),
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(None, "no label"), ("xx", None), ("xx", "12 34"), EXAMPLES[0]]
    return fit_language_model(
        with_conflicting_columns(
            spark.createDataFrame(EXAMPLES + ignored_rows, "lang string, text string")
        )
    )


def extract_ngrams(text):
    padded = f" {text.lower()} "
    return {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)}


def ngram_cosine_similarity(left, right):
    return (
        len(extract_ngrams(left) & extract_ngrams(right))
        / (len(extract_ngrams(left)) * len(extract_ngrams(right))) ** 0.5
    )


def test_dot_product_of_binary_features_counts_shared_ngrams():
    texts = ["Banana", "bandana", ""]
    [matrix] = iter_ngram_matrices(texts, 4)
    assert (matrix @ matrix.T).tolist() == [
        [len(extract_ngrams(a) & extract_ngrams(b)) for b in texts] for a in texts
    ]


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    labels, texts = zip(*EXAMPLES)
    gram = np.array([[ngram_cosine_similarity(a, b) for b in texts] for a in texts])
    coefficients = np.linalg.solve(
        gram + 0.01 * np.eye(len(texts)), np.equal(labels, "de")
    )
    query = "die kinder haben nicht gespielt"
    assert model.predict([query]) == [
        (
            "de",
            pytest.approx(
                [ngram_cosine_similarity(query, text) for text in texts] @ coefficients,
                abs=0.02,
            ),
        )
    ]


def test_handles_edge_case_rows(spark, model):
    digit_prefixed_text = "1 " * 1_500_000 + "діти надворі"
    texts = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        *[(None, "they are outside")] * 2,
        (4, digit_prefixed_text),
    ]
    predictions = with_conflicting_columns(documents(spark, texts)).select(
        "doc_id", identify_language("text", model).alias("guess")
    )
    expected = [
        (1, "und", False),
        (2, "und", False),
        (3, "und", False),
        *[(None, "en", True)] * 2,
        (4, "uk", True),
    ]
    assert model.languages == ("de", "en", "uk")
    assert_rows_equal(
        predictions.select("doc_id", "guess.lang", col("guess.score") > 0), expected
    )


def test_tie_resolves_to_first_language(model):
    tied_model = type(model)(
        ("aa", "bb"), np.ones((len(model.weights), 2), np.float32), 4
    )
    assert tied_model.predict(["x"]) == [("aa", 1.0)]


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert (
        model.predict(["words"]) == [("und", 0.0)]
        and empty_df.select(identify_language("text", model)).isEmpty()
    )


def test_held_out_accuracy_with_masked_labels(spark, large_dir, tmp_path):
    docs = pd.read_parquet(f"{large_dir}/documents.parquet")
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1)
    docs.assign(lang=docs.lang.mask(held_out, "hidden")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result = docs.merge(
        document_languages(spark, str(tmp_path)).toPandas(), on="doc_id", validate="1:1"
    )
    assert (
        result.held_out.tolist() == held_out.tolist()
        and result.score.between(0, 1).all()
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.99


def test_supports_300_languages(spark):
    # Each synthetic language has its own disjoint four-letter alphabet.
    alphabets = {
        f"lang{i}": [chr(0x4E00 + 4 * i + offset) for offset in range(4)]
        for i in range(300)
    }
    texts = [
        (lang, "".join(random.Random(seed).choices(alphabet, k=80)))
        for seed in range(3)
        for lang, alphabet in alphabets.items()
    ]
    model = fit_language_model(
        spark.createDataFrame(texts[300:], "lang string, text string")
    )
    assert [
        lang for lang, _ in model.predict([text for _, text in texts[:300]])
    ] == list(alphabets)
