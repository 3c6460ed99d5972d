"""Language identification by kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share,
normalized to 1 for identical texts. N-grams are hashed to the columns of a binary matrix, so a batch of kernel values
takes one matrix product. The Nyström method expresses each language's one-vs-rest regression in terms of kernel
values against a few landmark texts, so training only sums a landmarks-by-landmarks matrix over the examples.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tallybook.llm.batches import map_rows, map_texts, iter_row_chunks, sanitize_text
from tallybook.llm.ids import hashed_fraction
from tallybook.operators.joins import lookup_join
from tallybook.operators.ordering import top_rows_per_group
from tallybook.storage import Materializer, scratch_space

UNDETERMINED = "und"

_COLUMN_BITS = 16
_TEXT_BATCH_SIZE = 32
_TRAINING_TASKS = 8
# 2**32 divided by the golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def iter_ngram_matrices(
    texts: Sequence[str], longest_ngram: int
) -> Iterator[np.ndarray]:
    """Yield a binary feature matrix per batch, with a row per text and a column per hashed n-gram.

    The matrices share one buffer, so each is overwritten by the next.
    """
    buffer = np.empty((_TEXT_BATCH_SIZE, 2**_COLUMN_BITS), np.float32)
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = buffer[: len(texts) - start]
        batch.fill(0)
        for row, text in zip(batch, texts[start : start + _TEXT_BATCH_SIZE]):
            code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
            hashes = np.ones(len(code_points), np.uint32)
            for offset in range(min(longest_ngram, len(code_points))):
                hashes = (
                    hashes[: len(code_points) - offset] + code_points[offset:]
                ) * _HASH_MULTIPLIER
                row[(hashes >> (32 - _COLUMN_BITS)).astype(np.intp)] = 1
        yield batch


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language identification model.

    `weights` is the landmark matrix times the regression coefficients, so scoring takes a single matrix product.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_ngram: int

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the top-scoring language for each text, with its regression score clipped to [0, 1]."""
        if not self.languages or not texts:
            return [(UNDETERMINED, 0.0)] * len(texts)
        batches = iter_ngram_matrices(texts, self.longest_ngram)
        raw_scores = np.concatenate(
            [
                batch @ self.weights / np.sqrt(batch.sum(axis=1))[:, None]
                for batch in batches
            ]
        )
        best_indices = raw_scores.argmax(axis=1).tolist()
        scores = raw_scores.max(axis=1).clip(0, 1).astype(float).round(4).tolist()
        return [
            (
                (self.languages[language_index], score)
                if _has_letter(text)
                else (UNDETERMINED, 0.0)
            )
            for text, language_index, score in zip(texts, best_indices, scores)
        ]


def identify_language(text_column: str, model: LanguageModel) -> Column:
    """Return a struct column of lang and score (0 to 1), computed on each full text without truncation.

    A text that is null or has no letters gets "und" and 0, as does every text if the model had no training examples.
    Ties go to the language that sorts first, and duplicate rows get identical results.
    """
    return map_texts(text_column, model.predict, "lang string, score double")


def fit_language_model(
    examples_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    examples_per_language: int = 3_000,
    num_landmarks: int = 384,
    longest_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on the distinct texts that contain a letter and have a non-null language label.

    Texts are downsampled by hash, at a rate that keeps at most `examples_per_language` per language on average.
    `num_landmarks` is split evenly across the languages, with at least one landmark each.
    Any number of languages is supported, but each adds 256 KB to the model, which is sent to every executor.
    """
    labeled_df = examples_df.select(
        col(language_column).alias("lang"), sanitize_text(text_column).alias("text")
    )
    labeled_df = labeled_df.filter(col("lang").isNotNull())
    with scratch_space(examples_df.sparkSession, "language-model") as store:
        sample_df = store(_sample_examples(labeled_df, examples_per_language, store))
        languages = tuple(
            sorted(row.lang for row in sample_df.select("lang").distinct().collect())
        )
        weights = np.zeros((2**_COLUMN_BITS, len(languages)), np.float32)
        if languages:
            columns, basis = _build_landmark_basis(
                sample_df, max(num_landmarks // len(languages), 1), longest_ngram
            )
            gram, targets = _normal_equations(
                sample_df, languages, columns, basis, longest_ngram
            )
            coefficients = np.linalg.lstsq(
                gram + ridge * (basis.T @ basis), targets, rcond=1e-11
            )[0]
            weights[columns] = basis @ coefficients.astype(np.float32)
    return LanguageModel(languages, weights, longest_ngram)


def _sample_examples(
    labeled_df: DataFrame, per_language: int, store: Materializer
) -> DataFrame:
    with_counts_df = lookup_join(
        labeled_df, store(labeled_df.groupBy("lang").count()), "lang"
    )
    sample_df = with_counts_df.filter(
        hashed_fraction("text") < per_language / col("count")
    ).drop("count")
    return sample_df.filter(col("text").rlike(r"\p{L}")).distinct()


def _build_landmark_basis(
    sample_df: DataFrame, per_language: int, longest_ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of n-gram columns present in any landmark, and the normalized columns-by-landmarks matrix."""

    def pack_features(texts: list[str]) -> list[bytes]:
        return [
            np.packbits(row > 0).tobytes()
            for batch in iter_ngram_matrices(texts, longest_ngram)
            for row in batch
        ]

    landmarks_df = top_rows_per_group(
        sample_df, ["lang"], [xxhash64("text")], per_language
    )
    rows = sorted(
        bytes(row[0])
        for row in landmarks_df.select(
            map_texts("text", pack_features, "binary")
        ).collect()
    )
    features = np.unpackbits(np.frombuffer(b"".join(rows), np.uint8)).reshape(
        len(rows), -1
    )
    columns = np.flatnonzero(features.any(axis=0))
    return columns, features[:, columns].T / np.sqrt(
        features.sum(axis=1), dtype=np.float32
    )


def _normal_equations(
    sample_df: DataFrame,
    languages: Sequence[str],
    columns: np.ndarray,
    basis: np.ndarray,
    longest_ngram: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K is the examples-by-landmarks kernel matrix and Y holds one-hot language labels."""
    num_landmarks = basis.shape[1]
    scales = basis.max(axis=0)
    packed_basis = np.packbits(basis > 0, axis=1)

    def sum_products(rows: Iterator[tuple]) -> Iterator[tuple]:
        landmarks = np.unpackbits(packed_basis, axis=1, count=num_landmarks) * scales
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for chunk in iter_row_chunks(rows):
            labels, texts = zip(*chunk)
            batches = iter_ngram_matrices(texts, longest_ngram)
            values = [
                batch.take(columns, axis=1)
                @ landmarks
                / np.sqrt(batch.sum(axis=1))[:, None]
                for batch in batches
            ]
            kernel = np.concatenate(values, dtype=np.float64)
            sums += kernel.T @ np.hstack([kernel, np.equal.outer(labels, languages)])
        yield (sums.tobytes(),)

    partial_sums = map_rows(
        sample_df.select("lang", "text").repartition(_TRAINING_TASKS),
        sum_products,
        "sums binary",
    ).collect()
    sums = sum(
        np.frombuffer(row.sums).reshape(num_landmarks, -1) for row in partial_sums
    )
    return sums[:, :num_landmarks], sums[:, num_landmarks:]
