"""Learn a toxicity model's lexicon and weights from labelled documents."""

from collections import Counter
from collections.abc import Sequence
from math import exp, log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from tallybook.llm.batches import map_texts, sanitize_text
from tallybook.llm.ids import hashed_fraction, keep_ids
from tallybook.llm.lexicon import WORD, FuzzyLexicon
from tallybook.llm.minhash import sketch
from tallybook.llm.spelling import normalize_spelling
from tallybook.llm.toxicity import (
    ADDRESSED,
    DEFAULT_WEIGHTS,
    INSULTS,
    HARMLESS_LOOKALIKES,
    ToxicityModel,
    extract_features,
    weight_hits_by_context,
    sigmoid,
)
from tallybook.storage import Materializer, scratch_space

# A word joins the lexicon if at least this share of the texts containing it are toxic, subject to FDR control.
MIN_PRECISION = 0.75
FALSE_DISCOVERY_RATE = 0.1
# An insult is allowlisted if it occurs in this many more clean texts than toxic ones. A lookalike needs a margin of 1.
CLEAN_MARGIN = 5
# Without labels, a lookalike is allowlisted if this many texts contain it and most show no other sign of abuse.
# It must also make up this share of all lookalike occurrences, which caps the model at a million such words.
ORDINARY_TEXTS, ORDINARY_SHARE = 5, 1e-6

_FAMILY_SIGNATURE_LENGTH = 4
_NEWTON_STEPS = 30


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents that `labels` marks as toxic (1) or clean (0); null labels and ids are ignored.

    Ids are sampled by hash, at a rate that caps the expected sample size at `max_examples`.
    An id with conflicting labels counts as toxic. All texts, labelled or not, are used to find harmless lookalikes of
    the lexicon terms. If there are no texts, the default model is returned.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    valid_labels = labels.select(
        col(id_column).alias("doc_id"), col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    with scratch_space(docs.sparkSession, "toxicity-model") as store:
        sampled_labels = valid_labels.filter(
            hashed_fraction("doc_id") * valid_labels.count() < max_examples
        )
        sampled_labels = store(
            sampled_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        examples = _drop_near_duplicates(
            store(
                keep_ids(texts, sampled_labels, "doc_id")
                .distinct()
                .join(sampled_labels, "doc_id")
            ),
            store,
        )

        is_toxic = col("toxic")
        words = map_texts("text", _distinct_words, "array<string>")
        occurrences = examples.select(is_toxic, explode(words).alias("word"))
        word_counts = store(
            occurrences.groupBy("word").agg(
                count_if(is_toxic).alias("toxic"), F.count("*").alias("texts")
            )
        )

        terms = tuple(sorted({*INSULTS, *_select_significant_words(word_counts)}))
        margins = _compute_clean_margins(word_counts, terms)
        lookalikes = _find_harmless_lookalikes(texts, terms, store)
        # Avoid label leakage when fitting weights: a text must not allowlist its own words, since unseen texts can't.
        training_allowlist = lookalikes.union(
            word for word, margin in margins.items() if margin > 1
        )
        return ToxicityModel(
            terms,
            lookalikes.union(margins),
            _fit_weights(examples, terms, training_allowlist),
        )


def _distinct_words(texts: Sequence[str]) -> list[list[str]]:
    return [list(set(WORD.findall(normalize_spelling(text)))) for text in texts]


def _drop_near_duplicates(examples: DataFrame, store: Materializer) -> DataFrame:
    """Deduplicate with MinHash LSH, so that the rare words of a much-copied toxic text don't all look like terms."""
    signature = map_texts(
        "text",
        lambda texts: [
            text_sketch[2] for text_sketch in sketch(texts, 3, _FAMILY_SIGNATURE_LENGTH)
        ],
        "array<bigint>",
    )
    candidates = examples.select("doc_id", "toxic", signature.alias("tokens"))
    for band_start in range(_FAMILY_SIGNATURE_LENGTH):
        band_key = [
            col("tokens")[i % _FAMILY_SIGNATURE_LENGTH]
            for i in (band_start, band_start + 1)
        ]
        candidates = candidates.groupBy("toxic", *band_key).agg(
            F.min(struct("doc_id", "tokens")).alias("first")
        )
        candidates = candidates.select("first.*", "toxic")
    return keep_ids(examples, store(candidates.select("doc_id")), "doc_id")


def _binomial_tail_bound(n_toxic: int, texts: int, base_rate: float) -> float:
    """Return the Chernoff bound on the binomial upper tail, which is exact when all texts are toxic."""
    if n_toxic <= base_rate * texts:
        return 1.0
    outcomes = (n_toxic, base_rate), (texts - n_toxic, 1 - base_rate)
    return exp(
        sum(
            count * log(probability * texts / count)
            for count, probability in outcomes
            if count
        )
    )


def _select_significant_words(word_counts: DataFrame) -> list[str]:
    """Select words significantly associated with toxic texts, controlling the FDR for each document frequency."""
    histogram = word_counts.groupBy("texts", "toxic").count().collect()
    total_occurrences = sum(doc_freq * n_words for doc_freq, _, n_words in histogram)
    base_rate = (sum(n_toxic * n_words for _, n_toxic, n_words in histogram) + 1) / (
        total_occurrences + 2
    )
    words_per_freq = Counter()
    cumulative_words = Counter()
    thresholds = {}
    for doc_freq, _, n_words in histogram:
        words_per_freq[doc_freq] += n_words
    for doc_freq, n_toxic, n_words in sorted(histogram, reverse=True):
        cumulative_words[doc_freq] += n_words
        expected_false_positives = words_per_freq[doc_freq] * _binomial_tail_bound(
            n_toxic, doc_freq, base_rate
        )
        if (
            n_toxic >= max(MIN_PRECISION * doc_freq, 2)
            and expected_false_positives
            <= FALSE_DISCOVERY_RATE * cumulative_words[doc_freq]
        ):
            thresholds[doc_freq] = n_toxic
    if not thresholds:
        return []
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<bigint>"), lit(list(thresholds.values()))
    )
    significant_words = word_counts.filter(
        col("toxic") >= try_element_at(threshold_map, col("texts"))
    )
    return [row.word for row in significant_words.collect()]


def _compute_clean_margins(
    word_counts: DataFrame, terms: Sequence[str]
) -> dict[str, int]:
    """Map each harmless sampled word that matches the lexicon to its margin: clean texts minus toxic texts."""
    lexicon = FuzzyLexicon(terms)

    def get_edit_distances(words: list[str]) -> list[int | None]:
        distances = {hit.text: hit.edits for hit in lexicon.scan(words)[0]}
        return [distances.get(i) for i in range(len(words))]

    margins = word_counts.select(
        "word", (col("texts") - 2 * col("toxic")).alias("margin")
    ).filter(col("margin") > 0)
    min_edits = when(col("margin") >= CLEAN_MARGIN, 0).otherwise(1)
    return dict(
        margins.filter(
            map_texts("word", get_edit_distances, "int") >= min_edits
        ).collect()
    )


def _find_harmless_lookalikes(
    texts: DataFrame, terms: Sequence[str], store: Materializer
) -> frozenset[str]:
    """Extend the default lookalikes with frequent ones that mostly occur without direct address or an exact match."""
    lexicon = FuzzyLexicon(terms)
    allowlist = HARMLESS_LOOKALIKES.difference(terms)

    def extract_lookalikes(texts: list[str]) -> list[list[tuple[str, bool]]]:
        texts = [normalize_spelling(text) for text in texts]
        hits = lexicon.scan(texts)[0]
        lookalikes = [{} for _ in texts]
        exact_match_texts = {hit.text for hit in hits if not hit.edits}
        for (text_index, start, end, edits), weight in weight_hits_by_context(
            texts, hits, allowlist
        ):
            if edits and (word := texts[text_index][start:end]).isalpha():
                lookalikes[text_index][word] = (
                    lookalikes[text_index].get(word)
                    or text_index in exact_match_texts
                    or weight == ADDRESSED
                )
        return [list(text_lookalikes.items()) for text_lookalikes in lookalikes]

    occurrences = texts.select(
        inline(
            map_texts(
                "text",
                extract_lookalikes,
                "array<struct<word: string, abusive: boolean>>",
            )
        )
    )
    word_counts = store(
        occurrences.groupBy("word").agg(
            F.count("*").alias("texts"), count_if("abusive").alias("abusive")
        )
    )
    min_doc_freq = max(
        ORDINARY_TEXTS,
        ORDINARY_SHARE * (word_counts.agg(F.sum("texts")).first()[0] or 0),
    )
    harmless_words = word_counts.filter(
        (col("texts") >= min_doc_freq) & (col("abusive") < col("texts") / 2)
    )
    return allowlist.union(row.word for row in harmless_words.collect())


def _fit_weights(
    examples: DataFrame, terms: Sequence[str], allowlist: frozenset[str]
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, with L2 regularization towards the default weights."""
    lexicon = FuzzyLexicon(terms)
    feature_column = map_texts(
        "text",
        lambda texts: extract_features(texts, lexicon, allowlist).tolist(),
        "array<double>",
    )
    grouped_rows = sorted(
        examples.select(feature_column.alias("figures"), "toxic")
        .groupBy("figures", "toxic")
        .count()
        .collect()
    )
    if not grouped_rows:
        return DEFAULT_WEIGHTS
    features, labels, counts = (
        np.array(column, float) for column in zip(*grouped_rows)
    )
    weights = prior = np.array(DEFAULT_WEIGHTS)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + (candidate - prior) @ (candidate - prior) / 2
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probabilities - labels)) + weights - prior
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return tuple(weights.tolist())
