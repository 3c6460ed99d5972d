"""Tests for toxicity scoring and training. The abusive sentences and unknown-language words are synthetic."""

import math
import random
import time
import zlib

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.lexicon import WORD, FuzzyLexicon, allowed_edits
from tallybook.llm.queries import document_toxicity
from tallybook.llm.spelling import normalize_spelling
from tallybook.llm.toxicity import (
    INSULTS,
    ToxicityModel,
    drop_toxic,
    extract_features,
    toxicity_score,
)
from tallybook.llm.toxicity_training import fit_toxicity_model
from tests.llm.corpus import (
    documents,
    replace_words,
    reference_edit_distance,
    make_unique_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id bigint, toxic int"


def scores(spark, texts, model=ToxicityModel()):
    return dict(
        documents(spark, texts).select("text", toxicity_score("text", model)).collect()
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=6),
    st.lists(st.text("aabbé1* _", max_size=60)),
)
def test_fuzzy_lexicon_matches_brute_force_edit_distance(terms, texts):
    texts = [
        *texts,
        " ".join(
            term[:pos] + "b" + term[pos + 2 :] for term in terms for pos in range(4)
        ),
    ]
    expected = []
    for text_index, text in enumerate(texts):
        for word in WORD.finditer(text):
            distances = {term: reference_edit_distance(word[0], term) for term in terms}
            if match_distances := [
                edits
                for term, edits in distances.items()
                if edits <= allowed_edits(term)
            ]:
                expected.append((text_index, *word.span(), min(match_distances)))
    hits, word_counts = FuzzyLexicon(terms).scan(texts)
    assert hits == expected and word_counts.tolist() == [
        len(WORD.findall(text)) for text in texts
    ]


def test_first_letter_edit_counts_as_one_edit():
    # Synthetic misspellings.
    misspelt = ["ediot", "embecile", "kretin", "tupid", "amoron"]
    hits, _ = FuzzyLexicon(INSULTS).scan([*misspelt, "swat"])
    assert [(hit.text, hit.edits) for hit in hits] == [
        (text_index, 1) for text_index in range(len(misspelt))
    ]


def test_flags_exact_and_misspelt_insults_but_not_harmless_mentions(spark):
    abusive = [
        "You IDIOT!",
        "you are an idi0t",
        "what a m*ron you are",
        "you imbicille, you stupiid looser",
    ]
    harmless = [
        'The sign read "idiot" in red.',
        "She said that someone had called the referee a moron.",
        "You are not stupid.",
        "> you idiot\nPlease keep it civil.",
        "The classic scumble glaze is no Scunthorpe idea.",
        "Where were you?",
        "I read the whole book.",
    ]
    scores_by_text = scores(spark, abusive + harmless)
    assert {text for text, score in scores_by_text.items() if score >= 0.5} == set(
        abusive
    )


def test_scores_match_reference_weighted_sum_over_sentences(spark):
    context_weights = {
        "A {} came.": 1,
        "You {}!": 1.5,
        'It read "{}" there.': 0.2,
        "Kim said {}.": 0.3,
        "Never {}.": 0.4,
    }
    spelling_weights = {
        "imbecile": 1,
        "imbecil": 0.8,
        "imbicil": 0.5,
        "whole": 0,
        "umbrella": 0,
    }
    choice = random.Random(0).choice
    samples = [
        [
            (choice(list(context_weights)), choice(list(spelling_weights)))
            for _ in range(i % 7)
        ]
        for i in range(100)
    ]
    expected = {}
    for sentences in samples:
        text = " ".join(context.format(word) for context, word in sentences)
        total_weight = sum(
            context_weights[context] * spelling_weights[word]
            for context, word in sentences
        )
        log_odds = (
            -4
            + 3 * math.log(1 + total_weight)
            + 1.5 * math.sqrt(100 * total_weight / (len(text.split()) + 20))
        )
        expected[text] = 1 / (1 + math.exp(-log_odds))
    assert scores(spark, list(expected)) == pytest.approx(expected)


def test_quote_discount_ignores_length_and_unclosed_quotes_take_linear_time():
    texts = [f'"idiot {"and so on " * length}"' for length in (1, 50_000)] + [
        "„«" * 200_000 + " idiot"
    ]
    start_time = time.process_time()
    short, long, unclosed = extract_features(texts, FuzzyLexicon(INSULTS), frozenset())[
        :, 1
    ]
    assert short == long < unclosed and time.process_time() - start_time < 5


def test_learns_harmless_fuzzy_matches_from_unlabelled_corpus(spark):
    texts = [f"The Cretan coast, part {n}." for n in range(9)] + [
        f"You kretin number {n}!" for n in range(9)
    ]
    model = fit_toxicity_model(
        documents(spark, texts), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.harmless - ToxicityModel().harmless == {"cretan"}


def test_model_trained_on_correct_spellings_flags_misspelt_insults(spark, large_dir):
    abusive = [
        "you imbicille, you stupiid looser",
        "you ediot, you embecile, you kretin",
        "what a m*ron you are",
    ]
    model = fit_toxicity_model(
        *(
            spark.read.parquet(f"{large_dir}/{name}.parquet")
            for name in ("documents", "labels")
        )
    )
    scores_by_text = scores(
        spark, [*abusive, "Where were you?", "I read the whole book."], model
    )
    assert {text for text, score in scores_by_text.items() if score >= 0.5} == set(
        abusive
    )


def test_heavily_obfuscated_insults_score_same_as_plain_insult(spark):
    obfuscated = [
        "1d10t",
        "a$$h0le",
        "$cum",
        "b!tch",
        "stuuuupid",
        "SCUUUUM",
        "\uff53\uff43um",
        "sc\u200bum",
    ]
    scores_by_text = scores(
        spark, [f"you {word}!" for word in ("idiot", "@idiot", *obfuscated)]
    )
    assert len(set(scores_by_text.values())) == 1 and scores_by_text["you idiot!"] > 0.5


def test_normalize_spelling_preserves_numbers_mentions_and_double_letters():
    text = "@kim paid $1000 for 3 good books in 2017!!! ask @lee... été, 漢字"
    assert normalize_spelling(text) == text
    assert (
        normalize_spelling("1" * 500_000 + " " + "a" * 500_000) == "1" * 500_000 + " a"
    )


def test_drop_toxic_handles_edge_case_rows(spark):
    long_text = " ".join(make_unique_words(0, 300_000))
    clean_rows = [(1, None), (2, ""), (None, "fine"), (None, "fine"), (3, long_text)]
    docs = with_conflicting_columns(
        documents(
            spark, [*clean_rows, (4, long_text + " you idiot." * 9), (None, "you scum")]
        )
    )
    filtered = drop_toxic(docs, ToxicityModel())
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered.select("doc_id", "text"), clean_rows)


def test_training_learns_toxic_and_harmless_terms_but_ignores_near_duplicates(
    as_if_large,
):
    spam = [*make_unique_words("spam", 150), "blorfnik"]
    toxic = [[*make_unique_words(n, 40), "blorfnik", "zargle"] for n in range(20)] + [
        replace_words(spam, {n}) for n in range(40)
    ]
    clean = [[*make_unique_words(-n - 1, 40), "idiom"] for n in range(200)]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (None, 1),
        (0, None),
        (0, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(documents(as_if_large, toxic + clean))
    labels = as_if_large.createDataFrame(label_rows, LABELS_SCHEMA)
    model = fit_toxicity_model(docs, labels)
    assert (
        set(model.terms) - set(INSULTS) == {"blorfnik", "zargle"}
        and "idiom" in model.harmless
    )
    scores_by_text = scores(
        as_if_large, ["blorphnik zargel zarggle", "idiom idiom idiom"], model
    )
    assert (
        scores_by_text["blorphnik zargel zarggle"]
        > 0.5
        > scores_by_text["idiom idiom idiom"]
    )


def test_empty_training_data_returns_default_model(spark):
    empty_docs = documents(spark, [])
    assert (
        fit_toxicity_model(empty_docs, spark.createDataFrame([], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert drop_toxic(empty_docs, ToxicityModel()).isEmpty()


def test_accuracy_on_held_out_documents_with_flipped_labels(spark, large_dir, tmp_path):
    labels = pd.read_parquet(f"{large_dir}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.mask(held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    result = labels.merge(
        document_toxicity(spark, str(tmp_path)).toPandas(), on="doc_id", validate="1:1"
    )
    assert (
        result.held_out.tolist() == held_out.tolist()
        and result.score.between(0, 1).all()
    )
    positive_rate_by_label = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005
