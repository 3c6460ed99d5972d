"""Score toxicity from lexicon hits, each weighted by its context.

An insult directed at the reader is upweighted. One that is quoted, reported or negated is downweighted.
A logistic model turns the weighted hits, and their density, into a probability.
"""

import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame

from tallybook.llm.batches import map_texts
from tallybook.llm.lexicon import WORD, FuzzyLexicon, LexiconMatch
from tallybook.llm.spelling import normalize_spelling

# Common English insults. Training on labelled examples adds terms from other languages and allowlists harmless ones.
INSULTS = tuple(
    """asshole bastard bitch cretin dickhead dumbass fucker idiot imbecile jackass loser moron motherfucker scum
    scumbag shithead slut stupid twat wanker whore""".split()
)
# Everyday English words that are a typo away from those insults. Training adds more from the corpus.
HARMLESS_LOOKALIKES = frozenset(
    """banker batch birch boron botch chore closer ditch hitch idiom itch jackals laser loner lose loses lover lower
    moon mormon pitch shore tanker tucker walker wander where whole whose witch wore""".split()
)
# Context words that signal direct address, reported speech and negation, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dein dich dir toi ton tu vous eres tú usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    """called insult quote quoted said says slur term word wrote nannte sagte schrieb wort zitat dit écrit mot traité
    dijo escribió llamó palabra""".split()
)
NEGATION_WORDS = frozenset(
    "aren isn never not wasn kein keine nicht jamais nunca".split()
)

# The weight multiplier for each kind of context, and the context window in words on either side of a hit.
ADDRESSED = 1.5
QUOTED = 0.2
REPORTED = 0.3
DENIED = 0.4
CONTEXT_WORDS = 5

# Hit weights for edit distances 0, 1 and 2. These can't be learned, because few labelled insults are misspelt.
SPELLING_WEIGHTS = (1.0, 0.8, 0.5)

# Untrained coefficients for the intercept, the log of the weighted hit count and the square root of the hit density.
DEFAULT_WEIGHTS = (-4.0, 3.0, 1.5)

# A quotation can't contain its own opening mark, so unclosed marks are skipped in linear time.
_QUOTATION = re.compile(r'"[^"\n]+"|[“„][^“”„\n]+[”“]|«[^«»\n]+»|^>.*', re.MULTILINE)
_QUOTATION_MARKS = '"“„«>'
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_CONTEXT_CHARACTERS = 16 * CONTEXT_WORDS
# Smoothing added to the word count, so that one hit in a very short text doesn't produce an extreme density.
_PADDING_WORDS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon `terms` in `normalize_spelling` form, an allowlist of `harmless` lookalikes and logistic `weights`."""

    terms: tuple[str, ...] = INSULTS
    harmless: frozenset[str] = HARMLESS_LOOKALIKES
    weights: tuple[float, ...] = DEFAULT_WEIGHTS


def toxicity_score(text_column: str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, scoring it without truncation.

    Null and empty texts get the score of a text without hits. Rows are scored independently, so equal texts get equal
    scores and an empty table produces no rows. A quotation may have any length, but must be closed within its line.
    """
    lexicon = FuzzyLexicon(model.terms)
    weights = np.array(model.weights)

    def score(texts: list[str]) -> np.ndarray:
        return sigmoid(
            (extract_features(texts, lexicon, model.harmless) * weights).sum(axis=1)
        )

    return map_texts(text_column, score, "double")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep the rows whose `toxicity_score` is below the threshold, preserving all columns."""
    return docs.filter(toxicity_score(text_column, model) < threshold)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def extract_features(
    texts: Sequence[str], lexicon: FuzzyLexicon, allowlist: frozenset[str]
) -> np.ndarray:
    """Build the logistic model's feature matrix, with one row per text."""
    texts = [normalize_spelling(text) for text in texts]
    hits, word_counts = lexicon.scan(texts)
    weighted_counts = np.zeros(len(texts))
    for hit, weight in weight_hits_by_context(texts, hits, allowlist):
        weighted_counts[hit.text] += weight * SPELLING_WEIGHTS[hit.edits]
    per_hundred_words = 100 * weighted_counts / (word_counts + _PADDING_WORDS)
    return np.column_stack(
        [np.ones(len(texts)), np.log1p(weighted_counts), np.sqrt(per_hundred_words)]
    )


def weight_hits_by_context(
    texts: Sequence[str], hits: Sequence[LexiconMatch], allowlist: frozenset[str]
) -> Iterator[tuple[LexiconMatch, float]]:
    """Yield each hit with its context weight, skipping allowlisted words."""
    filtered_hits = (
        hit for hit in hits if texts[hit.text][hit.start : hit.end] not in allowlist
    )
    for text_index, text_hits in groupby(filtered_hits, attrgetter("text")):
        text = texts[text_index]
        quotations = (
            _QUOTATION.finditer(text)
            if any(mark in text for mark in _QUOTATION_MARKS)
            else ()
        )
        quotation_bounds = [
            offset for quotation in quotations for offset in quotation.span()
        ]
        for hit in text_hits:
            yield hit, _context_weight(
                text, hit.start, hit.end, bisect(quotation_bounds, hit.start) % 2 == 1
            )


def _context_weight(text: str, start: int, end: int, is_quoted: bool) -> float:
    """Compute a hit's weight from the surrounding words in its sentence."""
    left_context = _SENTENCE_END.split(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    )[-1]
    right_context = _SENTENCE_END.split(text[end : end + _CONTEXT_CHARACTERS])[0]
    before = WORD.findall(left_context)[-CONTEXT_WORDS:]
    after = WORD.findall(right_context)[:CONTEXT_WORDS]
    weight = QUOTED if is_quoted else 1.0
    if not REPORTED_SPEECH_WORDS.isdisjoint(before + after):
        weight *= REPORTED
    if not NEGATION_WORDS.isdisjoint(before[-3:]):
        weight *= DENIED
    return (
        ADDRESSED
        if weight == 1.0 and not SECOND_PERSON_WORDS.isdisjoint(before + after)
        else weight
    )
