"""Fuzzy matching of lexicon terms in text, using Levenshtein automata over a trie of the terms."""

import re
import sys
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

# A word is a run of alphanumerics. One of these characters between two alphanumerics counts as an obfuscated letter.
_OBFUSCATION_CHARS = "!$*@"
WORD = re.compile(rf"[^\W_]+(?:[{_OBFUSCATION_CHARS}][^\W_]+)*")

# Reserved input symbols of the automaton. Each character used in a term is assigned its own symbol after these.
_SEPARATOR, _DISGUISE, _OTHER_LETTER = range(3)
_DEAD, _START, _UNKNOWN = 0, 1, -1
_ROOT = 0
# Limits on cached states and transitions. Above either, the cache is cleared and rebuilt lazily.
_MOST_STATES, _MOST_MOVES = 2**17, 2**24


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


class LexiconMatch(NamedTuple):
    """A word at `start:end` in the text at index `text`, with edit distance `edits` to the nearest term."""

    text: int
    start: int
    end: int
    edits: int


class FuzzyLexicon:
    """Matches words whose edit distance to a term is within that term's `allowed_edits`.

    Intersecting a word's Levenshtein automaton with the trie gives, after each character, a set of trie nodes
    and their edit counts. Each set is cached as a DFA state when first seen, so once the cache is warm, all words
    in a batch advance together through vectorized transition table lookups.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[int, int]] = [{}]
        # Per node: the maximum edits allowed by any term in its subtree, and the edits allowed by the term ending there.
        self._budgets, self._endings = [0], {}
        self._letters: dict[str, int] = {}
        for term in terms:
            self._insert(term)
        self._forget_states()

    def scan(self, texts: Sequence[str]) -> tuple[list[LexiconMatch], np.ndarray]:
        """Return all matches in order, and the word count of each text. The texts must be lowercase."""
        if len(self._states) > _MOST_STATES or self._moves.size > _MOST_MOVES:
            self._forget_states()
        symbols = self._symbol_table.take(
            np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
        )
        obfuscated = np.flatnonzero(symbols == _DISGUISE)
        symbols[
            obfuscated[
                (symbols[obfuscated - 1] <= _DISGUISE)
                | (symbols[obfuscated + 1] <= _DISGUISE)
            ]
        ] = _SEPARATOR
        boundaries = np.flatnonzero(np.diff(symbols != _SEPARATOR)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]

        final_states = np.full(len(starts), _DEAD, np.int32)
        word_indices = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START, np.int32)
        while len(word_indices):
            states = self._advance(states, symbols[positions])
            positions = positions + 1
            at_word_end = symbols[positions] == _SEPARATOR
            final_states[word_indices[at_word_end]] = states[at_word_end]
            active = np.flatnonzero(~at_word_end & (states != _DEAD))
            word_indices = word_indices[active]
            positions = positions[active]
            states = states[active]

        edits = np.array(self._edits, np.int8)[final_states]
        matched = np.flatnonzero(edits >= 0)
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_indices = np.searchsorted(offsets, starts[matched], side="right") - 1
        columns = (
            text_indices,
            starts[matched] - offsets[text_indices],
            ends[matched] - offsets[text_indices],
            edits[matched],
        )
        return list(
            map(LexiconMatch, *(column.tolist() for column in columns))
        ), np.diff(np.searchsorted(starts, offsets))

    @cached_property
    def _symbol_table(self) -> np.ndarray:
        characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        table = np.where(np.char.isalnum(characters), _OTHER_LETTER, _SEPARATOR).astype(
            np.uint16
        )
        table[[ord(char) for char in _OBFUSCATION_CHARS]] = _DISGUISE
        for letter, symbol in self._letters.items():
            table[ord(letter)] = symbol
        return table

    def _insert(self, term: str) -> None:
        if not WORD.fullmatch(term):
            raise ValueError(f"a term must be a single word, not {term!r}")
        node, max_edits = _ROOT, allowed_edits(term)
        self._budgets[_ROOT] = max(self._budgets[_ROOT], max_edits)
        for letter in term:
            next_symbol = _OTHER_LETTER + 1 + len(self._letters)
            symbol = (
                _DISGUISE
                if letter in _OBFUSCATION_CHARS
                else self._letters.setdefault(letter, next_symbol)
            )
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], max_edits)
        self._endings[node] = max_edits

    def _forget_states(self) -> None:
        self._states = [(), self._with_deletions([(_ROOT, 0)])]
        self._numbers = {state: state_id for state_id, state in enumerate(self._states)}
        self._edits = [-1, -1]
        self._moves = np.full(
            (2, _OTHER_LETTER + 1 + len(self._letters)), _UNKNOWN, np.int32
        )

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        alphabet_size = self._moves.shape[1]
        transitions = states * alphabet_size + symbols
        next_states = self._moves.take(transitions)
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for transition in np.unique(transitions[cache_misses]).tolist():
            state_id, symbol = divmod(transition, alphabet_size)
            next_state_id = self._number(self._step(self._states[state_id], symbol))
            self._moves[state_id, symbol] = next_state_id
        next_states[cache_misses] = self._moves.take(transitions[cache_misses])
        return next_states

    def _step(self, state: tuple, symbol: int) -> tuple:
        """Consume one symbol as a match, a substitution or an insertion, followed by any deletions."""
        pending = []
        for node, edits in state:
            if symbol in self._children[node]:
                pending.append((self._children[node][symbol], edits))
            if edits < self._budgets[node]:
                pending += [
                    (next_node, edits + 1)
                    for next_node in (node, *self._children[node].values())
                ]
        return self._with_deletions(pending)

    def _with_deletions(self, pending: list[tuple[int, int]]) -> tuple:
        """Return the epsilon closure of the (node, edits) pairs, adding nodes reachable by deleting term characters."""
        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                if edits < self._budgets[node]:
                    pending += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return tuple(sorted(min_edits.items()))

    def _number(self, state: tuple) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            match_distances = (
                edits for node, edits in state if edits <= self._endings.get(node, -1)
            )
            self._edits.append(min(match_distances, default=-1))
            if len(self._states) > len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
        return self._numbers[state]
