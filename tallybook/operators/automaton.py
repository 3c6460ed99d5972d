"""Leftmost-longest regular expression matching over a fixed alphabet, for text that may be split into segments."""

from collections.abc import Container, Iterable, Iterator, Sequence
from typing import NamedTuple

# Reserved DFA states. A match at the start of the full text starts in BEGINNING; all others start in IDLE.
DEAD, BEGINNING, IDLE = range(3)
ANCHORS = "^$"


class MatchFragment(NamedTuple):
    """The range [start, end) of a match within a segment. `state` is DEAD unless the match continues past it."""

    start: int
    end: int
    state: int


class SegmentTransition(NamedTuple):
    """The result of processing a segment from a given entry state.

    `accepts` is whether the in-progress match reaches an accepting state within the segment, and `through` is its
    exit state. If that match fails, `attempts` gives the exit states of later match attempts, leftmost first.
    """

    accepts: bool
    through: int
    attempts: list[int]


class _PositionSets(NamedTuple):
    """The first and last position sets of a subexpression, and whether it matches the empty string."""

    optional: bool
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _PositionAutomaton:
    """Position automaton (Glushkov, 1961) holding the symbols and follow set of each position in a pattern."""

    def __init__(self, pattern: str, alphabet: str):
        self._text = pattern
        self._letters = alphabet
        self._rest = list(reversed(pattern))
        self.symbols, self.following = [""], [set()]
        root = self._alternatives()
        self._require(not self._rest)
        self.following[0] |= root.first
        self.last = root.last

    def step(self, positions: Iterable[int], symbol: str) -> frozenset[int]:
        """Return the positions reachable from `positions` by consuming `symbol`."""
        return frozenset(
            dst
            for src in positions
            for dst in self.following[src]
            if symbol in self.symbols[dst]
        )

    def _require(self, condition: object) -> None:
        if not condition:
            raise ValueError(
                f"{self._text!r} is no pattern of the letters {self._letters} and . [] () | ? * + ^ $"
            )

    def _take(self, chars: str) -> str:
        return self._rest.pop() if self._rest and self._rest[-1] in chars else ""

    def _link(self, source: _PositionSets, target: _PositionSets) -> None:
        for position in source.last:
            self.following[position] |= target.first

    def _alternatives(self) -> _PositionSets:
        seq = _PositionSets(True)
        while self._rest and self._rest[-1] not in "|)":
            term = self._repeated()
            self._link(seq, term)
            first = seq.first | term.first if seq.optional else seq.first
            seq = _PositionSets(
                seq.optional and term.optional,
                first,
                seq.last | term.last if term.optional else term.last,
            )
        other = self._alternatives() if self._take("|") else _PositionSets(False)
        return _PositionSets(
            seq.optional or other.optional,
            seq.first | other.first,
            seq.last | other.last,
        )

    def _repeated(self) -> _PositionSets:
        atom, quantifier = self._atom(), self._take("?*+")
        if quantifier in ("*", "+"):
            self._link(atom, atom)
        return atom._replace(optional=atom.optional or quantifier in ("?", "*"))

    def _atom(self) -> _PositionSets:
        if self._take("("):
            group = self._alternatives()
            self._require(self._take(")"))
            return group
        if self._take("["):
            negated = bool(self._take("^"))
            char_class = set(iter(lambda: self._take(self._letters), ""))
            symbols = "".join(
                symbol for symbol in self._letters if (symbol in char_class) != negated
            )
            self._require(self._take("]"))
        else:
            self._require(
                symbols := (
                    self._letters
                    if self._take(".")
                    else self._take(self._letters + ANCHORS)
                )
            )
        positions = frozenset([len(self.symbols)])
        self.symbols.append(symbols)
        self.following.append(set())
        return _PositionSets(False, positions, positions)


class Automaton:
    """Deterministic finite automaton (DFA) for a pattern. Empty matches are ignored."""

    def __init__(self, pattern: str, alphabet: str):
        nfa = _PositionAutomaton(pattern, alphabet)
        states = [frozenset(), nfa.step([0], "^") | {0}, frozenset([0])]
        state_ids = {frozenset(): DEAD}
        self._moves = {symbol: [] for symbol in alphabet}
        for state in states:
            for symbol, transitions in self._moves.items():
                if (next_state := nfa.step(state, symbol)) not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                transitions.append(state_ids[next_state])
        self._accepts = [bool(state & nfa.last) for state in states]
        self.live_at_end = [
            state_id
            for state, state_id in state_ids.items()
            if nfa.step(state, "$") & nfa.last
        ]

    def pieces(
        self, segment: str, entry_state: int, live_states: Container[int]
    ) -> list[MatchFragment]:
        """Return the match fragments in a segment. `live_states` are the exit states that go on to accept after it."""
        attempts = _iter_match_attempts(
            self._outlook(segment), entry_state, live_states
        )
        return [
            fragment
            for fragment in attempts
            if fragment.state == DEAD or fragment.state in live_states
        ]

    def crossings(self, segment: str) -> list[SegmentTransition]:
        """Return the segment's transition for each entry state. Other segments depend only on this summary."""
        lookahead = self._outlook(segment)
        transitions = []
        for entry_state, (end, exit_state) in enumerate(lookahead[0]):
            attempts = dict.fromkeys(
                fragment.state
                for fragment in _iter_match_attempts(lookahead, entry_state, ())
            )
            transitions.append(SegmentTransition(end > 0, exit_state, list(attempts)))
        return transitions

    def route(
        self, segments: Sequence[Sequence[SegmentTransition]]
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each segment's entry state and live states for `pieces`, given the `crossings` of all segments."""
        live_sets = [self.live_at_end]
        for segment in reversed(segments[1:]):
            live_sets.append(
                [
                    src
                    for src, (accepts, dst, _) in enumerate(segment)
                    if accepts or dst in live_sets[-1]
                ]
            )
        entry_state = BEGINNING
        for segment, live_states in zip(segments, reversed(live_sets)):
            yield entry_state, live_states
            entry_state = next(
                (
                    state
                    for state in segment[entry_state].attempts
                    if state in live_states
                ),
                IDLE,
            )

    def _outlook(self, segment: str) -> list[list[tuple[int, int]]]:
        """Build a lookahead table of (last accepting offset or 0, exit state), indexed by offset and state."""
        rows = [[(0, state) for state in range(len(self._accepts))]]
        for end in range(len(segment), 0, -1):
            next_row = [
                (end, cell[1]) if accepts and not cell[0] else cell
                for cell, accepts in zip(rows[-1], self._accepts)
            ]
            rows.append([next_row[state] for state in self._moves[segment[end - 1]]])
        return rows[::-1]


def _iter_match_attempts(
    lookahead: list[list[tuple[int, int]]], state: int, live_states: Container[int]
) -> Iterator[MatchFragment]:
    """Yield a segment's matches and attempts that reach its end, left to right, stopping after the first live one."""
    start, length = 0, len(lookahead) - 1
    while start < length:
        end, exit_state = lookahead[start][state]
        if exit_state != DEAD:
            yield MatchFragment(start, length, exit_state)
            if exit_state in live_states:
                return
        if end:
            yield MatchFragment(start, end, DEAD)
        start, state = end or start + 1, IDLE
