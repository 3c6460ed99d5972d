"""Minimum-cost edits that repair a role sequence into an optional system prompt followed by user/assistant pairs."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

from tallybook.llm.edit_trails import EditPath

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# States of a repaired conversation. It may only end in UNSTARTED or ANSWERED, and then transitions to CLOSED.
UNSTARTED, PROMPTED, ASKED, ANSWERED = OPEN_STATES = range(4)
CLOSED = 4
# (expected role, next state) for each state. Roles are compared by their first letter.
NEXT_TURN_TRANSITIONS = (
    ("user", ASKED),
    ("user", ASKED),
    ("assistant", ANSWERED),
    ("user", ASKED),
)
SYSTEM_INITIAL = "s"
VALID_ROLE_PAIRS = frozenset({"su", "ua", "au"})


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, and `truncated` is a penalty per truncated row that isn't deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"every edit must cost something: {self}")


class Turn(NamedTuple):
    """A conversation row. `fault` is the first of FAULTS that applies, if any."""

    turn: int | None
    role: str
    text: str
    fault: str | None


def find_min_cost_edits(
    turns: Iterable[Turn], entry_state: int, costs: EditCosts
) -> dict[int, tuple[int, EditPath]]:
    """Return the minimum cost and edit path for each state reachable from `entry_state`.

    Ties are broken by the lexicographic order of the edits.
    Insertions after the last turn are made only to reach CLOSED. Otherwise they are deferred to subsequent turns.
    """
    best = {entry_state: (0, EditPath())}
    for _, role, _, fault in turns:
        previous_best = _relax_insertions(best, costs)
        best = {}
        penalty = costs.truncated if fault == TRUNCATED else 0
        for state, (cost, path) in previous_best.items():
            _offer(best, state, cost + costs.delete, path, DELETE)
            if fault not in (BLANK, DUPLICATE):
                expected_role, next_state = NEXT_TURN_TRANSITIONS[state]
                edit, edit_cost = (
                    (KEEP, 0)
                    if role[:1] == expected_role[0]
                    else (REROLE, costs.rerole)
                )
                _offer(best, next_state, cost + edit_cost + penalty, path, edit)
                if state == UNSTARTED and role[:1] == SYSTEM_INITIAL:
                    _offer(best, PROMPTED, cost + penalty, path, KEEP)
    final_states = _relax_insertions(best, costs)
    return {
        **best,
        CLOSED: min(
            final_states[state]
            for state in (UNSTARTED, ANSWERED)
            if state in final_states
        ),
    }


def _offer(
    best: dict[int, tuple[int, EditPath]],
    state: int,
    cost: int,
    path: EditPath,
    edit: str,
) -> None:
    current = best.get(state)
    if current is None or cost <= current[0]:
        candidate = cost, EditPath(path, edit)
        best[state] = min(current, candidate) if current else candidate


def _relax_insertions(
    best: dict[int, tuple[int, EditPath]], costs: EditCosts
) -> dict[int, tuple[int, EditPath]]:
    best = dict(best)
    for state in OPEN_STATES:
        if state in best:
            _offer(
                best,
                NEXT_TURN_TRANSITIONS[state][1],
                best[state][0] + costs.insert,
                best[state][1],
                INSERT,
            )
    return best


def crossings(
    turns: Sequence[Turn], costs: EditCosts
) -> list[list[tuple[int, int, int]]]:
    """Return a segment's (exit state, cost, output turn count) transitions per entry state, sorted by edit script."""
    transitions = []
    for entry_state in OPEN_STATES:
        exit_states = find_min_cost_edits(turns, entry_state, costs)
        sorted_scripts = sorted(
            (str(path), state, cost) for state, (cost, path) in exit_states.items()
        )
        transitions.append(
            [
                (state, cost, len(script) - script.count(DELETE))
                for script, state, cost in sorted_scripts
            ]
        )
    return transitions


def find_min_cost_path(
    segments: Sequence[Sequence[Sequence[Sequence[int]]]],
) -> Iterator[tuple[int, int, int]]:
    """Yield each segment's entry state, exit state and output turn offset, given the segments' `crossings`.

    No transition's edit script is a prefix of another's, so choosing the first minimum-cost transition at each step
    gives the lexicographically smallest overall script.
    """
    costs_to_go = [{CLOSED: 0}]
    for transitions in reversed(segments[1:]):
        min_costs = (
            min(cost + costs_to_go[-1].get(state, inf) for state, cost, _ in outgoing)
            for outgoing in transitions
        )
        costs_to_go.append(dict(enumerate(min_costs)))
    entry_state, turn_offset = UNSTARTED, 0
    for transitions, remaining_costs in zip(segments, reversed(costs_to_go)):
        exit_state, _, n_turns = min(
            transitions[entry_state],
            key=lambda edge: edge[1] + remaining_costs.get(edge[0], inf),
        )
        yield entry_state, exit_state, turn_offset
        entry_state = exit_state
        turn_offset = turn_offset + n_turns


def apply_edits(
    turns: Iterable[Turn], entry_state: int, edit_script: str
) -> Iterator[tuple[str, str, str, int | None]]:
    """Apply an edit script and yield the repaired turns as (role, text, edit, original turn number)."""
    turns, state = iter(turns), entry_state
    for edit in edit_script:
        turn, role, text, _ = (
            Turn(None, "", "", None) if edit == INSERT else next(turns)
        )
        if edit != DELETE:
            expected_role, next_state = NEXT_TURN_TRANSITIONS[state]
            state = (
                PROMPTED if edit == KEEP and role[0] == SYSTEM_INITIAL else next_state
            )
            yield role if edit == KEEP else expected_role, text, edit, turn
