"""Tests for conversation repair against a brute-force search of edit scripts. All chat turns are synthetic."""

import random
import re
import time
from hashlib import sha256
from itertools import pairwise, product
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tallybook.llm import edit_trails
from tallybook.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_digests,
    repaired_turns,
)
from tallybook.llm.conversations import TurnColumns
from tallybook.llm.edit_trails import EditPath
from tallybook.llm.role_edits import (
    CLOSED,
    FAULTS,
    UNSTARTED,
    EditCosts,
    Turn,
    find_min_cost_path,
    find_min_cost_edits,
    crossings,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, rows

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["system", "user", "assistant", "tool", ""]
TURN_STRATEGY = st.builds(
    Turn,
    st.none(),
    st.sampled_from(ROLES),
    st.just(""),
    st.sampled_from([None, None, *FAULTS]),
)
EDIT_COSTS_STRATEGY = st.one_of(
    st.just(EditCosts()), st.builds(EditCosts, *[st.integers(1, 3)] * 4)
)


def enumerate_repairs(turns, costs, role_codes="", insert_run=0):
    """Yield (cost, edit script) for every repair with a valid role sequence and at most two consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", role_codes):
        return
    if not turns and re.fullmatch("(s?(ua)+)?", role_codes):
        yield 0, ""
    steps = [(costs.insert, "I", code) for code in "ua" if insert_run < 2]
    if turns:
        steps.append((costs.delete, "D", ""))
        if turns[0].fault in (None, "truncated"):
            penalty = costs.truncated if turns[0].fault else 0
            steps += [
                (penalty, "K", turns[0].role[:1] or "?"),
                *((penalty + costs.rerole, "R", code) for code in "ua"),
            ]
    for step_cost, edit, code in steps:
        remaining, next_run = (turns, insert_run + 1) if edit == "I" else (turns[1:], 0)
        yield from (
            (step_cost + cost, edit + script)
            for cost, script in enumerate_repairs(
                remaining, costs, role_codes + code, next_run
            )
        )


@pytest.mark.parametrize("modulus", [1, 2, 7, edit_trails.HASH_MODULUS])
def test_edit_paths_compare_lexicographically_despite_hash_collisions(modulus):
    rng = random.Random(0)
    paths = [EditPath(), EditPath()]
    with patch.object(edit_trails, "HASH_MODULUS", modulus):
        for _ in range(150):
            paths.append(EditPath(rng.choice(paths[-6:]), rng.choice("DKKKK")))
    scripts = {path: str(path) for path in paths}
    assert all(
        (left < right) == (scripts[left] < scripts[right])
        for left, right in product(paths, paths)
    )


def test_long_edit_paths_compare_without_full_traversal():
    root = EditPath()
    left, right = EditPath(root, "D"), EditPath(root, "K")
    for _ in range(30_000):
        left, right = EditPath(left, "R"), EditPath(right, "D")
    start_time = time.process_time()
    assert (
        all(left < right for _ in range(5_000)) and time.process_time() - start_time < 2
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(TURN_STRATEGY, max_size=4), EDIT_COSTS_STRATEGY)
def test_selects_min_cost_edits_with_lexicographic_tie_break(turns, costs):
    cost, path = find_min_cost_edits(turns, UNSTARTED, costs)[CLOSED]
    assert (cost, str(path)) == min(enumerate_repairs(turns, costs))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(TURN_STRATEGY, min_size=1, max_size=5), min_size=1, max_size=6),
    EDIT_COSTS_STRATEGY,
)
def test_segmented_edit_script_matches_unsegmented(segments, costs):
    path = find_min_cost_path([crossings(turns, costs) for turns in segments])
    parts = [
        find_min_cost_edits(turns, start, costs)[end][1]
        for turns, (start, end, _) in zip(segments, path)
    ]
    assert "".join(map(str, parts)) == str(
        find_min_cost_edits(sum(segments, []), UNSTARTED, costs)[CLOSED][1]
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)


def test_reports_expected_faults_and_edits_for_edge_cases(spark):
    long_text = "word " * 400_000 + "end."
    records = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hi!"),
            (1, 1, "user", "Hi!"),
            (1, 4, "user", long_text),
        ],
        *[
            (2, None, None, "Why?\n"),
            (2, 7, "assistant", None),
            (2, 8, "agent", "So."),
            (2, 9, "user", "But"),
        ],
        *[(3, None, "user", " \t"), (None, 0, "user", "Whose?")],
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(records, "chat bigint, step int, who string, said string")
    )
    turns_df = turns_df.withColumns(
        {name: lit("extra") for name in ("conv_id", "segment", "cost", "text")}
    )
    repairs = repair_conversations(
        turns_df, columns=TurnColumns("chat", "step", "who", "said")
    )
    expected_report = [
        (1, 2, 0, 1, 0, 2, 3, "KKDR"),
        (2, 0, 1, 0, 1, 2, 5, "RDKD"),
        (3, 0, 1, 0, 0, 0, 2, "D"),
    ]
    assert_rows_equal(repair_report(repairs), expected_report)
    first_conv = [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hi!", "K", 1),
        (1, 2, "assistant", long_text, "R", 4),
    ]
    assert_rows_equal(
        repaired_turns(repairs),
        [
            *first_conv,
            (2, 0, "user", "Why?\n", "R", None),
            (2, 1, "agent", "So.", "K", 8),
        ],
    )
    texts = [
        f"system:Be brief.\nuser:Hi!\nassistant:{long_text}",
        "user:Why?\n\nagent:So.",
        "",
    ]
    assert_rows_equal(
        repaired_digests(repairs),
        [(n, sha256(text.encode()).hexdigest()) for n, text in enumerate(texts, 1)],
    )


def test_inserts_missing_assistant_turn_when_cheapest(spark):
    turns_df = spark.createDataFrame([(1, 0, "user", "Hello?")], CONVERSATION_SCHEMA)
    result = repaired_turns(repair_conversations(turns_df, EditCosts(insert=1)))
    assert_rows_equal(
        result, [(1, 0, "user", "Hello?", "K", 0), (1, 1, "assistant", "", "I", None)]
    )


def test_segmenting_skewed_conversation_preserves_results(as_if_large):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *(f"line {n}{suffix}" for n in range(150) for suffix in ("", ".", "?")),
    ]

    def make_record(conv_id):
        return (
            conv_id,
            rng.choice([None, *range(400)]),
            rng.choice(ROLES),
            rng.choice(texts),
        )

    records = [
        make_record(rng.randrange(1, 150) if n % 3 else 0) for n in range(1_800)
    ] + [(-1, 5, "user", "")] * 50
    turns_df = as_if_large.createDataFrame(records, CONVERSATION_SCHEMA)
    unsegmented = repair_conversations(turns_df)
    segmented = repair_conversations(turns_df, segment_turns=8)
    assert (
        segmented.agg(F.max(size("turns"))).first()[0] <= 8
        and segmented.filter("conv_id = 0").count() >= 75
    )
    for view in (repair_report, repaired_turns, repaired_digests):
        assert_rows_equal(view(segmented), view(unsegmented))
    roles = [
        role
        for _, role in rows(
            repaired_turns(segmented).filter("conv_id = 0").select("turn", "role")
        )
    ]
    assert len(roles) > 100 and all(
        left[0] + right[0] in ("su", "ua", "au") for left, right in pairwise(roles)
    )


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(spark.createDataFrame([], CONVERSATION_SCHEMA))
    assert all(
        view(repairs).isEmpty()
        for view in (repair_report, repaired_turns, repaired_digests)
    )
