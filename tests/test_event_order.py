"""Test sessionization against a sorted scan and sequence matching against Python regular expressions."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_seconds

from tallybook.analytics.sessions import infer_sessions
from tallybook.operators.automaton import BEGINNING, IDLE, Automaton
from tallybook.operators.sequences import match_sequences
from tallybook.operators.sessionize import with_session_numbers
from tests.odd_tables import event
from tests.support import assert_rows_equal, get_max_partition_share

PATTERN_BODY_STRATEGY = st.recursive(
    st.sampled_from(["A", "B", "C", ".", "[AB]", "[^A]"]),
    lambda child: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})*", "({})+", "({})?"]),
        child,
        child,
    ),
    max_leaves=8,
)
PATTERN_STRATEGY = st.builds(
    str.format,
    st.sampled_from(["{}", "{}$", "^{}", "{}|{}$"]),
    PATTERN_BODY_STRATEGY,
    PATTERN_BODY_STRATEGY,
)


def brute_force_longest_matches(pattern, text):
    """Yield leftmost-longest match spans by trying every substring. Sentinels around the text emulate the anchors."""
    sentinel_pattern = pattern.replace("$", "(?=>)").replace(
        "^", "(?<=<)", pattern.startswith("^")
    )
    regex, start = re.compile(f"(?:{sentinel_pattern})(?<!>)>?"), 0
    while start < len(text):
        candidates = (
            (end, f"<{text[:end]}{'>' * (end == len(text))}")
            for end in range(len(text), start, -1)
        )
        end = next(
            (
                end
                for end, candidate in candidates
                if regex.fullmatch(candidate, start + 1)
            ),
            None,
        )
        if end:
            yield start, end
        start = end or start + 1


class TestSessions:
    @pytest.mark.parametrize("rows_per_task", [100, 100_000])
    def test_session_numbers_match_sorted_scan(self, spark, rows_per_task):
        rng, expected, state = random.Random(0), [], {}
        starts = [
            (key, rng.randrange(-3_000, 3_000))
            for key in ["kiosk"] * 500 + [*"abcdefghij"] * 50
        ]
        intervals = [
            (key, ts, rng.choice([None, ts, ts - 5, ts + 3, ts + 40]))
            for key, ts in starts + starts[:50]
        ]
        for key, start, end in sorted(intervals, key=lambda interval: interval[:2]):
            session_no, max_end = state.get(key, (0, -(10**9)))
            state[key] = session_no + (start - max_end > 10), max(
                max_end, start, start if end is None else end
            )
            expected.append((key, start, end, state[key][0]))
        df = spark.createDataFrame(
            [*intervals, (None, 1, 1), ("kiosk", None, 1)], "k string, a int, b bigint"
        )
        assert_rows_equal(
            with_session_numbers(
                df, "k", "a", 10, end="b", rows_per_task=rows_per_task
            ),
            expected,
        )

    def test_single_long_session_is_spread_across_partitions(self, as_if_large):
        events_df = as_if_large.range(60_000).select(
            lit("kiosk").alias("user"), timestamp_seconds("id").alias("at")
        )
        sessionized_df = with_session_numbers(
            events_df, "user", "at", timedelta(minutes=1), rows_per_task=1_000
        )
        assert_rows_equal(sessionized_df.groupBy("session_no").count(), [(1, 60_000)])
        assert get_max_partition_share(sessionized_df) < 0.2

    def test_splits_only_on_gaps_over_thirty_minutes(self, events_of):
        timestamps = [
            "2021-01-01T23:45",
            "2021-01-02T00:15",
            "2021-01-02T00:15",
            "2021-01-02T00:45:00.000001",
        ]
        events = [
            event("a", "purchase", ts, session_id)
            for ts, session_id in zip(timestamps, (1, 2, None, 2))
        ]
        sessions_df = infer_sessions(events_of(events)).drop("start_ts", "end_ts")
        assert_rows_equal(sessions_df, [("a", 1, 3, 3, 2, 1), ("a", 2, 1, 1, 1, 0)])


class TestSequences:
    LETTERS = {"A": "browse", "B": "add", "C": "pay"}
    NAMED = {
        "path": "A+B[AB]*C",
        "either": "A|AB|B*C",
        "left": "B[^C]*$",
        "whole": "^.*C",
        "never": "^CCCCC.*",
    }

    @settings(max_examples=500, deadline=None)
    @given(
        PATTERN_STRATEGY,
        st.lists(st.text("ABC", min_size=1, max_size=3), min_size=1, max_size=4),
    )
    def test_automaton_finds_longest_matches_across_segment_boundaries(
        self, pattern, segments
    ):
        automaton, matches = Automaton(pattern, "ABC"), []
        boundary_states = automaton.route(
            [automaton.crossings(segment) for segment in segments]
        )
        for segment, offset, (entry_state, live_states) in zip(
            segments, accumulate(map(len, segments), initial=0), boundary_states
        ):
            for start, end, _ in automaton.pieces(segment, entry_state, live_states):
                is_continuation = start == 0 and entry_state not in (BEGINNING, IDLE)
                matches.append(
                    (
                        matches.pop()[0] if is_continuation else offset + start,
                        offset + end,
                    )
                )
        assert matches == list(brute_force_longest_matches(pattern, "".join(segments)))

    def test_match_failing_at_end_of_input_runs_in_linear_time(self):
        automaton = Automaton("(A|AA)*B", "AB")
        assert automaton.pieces("A" * 200_000, BEGINNING, automaton.live_at_end) == []

    @pytest.mark.parametrize(
        "pattern", ["A(", "A)", "[A", "*A", "A+?", "A{2}", "D", "[A-C]"]
    )
    def test_rejects_invalid_pattern(self, pattern):
        with pytest.raises(ValueError, match="no pattern"):
            Automaton(pattern, "ABC")

    @pytest.mark.parametrize("segment_events", [25, 20_000])
    def test_matches_equal_brute_force_with_skewed_keys(self, spark, segment_events):
        choice = random.Random(1).choice
        event_names = list(self.LETTERS.values())
        events_by_key = defaultdict(list)
        keys = [0] * 300 + [None, *range(40)] * 15
        records = [
            (key, choice([None, *range(200)]), choice([*event_names, "other", None]))
            for key in keys
        ]
        for key, epoch_seconds, name in records:
            if None not in (key, epoch_seconds) and name in event_names:
                events_by_key[key].append(
                    (
                        datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds),
                        "ABC"[event_names.index(name)],
                    )
                )
        expected = []
        for key, key_events in events_by_key.items():
            timestamps, symbols = zip(*sorted(key_events))
            for name, pattern in self.NAMED.items():
                for match_no, (start, end) in enumerate(
                    brute_force_longest_matches(pattern, "".join(symbols)), 1
                ):
                    expected.append(
                        (
                            key,
                            name,
                            match_no,
                            start + 1,
                            end - start,
                            timestamps[start],
                            timestamps[end - 1],
                        )
                    )
        events_df = spark.createDataFrame(
            records, "k int, at int, name string"
        ).withColumn("at", timestamp_seconds("at"))
        assert_rows_equal(
            match_sequences(
                events_df, "k", "at", "name", self.LETTERS, self.NAMED, segment_events
            ),
            expected,
        )
