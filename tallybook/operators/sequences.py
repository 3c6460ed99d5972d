"""Pattern matching over each key's ordered events, similar to MATCH_RECOGNIZE in other engines.

Each event is encoded as a symbol, and each pattern is a regular expression whose automaton runs in a UDTF over rows
that Spark partitions and sorts. Hot keys are split into segments. A first pass summarizes each segment's state
transitions, those small summaries determine the boundary states, and then all segments are matched in parallel.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate as running_sums
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udtf,
    col,
    lit,
    pmod,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.functions.columns import all_not_null
from tallybook.functions.exact import integer_divide
from tallybook.operators import automaton
from tallybook.operators.automaton import BEGINNING, IDLE, Automaton, SegmentTransition
from tallybook.operators.joins import Key, key_columns, split_hot_keys
from tallybook.operators.ordering import (
    SEQUENCE,
    with_running_aggregates,
    sort_into_ranges,
)
from tallybook.operators.partitioning import task_count

# Pickle the automaton module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(automaton)

EVENTS_PER_SEGMENT = 20_000

_BUCKETS_PER_TASK = 8
_MATCH_SCHEMA = "pattern string, match_no int, start_pos bigint, event_count bigint, start_ts timestamp, end_ts timestamp"
_MATCH_COLUMNS = (
    "pattern",
    "match_no",
    "start_pos",
    "event_count",
    "start_ts",
    "end_ts",
)


def match_sequences(
    df: DataFrame,
    key: Key,
    time_col: str,
    event_col: str,
    symbols: Mapping[str, str],
    patterns: Mapping[str, str],
    events_per_segment: int = EVENTS_PER_SEGMENT,
) -> DataFrame:
    """Return one row per match: the key, pattern, match_no, start_pos (1-based), event_count, start_ts and end_ts.

    `symbols` maps a letter or digit to a value of `event_col`, and its order breaks timestamp ties. Unmapped events
    and rows with a null key or time are skipped; duplicates count as separate events. `patterns` maps names to regular
    expressions built from symbols and . [] () | ? * + ^ $. Each pattern is matched independently, with leftmost-longest,
    non-overlapping matches. Keys may have any number of events; `events_per_segment` bounds memory use and does not
    affect the result.
    """
    if not all(len(symbol) == 1 and symbol.isalnum() for symbol in symbols):
        raise ValueError(
            f"each event needs a single letter or digit, not {list(symbols)}"
        )
    key_cols = key_columns(key)
    alphabet = "".join(symbols)
    automata = {
        name: Automaton(pattern, alphabet) for name, pattern in patterns.items()
    }
    events_df = df.where(
        all_not_null(*key_cols, time_col) & col(event_col).isin(*symbols.values())
    ).select(
        *key_cols,
        unix_micros(time_col).alias("_micros"),
        (array_position(lit(list(symbols.values())), col(event_col)) - 1).alias(
            "_letter"
        ),
    )

    def find_matches(rows: list[tuple]) -> Iterator[tuple]:
        encoded_events = "".join(alphabet[symbol_index] for _, symbol_index in rows)
        for name, matcher in automata.items():
            for match_no, (start, end, _) in enumerate(
                matcher.pieces(encoded_events, BEGINNING, matcher.live_at_end), 1
            ):
                yield name, match_no, start + 1, end - start, rows[start][0], rows[
                    end - 1
                ][0]

    regular_df, hot_df = split_hot_keys(events_df, key, events_per_segment)
    matches_df = scan_groups(
        regular_df, key_cols, ["_micros", "_letter"], find_matches, _MATCH_SCHEMA
    )
    return (
        matches_df
        if hot_df is None
        else matches_df.union(
            _match_hot_keys(hot_df, key_cols, alphabet, automata, events_per_segment)
        )
    )


def scan_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group's sorted rows, excluding the `by` columns. The output has `by` followed by `schema`.

    The UDTF input is partitioned into hash buckets of many groups, so small groups share Arrow batches.
    """
    output_schema = StructType([*df.select(*by).schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)
    num_key_cols = len(by)

    @arrow_udtf(returnType=output_schema)
    class ScanGroups:
        def __init__(self):
            self.key, self.rows, self.found = None, [], []

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            rows = zip(*(column.to_pylist() for column in batch.columns[:-1]))
            for key, group_rows in groupby(rows, lambda row: row[:num_key_cols]):
                if key != self.key:
                    self.finish_group()
                self.key = key
                self.rows += (row[num_key_cols:] for row in group_rows)
            yield from self.flush()

        def terminate(self) -> Iterator[pa.Table]:
            self.finish_group()
            yield from self.flush()

        def finish_group(self) -> None:
            if self.rows:
                self.found += ((*self.key, *row) for row in func(self.rows))
            self.rows = []

        def flush(self) -> Iterator[pa.Table]:
            if self.found:
                yield pa.table(
                    [list(column) for column in zip(*self.found)], schema=arrow_schema
                )
            self.found = []

    bucket = pmod(
        xxhash64(*by), lit(_BUCKETS_PER_TASK * task_count(df.sparkSession))
    ).alias("_lane")
    table_arg = df.select(*by, *df.drop(*by).columns, bucket).asTable()
    return ScanGroups.asDeterministic()(
        table_arg.partitionBy("_lane").orderBy(*by, *order_by)
    )


def _match_hot_keys(
    events_df: DataFrame,
    key_cols: list[str],
    alphabet: str,
    automata: Mapping[str, Automaton],
    events_per_segment: int,
) -> DataFrame:
    """Match hot keys segment by segment, merging partial matches across segment boundaries."""

    def summarize_segment(rows: list[tuple]) -> Iterator[tuple]:
        encoded_events = "".join(alphabet[symbol_index] for _, symbol_index in rows)
        yield len(rows), [
            matcher.crossings(encoded_events) for matcher in automata.values()
        ]

    def resolve_boundary_states(rows: list[tuple]) -> Iterator[tuple]:
        segment_ids, lengths, summaries = zip(*rows)
        states_by_pattern = (
            matcher.route(
                [
                    [
                        SegmentTransition(**transition)
                        for transition in summary[pattern_index]
                    ]
                    for summary in summaries
                ]
            )
            for pattern_index, matcher in enumerate(automata.values())
        )
        for segment_id, offset, *boundary_states in zip(
            segment_ids, running_sums(lengths, initial=0), *states_by_pattern
        ):
            yield segment_id, offset, boundary_states

    def match_segment(rows: list[tuple]) -> Iterator[tuple]:
        (*_, offset, boundary_states), *rows = rows
        encoded_events = "".join(alphabet[symbol_index] for _, symbol_index, *_ in rows)
        for (name, matcher), boundary_state in zip(automata.items(), boundary_states):
            for start, end, _ in matcher.pieces(encoded_events, **boundary_state):
                is_new_match = start > 0 or boundary_state["entry"] in (BEGINNING, IDLE)
                yield name, int(is_new_match), offset + start + 1, end - start, rows[
                    start
                ][0], rows[end - 1][0]

    order_by = ["_micros", "_letter"]
    segment_key = [*key_cols, "_segment"]
    sorted_df = sort_into_ranges(events_df, [*key_cols, *order_by])
    segmented_df = sorted_df.withColumn(
        "_segment", integer_divide(col(SEQUENCE), events_per_segment)
    ).select(*segment_key, *order_by)
    transitions_type = (
        "array<array<struct<accepts: boolean, through: int, attempts: array<int>>>>"
    )
    summaries_df = scan_groups(
        segmented_df,
        segment_key,
        order_by,
        summarize_segment,
        f"_length bigint, _crossings {transitions_type}",
    )
    boundary_schema = "_segment bigint, _offset bigint, _cuts array<struct<entry: int, live: array<int>>>"
    boundaries_df = scan_groups(
        summaries_df, key_cols, ["_segment"], resolve_boundary_states, boundary_schema
    )
    # A segment's boundary-state row has a null timestamp, so it sorts before the segment's events.
    partials_df = scan_groups(
        segmented_df.unionByName(boundaries_df, allowMissingColumns=True),
        segment_key,
        order_by,
        match_segment,
        _MATCH_SCHEMA,
    )
    flagged_df = partials_df.withColumnRenamed("match_no", "begun")
    return (
        with_running_aggregates(
            flagged_df, [col("start_pos")], [*key_cols, "pattern"], sums=["begun"]
        )
        .groupBy(*key_cols, "pattern", (col("begun_before") + col("begun")).cast("int"))
        .agg(
            F.min("start_pos"), F.sum("event_count"), F.min("start_ts"), F.max("end_ts")
        )
        .toDF(*key_cols, *_MATCH_COLUMNS)
    )
