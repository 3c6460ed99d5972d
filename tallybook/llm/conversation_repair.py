"""Minimum-cost repair of the turn structure of chat logs, with an audit trail of every edit.

Rows are kept, relabelled or deleted, and empty turns are inserted, until each conversation is either empty or an
optional system prompt followed by user/assistant turn pairs.

A typical conversation fits in one segment and needs one shuffle. Longer ones are split into segments that are solved
in parallel for every possible entry state. Only the resulting small cost tables are sent to a single task, which
chooses the states at the segment boundaries. Each segment is then repaired independently.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    lit,
    nullif,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
)

from tallybook.functions.exact import integer_divide
from tallybook.llm import role_edits
from tallybook.llm.batches import map_rows
from tallybook.llm.conversations import TurnColumns, normalize_turns, split_by_length
from tallybook.llm.digests import EMPTY_SHA256, joined_sha256
from tallybook.llm.role_edits import (
    BLANK,
    DUPLICATE,
    FAULTS,
    TRUNCATED,
    EditCosts,
    Turn,
)
from tallybook.operators.ordering import SEQUENCE, sort_into_ranges
from tallybook.operators.partitioning import repartition_evenly
from tallybook.storage import materialize, scratch_space

WHITE_SPACE, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SORT_COLUMNS = ("conv_id", "turn", "role", "text")
_ROW_COLUMNS = ("turn", "role", "text", "repeated")
# Conversation-level context needed to repair a segment independently.
_CONTEXT_SCHEMA = "segments int, entry int, exit int, first_turn bigint, previous_initial string, previous_turn bigint"
_SEGMENT_SCHEMA = f"""conv_id bigint, segment bigint, segments int, first_turn bigint,
    {", ".join(f"{name} bigint" for name in COUNT_COLUMNS)}, audit string,
    turns array<struct<role: string, text: string, edit: string, source_turn: bigint>>"""


def repair_conversations(
    log_df: DataFrame,
    costs: EditCosts = EditCosts(),
    columns: TurnColumns = TurnColumns(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Repair each conversation and return a materialized DataFrame with one row per segment.

    Read the result with `repaired_turns`, `repair_report` or `repaired_digests`.

    Rows are ordered by turn (nulls first), role and text. Each row is flagged with the first fault that applies: blank
    if its text is null or whitespace, duplicate if its role and text occurred earlier, or truncated if it lacks
    terminal punctuation. Blank and duplicate rows are always deleted, and null roles are treated as invalid. Cost ties
    are broken by the lexicographically smallest audit string. Text is never shortened, rows with a null conversation
    id are dropped, and empty input returns no rows. `segment_turns` limits the rows a task holds in memory and does
    not affect the result.
    """
    with scratch_space(log_df.sparkSession, "repair") as store:
        short_df, long_df = split_by_length(
            normalize_turns(log_df, columns), segment_turns, store
        )
        default_context = struct(
            *map(lit, (1, role_edits.UNSTARTED, role_edits.CLOSED, 0, None, None))
        )
        df = short_df.withColumns(
            {
                "segment": lit(0),
                "repeated": lit(False),
                "setting": default_context.cast(f"struct<{_CONTEXT_SCHEMA}>"),
            }
        )
        if long_df is not None:
            segmented = store(_assign_segments(long_df, segment_turns))
            df = df.unionByName(
                segmented.join(
                    _compute_segment_contexts(segmented, costs), ["conv_id", "segment"]
                )
            )
        return materialize(_repair_segments(df, costs), "repaired-conversations")


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired log: conv_id, zero-based turn, role and text, plus each row's edit and source_turn."""
    exploded_df = repairs.select(
        "conv_id", "first_turn", posexplode("turns").alias("place", "made")
    )
    return exploded_df.select(
        "conv_id", (col("first_turn") + col("place")).alias("turn"), "made.*"
    )


def repair_report(repairs: DataFrame) -> DataFrame:
    """Return per-conversation counts of missing turns, faults and invalid role transitions, plus cost and audit.

    The audit string has one letter per edit, in order: K (keep), R (relabel the role), D (delete) or I (insert).
    """
    audits = sort_array(collect_list(struct("segment", "audit")))["audit"]
    totals = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return repairs.groupBy("conv_id").agg(
        *totals, array_join(audits, "").alias("audit")
    )


def repaired_digests(repairs: DataFrame) -> DataFrame:
    """Return the `sha256` of each repaired conversation, serialized as newline-separated role:text lines."""
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    short_df = repairs.filter(col("segments") == 1).select(
        "conv_id", sha2(lines, 256).alias("sha256")
    )
    long_df = repairs.filter(col("segments") > 1).withColumn(
        "lines", nullif(lines, lit(""))
    )
    digests = joined_sha256(long_df, "conv_id", "segment", "lines", "\n")
    return short_df.union(
        long_df.select("conv_id")
        .distinct()
        .join(digests, "conv_id", "left")
        .fillna(EMPTY_SHA256)
    )


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Assign segment ids to long conversations and flag duplicate (role, text) rows across each conversation."""
    sorted_df = sort_into_ranges(turns, _SORT_COLUMNS)
    content_hashes = sha2("role", 256), sha2("text", 256)
    first_occurrences = sorted_df.groupBy("conv_id", *content_hashes).agg(
        F.min(SEQUENCE).alias("first")
    )
    return sorted_df.join(
        first_occurrences.select("first"), col(SEQUENCE) == col("first"), "left"
    ).select(
        *_SORT_COLUMNS,
        integer_divide(col(SEQUENCE), segment_turns).alias("segment"),
        col("first").isNull().alias("repeated"),
    )


def _partition_by_segment(df: DataFrame, *extra_columns: str) -> DataFrame:
    sorted_df = repartition_evenly(df, "conv_id", "segment").sortWithinPartitions(
        "conv_id", "segment", *_ROW_COLUMNS
    )
    return sorted_df.select("conv_id", "segment", *extra_columns, *_ROW_COLUMNS)


def _flag_faults(rows: Iterable[tuple]) -> list[Turn]:
    turns, seen = [], set()
    for *_, turn, role, text, is_duplicate in rows:
        if not (last_char := text.rstrip(WHITE_SPACE)[-1:]):
            fault = BLANK
        elif is_duplicate or (role, text) in seen:
            fault = DUPLICATE
        else:
            fault = None if last_char in SENTENCE_ENDS else TRUNCATED
        seen.add((role, text))
        turns.append(Turn(turn, role, text, fault))
    return turns


def _compute_segment_contexts(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return conv_id, segment and the context struct (`setting`) for each segment of a long conversation."""

    def compute_transition_costs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0, 1)):
            turns = _flag_faults(group)
            yield *key, turns[-1].role[:1], turns[-1].turn, role_edits.crossings(
                turns, costs
            )

    def resolve_contexts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            _, segments, initials, turns, cost_tables = zip(*group)
            steps = zip(
                segments,
                role_edits.find_min_cost_path(cost_tables),
                (None, *initials),
                (None, *turns),
            )
            for segment, states, *previous in steps:
                yield conv_id, segment, (len(segments), *states, *previous)

    schema = "conv_id bigint, segment bigint, last_initial string, last_turn bigint, ways array<array<array<bigint>>>"
    costs_df = map_rows(_partition_by_segment(df), compute_transition_costs, schema)
    sorted_df = costs_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_rows(
        sorted_df,
        resolve_contexts,
        f"conv_id bigint, segment bigint, setting struct<{_CONTEXT_SCHEMA}>",
    )


def _repair_segments(df: DataFrame, costs: EditCosts) -> DataFrame:
    def repair_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[: -len(_ROW_COLUMNS)]):
            (
                conv_id,
                segment,
                num_segments,
                entry_state,
                exit_state,
                first_turn,
                *previous,
            ) = key
            turns = _flag_faults(group)
            cost, edit_path = role_edits.find_min_cost_edits(turns, entry_state, costs)[
                exit_state
            ]
            repaired = list(
                role_edits.apply_edits(turns, entry_state, audit := str(edit_path))
            )
            yield conv_id, segment, num_segments, first_turn, *_count_defects(
                turns, *previous
            ), cost, audit, repaired

    return map_rows(
        _partition_by_segment(df, "setting.*"),
        repair_partition,
        _SEGMENT_SCHEMA,
        size=_text_length,
    )


def _text_length(segment: tuple) -> int:
    return sum(len(text) for _, text, *_ in segment[-1])


def _count_defects(
    turns: Sequence[Turn], previous_initial: str | None, previous_turn: int | None
) -> tuple[int, ...]:
    """Count a segment's missing turn numbers, rows per fault type and invalid role transitions.

    Gaps and transitions at the boundary with the previous segment are included.
    """
    turn_numbers = (
        number
        for number in (previous_turn, *(row.turn for row in turns))
        if number is not None
    )
    initials = (
        initial
        for initial in (previous_initial, *(row.role[:1] for row in turns))
        if initial is not None
    )
    fault_counts = Counter(row.fault for row in turns)
    gaps = sum(max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers))
    invalid_transitions = sum(
        prev + curr not in role_edits.VALID_ROLE_PAIRS
        for prev, curr in pairwise(initials)
    )
    return gaps, *(fault_counts[fault] for fault in FAULTS), invalid_transitions
