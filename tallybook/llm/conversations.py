"""Normalize chat logs with one row per turn, and split off conversations that are too long for a single task."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.llm.batches import sanitize_text
from tallybook.llm.ids import drop_ids, keep_ids
from tallybook.storage import Materializer


class TurnColumns(NamedTuple):
    """Column names for a chat log's integer conversation id, integer turn number, role and text."""

    conv_id: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


def normalize_turns(log_df: DataFrame, columns: TurnColumns) -> DataFrame:
    """Select conv_id, turn, role and text, dropping rows with a null conv_id. Null roles and texts become empty."""
    return log_df.filter(col(columns.conv_id).isNotNull()).select(
        col(columns.conv_id).cast("bigint").alias("conv_id"),
        col(columns.turn).cast("bigint").alias("turn"),
        sanitize_text(columns.role).alias("role"),
        sanitize_text(columns.text).alias("text"),
    )


def split_by_length(
    turns: DataFrame, max_turns: int, store: Materializer
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations with at most `max_turns` turns and longer ones (None if there are none)."""
    long_ids = store(turns.groupBy("conv_id").count().filter(col("count") > max_turns))
    if long_ids.isEmpty():
        return turns, None
    return drop_ids(turns, long_ids, "conv_id"), keep_ids(turns, long_ids, "conv_id")
