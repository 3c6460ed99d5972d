"""Conversation prefix trie: shared prefixes, their conversation counts, and the savings from caching them.

A node is a distinct prefix of turns, keyed by its depth and a hash of the prefix. The hash is built from running sums
over the turns, so even a single very long conversation is processed in parallel. Texts are hashed on read and never
shuffled. Subtree totals are computed by time-forward processing, in shards of bounded width and depth.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    first,
    lead,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    sha2,
    shiftright,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from tallybook.functions.columns import coalesce_zero
from tallybook.functions.exact import integer_divide
from tallybook.llm.conversations import TurnColumns, normalize_turns, split_by_length
from tallybook.llm.digests import EMPTY_SHA256, joined_sha256
from tallybook.llm.time_forward import QUEUE_CAPACITY, compute_subtree_totals
from tallybook.operators.joins import lookup_join
from tallybook.operators.ordering import with_running_aggregates
from tallybook.storage import Materializer, materialize, scratch_space

# Three independent sums of 44-bit hashes identify a prefix, with headroom for 2**38 turns before a sum overflows.
_SUMS = ("first_sum", "second_sum", "third_sum")
_SPARE_BITS = 20
_IDS_PER_PART = 2**14


@dataclass(frozen=True)
class ShardLimits:
    """Limits each shard to `members` conversations and `levels` depth levels. The limits never affect results."""

    members: int = 4096
    levels: int = 4096
    queue_messages: int = QUEUE_CAPACITY


class PrefixTrie(NamedTuple):
    """A prefix trie stored as two materialized DataFrames.

    `nodes`: the node and parent keys, conv_id (smallest id with this prefix), parent_conv_id, depth, n_convs
    (conversations with this prefix), n_children, and the subtree totals n_leaves and saved_tokens (UTF-8 bytes in
    every copy of a turn's text except the first). `endings`: each conv_id with its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    chat_log: DataFrame,
    conversations: DataFrame | None = None,
    columns: TurnColumns = TurnColumns(),
    limits: ShardLimits = ShardLimits(),
) -> PrefixTrie:
    """Build the prefix trie of a chat log. Ids in `conversations` that have no turns end at the root (depth 0).

    Rows are ordered by turn, nulls first, with ties broken by the hash of role and text. Duplicate rows count as
    additional turns. Null roles and texts are treated as empty, texts are compared in full regardless of length, and
    rows with a null conversation id are dropped. If there are no conversations, the trie has no nodes.
    """
    content_hash = unhex(
        sha2(concat_ws(":", length("role"), "role", "text"), 256)
    ).substr(1, 16)
    hashed = normalize_turns(chat_log, columns).withColumns(
        {"content": content_hash, "n_bytes": octet_length("text")}
    )
    with scratch_space(chat_log.sparkSession, "trie") as store:
        turns = store(hashed.drop("role", "text"))
        steps = _build_path_steps(turns, limits.levels, store)
        if conversations is not None:
            conv_ids = (
                conversations.select(
                    col(columns.conv_id).cast("bigint").alias("conv_id")
                )
                .dropna()
                .distinct()
            )
            steps = steps.union(
                _root_steps(
                    conv_ids.join(
                        turns.select("conv_id").distinct(), "conv_id", "left_anti"
                    ),
                    True,
                )
            )
        steps = store(steps)
        nodes = store(
            _with_parent_child_columns(store(_build_nodes(steps, limits, store)))
        )
        subtree_totals = compute_subtree_totals(
            nodes, ["n_leaves", "saved_tokens"], store, limits.queue_messages
        )
        node_attributes = nodes.select(
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
        )
        return PrefixTrie(
            materialize(node_attributes.join(subtree_totals, "node"), "trie-nodes"),
            materialize(
                steps.filter("is_last").select("conv_id", "node"), "trie-endings"
            ),
        )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Add ends_sha256 to each node: the SHA-256 of the sorted, comma-separated ids of conversations ending there."""
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    part = col("conv_id") - pmod("conv_id", lit(_IDS_PER_PART))
    parts = trie.endings.groupBy("node", part.alias("part")).agg(
        joined_ids.alias("ids")
    )
    digests = joined_sha256(parts, "node", "part", "ids", ",").withColumnRenamed(
        "sha256", "ends_sha256"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": EMPTY_SHA256}
    )


def _key(depth: Column, sums: list[Column]) -> Column:
    """Build a node key, prefixed with the bitwise complement of the depth so keys sort in reverse level order."""
    return unhex(
        concat(F.hex(bitwise_not(depth.cast("bigint"))), md5(concat_ws(",", *sums)))
    )


def _root_steps(conversations: DataFrame, is_last: bool) -> DataFrame:
    zero = lit(0)
    return conversations.select(
        "conv_id", zero, _key(zero, [zero] * len(_SUMS)), lit(None), zero, lit(is_last)
    )


def _build_path_steps(
    turns: DataFrame, max_turns: int, store: Materializer
) -> DataFrame:
    """Return one row per node on each conversation's path: conv_id, depth, node, parent, n_bytes and is_last."""
    sort_columns = [col("turn"), col("content")]
    depth = col("depth")
    hashes = {
        name: shiftright(xxhash64(lit(name), "depth", "content"), _SPARE_BITS)
        for name in _SUMS
    }

    def with_node_keys(df: DataFrame) -> DataFrame:
        parent_sums = [col(f"{name}_before") for name in _SUMS]
        node = _key(
            depth, [total + col(name) for total, name in zip(parent_sums, _SUMS)]
        )
        keys = node.alias("node"), _key(depth - 1, parent_sums).alias("parent")
        return df.select("conv_id", depth, *keys, "n_bytes", "is_last")

    short_convs, long_convs = split_by_length(turns, max_turns, store)
    turn_window = Window.partitionBy("conv_id").orderBy(*sort_columns)
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_last = lead("n_bytes").over(turn_window).isNull()
    with_depth = short_convs.withColumns(
        {"depth": F.row_number().over(turn_window).cast("bigint"), "is_last": is_last}
    )
    prefix_sums = {
        f"{name}_before": coalesce_zero(F.sum(name).over(preceding_window))
        for name in _SUMS
    }
    steps = with_node_keys(with_depth.withColumns(hashes).withColumns(prefix_sums))
    if long_convs is not None:
        with_counts = with_running_aggregates(
            long_convs.withColumn("rows", lit(1)),
            sort_columns,
            ["conv_id"],
            sums=["rows"],
        )
        row_number = col("rows_before") + 1
        with_depth = with_counts.withColumns(
            {"depth": row_number, "is_last": row_number == col("rows_total")}
        )
        hashed = with_depth.withColumns(hashes).select(
            "conv_id", "depth", "n_bytes", "is_last", *_SUMS
        )
        steps = steps.union(
            with_node_keys(
                with_running_aggregates(hashed, [depth], ["conv_id"], sums=_SUMS)
            )
        )
    return steps.union(_root_steps(turns.select("conv_id").distinct(), False))


def _build_nodes(
    steps: DataFrame, limits: ShardLimits, store: Materializer
) -> DataFrame:
    """Return the distinct nodes with their conversation counts, shards and own contributions to the subtree totals.

    A node with more than `limits.members` conversations gets its own shard. Below such nodes, a shard is a subtree down
    to the next multiple of `limits.levels`. This gives at most one non-leaf shard per `members` or `levels` turns.
    """
    node_counts = steps.groupBy("node").agg(count("*").alias("crowd"))
    flagged_steps = lookup_join(
        steps, store(node_counts.filter(col("crowd") > limits.members)), "node", "left"
    )
    depth_window = Window.partitionBy(
        "conv_id", integer_divide(col("depth"), limits.levels)
    ).orderBy("depth")
    shard_root = first(when(col("crowd").isNull(), col("node")), ignorenulls=True).over(
        depth_window
    )
    n_convs = count("*")
    return (
        flagged_steps.withColumn("shard", coalesce(shard_root, "node"))
        .groupBy("node", "parent", "depth", "n_bytes", "shard")
        .agg(
            F.min("conv_id").alias("conv_id"),
            n_convs.alias("n_convs"),
            F.min("is_last").cast("int").alias("n_leaves"),
            ((n_convs - 1) * col("n_bytes")).alias("saved_tokens"),
        )
    )


def _with_parent_child_columns(nodes: DataFrame) -> DataFrame:
    """Add n_children, parent_conv_id and parent_shard to materialized nodes."""
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    parents = nodes.filter(col("n_leaves") == 0).select("node", "conv_id", "shard")
    with_parent = lookup_join(
        nodes,
        parents.toDF("parent", "parent_conv_id", "parent_shard"),
        "parent",
        "left",
    )
    return with_parent.join(child_counts, "node", "left").fillna({"n_children": 0})
