"""Subtree totals of a forest too large for one machine, using time-forward processing (after Chiang et al., 1995).

Spark sorts the nodes so that children precede their parents. A sweep pushes each node's totals onto a priority queue,
keyed by its parent, and pops its children's totals from the front of that queue. The forest is split into shards and
processed in three sweeps, regardless of its depth: within every shard, across the roots of the non-leaf shards, and
within the non-leaf shards again to add the totals of their descendant shards.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from tallybook.llm.batches import map_rows
from tallybook.llm.ids import drop_ids, keep_ids
from tallybook.storage import Materializer

QUEUE_CAPACITY = 2**18

# The key of the target node and the amounts to add to it.
Message = tuple[bytes, list[int]]


class SpillingQueue:
    """A bounded priority queue that, on overflow, spills the half of its messages with the largest keys."""

    def __init__(self, capacity: int):
        self._capacity, self._heap = capacity, []

    def send(self, message: Message) -> list[Message]:
        """Push a message and return any spilled messages, which the caller must store."""
        heapq.heappush(self._heap, message)
        if len(self._heap) <= self._capacity:
            return []
        ordered = sorted(self._heap)
        half = self._capacity // 2
        self._heap = ordered[:half]
        return ordered[half:]

    def receive(self, node: bytes) -> Iterator[list[int]]:
        """Pop the amounts sent to a node. Must be called in ascending order of node key."""
        while self._heap and self._heap[0][0] == node:
            yield heapq.heappop(self._heap)[1]


def compute_subtree_totals(
    nodes: DataFrame,
    value_columns: Sequence[str],
    store: Materializer,
    capacity: int = QUEUE_CAPACITY,
) -> DataFrame:
    """Sum the integer `value_columns` over each `node` and all its descendants.

    `nodes` is a materialized table with the binary keys node, parent, shard and parent_shard. A child's key sorts
    before its parent's. A shard is a connected part of a tree, keyed by its root. A queue holds `capacity` messages.
    """
    zero_totals = array(*(lit(0).cast("bigint") for _ in value_columns)).alias("totals")
    propagate = partial(
        _propagate_totals, width=len(value_columns), store=store, capacity=capacity
    )

    is_shard_root = col("node") == col("shard")
    link = when(~is_shard_root, col("parent")).alias("link")
    node_totals = propagate(
        nodes.select(
            "shard",
            "node",
            link,
            zero_totals,
            array(*value_columns).cast("array<bigint>").alias("due"),
        )
    )

    roots = nodes.filter(is_shard_root).select("node", "parent", "parent_shard")
    parent_shards = store(
        roots.select(col("parent_shard").alias("shard")).dropna().distinct()
    )
    if not parent_shards.isEmpty():
        roots = store(
            roots.join(node_totals.filter(is_shard_root).drop("link"), "node")
        )
        internal_shards = keep_ids(roots, parent_shards, "shard")
        leaf_shards = drop_ids(roots, parent_shards, "shard")
        # The many leaf shards are already complete, so they enter the cross-shard sweep only as aggregated sums.
        messages = leaf_shards.select("parent_shard", "totals").union(
            internal_shards.select("node", "totals")
        )
        shard_tree = internal_shards.select(
            lit(b"").alias("shard"),
            "node",
            col("parent_shard").alias("link"),
            zero_totals,
        )
        cross_shard_totals = propagate(
            _with_message_sums(shard_tree, messages, len(value_columns))
        ).join(internal_shards.select("node", "parent"), "node")
        child_shard_totals = leaf_shards.select("parent", "totals").union(
            cross_shard_totals.select("parent", "totals")
        )
        updated_totals = propagate(
            _with_message_sums(
                keep_ids(node_totals, parent_shards, "shard"),
                child_shard_totals,
                len(value_columns),
            )
        )
        node_totals = drop_ids(node_totals, parent_shards, "shard").union(
            updated_totals
        )
    return node_totals.select(
        "node", *(col("totals")[i].alias(name) for i, name in enumerate(value_columns))
    )


def _with_message_sums(nodes: DataFrame, messages: DataFrame, width: int) -> DataFrame:
    """Add a `due` column with the element-wise sum of the messages sent to each node."""

    def sum_element(index: int) -> Column:
        return F.sum(col("amounts")[index])

    sums = (
        messages.toDF("node", "amounts")
        .groupBy("node")
        .agg(array(*map(sum_element, range(width))).alias("due"))
    )
    return nodes.join(sums, "node", "left")


def _propagate_totals(
    nodes: DataFrame, width: int, store: Materializer, capacity: int
) -> DataFrame:
    """Add each node's `due` amounts to its own `totals` and to those of every ancestor reachable through `link`.

    Queues spill into the materialized result, which survives executor loss. Another sweep delivers spilled messages.
    """

    def sweep_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        queue = SpillingQueue(capacity)
        for shard, node, link, totals, pending in rows:
            pending = list(map(sum, zip(pending or [0] * width, *queue.receive(node))))
            yield shard, node, link, False, list(map(sum, zip(totals, pending)))
            if link is not None and any(pending):
                for target_node, amounts in queue.send((link, pending)):
                    yield shard, target_node, None, True, amounts

    schema = (
        "shard binary, node binary, link binary, spilled boolean, totals array<bigint>"
    )
    while True:
        sorted_nodes = nodes.repartition("shard").sortWithinPartitions("shard", "node")
        result = store(
            map_rows(
                sorted_nodes.select("shard", "node", "link", "totals", "due"),
                sweep_partition,
                schema,
            )
        )
        nodes = result.filter(~col("spilled")).drop("spilled")
        spilled = result.filter("spilled")
        if spilled.isEmpty():
            return nodes
        nodes = _with_message_sums(nodes, spilled.select("node", "totals"), width)
