"""Tests for the prefix trie and time-forward subtree totals against naive references. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tallybook.llm.prefix_trie import (
    ShardLimits,
    build_prefix_trie,
    with_terminal_digests,
)
from tallybook.llm.time_forward import SpillingQueue, compute_subtree_totals
from tallybook.storage import scratch_space
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(conversations: dict) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        leaf_count = sum(other not in parents for other in subtree)
        saved_bytes = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(ids),
            parents.count(prefix),
            leaf_count,
            saved_bytes,
            sha256(terminal_ids.encode()).hexdigest(),
        )
        nodes.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                *stats,
            )
        )
    return nodes


def normalize_trie(trie):
    return with_terminal_digests(trie).drop("node", "parent")


def test_full_queue_spills_largest_keys():
    queue = SpillingQueue(4)
    spilled = [
        message for key in b"ecadb" for message in queue.send((bytes([key]), [key]))
    ]
    assert [key for key, _ in spilled] == [b"c", b"d", b"e"]
    assert [list(queue.receive(key)) for key in (b"a", b"b", b"c")] == [
        [[97]],
        [[98]],
        [],
    ]


def test_computes_forest_subtree_totals_when_queues_spill(spark):
    rng, parents, shards = random.Random(0), {}, {}
    for node in reversed(range(250)):
        parents[node] = rng.randrange(node + 1, 250) if node < 248 else None
        shards[node] = (
            node
            if parents[node] is None or rng.random() < 0.2
            else shards[parents[node]]
        )
    totals = {node: [1, node % 7 - 3] for node in parents}

    def encode_key(node):
        return None if node is None else bytes([node])

    records = [
        (*map(encode_key, (n, parent, shards[n], shards.get(parent))), *totals[n])
        for n, parent in parents.items()
    ]
    for node in range(248):
        totals[parents[node]] = list(map(sum, zip(totals[parents[node]], totals[node])))
    schema = "node binary, parent binary, shard binary, parent_shard binary, size int, weight int"
    with scratch_space(spark, "trial") as store:
        totals_df = compute_subtree_totals(
            store(spark.createDataFrame(records, schema)),
            ["size", "weight"],
            store,
            capacity=12,
        )
        assert_rows_equal(
            totals_df, [(encode_key(node), *sums) for node, sums in totals.items()]
        )


@pytest.mark.parametrize("limits", [ShardLimits(), ShardLimits(members=6, levels=4)])
def test_handles_skewed_prefix_duplicates_and_long_conversations(spark, limits):
    rng = random.Random(2)
    messages = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("Hi.", "Ça va ?", "")
    ]
    conversations = {
        conv_id: rng.choices(messages, k=rng.randrange(6)) for conv_id in range(-9, 60)
    }
    conversations |= {9_000 * n: messages[:3] for n in range(1, 40)}
    conversations |= {70: messages * 12, 71: messages * 7 + messages[:1] * 2}
    records = [
        (conv_id, 3 * i, *message)
        for conv_id, turns in conversations.items()
        for i, message in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(
        rng.sample(records, len(records)), CONVERSATION_SCHEMA
    )
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in [*conversations, None, 0]], "conv_id bigint"
    )
    assert_rows_equal(
        normalize_trie(build_prefix_trie(turns_df, conv_ids_df, limits=limits)),
        reference_trie(conversations),
    )


def test_handles_edge_case_rows(spark):
    long_text = "é" * 600_000
    records = [
        *[(1, None, None, None), (1, 0, "user", long_text), (1, 0, "user", long_text)],
        *[
            (2, 5, "", ""),
            (2, 6, "user", long_text),
            (3, -1, None, ""),
            (3, 0, "user", long_text + "!"),
        ],
        *[(4, 0, "a:b", "c"), (5, 0, "a", "b:c"), (None, 0, "user", "Whose?")],
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(records, CONVERSATION_SCHEMA)
    ).withColumns({"node": lit(1), "depth": lit("extra")})
    prefix = [("", ""), ("user", long_text)]
    expected = {
        1: prefix + prefix[1:],
        2: prefix,
        3: [("", ""), ("user", long_text + "!")],
    }
    assert_rows_equal(
        normalize_trie(build_prefix_trie(turns_df)),
        reference_trie(expected | {4: [("a:b", "c")], 5: [("a", "b:c")]}),
    )


def test_breaks_turn_ties_consistently_across_conversations(spark):
    records = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["abc", "cba", "bac"])
        for text in texts
    ]
    nodes_df = build_prefix_trie(
        spark.createDataFrame(records, CONVERSATION_SCHEMA)
    ).nodes
    assert_rows_equal(
        nodes_df.select("depth", "n_convs"), [(depth, 3) for depth in range(4)]
    )


def test_handles_empty_input(spark):
    assert normalize_trie(
        build_prefix_trie(spark.createDataFrame([], CONVERSATION_SCHEMA))
    ).isEmpty()
