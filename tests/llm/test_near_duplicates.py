"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tallybook.llm import ids
from tallybook.llm.components import connected_components
from tallybook.llm.minhash import SimilarityConfig, count_collisions, sketch
from tallybook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallybook.llm.queries import document_duplicate_groups
from tallybook.storage import scratch_space
from tests.llm.corpus import (
    documents,
    replace_words,
    make_unique_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts: dict, shingle_size: int):
    shingles_by_doc = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles = shingles_by_doc[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        edges += [
            (doc_id, other_id)
            for other_id, n in overlaps.items()
            if 100 * n >= 80 * (len(shingles) + len(shingles_by_doc[other_id]) - n)
        ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    group_ids = reference_connected_components(shingles_by_doc, edges)
    return [
        (doc_id, len(shingles_by_doc[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    ]


def assert_duplicate_groups(docs, shingle_size=5, **options):
    expected = brute_force_duplicate_groups(
        dict(docs.select("doc_id", "text").collect()), shingle_size
    )
    assert_rows_equal(
        near_duplicate_groups(docs, SimilarityConfig(shingle_size), **options), expected
    )
    return expected


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    assert_rows_equal(
        document_duplicate_groups(spark, sample_dir),
        brute_force_duplicate_groups(dict(zip(docs.doc_id, docs.text)), 4),
    )


def test_handles_edge_case_texts_and_pairs_near_threshold(spark):
    long_words = make_unique_words("long", 200_000)
    base = make_unique_words("base", 104)
    texts = [
        None,
        "",
        " \n",
        None,
        "Two words",
        "two\x0bWORDS",
        "two\xa0words",
        "É",
        "é",
        long_words,
    ]
    texts += [
        replace_words(long_words, {9, 99_999}),
        base,
        base[:84],
        base[21:],
        long_words[:100_000],
        ["again"] * 50,
        ["again"] * 7,
    ]
    expected = assert_duplicate_groups(
        with_conflicting_columns(
            documents(spark, [(n - 3, text) for n, text in enumerate(texts)])
        )
    )
    assert [
        doc_id + 3 for doc_id, *_, is_canonical in expected if not is_canonical
    ] == [5, 10, 12, 16]


def test_groups_skewed_duplicates_variants_chains_and_templates_across_tiles(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(ids, "BROADCAST_IDS", 0)
    rng = random.Random(1)
    base = make_unique_words("family", 120)
    chain = make_unique_words("chain", 400)
    template = make_unique_words("form", 80)
    texts = [make_unique_words("hot", 60)] * 200 + [
        chain[start : start + 100] for start in range(0, 300, 8)
    ]
    texts += [
        replace_words(base, rng.sample(range(120), rng.randint(1, 4)), f"f{n}-")
        for n in range(150)
    ]
    texts += [template + make_unique_words(n, rng.randint(6, 25)) for n in range(150)]
    rng.shuffle(texts)
    expected = assert_duplicate_groups(
        documents(as_if_large, texts), block_documents=16
    )
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 250


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_unique_words(1, 80)
    other_text = make_unique_words(2, 80)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (7, "a"),
        (7, other_text),
        (8, other_text),
        (None, text),
        (9, None),
        (9, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "_row"),
        [(doc_id, "extra") for doc_id in (3, 7, 9, None)],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_minhash_coordinates_match_independently_at_jaccard_rate():
    pairs = [
        (" ".join(words[:90]), " ".join(words[10:]))
        for words in (make_unique_words(seed, 100) for seed in range(2_000))
    ]
    matches = np.array(
        [
            np.equal(*(doc_sketch[2] for doc_sketch in sketch(pair, 1, 64))).sum()
            for pair in pairs
        ]
    )
    assert matches.mean() == pytest.approx(
        64 * 0.8, abs=0.3
    ) and matches.std() == pytest.approx(3.2, abs=0.25)
    assert matches.min() >= SimilarityConfig().min_matches


def test_counts_pair_only_in_rarest_shared_posting_list():
    tokens = [[256, 257, 258], [256, 257, 258], [257, 258], [257, 514]]
    groups = np.arange(4)
    blocks = np.zeros(4)
    matched = count_collisions(tokens, [1, 1, 0, 0], groups, blocks, min_matches=2)
    assert np.argwhere(matched).tolist() == [[0, 2], [1, 2]]


@pytest.mark.parametrize(
    "options",
    [{"shingle_words": 0}, {"percent": 0}, {"coordinates": 300}, {"percent": 5}],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        SimilarityConfig(**options)


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1_000), 160)
    edges = [*zip(nodes[:59], nodes[1:60]), *((nodes[60], leaf) for leaf in nodes[60:])]
    with scratch_space(spark, "trial") as store:
        components_df = connected_components(
            spark.createDataFrame(edges, "doc_id long, other_id long"), store
        )
        assert_rows_equal(
            components_df,
            [
                pair
                for pair in reference_connected_components(nodes, edges).items()
                if pair[0] != pair[1]
            ],
        )
