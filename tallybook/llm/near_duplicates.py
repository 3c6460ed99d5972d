"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Index the rest by each coordinate-value pair (token) of their signature and apply prefix filtering. With tokens
   sorted rarest first, two documents that agree in T of K coordinates share one of their first K - T + 1 tokens. Only
   that prefix is joined on. The longer posting lists after it are skipped, and counts are completed from signatures.
3. Compare each document with one hub, the most typical member of its posting lists. This merges a cluster of
   near-duplicates of any size in linear time.
4. Split posting lists that still have unresolved pairs into tiles of bounded size. Each tile skips merged pairs
   and counts collisions for the rest. No list is truncated, and pairs are never materialized as rows.
5. Verify pairs with T matches against their full shingle sets, then compute connected components over the edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallybook.llm.batches import map_rows, map_texts, sanitize_text
from tallybook.llm.components import connected_components, find_forest_roots
from tallybook.llm.ids import drop_ids, keep_ids, deduplicate_by_id
from tallybook.llm.minhash import (
    SimilarityConfig,
    are_near_duplicates,
    count_collisions,
    sketch,
    find_spanning_edges,
)
from tallybook.operators.joins import lookup_join
from tallybook.operators.partitioning import repartition_evenly
from tallybook.storage import Materializer, materialize, scratch_space

# Approximate documents per posting list block (fewer if they are long). A tile consists of one or two blocks.
BLOCK_DOCUMENTS = 1_500
_TYPICAL_SHINGLE_COUNT = 1_000

_TILE_KEYS = ("token", "low_block", "high_block")
_TILE_SCHEMA = "token bigint, low_block bigint, high_block bigint"
_get_tile_key = itemgetter(0, 1, 2)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id and kept for each integer id.

    component_id is the smallest id in the connected component, and kept is true for the document with that id.
    Texts are compared in full regardless of length. Null texts and texts without words have no shingles and never
    match. Rows with a null id are ignored, rows sharing an id count as one document with the maximum text value,
    and empty input returns no rows.
    """
    normalized = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    texts = deduplicate_by_id(normalized, "doc_id", "text")
    sketch_fn = partial(
        sketch,
        shingle_words=similarity.shingle_words,
        coordinates=similarity.coordinates,
    )
    sketch_column = map_texts(
        "text", sketch_fn, "n_shingles bigint, digest binary, tokens array<bigint>"
    )
    with scratch_space(docs.sparkSession, "near-duplicates") as store:
        sketches = store(
            texts.select("doc_id", sketch_column.alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        exact_duplicates = store(_find_exact_duplicates(sketches))
        candidates = store(
            _find_candidates(
                drop_ids(sketches, exact_duplicates, "doc_id"), similarity, store
            )
        )
        candidate_texts = store(keep_ids(texts, candidates, "doc_id"))
        hub_clusters = find_forest_roots(
            store(_find_hub_edges(candidates, candidate_texts, similarity, store)),
            store,
        )
        tiles = _build_tiles(
            candidates, hub_clusters, similarity, block_documents, store
        )
        components = connected_components(
            hub_clusters.union(_find_tile_edges(tiles, candidate_texts, similarity)),
            store,
        )

        members = sketches.select("doc_id", "n_shingles").join(
            exact_duplicates, "doc_id", "left"
        )
        members = members.withColumn("first_id", coalesce("first_id", "doc_id"))
        labelled = lookup_join(
            members,
            components.withColumnRenamed("doc_id", "first_id"),
            "first_id",
            "left",
            exact_duplicates,
        )
        groups = labelled.select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "first_id").alias("component_id"),
        )
        return materialize(groups, "duplicate-groups").withColumn(
            "kept", col("doc_id") == col("component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one full row per group from `near_duplicate_groups`. Rows with a null id are always kept."""
    groups = near_duplicate_groups(docs, similarity, id_column, text_column)
    duplicate_ids = groups.filter(~col("kept")).select(col("doc_id").alias(id_column))
    deduplicated = drop_ids(
        deduplicate_by_id(docs, id_column, text_column), duplicate_ids, id_column
    )
    return deduplicated.union(docs.filter(col(id_column).isNull()))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's doc_id to first_id, the smallest id with an identical shingle set."""
    digests = sketches.filter(col("n_shingles") > 0).select("doc_id", "digest")
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("holders")
    )
    duplicates = lookup_join(digests, digest_stats.filter(col("holders") > 1), "digest")
    return duplicates.filter(col("doc_id") != col("first_id")).select(
        "doc_id", "first_id"
    )


def _find_candidates(
    sketches: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return documents with enough shared tokens for a possible match, with those tokens sorted rarest first."""
    postings = sketches.select("doc_id", explode("tokens").alias("token"))
    token_frequencies = store(
        postings.groupBy("token")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    sorted_tokens = sort_array(collect_list(struct("length", "token")))["token"]
    return (
        lookup_join(postings, token_frequencies, "token")
        .groupBy("doc_id")
        .agg(sorted_tokens.alias("tokens"), F.sum("length").alias("typicality"))
        .filter(size("tokens") >= similarity.min_matches)
        .join(sketches.select("doc_id", "n_shingles"), "doc_id")
    )


def _prefix_postings(
    candidates: DataFrame, similarity: SimilarityConfig, *columns: Column | str
) -> DataFrame:
    prefix = F.slice("tokens", 1, size("tokens") - similarity.min_matches + 1)
    return candidates.select(
        "doc_id", *columns, posexplode(prefix).alias("place", "token")
    )


def _find_hub_edges(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return verified edges from each document to the most frequent hub across its posting lists.

    A hub always ranks higher by typicality than the documents linked to it, so the edges form a forest.
    """
    postings = _prefix_postings(candidates, similarity, "typicality")
    hubs = postings.groupBy("token").agg(
        F.max(struct("typicality", "doc_id"))["doc_id"].alias("other_id")
    )
    doc_hubs = lookup_join(postings.select("doc_id", "token"), hubs, "token").filter(
        col("doc_id") != col("other_id")
    )
    hub_assignments = store(
        doc_hubs.groupBy("doc_id").agg(
            mode("other_id", deterministic=True).alias("other_id")
        )
    )

    details = candidates.select("doc_id", "tokens").join(texts, "doc_id")
    hub_details = keep_ids(
        details.toDF("other_id", "other_tokens", "other_text"),
        hub_assignments,
        "other_id",
    )
    pairs = lookup_join(
        hub_assignments.join(details, "doc_id"),
        hub_details,
        "other_id",
        raw_facts=hub_assignments,
    )
    matched_pairs = pairs.filter(
        size(array_intersect("tokens", "other_tokens")) >= similarity.min_matches
    )

    def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, other_id)
            for doc_id, other_id, text, other_text in rows
            if are_near_duplicates(text, other_text, similarity)
        )

    text_pairs = matched_pairs.select("doc_id", "other_id", "text", "other_text")
    return map_rows(text_pairs, verify_pairs, "doc_id bigint, other_id bigint")


def _build_tiles(
    candidates: DataFrame,
    hub_clusters: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
    store: Materializer,
) -> DataFrame:
    """Split prefix posting lists with unresolved pairs into tiles, returning one row per tile member.

    Two members need no comparison if they are in the same group, or if they share the preceding token, whose posting
    list already covers them. If the largest such clique exceeds one block, it gets dedicated blocks that are only
    compared with blocks outside the clique.
    """
    with_groups = candidates.join(hub_clusters, "doc_id", "left").withColumn(
        "group", coalesce("other_id", "doc_id")
    )
    members = store(with_groups.select("doc_id", "group", "n_shingles", "tokens"))
    load = greatest("n_shingles", lit(_TYPICAL_SHINGLE_COUNT))
    capacity = block_documents * _TYPICAL_SHINGLE_COUNT
    postings = (
        _prefix_postings(members, similarity, "group", load.alias("load"), "tokens")
        .withColumn("cliques", array("group", get("tokens", col("place") - 1)))
        .drop("tokens")
    )
    main_clique_load = when(col("main.load") > capacity, col("main.load")).otherwise(0)
    block_plan = (
        postings.select("token", "load", posexplode("cliques").alias("kind", "clique"))
        .dropna()
        .groupBy("token", "kind", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("token")
        .agg(
            F.sum(when(col("kind") == 0, col("load"))).alias("load"),
            F.max(struct("load", "kind", "clique")).alias("main"),
        )
        .filter(col("load") > col("main.load"))
        .select(
            "token",
            when(main_clique_load > 0, col("main")).alias("main"),
            ceil(main_clique_load / capacity).alias("main_blocks"),
            ceil((col("load") - main_clique_load) / capacity).alias("mixed_blocks"),
        )
    )
    in_main_clique = get("cliques", "main.kind") == col("main.clique")
    doc_hash = xxhash64("doc_id")
    mixed_blocks = col("mixed_blocks")
    main_blocks = col("main_blocks")
    block = when(in_main_clique, mixed_blocks + pmod(doc_hash, main_blocks)).otherwise(
        pmod(doc_hash, mixed_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_main_clique, mixed_blocks).otherwise(mixed_blocks + main_blocks) - 1,
    )
    return (
        lookup_join(postings.drop("load"), store(block_plan), "token")
        .join(members.select("doc_id", "tokens"), "doc_id")
        .select(
            "token",
            block.alias("block"),
            explode(paired_blocks).alias("met"),
            "doc_id",
            "group",
            "place",
            "tokens",
        )
        .withColumns(
            {"low_block": least("block", "met"), "high_block": greatest("block", "met")}
        )
    )


def _find_tile_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the near-duplicates in each tile. Text is joined only for members with a match."""
    min_matches = similarity.min_matches

    def match_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tile_key, members in groupby(rows, _get_tile_key):
            *_, blocks, ids, groups, positions, tokens = zip(*members)
            match_matrix = count_collisions(
                tokens, positions, np.array(groups), np.array(blocks), min_matches
            )
            matched_indices = np.flatnonzero(
                match_matrix.any(axis=0) | match_matrix.any(axis=1)
            )
            for slot, i in enumerate(matched_indices.tolist()):
                yield *tile_key, slot, ids[i], groups[i], np.packbits(
                    match_matrix[i, matched_indices]
                ).tobytes()

    def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, _get_tile_key):
            *_, groups, match_bitmaps, tile_texts = zip(*members)
            packed_bits = np.frombuffer(b"".join(match_bitmaps), np.uint8).reshape(
                len(groups), -1
            )
            match_matrix = np.unpackbits(packed_bits, axis=1, count=len(groups)).view(
                bool
            )
            for i, j in find_spanning_edges(
                tile_texts, np.array(groups), match_matrix, similarity
            ):
                yield groups[i], groups[j]

    def partition_by_tile(
        members: DataFrame, sort_columns: list[str], *columns: str
    ) -> DataFrame:
        return repartition_evenly(
            members.select(*_TILE_KEYS, *sort_columns, *columns), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS, *sort_columns)

    schema = f"{_TILE_SCHEMA}, slot int, doc_id bigint, group bigint, partners binary"
    matches = map_rows(
        partition_by_tile(tiles, ["block", "doc_id"], "group", "place", "tokens"),
        match_signatures,
        schema,
    )
    matches_with_text = partition_by_tile(
        matches.join(texts, "doc_id"), ["slot"], "group", "partners", "text"
    )
    return map_rows(matches_with_text, verify_pairs, "doc_id bigint, other_id bigint")
