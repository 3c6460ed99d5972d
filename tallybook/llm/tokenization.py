"""Byte-level BPE encoding in overlapping chunks, so that a very long text is distributed across tasks.

A chunk may start in the middle of a pre-token, so its first boundaries can be wrong. But the split pattern has no
lookbehind: once two runs of it share a boundary, they agree from there on. Adjacent chunks derive the same split point
from their overlap, and the earlier one checks that it falls on one of its own pre-token boundaries. Each then encodes
the pre-tokens between its split points. If a single pre-token extends past the overlap, the check fails and that text
is re-encoded without chunking, so the ids never depend on the chunking.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2

from tallybook.llm.batches import (
    map_rows,
    map_texts,
    map_values,
    iter_row_chunks,
    sanitize_text,
)
from tallybook.llm.pre_tokens import pre_tokenize
from tallybook.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from tallybook.operators.partitioning import repartition_evenly

# The pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The last pre-tokens of a truncated text may be split differently than in the full text.
_UNSTABLE_TAIL_PIECES = 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every `stride` characters and extend `overlap` characters into the next.

    `pattern` must match every character, have no groups and look no further than one character ahead.
    """

    stride: int = 32_768
    overlap: int = 256
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if not 0 < self.overlap <= self.stride:
            raise ValueError(f"needs 0 < overlap <= stride: {self}")

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens."""
        return pre_tokenize(self.pattern, text)

    def own_pieces(self, chunk: str, is_first: bool) -> tuple[list[str], bool]:
        """Return the pre-tokens between a chunk's split points, and whether both align with pre-token boundaries."""
        pre_tokens = self.split(chunk)
        boundaries = np.cumsum([0, *map(len, pre_tokens)])
        start = 0 if is_first else self._seam(chunk[: self.overlap])
        is_last = len(chunk) <= self.stride
        end = len(chunk) if is_last else self.stride + self._seam(chunk[self.stride :])
        first, last = np.searchsorted(boundaries, [start, end]).tolist()
        if (
            boundaries[first] == start
            and boundaries[last] == end
            and (is_last or last < len(pre_tokens) - _UNSTABLE_TAIL_PIECES)
        ):
            return pre_tokens[first:last], True
        return self.split(chunk[start:end]), False

    def _seam(self, overlap_text: str) -> int:
        return sum(map(len, self.split(overlap_text)[: -_UNSTABLE_TAIL_PIECES - 1]))


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, n_tokens and token_ids for every row of `docs`, including duplicates and rows with a null id.

    token_ids holds little-endian unsigned 32-bit integers; a null or empty text has none. There are no special tokens.
    Texts that fit in one chunk are encoded in their current partition, and only longer ones are shuffled.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    fits_in_chunk = octet_length("text") <= chunking.stride + chunking.overlap
    token_ids = map_texts(
        "text",
        lambda batch: _encode_packed([*map(chunking.split, batch)], vocabulary),
        "binary",
    )
    encoded = texts.filter(fits_in_chunk).select("doc_id", token_ids.alias("token_ids"))
    encoded = encoded.union(
        _encode_in_chunks(texts.filter(~fits_in_chunk), vocabulary, chunking)
    )
    n_tokens = (octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "token_ids")


def decode_tokens(ids_column: str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to raw bytes. Null decodes to empty bytes, and an unknown id fails the job."""

    def decode(packed: list[bytes]) -> list[bytes]:
        return [vocabulary.decode(np.frombuffer(ids, TOKEN_ID_DTYPE)) for ids in packed]

    return map_values(coalesce(ids_column, lit(b"")), decode, "binary")


def _encode_packed(
    pre_token_lists: Sequence[list[str]], vocabulary: Vocabulary
) -> list[bytes]:
    """Return the packed ids of each list of pre-tokens. Batching runs BPE merges only once per distinct pre-token."""
    ids, offsets = vocabulary.encode(list(chain.from_iterable(pre_token_lists)))
    bounds = offsets[np.cumsum([0, *map(len, pre_token_lists)])].tolist()
    return [ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig
) -> DataFrame:
    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, digest, text in rows:
            for start in range(0, len(text), chunking.stride):
                yield doc_id, digest, start, text[
                    start : start + chunking.stride + chunking.overlap
                ]

    def encode_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in iter_row_chunks(rows):
            doc_ids, digests, starts, copies, chunks = zip(*batch)
            pre_tokens, aligned = zip(
                *(
                    chunking.own_pieces(chunk, start == 0)
                    for start, chunk in zip(starts, chunks)
                )
            )
            yield from zip(
                doc_ids,
                digests,
                starts,
                copies,
                aligned,
                _encode_packed(pre_tokens, vocabulary),
            )

    def merge_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, _), chunks in groupby(rows, itemgetter(0, 1)):
            *_, copies, aligned, packed_chunks = zip(*chunks)
            packed = b"".join(packed_chunks)
            if not all(aligned):
                text = vocabulary.decode(np.frombuffer(packed, TOKEN_ID_DTYPE)).decode()
                [packed] = _encode_packed([chunking.split(text)], vocabulary)
            yield from repeat((doc_id, packed), copies[0])

    id_field = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    key_schema = f"{id_field}, digest string, start bigint"
    chunk_key = ("doc_id", "digest", "start")
    chunks = map_rows(
        texts.select("doc_id", sha2("text", 256), "text"),
        split_into_chunks,
        f"{key_schema}, chunk string",
    )
    distinct_chunks = (
        repartition_evenly(chunks, *chunk_key)
        .groupBy(*chunk_key, "chunk")
        .count()
        .select(*chunk_key, "count", "chunk")
    )
    encoded = map_rows(
        distinct_chunks,
        encode_chunks,
        f"{key_schema}, copies bigint, in_step boolean, ids binary",
    )
    return map_rows(
        repartition_evenly(encoded, "doc_id", "digest").sortWithinPartitions(
            *chunk_key
        ),
        merge_chunks,
        f"{id_field}, token_ids binary",
    )
