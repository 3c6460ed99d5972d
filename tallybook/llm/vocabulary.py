"""A byte-level BPE vocabulary that encodes pre-tokens to token ids and decodes ids back to bytes."""

import base64
import heapq
import os
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Token ids are stored as little-endian unsigned 32-bit integers to match the training shard format.
TOKEN_ID_DTYPE = np.dtype("<u4")

_NO_MERGE = np.iinfo(np.int32).max
# Pieces up to this many bytes use a vectorized, quadratic-time merge; longer ones are merged individually with a heap.
_SHORT_PIECE_LENGTH = 48


class Vocabulary:
    """A mapping of byte strings to BPE ranks. A token's rank is its id, and lower-ranked merges are applied first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * len(self._tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # Unknown pairs resolve to index -1, which holds the _NO_MERGE sentinel.
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. `directory` defaults to $TOKENIZER_DIR."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line)
            }
        )

    def encode(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their offsets: the start of each piece, then the end of the last."""
        dict_array = (
            pa.array(pieces, pa.large_string())
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        encoded = self._encode_distinct(dict_array.dictionary).take(dict_array.indices)
        return (
            encoded.values.to_numpy().astype(TOKEN_ID_DTYPE),
            encoded.offsets.to_numpy(),
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Return the concatenated token bytes, which are valid UTF-8 only if the ids end on a character boundary."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        _, offsets, data = tokens.buffers()
        return (
            data[: np.frombuffer(offsets, np.int64)[len(tokens)]].to_pybytes()
            if len(tokens)
            else b""
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * len(self._tokens) + right
        return self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _encode_distinct(self, pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        lengths = np.where(vocab_ids < 0, pc.binary_length(pieces).to_numpy(), 0)
        batches = [
            (np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0, None]),
            *self._merge_short(pieces, lengths),
        ]
        for index in np.flatnonzero(lengths > _SHORT_PIECE_LENGTH).tolist():
            batches.append(
                (np.array([index]), self._merge_long(pieces[index].as_py())[None, :])
            )
        counts = np.concatenate(
            [[0], *(np.full(len(ids), ids.shape[1]) for _, ids in batches)]
        )
        id_lists = pa.LargeListArray.from_arrays(
            counts.cumsum(), np.concatenate([ids.ravel() for _, ids in batches])
        )
        return id_lists.take(
            np.argsort(
                np.concatenate([indices for indices, _ in batches]), kind="stable"
            )
        )

    def _merge_short(
        self, pieces: pa.LargeBinaryArray, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode short pieces and return batches of (piece indices, token id matrix).

        Pieces are batched by length. After one merge, a piece moves to the next shorter batch.
        """
        max_length = lengths[lengths <= _SHORT_PIECE_LENGTH].max(initial=0)
        if not max_length:
            return []
        _, offsets, data = pieces.buffers()
        starts = np.frombuffer(offsets, np.int64)
        byte_ids = self._byte_ids[np.frombuffer(data, np.uint8)]
        batches, indices = [], np.empty(0, np.intp)
        # ranks[row, i] is the rank of merging ids i and i + 1; the last column never merges.
        ids = ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_ids = byte_ids[starts[new_indices, None] + np.arange(width)]
            new_ranks = np.full_like(new_ids, _NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_ids[:, :-1], new_ids[:, 1:])
            indices, ids, ranks = map(
                np.concatenate,
                ((indices, new_indices), (ids, new_ids), (ranks, new_ranks)),
            )

            rows = np.arange(len(ids))
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[rows, merge_pos]
            can_merge = merged_ids != _NO_MERGE
            batches.append((indices[~can_merge], ids[~can_merge]))
            keep_mask = np.repeat(can_merge[:, None], width, axis=1)
            keep_mask[rows, merge_pos] = False
            indices, merge_pos, merged_ids = (
                indices[can_merge],
                merge_pos[can_merge],
                merged_ids[can_merge],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(indices), width - 1)
                for matrix in (ids, ranks)
            )
            ids[np.arange(len(ids)), merge_pos] = merged_ids
            for left in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[rows, left[rows]] = self._rank(
                    ids[rows, left[rows]], ids[rows, left[rows] + 1]
                )
        return batches

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        """Merge ranks as a dict, since scalar lookups in a pandas Index are slow. Built lazily for long pieces."""
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Apply merges over a linked list of tokens. A heap entry is stale once either of its tokens has changed."""
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = []
        get_rank = self._rank_by_pair.get
        vocab_size = len(self._tokens)

        def push_pair(left: int) -> None:
            if left >= 0 and (right := next_pos[left]) < len(ids):
                rank = get_rank(ids[left] * vocab_size + ids[right])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, right, ids[left], ids[right]))

        for position in range(len(ids)):
            push_pair(position)
        while heap:
            rank, left, right, left_id, right_id = heapq.heappop(heap)
            if ids[left] == left_id and ids[right] == right_id:
                ids[left], ids[right] = rank, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return np.array([token for token in ids if token is not None], np.int32)
