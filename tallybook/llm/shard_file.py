"""Binary file format for one shard of a tokenized corpus. It can be read without Spark.

All numbers are little-endian:

    header   MAGIC, then uint64 counts of tokens, documents, documents with a null id, and planes
    body     one Zstandard frame with a checksum, containing
               int64 per document: its id; null ids come first and are stored as 0
               int64 per document: its token count
               the planes of the wavelet matrix of all token ids, most significant first
    trailer  TRAILER
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard

from tallybook.llm.wavelet import (
    BLOCK_WORDS,
    WORD_DTYPE,
    WaveletMatrix,
    count_plane_blocks,
)

MAGIC, TRAILER = b"TOKWAVE1", b"\n"

_HEADER_FORMAT = "<8s4Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INT_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class TokenShard:
    """A shard of complete documents: their ids, token counts and concatenated tokens."""

    doc_ids: Sequence[int | None]
    lengths: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenShard":
        """Deserialize a shard. Raise ValueError if the content is truncated, corrupt or in another format."""
        if (
            len(content) < _HEADER_BYTES
            or not content.startswith(MAGIC)
            or not content.endswith(TRAILER)
        ):
            raise ValueError("not a complete token shard")
        _, n_tokens, n_docs, n_null_ids, n_planes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        try:
            body = zstandard.decompress(
                memoryview(content)[_HEADER_BYTES : -len(TRAILER)]
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"damaged token shard: {error}") from error
        doc_ids, lengths = doc_table = np.frombuffer(
            body, _INT_DTYPE, 2 * n_docs
        ).reshape(2, n_docs)
        if lengths.sum() != n_tokens:
            raise ValueError(
                "damaged token shard: its header doesn't match its documents"
            )
        words = np.frombuffer(body, WORD_DTYPE, offset=doc_table.nbytes).reshape(
            n_planes, count_plane_blocks(n_tokens), BLOCK_WORDS
        )
        return cls(
            [None] * n_null_ids + doc_ids[n_null_ids:].tolist(),
            lengths,
            WaveletMatrix(words, n_tokens),
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard to its binary file format."""
        counts = (
            self.tokens.length,
            len(self.doc_ids),
            self.doc_ids.count(None),
            len(self.tokens.words),
        )
        doc_table = np.array(
            [[doc_id or 0 for doc_id in self.doc_ids], self.lengths], _INT_DTYPE
        )
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        body = compressor.compress(doc_table.tobytes() + self.tokens.words.tobytes())
        return struct.pack(_HEADER_FORMAT, MAGIC, *counts) + body + TRAILER

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return self.lengths.cumsum() - self.lengths

    def document(self, index: int) -> np.ndarray:
        """Return one document's token ids without decoding the other documents."""
        return self.tokens.access(self.starts[index] + np.arange(self.lengths[index]))

    def locate(self, positions: np.ndarray) -> Iterator[tuple[int | None, int]]:
        """Map each token position to its document id and its offset within that document."""
        doc_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return zip(
            (self.doc_ids[index] for index in doc_indices),
            (positions - self.starts[doc_indices]).tolist(),
        )
