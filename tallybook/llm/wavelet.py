"""Wavelet matrix (Information Systems 47, 2015): a sequence of ids stored as one bit plane per bit position.

The first plane holds the most significant bit of every id. Each later plane holds the next bit, after a stable
partition that puts ids with a 0 in the previous plane first. Rank queries map a position down the planes and select
queries map it back up, so ids can be accessed, counted and located without decoding.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

WORD_DTYPE = np.dtype("<u8")
# With one count per block, the rank directory is one eighth the size of the bit plane.
BLOCK_WORDS, WORD_BITS = 8, 64
BLOCK_BITS = BLOCK_WORDS * WORD_BITS
# Positions per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**16
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def count_plane_blocks(length: int) -> int:
    """Return the number of blocks for `length` bits, always padded so that rank is defined at the end position."""
    return length // BLOCK_BITS + 1


def _chunk_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, min(start + _CHUNK_SIZE, length))
        for start in range(0, length, _CHUNK_SIZE)
    )


def _id_dtype(num_planes: int) -> np.dtype:
    return np.min_scalar_type(2**num_planes - 1)


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `counts`, return the column containing the given rank and the rank within that column."""
    is_before = counts.cumsum(axis=1) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )


class BitPlane:
    """A rank/select bit vector in blocks of BLOCK_WORDS words, LSB first, with a cumulative popcount before each."""

    def __init__(self, blocks: np.ndarray, length: int):
        self.blocks, self.length = blocks, length

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64).cumsum()]
        )

    @cached_property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(np.bitwise_count(self.blocks).sum())

    def bits(self, chunk: slice) -> np.ndarray:
        """Unpack a slice of bits into booleans. The slice must start on a byte boundary."""
        packed = self.blocks.reshape(-1).view(np.uint8)[chunk.start // 8 :]
        return np.unpackbits(
            packed, count=chunk.stop - chunk.start, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        prefix_bits = np.clip(
            offset[:, None] - WORD_BITS * np.arange(BLOCK_WORDS), 0, WORD_BITS
        )
        # In NumPy, shifting by the full word width yields 0.
        popcounts = np.bitwise_count(
            self.blocks[block] << (WORD_BITS - prefix_bits).astype(WORD_DTYPE)
        )
        return self._ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the nth occurrence of `bit` for each zero-based n in `ranks`."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        rows = np.arange(len(ranks))
        words = self.blocks[block] if bit else ~self.blocks[block]
        word, ranks = _locate_ranks(np.bitwise_count(words), ranks - block_ranks[block])
        word_bytes = words[rows, word].view(np.uint8).reshape(-1, WORD_DTYPE.itemsize)
        byte, ranks = _locate_ranks(np.bitwise_count(word_bytes), ranks)
        bit_offset, _ = _locate_ranks(_BYTE_BITS[word_bytes[rows, byte]], ranks)
        return block * BLOCK_BITS + word * WORD_BITS + byte * 8 + bit_offset


class WaveletMatrix:
    """A sequence of `length` ids, backed by an array of shape (planes, blocks, words)."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length
        # (plane, bit mask) pairs, most significant bit first.
        self._planes = [
            (BitPlane(blocks, length), 1 << shift)
            for shift, blocks in enumerate(words[::-1])
        ][::-1]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from unsigned ids, with one plane per bit of the largest id."""
        num_planes = max(int(ids.max(initial=0)).bit_length(), 1)
        packed = np.zeros(
            (num_planes, count_plane_blocks(len(ids)) * BLOCK_BITS // 8), np.uint8
        )
        ids = ids.astype(_id_dtype(num_planes), copy=False)
        for plane, shift in zip(packed, reversed(range(num_planes))):
            zero_chunks, one_chunks = [ids[:0]], []
            for chunk in _chunk_slices(len(ids)):
                bits = ids[chunk] & (1 << shift) != 0
                plane[chunk.start // 8 : (chunk.stop + 7) // 8] = np.packbits(
                    bits, bitorder="little"
                )
                zero_chunks.append(ids[chunk].compress(~bits))
                one_chunks.append(ids[chunk].compress(bits))
            ids = np.concatenate(zero_chunks + one_chunks)
        return cls(
            packed.view(WORD_DTYPE).reshape(num_planes, -1, BLOCK_WORDS), len(ids)
        )

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the stable partition of each plane."""
        decoded, buffer = np.zeros((2, self.length), _id_dtype(len(self._planes)))
        for plane, mask in reversed(self._planes):
            zero_offset, one_offset = 0, plane.zeros
            decoded[one_offset:] |= mask
            for chunk in _chunk_slices(self.length):
                bits = plane.bits(chunk)
                zero_pos = np.flatnonzero(~bits)
                one_pos = np.flatnonzero(bits)
                buffer[chunk][zero_pos], buffer[chunk][one_pos] = (
                    decoded[zero_offset:][: len(zero_pos)],
                    decoded[one_offset:][: len(one_pos)],
                )
                zero_offset = zero_offset + len(zero_pos)
                one_offset = one_offset + len(one_pos)
            decoded, buffer = buffer, decoded
        return decoded

    def access(self, positions: Sequence[int]) -> np.ndarray:
        """Return the ids at the given positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"a position lies outside the {self.length} ids")
        ids = np.zeros(len(positions), np.int64)
        for plane, mask in self._planes:
            ones = plane.rank(positions)
            bits = plane.rank(positions + 1) - ones
            ids = ids + bits * mask
            positions = np.where(bits, plane.zeros + ones, positions - ones)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in [start, end)."""
        lower, upper = self._lowest_range(
            token, start, self.length if end is None else end
        )
        return upper - lower

    def occurrences(self, token: int) -> Iterator[np.ndarray]:
        """Yield the positions of `token` in ascending order, one chunk at a time."""
        lower, upper = self._lowest_range(token, 0, self.length)
        for chunk in _chunk_slices(upper - lower):
            positions = lower + np.arange(chunk.start, chunk.stop)
            for plane, mask in reversed(self._planes):
                positions = (
                    plane.select(1, positions - plane.zeros)
                    if token & mask
                    else plane.select(0, positions)
                )
            yield positions

    def _lowest_range(self, token: int, start: int, end: int) -> list[int]:
        """Map the occurrences of `token` in [start, end) to their contiguous range after the last stable partition."""
        if not 0 <= token < 2 ** len(self._planes):
            return [0, 0]
        bounds = np.array([start, end])
        for plane, mask in self._planes:
            ones = plane.rank(bounds)
            bounds = plane.zeros + ones if token & mask else bounds - ones
        return bounds.tolist()
