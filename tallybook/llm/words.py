"""64-bit hashing of words and word n-grams.

Text is split into words on ASCII whitespace, and only ASCII letters are lowercased.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Words longer than this many bytes are hashed individually.
_LONG_WORD_BYTES = 64


def word_hashes(text: str) -> np.ndarray:
    """Return one hash per word, in order."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def batch_word_hashes(texts: Sequence[str]) -> list[np.ndarray]:
    """Return an array of word hashes for each text.

    Hashing is vectorized across all words, eight bytes at a time, so the values differ from those of `word_hashes`.
    """
    encoded = [text.encode() for text in texts]
    content = b" ".join([b"", *encoded, b" " * 8]).lower()
    byte_view = np.frombuffer(content, np.uint8)
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    is_space = (byte_view == 0x20) | ((byte_view >= 0x09) & (byte_view <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]

    def update_hashes(indices: np.ndarray | slice, offset: int) -> None:
        mixed = hashes[indices] ^ (
            uint64_view[starts[indices] + offset]
            & _PREFIX_BYTE_MASKS.take(sizes[indices] - offset, mode="clip")
        )
        for _ in range(2):
            mixed *= _HASH_MULTIPLIER
            mixed ^= mixed >> np.uint64(32)
        hashes[indices] = mixed

    hashes = sizes.astype(np.uint64) * _HASH_MULTIPLIER
    pending = np.flatnonzero(sizes > 8)
    update_hashes(slice(None), 0)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        update_hashes(pending, offset)
        pending = pending[sizes[pending] > offset + 8]
    for index in pending.tolist():
        hashes[index] = xxh3_64_intdigest(
            content[starts[index] : starts[index] + sizes[index]]
        )
    return np.split(
        hashes,
        np.searchsorted(
            starts, np.cumsum([len(text_bytes) + 1 for text_bytes in encoded])
        ),
    )[:-1]


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per n-gram of size `length`, or an empty array if the input is shorter."""
    count = max(len(words) - length + 1, 0)
    hashes = np.full(count, length, np.uint64)
    for offset in range(length):
        hashes += words[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def shingle_set(text: str, length: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's `length`-word shingles.

    A shorter text yields a single shingle, and a text with no words yields none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    shingles = np.sort(ngram_hashes(words, min(length, len(words))))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
