"""MinHash signatures, and near-duplicate candidate generation and verification within one tile of a posting list."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_128_digest, xxh32_intdigest

from tallybook.llm.words import shingle_set

# A token packs a signature coordinate (these low bits) and its min-hash shingle (the high bits) into one integer.
COORDINATE_MASK = 0xFF
_SHINGLE_BATCH_SIZE = 2**20
_FREQUENT_SHARE_THRESHOLD = 1 / 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least `percent` over shingles of `shingle_words` words.

    `miss_chance` bounds the false negative rate: the probability that a pair exactly at the threshold matches in too
    few signature `coordinates` to become a candidate. The rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= COORDINATE_MASK + 1
        ):
            raise ValueError(
                f"needs a word per shingle, 1 to 100 percent and 1 to 256 coordinates: {self}"
            )
        if self.min_matches == 0:
            raise ValueError(f"too few coordinates for so low an overlap: {self}")

    @property
    def min_matches(self) -> int:
        """The largest number of matching coordinates that can be required without exceeding `miss_chance`."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    def holds(self, intersection_size, size, other_size):
        """Return whether sets with these sizes and intersection meet the Jaccard threshold. Also accepts arrays."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def sketch(texts: Sequence[str], shingle_words: int, coordinates: int) -> list[tuple]:
    """Return each text's shingle count, shingle set digest and MinHash signature (one token per coordinate).

    A text with no shingles gets (0, None, None).
    """
    multipliers = np.array(
        [xxh32_intdigest(b"", seed) | 1 for seed in range(coordinates)], np.uint32
    )[:, None]
    coordinate_ids = np.arange(coordinates)
    sketches = []
    for text in texts:
        shingles = shingle_set(text, shingle_words)
        if not len(shingles):
            sketches.append((0, None, None))
            continue
        keys, step = shingles.astype(np.uint32), max(
            _SHINGLE_BATCH_SIZE // len(shingles), 1
        )
        min_indices = [
            (multipliers[i : i + step] * keys).argmin(axis=1)
            for i in range(0, coordinates, step)
        ]
        tokens = (
            shingles[np.concatenate(min_indices)].view(np.int64) & ~COORDINATE_MASK
            | coordinate_ids
        )
        sketches.append((len(shingles), xxh3_128_digest(shingles.tobytes()), tokens))
    return sketches


def are_near_duplicates(
    text: str, other_text: str, similarity: SimilarityConfig
) -> bool:
    """Return whether the exact Jaccard similarity of two texts' shingle sets meets the threshold."""
    left = shingle_set(text, similarity.shingle_words)
    right = shingle_set(other_text, similarity.shingle_words)
    return similarity.holds(
        len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
    )


def count_collisions(
    tokens: Sequence[list[int]],
    positions: Sequence[int],
    groups: np.ndarray,
    blocks: np.ndarray,
    min_matches: int,
) -> np.ndarray:
    """Return an upper triangular mask of a tile's document pairs that match in at least `min_matches` coordinates.

    `tokens` holds the tokens each document shares with any other, rarest first, and `positions` gives the index of
    the tile's token in each list. Documents must be sorted by block; a two-block tile compares only cross-block pairs.
    Pairs in the same group are skipped, as are pairs that share a rarer token, whose posting list counts them instead.
    """
    num_docs = len(tokens)
    flat_tokens = np.concatenate(tokens)
    coordinates = flat_tokens & COORDINATE_MASK
    # Dictionary-encode tokens for faster comparison. Unshared coordinates get a per-document negative sentinel.
    signatures = np.repeat(
        -1 - np.arange(num_docs, dtype=np.int32)[None, :], coordinates.max() + 1, axis=0
    )
    doc_indices = np.repeat(
        np.arange(num_docs), [len(doc_tokens) for doc_tokens in tokens]
    )
    signatures[coordinates, doc_indices] = np.unique(flat_tokens, return_inverse=True)[
        1
    ]

    second_block_start = int(np.searchsorted(blocks, blocks[-1]))
    candidates = np.zeros((num_docs, num_docs), bool)
    for doc in range(second_block_start or num_docs - 1):
        start = second_block_start or doc + 1
        collisions = signatures[:, start:] == signatures[:, doc, None]
        rarer_coordinates = [
            token & COORDINATE_MASK for token in tokens[doc][: positions[doc]]
        ]
        skipped = collisions[rarer_coordinates].any(axis=0) | (
            groups[start:] == groups[doc]
        )
        candidates[doc, start:] = ~skipped & (
            collisions.sum(axis=0, dtype=np.int16) >= min_matches
        )
    return candidates


def find_spanning_edges(
    texts: Sequence[str],
    groups: np.ndarray,
    candidates: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity, and yield the edges of a spanning forest over the groups."""
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    components = np.unique(groups, return_inverse=True)[1]
    for doc, overlaps in enumerate(_intersection_sizes(shingle_sets)):
        verified = (
            candidates[doc]
            & (components != components[doc])
            & similarity.holds(overlaps, sizes[doc], sizes)
        )
        for neighbor in np.flatnonzero(verified).tolist():
            if components[neighbor] != components[doc]:
                components[components == components[neighbor]] = components[doc]
                yield doc, neighbor


def _intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """For each shingle set, yield its intersection sizes with all the sets.

    Frequent shingles are counted with a matrix product, and rare ones through an inverted index.
    """
    num_docs = len(shingle_sets)
    sizes = [len(shingles) for shingles in shingle_sets]
    doc_indices = np.repeat(np.arange(num_docs, dtype=np.int32), sizes)
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_frequent = frequencies > max(num_docs * _FREQUENT_SHARE_THRESHOLD, 1)
    incidence = np.zeros((num_docs, is_frequent.sum()), np.float32)
    in_matrix = is_frequent[shingle_ids]
    incidence[
        doc_indices[in_matrix], is_frequent.cumsum()[shingle_ids[in_matrix]] - 1
    ] = 1
    postings = doc_indices[np.argsort(shingle_ids)]
    posting_ends = frequencies.cumsum()
    for frequent_overlaps, doc_shingle_ids in zip(
        incidence @ incidence.T, np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ):
        rare_ids = doc_shingle_ids[~is_frequent[doc_shingle_ids]]
        lengths = frequencies[rare_ids]
        positions = np.repeat(
            posting_ends[rare_ids] - lengths.cumsum(), lengths
        ) + np.arange(lengths.sum())
        yield frequent_overlaps.astype(np.int64) + np.bincount(
            postings[positions], minlength=num_docs
        )
