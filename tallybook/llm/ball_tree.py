"""A per-shard ball tree for branch-and-bound maximum inner product search (Ram and Gray, 2012)."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
# Relative tolerance added to upper bounds so that rounding errors never prune a tie.
_BOUND_TOLERANCE = 1e-9


class BallTreeNode(NamedTuple):
    """A tree node whose vectors lie within `radius` of `centre`. `longest` is their maximum norm."""

    centre: np.ndarray
    radius: float
    longest: float
    rows: np.ndarray
    children: tuple

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any vector in this node."""
        norm_bounds = norms * self.longest
        return (
            np.minimum(queries @ self.centre + norms * self.radius, norm_bounds)
            + _BOUND_TOLERANCE * norm_bounds
        )


def build_ball_tree(
    vectors: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> BallTreeNode:
    """Build a ball tree over the given row indices.

    Nodes are split at the median along the axis between two distant vectors, so even identical vectors are split.
    """
    points = vectors[rows].astype(np.float64)
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    children = ()
    if len(rows) > leaf_rows:
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        children = tuple(build_ball_tree(vectors, half, leaf_rows) for half in halves)
    return BallTreeNode(
        centre, distances.max(), np.linalg.norm(points, axis=1).max(), rows, children
    )


class TopKResult(NamedTuple):
    """The top-k `rows` (padded with -1) and `scores` for each query, plus the total number of pairs `scored`."""

    rows: np.ndarray
    scores: np.ndarray
    scored: int


def search_ball_tree(
    root: BallTreeNode,
    vectors: np.ndarray,
    queries: np.ndarray,
    k: int,
    thresholds: np.ndarray,
    self_rows: np.ndarray,
) -> TopKResult:
    """Return each query's top `k` rows that meet its score threshold, excluding self-matches.

    Ties are broken by ascending row index. Queries traverse the tree as a batch in best-first order: the node with
    the highest upper bound is expanded next, but only for queries whose bound is at least their current kth score.
    """
    dtype = np.result_type(vectors, queries)
    sentinel = -np.iinfo(dtype).max if dtype.kind == "i" else -np.inf
    best_rows = np.full((len(queries), k), -1)
    best_scores = np.full((len(queries), k), sentinel, dtype)
    points = queries.astype(np.float64)
    kth_scores = thresholds.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    tiebreaker = count()
    num_scored = 0
    heap = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(queries)),
            root.upper_bounds(points, norms),
        )
    ]
    while heap:
        *_, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= kth_scores[active]]
        if not len(active):
            continue
        for child in node.children:
            bounds = child.upper_bounds(points[active], norms[active])
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )
        if node.children:
            continue
        scores = queries[active] @ vectors[node.rows].T
        num_scored += scores.size
        is_candidate = (scores >= kth_scores[active, None]) & (
            node.rows != self_rows[active, None]
        )
        has_candidate = is_candidate.any(axis=1)
        active = active[has_candidate]
        is_candidate = is_candidate[has_candidate]
        rows = np.hstack([best_rows[active], np.where(is_candidate, node.rows, -1)])
        scores = np.hstack(
            [
                best_scores[active],
                np.where(is_candidate, scores[has_candidate], sentinel),
            ]
        )
        order = np.lexsort((rows, -scores))[:, :k]
        best_rows[active], best_scores[active] = (
            np.take_along_axis(arr, order, axis=1) for arr in (rows, scores)
        )
        kth_scores[active] = np.maximum(kth_scores[active], best_scores[active, -1])
    return TopKResult(best_rows, best_scores, num_scored)
