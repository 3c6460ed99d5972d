"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) for inner-product search on one shard.

Nodes are numbered in random order, and each layer holds the first 1/16 of the nodes of the one below it. A layer is
a matrix with one row of neighbours per node, padded with -1. Insertions and searches are batched.
"""

from collections.abc import Sequence

import numpy as np

LAYER_RATIO = 16
BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_UPPER_LAYER_BEAM_WIDTH = 4


def build_layers(vectors: np.ndarray, degree: int, beam: int) -> list[np.ndarray]:
    """Build the HNSW layers, top first. A node starts with degree / 2 links and gains reverse links up to `degree`."""
    sizes = [len(vectors)]
    while sizes[-1] >= 2 * LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    layers = []
    for size in reversed(sizes):
        links, start = np.full((size, degree), -1, np.int32), 1
        while start < size:
            batch = np.arange(
                start, min(start + min(start, BATCH_SIZE), size), dtype=np.int32
            )
            searchable_layers = [layer for layer in layers if len(layer) <= start]
            nodes, scores = search_layers(
                vectors, [*searchable_layers, links], vectors[batch], beam
            )
            # Earlier nodes of the same batch aren't in the graph yet, so they are scored directly.
            is_earlier = batch[:, None] > batch
            nodes = np.hstack([nodes, np.where(is_earlier, batch, -1)])
            scores = np.hstack(
                [
                    scores,
                    np.where(is_earlier, vectors[batch] @ vectors[batch].T, -np.inf),
                ]
            )
            links[batch, : degree // 2] = _select_diverse_neighbours(
                vectors, batch, _take(nodes, _top_k_indices(scores, beam)), degree // 2
            )
            _add_reverse_links(vectors, links, batch)
            start += len(batch)
        layers.append(links)
    return layers


def search_layers(
    vectors: np.ndarray, layers: Sequence[np.ndarray], queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `beam` nodes found for each query and their scores, unsorted and padded with -1 and -inf."""
    nodes = np.zeros((len(queries), 1), np.int32)
    scores = queries @ vectors[:1].T
    for links in layers[:-1]:
        nodes, scores = _beam_search(
            vectors, links, queries, nodes, scores, _UPPER_LAYER_BEAM_WIDTH
        )
    return _beam_search(
        vectors, layers[-1], queries, nodes, scores, max(beam, _UPPER_LAYER_BEAM_WIDTH)
    )


def _take(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return matrix.take(columns + np.arange(len(matrix))[:, None] * matrix.shape[1])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's highest-scoring unexpanded nodes until its whole beam has been expanded."""
    padding = (0, 0), (0, beam - nodes.shape[1])
    nodes = np.pad(nodes, padding, constant_values=-1)
    scores = np.pad(scores, padding, constant_values=-np.inf)
    frontier_scores = scores.copy()
    active = np.arange(len(queries))
    # The extra last column marks the padding value, -1, as visited.
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, -1] = visited[active[:, None], nodes] = True
    while len(active):
        rows = active[:, None]
        columns = _top_k_indices(frontier_scores[active], _EXPANSIONS_PER_STEP)
        candidates = np.where(
            np.isfinite(frontier_scores[rows, columns])[:, :, None],
            links[nodes[rows, columns]],
            -1,
        )
        frontier_scores[rows, columns] = -np.inf
        for neighbours in candidates.swapaxes(0, 1):
            already_visited = visited[rows, neighbours]
            visited[rows, neighbours] = True
            neighbours[already_visited] = -1
        candidates = candidates.reshape(len(active), -1)
        products = (vectors.take(candidates, axis=0) @ queries[active, :, None])[
            :, :, 0
        ]
        candidate_scores = np.where(candidates >= 0, products, -np.inf)
        top_indices = _top_k_indices(
            np.hstack([scores[active], candidate_scores]), beam
        )
        for state, new_values in (
            (nodes, candidates),
            (scores, candidate_scores),
            (frontier_scores, candidate_scores),
        ):
            state[active] = _take(np.hstack([state[active], new_values]), top_indices)
        active = active[np.isfinite(frontier_scores[active].max(axis=1))]
    return nodes, scores


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select `count` neighbours per node: first those closer to it than to any already selected, then the nearest."""
    products = (vectors.take(candidates, axis=0) @ vectors[nodes, :, None])[:, :, 0]
    scores = np.where(candidates >= 0, products, -np.inf)
    order = np.argsort(-scores, axis=1, kind="stable")
    candidates = _take(candidates, order)
    scores = _take(scores, order)
    candidate_vectors = vectors.take(candidates, axis=0)
    dominates = np.triu(
        candidate_vectors @ candidate_vectors.swapaxes(1, 2).copy()
        > scores[:, None, :],
        1,
    )
    pruned = candidates < 0
    for rank in range(candidates.shape[1]):
        pruned |= dominates[:, rank] & ~pruned[:, rank, None]
    return _take(candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count])


def _add_reverse_links(
    vectors: np.ndarray, links: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Link the neighbours of new nodes back to them, pruning any neighbour list that exceeds the maximum degree."""
    degree = links.shape[1]
    rows, columns = np.nonzero(links[new_nodes] >= 0)
    targets = links[new_nodes[rows], columns]
    order = np.argsort(targets, kind="stable")
    nodes, first_indices, counts = np.unique(
        targets[order], return_index=True, return_counts=True
    )
    current_degrees = (links[nodes] >= 0).sum(axis=1)
    new_degrees = current_degrees + counts
    candidates = np.full((len(nodes), max(new_degrees.max(), degree)), -1, np.int32)
    candidates[:, :degree] = links[nodes]
    insert_positions = np.repeat(current_degrees - first_indices, counts) + np.arange(
        len(order)
    )
    candidates[np.repeat(np.arange(len(nodes)), counts), insert_positions] = new_nodes[
        rows[order]
    ]
    links[nodes] = candidates[:, :degree]
    overflow_rows = np.flatnonzero(new_degrees > degree)
    overflow_rows = overflow_rows[np.argsort(new_degrees[overflow_rows], kind="stable")]
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        batch = overflow_rows[start : start + BATCH_SIZE]
        links[nodes[batch]] = _select_diverse_neighbours(
            vectors, nodes[batch], candidates[batch, : new_degrees[batch].max()], degree
        )
