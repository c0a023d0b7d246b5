"""Vectorized construction and search of one shard's graph index, based on Vamana (Subramanya et al., 2019).

Search ranks by inner product and pruning uses cosine distance, so for vectors of equal norm both reduce to the
standard Euclidean rules. `edges[node]` is the node's adjacency list, padded with self-loops.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

POINT_BATCH_SIZE = 256
ENTRY_POINTS = 128
# A beam entry is a packed int64: the negated score in the high 32 bits, then the node id, then an "expanded" bit.
# Sorting a beam therefore puts its highest-scoring node first.
EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphParams:
    """Build parameters. Each node keeps `degree` edges from `build_beam` candidates; `alpha` > 1 relaxes pruning."""

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2
    passes: int = 2


def scale_by_max_abs(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to a maximum absolute value of 1 so that products cannot overflow, and cast to float32."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def build_graph(vectors: np.ndarray, params: GraphParams) -> np.ndarray:
    """Refine a random graph: search for each point, prune the candidates, add reverse edges, and prune again.

    An extra ring edge links each node to the next, which guarantees that every node is reachable.
    """
    points, unit_vectors, nodes = (
        scale_by_max_abs(vectors),
        scale_by_max_abs(vectors, axis=1),
        np.arange(len(vectors)),
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    ring_edges = np.roll(nodes, -1)[:, None]
    edges = np.random.default_rng(0).integers(
        len(nodes), size=(len(nodes), params.degree)
    )

    def prune(candidates: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                _robust_prune(points, unit_vectors, batch, candidates[batch], params)
                for batch in _split_into_batches(nodes)
            ]
        )

    for _ in range(params.passes):
        search_results = beam_search(
            points, np.hstack([edges, ring_edges]), points, params.build_beam
        )
        edges = prune(np.hstack([search_results, edges]))
        edges = prune(np.hstack([edges, _find_reverse_edges(edges, 2 * params.degree)]))
    return np.hstack([edges, ring_edges])


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top `beam_width` nodes per query found by best-first search, or all nodes if there are fewer."""
    edges = _deduplicate_neighbours(edges, np.arange(len(edges)))
    entry_points = np.unique(
        np.linspace(0, len(points) - 1, ENTRY_POINTS).astype(np.int64)
    )
    beam_width = min(beam_width, len(points))
    return np.vstack(
        [
            _search_batch(points, edges, entry_points, batch, beam_width)
            for batch in _split_into_batches(queries)
        ]
    )


def _search_batch(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), len(points)), bool)
    visited[:, entry_points] = True
    beams = np.full((len(queries), beam_width), EMPTY_ENTRY)
    new_entries = _encode_beam_entries(queries @ points[entry_points].T, entry_points)
    while len(active):
        top_entries = np.sort(np.hstack([beams[active], new_entries]))[:, :beam_width]
        beams[active] = top_entries
        beam_indices = (top_entries & 1).argmin(axis=1)
        has_unexpanded = beams[active, beam_indices] & 1 == 0
        active = active[has_unexpanded]
        beam_indices = beam_indices[has_unexpanded]
        beams[active, beam_indices] |= 1
        neighbours = edges[_decode_node_ids(beams[active, beam_indices])]
        flat_indices = active[:, None] * len(points) + neighbours
        scores = (points.take(neighbours, axis=0) @ queries[active, :, None])[..., 0]
        new_entries = np.where(
            visited.take(flat_indices),
            EMPTY_ENTRY,
            _encode_beam_entries(scores, neighbours),
        )
        visited.put(flat_indices, True)
    return _decode_node_ids(beams)


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _robust_prune(
    points: np.ndarray,
    unit_vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    params: GraphParams,
) -> np.ndarray:
    """Select candidates best first, skipping any that is `alpha` times closer to a selected one than to the node.

    A strict pass runs before the relaxed one, so that a dense cluster cannot use up all of a node's edges.
    """
    candidates = _deduplicate_neighbours(candidates, nodes)
    scores = (points[candidates] @ points[nodes, :, None])[..., 0]
    candidates = np.take_along_axis(candidates, np.argsort(-scores), axis=1)
    candidate_vectors = unit_vectors[candidates]
    dist_to_node = 1 - (candidate_vectors @ unit_vectors[nodes, :, None])[..., 0]
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    available = candidates != nodes[:, None]
    n_selected = np.zeros(len(nodes), np.intp)
    edges = np.repeat(nodes[:, None], params.degree, axis=1)
    pairwise_dist = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    for relaxation in (1, params.alpha**2):
        while True:
            eligible = available & (relaxation * dist_to_selected > dist_to_node)
            rows = np.flatnonzero(eligible.any(axis=1) & (n_selected < params.degree))
            if not len(rows):
                break
            best_indices = eligible[rows].argmax(axis=1)
            edges[rows, n_selected[rows]] = candidates[rows, best_indices]
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], pairwise_dist[rows, best_indices]
            )
            available[rows, best_indices] = False
            n_selected[rows] += 1
    return edges


def _find_reverse_edges(edges: np.ndarray, max_edges: int) -> np.ndarray:
    """Return up to `max_edges` in-neighbours per node, starting with those that rank the node highest."""
    nodes = np.arange(len(edges))
    targets = edges.T.ravel()
    order = np.argsort(targets, kind="stable")
    targets = targets[order]
    sources = order % len(edges)
    ranks = np.arange(len(targets)) - np.searchsorted(targets, nodes)[targets]
    incoming = np.repeat(nodes[:, None], max_edges, axis=1)
    within_limit = ranks < max_edges
    incoming[targets[within_limit], ranks[within_limit]] = sources[within_limit]
    return incoming


def _deduplicate_neighbours(neighbours: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    neighbours = np.sort(neighbours)
    return np.where(np.diff(neighbours, prepend=-1) == 0, nodes[:, None], neighbours)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(POINT_BATCH_SIZE, len(rows), POINT_BATCH_SIZE))
