"""Per-shard nearest-neighbour graph built with robust pruning (Subramanya et al., 2019).

Points are unit vectors compared by cosine distance. Row ``i`` of a graph is the adjacency list of
node ``i``, padded with ``NO_NEIGHBOUR``. Searches are vectorized over batches of queries.
"""

from __future__ import annotations

import numpy as np

from cartmill.llm.arrays import (
    concat_ranges,
    lengths_to_row_indices,
    run_lengths,
    mark_run_starts,
)

NO_NEIGHBOUR = -1
BATCH_SIZE = 256

# Searches start from the shard's first points. Using several avoids getting stuck in one cluster.
NUM_ENTRY_POINTS = 16

# A beam entry packs (distance, node, expanded flag) into one integer that sorts by distance.
# An empty entry sorts last and counts as expanded.
_EMPTY = np.uint64(2**64 - 1)


def _cosine_distances(
    points: np.ndarray, indices: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    return np.maximum(1 - (points[indices] @ targets[:, :, None])[:, :, 0], 0)


def beam_search(
    points: np.ndarray, graph: np.ndarray, targets: np.ndarray, width: int
) -> np.ndarray:
    """Return up to ``width`` approximate nearest neighbours per target, sorted by distance."""
    beams = np.full((len(targets), width), _EMPTY)
    visited = np.zeros((len(targets), len(points) + 1), bool)
    visited[:, NO_NEIGHBOUR] = True
    active = np.arange(len(targets))
    frontier = np.tile(np.arange(min(NUM_ENTRY_POINTS, len(points))), (len(targets), 1))
    while len(active):
        distances = _cosine_distances(points, frontier, targets[active]).view(np.uint32)
        entries = distances.astype(np.uint64) << 32 | frontier.astype(np.uint32) << 1
        entries[visited[active[:, None], frontier]] = _EMPTY
        visited[active[:, None], frontier] = True
        beams[active] = best = np.sort(np.hstack([beams[active], entries]))[:, :width]
        unexpanded = best & 1 == 0
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, nearest] |= 1
        frontier = graph[beams[active, nearest].astype(np.uint32) >> 1]
    return np.where(
        beams == _EMPTY, NO_NEIGHBOUR, (beams.astype(np.uint32) >> 1).astype(np.int32)
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its candidates.

    Candidates are visited nearest first. A candidate is pruned if a selected neighbour is ``alpha``
    times closer to it than the node is. A first pass with factor 1 leaves room for long edges.
    """
    candidates = np.sort(candidates)
    invalid = (candidates == NO_NEIGHBOUR) | (candidates == nodes[:, None])
    invalid[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    distances = np.where(
        invalid, np.inf, _cosine_distances(points, candidates, points[nodes])
    )
    order = np.argsort(distances)
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    vectors = points[candidates]
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)

    neighbours = np.full((len(nodes), degree), NO_NEIGHBOUR, np.int32)
    counts = np.zeros(len(nodes), np.int64)
    dist_to_selected = np.full(distances.shape, np.inf, np.float32)
    # Square alpha because cosine distance is proportional to squared Euclidean distance.
    for factor in (1, alpha**2):
        for i in range(candidates.shape[1]):
            diverse = factor * dist_to_selected[:, i] > distances[:, i]
            rows = np.flatnonzero(diverse & (counts < degree))
            neighbours[rows, counts[rows]] = candidates[rows, i]
            counts[rows] += 1
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], pairwise_distances[rows, i]
            )
            dist_to_selected[rows, i] = 0
    return neighbours


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add the nodes' reverse edges in place and prune any adjacency lists that overflow."""
    rows, slots = np.nonzero(graph[nodes] != NO_NEIGHBOUR)
    sources = nodes[rows]
    targets = graph[nodes[rows], slots]
    missing = np.flatnonzero((graph[targets] != sources[:, None]).all(axis=1))
    order = missing[np.argsort(targets[missing], kind="stable")]
    starts = mark_run_starts(targets[order])
    unique_targets = targets[order][starts]
    counts = run_lengths(starts)
    reverse_edges = np.full(
        (len(unique_targets), counts.max(initial=1)), NO_NEIGHBOUR, np.int32
    )
    reverse_edges[lengths_to_row_indices(counts), concat_ranges(0, counts)] = sources[
        order
    ]

    capacity = graph.shape[1]
    neighbours = -np.sort(-np.hstack([graph[unique_targets], reverse_edges]))
    graph[unique_targets] = neighbours[:, :capacity]
    overflow_rows = np.flatnonzero(neighbours[:, capacity] != NO_NEIGHBOUR)
    overflow_rows = overflow_rows[np.argsort(counts[overflow_rows], kind="stable")]
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        rows = overflow_rows[start : start + BATCH_SIZE]
        candidates = neighbours[rows, : capacity + counts[rows[-1]]]
        pruned = robust_prune(points, unique_targets[rows], candidates, degree, alpha)
        graph[unique_targets[rows]] = np.pad(
            pruned, ((0, 0), (0, capacity - degree)), constant_values=NO_NEIGHBOUR
        )


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting points in batches that double in size up to ``BATCH_SIZE``.

    Points should be in random order. A node may exceed ``degree`` by 25% before it is pruned again.
    """
    graph = np.full((len(points), degree + degree // 4), NO_NEIGHBOUR, np.int32)
    num_inserted = 0
    while num_inserted < len(points):
        nodes = np.arange(
            num_inserted,
            min(
                num_inserted + min(max(num_inserted, NUM_ENTRY_POINTS), BATCH_SIZE),
                len(points),
            ),
        )
        nearest = beam_search(points, graph, points[nodes], width)
        # Include the entry points, which provide edges out of a cluster that fills the whole beam.
        entry_points = np.tile(
            np.arange(min(NUM_ENTRY_POINTS, len(points))), (len(nodes), 1)
        )
        candidates = np.hstack([nearest, entry_points])
        graph[nodes, :degree] = robust_prune(points, nodes, candidates, degree, alpha)
        _add_reverse_edges(points, graph, nodes, degree, alpha)
        num_inserted += len(nodes)
    return graph
