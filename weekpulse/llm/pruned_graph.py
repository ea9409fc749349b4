"""Vamana search graph for one shard of unit vectors (Subramanya et al., 2019).

Nodes are inserted in batches. Greedy search finds candidate neighbours, robust pruning selects a
diverse subset, and reverse edges are added from the selected neighbours. Node lists are stored as
matrix rows padded with -1, so operations are vectorised across a batch.
"""

from dataclasses import dataclass

import numpy as np

from weekpulse.llm.batches import expand_ranges, runs

NO_NODE = -1

_BATCH, _N_ENTRIES, _EXPANDED_AT_ONCE = 128, 32, 4


@dataclass(frozen=True)
class GraphSettings:
    """Maximum out-degree, build-time beam width, and the pruning factor that retains long edges."""

    degree: int = 32
    beam: int = 64
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build an adjacency list for each vector. The vectors should be in random order."""
    # Allow lists to grow to twice the degree so that not every reverse edge triggers pruning.
    graph = np.full((len(vectors), 2 * settings.degree), NO_NODE, np.int32)
    n_added = 1
    while n_added < len(vectors):
        nodes = np.arange(
            n_added, min(len(vectors), n_added + min(_BATCH, n_added // 8 + 1))
        )
        _, visited = beam_search(
            vectors[:n_added], graph, vectors[nodes], settings.beam
        )
        graph[nodes, : settings.degree] = robust_prune(
            vectors, nodes, visited, settings
        )
        _add_reverse_edges(vectors, graph, nodes, settings)
        n_added += len(nodes)
    _update_adjacency_lists(vectors, graph, np.arange(len(vectors)), graph, settings)
    return graph[:, : settings.degree]


def search_graph(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` approximate nearest neighbours of each query, nearest first."""
    starts = range(0, len(queries), _BATCH)
    return np.vstack(
        [
            beam_search(vectors, graph, queries[i:][:_BATCH], beam_width)[0]
            for i in starts
        ]
    )


def beam_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the nearest candidates until the top ``beam_width`` have all been expanded.

    Returns the final beam and all expanded nodes. Each search uses the first few nodes as entry
    points to avoid getting stuck in a dense cluster at the start.
    """
    query_idx = np.arange(len(queries))[:, None]
    # The extra column is indexed by the NO_NODE sentinel.
    is_seen, is_expanded = np.zeros((2, len(queries), len(vectors) + 1), bool)
    is_seen[:, NO_NODE] = is_expanded[:, NO_NODE] = True

    def score_unseen(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = (~is_seen[query_idx, nodes]).nonzero()
        unseen = nodes[rows, columns]
        is_seen[rows, unseen] = True
        distances = np.full(nodes.shape, np.inf, np.float32)
        distances[rows, columns] = -np.einsum(
            "ij,ij->i", vectors[unseen], queries[rows]
        )
        return np.where(distances < np.inf, nodes, NO_NODE), distances

    entry_points = np.tile(
        np.arange(min(_N_ENTRIES, len(vectors)), dtype=np.int32), (len(queries), 1)
    )
    candidates, expanded = [
        score_unseen(np.full((len(queries), beam_width), NO_NODE)),
        score_unseen(entry_points),
    ], []
    while True:
        nodes, distances = (np.hstack(parts) for parts in zip(*candidates))
        nearest = distances.argsort(axis=1, kind="stable")[:, :beam_width]
        nodes, distances = nodes[query_idx, nearest], distances[query_idx, nearest]
        is_done = is_expanded[query_idx, nodes]
        if is_done.all():
            return nodes, np.hstack(expanded)
        next_idx = is_done.argsort(axis=1, kind="stable")[:, :_EXPANDED_AT_ONCE]
        expanded.append(
            np.where(is_done[query_idx, next_idx], NO_NODE, nodes[query_idx, next_idx])
        )
        is_expanded[query_idx, expanded[-1]] = True
        candidates = [(nodes, distances)]
        for source in expanded[-1].T:
            candidates.append(
                score_unseen(
                    np.where(source[:, None] == NO_NODE, NO_NODE, graph[source])
                )
            )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select candidates nearest first, skipping any ``alpha`` times closer to a selected neighbour.

    The first pass uses an alpha of 1 so that the most diverse edges take priority.
    """
    node_idx = np.arange(len(nodes))[:, None]
    distances = 1 - np.einsum("ijk,ik->ij", vectors[candidates], vectors[nodes])
    is_padding = candidates == NO_NODE
    distances[is_padding] = np.inf
    order = distances.argsort(axis=1, kind="stable")[
        :, : (~is_padding).sum(axis=1).max()
    ]
    candidates = candidates[node_idx, order]
    distances = distances[node_idx, order]
    points = vectors[candidates]
    pairwise_dist = 1 - points @ np.ascontiguousarray(points.transpose(0, 2, 1))

    selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    n_selected = np.zeros(len(nodes), int)
    is_available = candidates != NO_NODE
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    # Square alpha because cosine distance is half the squared Euclidean distance.
    for slack in (1.0, settings.alpha**2):
        for idx in range(candidates.shape[1]):
            is_diverse = slack * dist_to_selected[:, idx] > distances[:, idx]
            rows = (
                is_available[:, idx] & is_diverse & (n_selected < settings.degree)
            ).nonzero()[0]
            selected[rows, n_selected[rows]] = candidates[rows, idx]
            n_selected[rows] += 1
            is_available[rows, idx] = False
            dist_to_selected[rows, idx:] = np.minimum(
                dist_to_selected[rows, idx:], pairwise_dist[rows, idx, idx:]
            )
    return selected


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    rows, columns = (graph[nodes] != NO_NODE).nonzero()
    targets = graph[nodes[rows], columns]
    order = targets.argsort(kind="stable")
    run_starts, counts = runs(targets[order])
    targets = targets[order][run_starts]
    capacity = graph.shape[1]

    adjacency = np.hstack(
        [graph[targets], np.full((len(targets), counts.max()), NO_NODE, np.int32)]
    )
    degrees = (adjacency != NO_NODE).sum(axis=1)
    adjacency[
        np.arange(len(targets)).repeat(counts), expand_ranges(degrees, counts)
    ] = nodes[rows[order]]
    graph[targets] = adjacency[:, :capacity]
    needs_pruning = degrees + counts > capacity
    _update_adjacency_lists(
        vectors, graph, targets[needs_pruning], adjacency[needs_pruning], settings
    )


def _update_adjacency_lists(
    vectors: np.ndarray,
    graph: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> None:
    for start in range(0, len(nodes), _BATCH):
        batch = slice(start, start + _BATCH)
        neighbours = robust_prune(vectors, nodes[batch], candidates[batch], settings)
        graph[nodes[batch]] = np.hstack([neighbours, np.full_like(neighbours, NO_NODE)])
