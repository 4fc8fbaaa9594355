"""BK-trees of 64-bit fingerprints (Burkhard and Keller, 1973), stored together in one flat array.

A node has at most one child per Hamming distance. By the triangle inequality, a query at distance
``d`` from a node can only match in subtrees with edge distances from ``d - radius`` to ``d +
radius``. Trees are stored contiguously, delimited by ``offsets``, with the root first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Edges are keyed by parent * EDGE_KEYS + distance; the padding keeps range lookups in one parent.
EDGE_KEYS = 256
VISITS_PER_STEP = 2**16


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build all trees level by level and return root-relative parent indices (-1 for roots)."""
    roots = np.repeat(offsets[:-1].astype(np.int64), np.diff(offsets))
    parents = roots - 1
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    current = roots[pending]
    while len(pending):
        keys = current * EDGE_KEYS + distance(values[pending], values[current])
        _, first_idx, edge_idx = np.unique(keys, return_index=True, return_inverse=True)
        parents[pending[first_idx]] = current[first_idx]
        child = pending[first_idx][edge_idx]
        pending, current = pending[child != pending], child[child != pending]
    return (parents - roots).astype(np.int32)


def search(
    values: np.ndarray,
    parents: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    query_offsets: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, node) indices within ``radius`` in each query's tree."""
    roots = offsets[:-1].astype(np.int64)
    children = np.flatnonzero(parents >= 0)
    parent_idx = (parents + np.repeat(roots, np.diff(offsets)))[children]
    keys = parent_idx * EDGE_KEYS + distance(values[children], values[parent_idx])
    order = np.argsort(keys)
    keys, children = keys[order], children[order]

    stack = [(np.arange(len(queries)), np.repeat(roots, np.diff(query_offsets)))]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > VISITS_PER_STEP:
            stack.append((query_idx[VISITS_PER_STEP:], node_idx[VISITS_PER_STEP:]))
            query_idx = query_idx[:VISITS_PER_STEP]
            node_idx = node_idx[:VISITS_PER_STEP]
        distances = distance(queries[query_idx], values[node_idx])
        yield query_idx[distances <= radius], node_idx[distances <= radius]

        center_keys = node_idx * EDGE_KEYS + distances
        starts = np.searchsorted(keys, center_keys - radius)
        counts = np.searchsorted(keys, center_keys + radius, side="right") - starts
        if counts.any():
            edges = np.arange(counts.sum()) + np.repeat(
                starts + counts - counts.cumsum(), counts
            )
            stack.append((np.repeat(query_idx, counts), children[edges]))
