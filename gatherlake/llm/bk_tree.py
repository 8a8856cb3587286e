"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Each edge is labelled with the Hamming distance between parent and child. A node has at most one
child per label, and all nodes in that child's subtree are at the same distance from the parent. By
the triangle inequality, a query at distance ``d`` from a node can only have neighbours within
``radius`` in the subtrees labelled ``d - radius`` to ``d + radius``.

A forest stores its trees contiguously in flat arrays, each with its root first. Trees are built and
searched level by level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gatherlake.llm.tasks import concat_ranges

# Must exceed the maximum distance plus the maximum radius.
_NUM_EDGE_LABELS = 256
_FRONTIER_BATCH_SIZE = 2**16


class BKForest(NamedTuple):
    """Flattened trees: their sizes, and each node's value, tree-local parent index and edge label."""

    sizes: np.ndarray
    nodes: np.ndarray
    parents: np.ndarray
    labels: np.ndarray


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_forest(nodes: np.ndarray, sizes: np.ndarray) -> BKForest:
    """Build one tree per contiguous group of distinct fingerprints, given the group ``sizes``."""
    roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
    parents = roots.copy()
    labels = np.zeros(len(nodes), np.int8)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        labels[pending] = hamming(nodes[pending], nodes[parents[pending]])
        edges = parents[pending] * _NUM_EDGE_LABELS + labels[pending]
        _, first_idx, inverse = np.unique(edges, return_index=True, return_inverse=True)
        children = pending[first_idx][inverse]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return BKForest(sizes, nodes, (parents - roots).astype(np.int32), labels)


def search_forest(
    forest: BKForest, queries: np.ndarray, tree_ids: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, node indices) for matches within ``radius``.

    Each query searches the tree given by its entry in ``tree_ids``.
    """
    roots = np.cumsum(forest.sizes) - forest.sizes
    edges = (
        np.repeat(roots, forest.sizes) + forest.parents
    ) * _NUM_EDGE_LABELS + forest.labels
    children = np.argsort(edges)
    edges = edges[children]
    frontiers = [(np.arange(len(queries)), roots[tree_ids])]
    while frontiers:
        query_idx, node_idx = frontiers.pop()
        distance = hamming(queries[query_idx], forest.nodes[node_idx])
        yield query_idx[distance <= radius], node_idx[distance <= radius]
        first = np.searchsorted(
            edges, node_idx * _NUM_EDGE_LABELS + np.maximum(distance - radius, 1)
        )
        counts = (
            np.searchsorted(
                edges, node_idx * _NUM_EDGE_LABELS + distance + radius, "right"
            )
            - first
        )
        query_idx = np.repeat(query_idx, counts)
        node_idx = children[concat_ranges(first, counts)]
        for start in range(0, len(query_idx), _FRONTIER_BATCH_SIZE):
            frontiers.append(
                (
                    query_idx[start : start + _FRONTIER_BATCH_SIZE],
                    node_idx[start : start + _FRONTIER_BATCH_SIZE],
                )
            )
