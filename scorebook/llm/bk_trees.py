"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), with vectorized construction and search.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance d from a
node can have matches within a radius r only below the edges d - r to d + r, so all other subtrees are pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from scorebook.llm.ragged import concat_ranges

_NUM_DISTANCES = 65


class BKForest(NamedTuple):
    """Multiple BK-trees stored in flat int64 arrays.

    A node is an index into ``trees`` and ``fingerprints``. The first node of each tree is its root.

    Attributes:
        trees: The key of each node's tree, ascending.
        fingerprints: Each node's fingerprint.
        edges: ``parent * 65 + distance``, ascending, so that a node's children are sorted by distance.
        children: The child node of each edge.
    """

    trees: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, tree_keys: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        """Build a forest by inserting each fingerprint into the tree for its key."""
        order = np.lexsort((fingerprints, tree_keys))
        tree_keys = tree_keys[order]
        fingerprints = fingerprints[order]
        # Insert all fingerprints together, one level at a time. The first to reach an unused edge becomes its child.
        pending = np.arange(len(tree_keys))
        parents = np.searchsorted(tree_keys, tree_keys)
        edges = [np.empty(0, np.int64)]
        children = [np.empty(0, np.int64)]
        while (is_pending := pending != parents).any():
            pending = pending[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * _NUM_DISTANCES + _hamming_distances(
                fingerprints[pending], fingerprints[parents]
            )
            new_edges, first_indices, inverse_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_indices])
            parents = pending[first_indices][inverse_indices]
        order = np.argsort(np.concatenate(edges))
        return cls(
            tree_keys,
            fingerprints,
            np.concatenate(edges)[order],
            np.concatenate(children)[order],
        )

    def search(
        self, tree_keys: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree for matches within ``radius``, yielding (query indices, nodes) for each level."""
        query_indices = np.flatnonzero(np.isin(tree_keys, self.trees))
        nodes = np.searchsorted(self.trees, tree_keys[query_indices])
        while len(query_indices):
            distances = _hamming_distances(
                queries[query_indices], self.fingerprints[nodes]
            )
            is_match = distances <= radius
            yield query_indices[is_match], nodes[is_match]
            starts = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            ends = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            query_indices = np.repeat(query_indices, ends - starts)
            nodes = self.children[concat_ranges(starts, ends - starts)]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
