"""Nearest codebook entry search for short integer vectors, reusing work across shared prefixes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Adjacent nodes processed per traversal step, sized so that their distances fit in the CPU cache.
NODES_PER_VISIT = 512


@dataclass(frozen=True)
class PartTrie:
    """A trie of subvectors (parts) whose ``leaves`` are the distinct parts in lexicographic order.

    Attributes:
        values: per depth, the last component of each node's prefix.
        parents: per depth, the index of each node's parent. The root is 0.
        weights: the number of parts mapped to each leaf.
        leaf_of: the leaf index of each part.
    """

    values: list[np.ndarray]
    parents: list[np.ndarray]
    leaves: np.ndarray
    weights: np.ndarray
    leaf_of: np.ndarray

    @classmethod
    def of(cls, parts: np.ndarray) -> PartTrie:
        """Build a trie from the rows of ``parts``.

        After sorting, each row adds a node at every depth past its common prefix with the last.
        """
        order = np.lexsort(parts.T[::-1])
        sorted_parts = parts[order]
        is_new_node = np.ones(parts.shape, bool)
        is_new_node[1:] = np.logical_or.accumulate(
            sorted_parts[1:] != sorted_parts[:-1], axis=1
        )
        starts = [np.flatnonzero(level) for level in is_new_node.T]
        leaf_of = np.empty(len(parts), np.int64)
        leaf_of[order] = is_new_node[:, -1].cumsum() - 1
        levels = pairwise([np.zeros(1, np.int64), *starts])
        return cls(
            values=[sorted_parts[rows, depth] for depth, rows in enumerate(starts)],
            parents=[
                parent_rows.searchsorted(rows, "right") - 1
                for parent_rows, rows in levels
            ],
            leaves=sorted_parts[starts[-1]],
            weights=np.diff(starts[-1], append=len(parts)),
            leaf_of=leaf_of,
        )

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's nearest entry index and squared distance. Ties go to the lowest index.

        The trie is traversed depth first. Each node extends its parent's distances to all
        ``entries`` by one dimension, so a shared prefix is computed once and only the distances
        along the current path are kept in memory.
        """
        codes, min_distances = np.zeros((2, len(self.leaves)), np.int64)
        stack = self._visits(0, slice(0, 1), np.zeros((1, len(entries)), np.int64))
        while stack:
            depth, nodes, first_parent, parent_distances = stack.pop()
            distances = np.square(self.values[depth][nodes, None] - entries[:, depth])
            distances += parent_distances[self.parents[depth][nodes] - first_parent]
            if depth + 1 < len(self.values):
                stack += self._visits(depth + 1, nodes, distances)
            else:
                codes[nodes] = distances.argmin(axis=1)
                min_distances[nodes] = distances[
                    np.arange(len(distances)), codes[nodes]
                ]
        return codes, min_distances

    def tally(self, entries: np.ndarray) -> np.ndarray:
        """Return one row per entry: the count of parts assigned to it, then their vector sum."""
        codes, _ = self.nearest(entries)
        totals = np.zeros((1 + entries.shape[1], len(entries)), np.int64)
        for total, component in zip(totals, [1, *self.leaves.T]):
            np.add.at(total, codes, self.weights * component)
        return totals.T

    def _visits(
        self, depth: int, parent_nodes: slice, distances: np.ndarray
    ) -> list[tuple]:
        """Return batches of the children of ``parent_nodes``, reversed for the traversal stack."""
        start, stop = self.parents[depth].searchsorted(
            [parent_nodes.start, parent_nodes.stop]
        )
        return [
            (
                depth,
                slice(first, min(first + NODES_PER_VISIT, stop)),
                parent_nodes.start,
                distances,
            )
            for first in reversed(range(start, stop, NODES_PER_VISIT))
        ]
