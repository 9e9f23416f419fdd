"""A k-d tree with bounding boxes for pruning batched nearest-neighbour searches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Each side of a split must hold at least this fraction of the leaf size.
MIN_LEAF_FRACTION = 1 / 8
VARIANCE_SAMPLE_ROWS = 256
VALUES_PER_BATCH = 1 << 17

# Takes row indices and the min and max corners of a box (or one box per row) and returns a mask of matching rows.
BoxPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KDTree:
    """A k-d tree in which ``cuts`` maps each internal node to its split axis, split value and left child id.

    Node 0 is the root, and children have higher ids than their parent.
    """

    cuts: dict[int, tuple[int, float, int]]

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        """Build a tree by splitting on the highest-variance axis until nodes fit ``leaf_size`` or cannot be split."""
        splits, stack = {}, [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) > leaf_size and (
                split := _find_split(points, rows, leaf_size * MIN_LEAF_FRACTION)
            ):
                (axis, value), child = split, 2 * len(splits) + 1
                splits[node], is_left = (axis, value, child), points[
                    rows, axis
                ] <= value
                stack += [(child, rows[is_left]), (child + 1, rows[~is_left])]
        return cls(splits)

    @cached_property
    def _node_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The split axis, split value and left child id (0 for a leaf) of every node."""
        table = np.zeros((2 * len(self.cuts) + 1, 3))
        for node, split in self.cuts.items():
            table[node] = split
        return (
            table[:, 0].astype(np.int64),
            table[:, 1].copy(),
            table[:, 2].astype(np.int64),
        )

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id. Traversal is vectorized per level, so the cost grows only with tree depth."""
        axes, values, children = self._node_arrays
        node_ids = np.zeros(len(vectors), np.int64)
        rows = np.arange(len(vectors))
        while len(rows := rows[children[node_ids[rows]] > 0]):
            nodes = node_ids[rows]
            node_ids[rows] = children[nodes] + (
                vectors[rows, axes[nodes]] > values[nodes]
            )
        return node_ids

    def entered(
        self, n_rows: int, boxes: np.ndarray, predicate: BoxPredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``visits`` results as bounded batches of leaves and rows, for trees too large to walk node by node."""
        children = self._node_arrays[2]
        batch_size = max(VALUES_PER_BATCH // boxes.shape[2], 1)
        stack = [(np.zeros(n_rows, np.int64), np.arange(n_rows))]
        while stack:
            nodes, rows = stack.pop()
            if len(rows) > batch_size:
                stack.append((nodes[batch_size:], rows[batch_size:]))
                nodes = nodes[:batch_size]
                rows = rows[:batch_size]
            matches = predicate(rows, boxes[nodes, 0], boxes[nodes, 1])
            child = children[nodes]
            if (at_leaf := matches & (child == 0)).any():
                yield nodes[at_leaf], rows[at_leaf]
            if (at_internal := matches & (child > 0)).any():
                stack.append(
                    (
                        np.concatenate([child[at_internal], child[at_internal] + 1]),
                        np.tile(rows[at_internal], 2),
                    )
                )

    def homes(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group vectors by leaf, yielding each non-empty leaf's id and row indices."""
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self.cuts:
                axis, value, child = self.cuts[node]
                is_left = vectors[rows, axis] <= value
                stack += [(child, rows[is_left]), (child + 1, rows[~is_left])]
            elif len(rows):
                yield node, rows

    def boxes(
        self, leaves: np.ndarray, mins: np.ndarray, maxes: np.ndarray
    ) -> np.ndarray:
        """Compute the min and max corners of every node's bounding box from those of all leaves."""
        corners = np.empty((2 * len(self.cuts) + 1, 2, mins.shape[1]))
        corners[leaves, 0], corners[leaves, 1] = mins, maxes
        for node, (_, _, child) in sorted(self.cuts.items(), reverse=True):
            corners[node] = corners[child : child + 2, 0].min(axis=0), corners[
                child : child + 2, 1
            ].max(axis=0)
        return corners

    def visits(
        self, n_rows: int, boxes: np.ndarray, predicate: BoxPredicate
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the rows that satisfy ``predicate`` for its box and all of its ancestors' boxes."""
        stack = [(0, np.arange(n_rows))]
        while stack:
            node, rows = stack.pop()
            rows = rows[predicate(rows, *boxes[node])]
            if len(rows) and node in self.cuts:
                child = self.cuts[node][2]
                stack += [(child, rows), (child + 1, rows)]
            elif len(rows):
                yield node, rows


def _find_split(
    points: np.ndarray, rows: np.ndarray, min_leaf_size: float
) -> tuple[int, float] | None:
    variances = points[rows[:: -(-len(rows) // VARIANCE_SAMPLE_ROWS)]].var(axis=0)
    for axis in np.argsort(-variances)[: np.count_nonzero(variances)]:
        values = np.sort(points[rows, axis])
        candidates = (
            int(np.searchsorted(values, values[len(rows) // 2], side))
            for side in ("left", "right")
        )
        n_left = min(candidates, key=lambda count: abs(2 * count - len(rows)))
        if min_leaf_size <= n_left <= len(rows) - min_leaf_size:
            midpoint = values[n_left - 1] / 2 + values[n_left] / 2
            return int(axis), float(
                midpoint
                if values[n_left - 1] <= midpoint < values[n_left]
                else values[n_left - 1]
            )
    return None
