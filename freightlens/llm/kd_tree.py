"""A kd-tree for incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)


class KdTree:
    """A tree of ``2 ** depth`` leaves, built by median splits of ``points`` along the widest axis.

    The leaf regions cover the whole space, so unseen points can also be assigned to a leaf.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self._depth = depth
        num_internal = 2**depth - 1
        dimensions = points.shape[1]
        self._axes = np.zeros(num_internal, np.int64)
        self._limits = np.zeros(num_internal)
        lows = np.full((2 * num_internal + 1, dimensions), -np.inf)
        highs, pending = -lows, {0: points}
        for node in range(num_internal):
            subset = pending.pop(node)
            axis = int(np.ptp(subset, axis=0).argmax()) if len(subset) else 0
            median = (
                np.partition(subset[:, axis], len(subset) // 2)[len(subset) // 2]
                if len(subset)
                else 0
            )
            threshold = np.clip(median, lows[node, axis], highs[node, axis])
            self._axes[node], self._limits[node] = axis, threshold
            left, right = 2 * node + 1, 2 * node + 2
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = threshold
            pending[left], pending[right] = (
                subset[subset[:, axis] < threshold],
                subset[subset[:, axis] >= threshold],
            )
        self._lows = lows[num_internal:]
        self._highs = highs[num_internal:]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self._depth):
            nodes = (
                2 * nodes + 1 + (points[rows, self._axes[nodes]] >= self._limits[nodes])
            )
        return nodes - len(self._axes)

    def gaps(self, query: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``query`` to each leaf's bounding box."""
        return squared_distances(np.clip(query, self._lows, self._highs), query)


class KdIndex:
    """A kd-tree index with about ``leaf_size`` points per leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64) -> None:
        self._points, self._leaf_size = points, leaf_size
        depth = (len(points) // leaf_size).bit_length()
        self._tree = KdTree(points, depth)
        leaves = self._tree.leaves_of(points)
        order = np.argsort(leaves, kind="stable")
        self._members = np.split(
            order, np.searchsorted(leaves[order], np.arange(1, 2**depth))
        )

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances, nearest first, in growing batches.

        Leaves are scanned lazily. A point is yielded once no unvisited leaf can contain a
        closer one.
        """
        leaf_distances = self._tree.gaps(query)
        leaf_order = np.argsort(leaf_distances, kind="stable").tolist()
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        num_visited, batch_size = 0, self._leaf_size
        while num_visited < len(leaf_order):
            end = 4 * num_visited + 4
            new_rows = np.concatenate(
                [self._members[leaf] for leaf in leaf_order[num_visited:end]]
            )
            rows = np.append(rows, new_rows)
            distances = np.append(
                distances, squared_distances(self._points[new_rows], query)
            )
            order, num_visited = np.argsort(distances), end
            rows, distances = rows[order], distances[order]
            next_leaf_distance = (
                leaf_distances[leaf_order[num_visited]]
                if num_visited < len(leaf_order)
                else np.inf
            )
            while num_ready := min(
                batch_size, np.searchsorted(distances, next_leaf_distance, "right")
            ):
                yield rows[:num_ready], distances[:num_ready]
                rows = rows[num_ready:]
                distances = distances[num_ready:]
                batch_size = batch_size + num_ready


def squared_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.square(points - query).sum(axis=1)
