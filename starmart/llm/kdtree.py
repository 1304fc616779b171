"""A balanced kd-tree with incremental nearest-neighbour search over leaves and points."""

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np


class KdTree:
    """Partitions space into ``2**depth`` leaves by median splits on the highest-variance axis.

    Node 1 is the root, and node ``i`` has the children ``2 * i`` and ``2 * i + 1``.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.leaves = 2**depth
        self._axes = [0] * self.leaves
        self._cuts = [0.0] * self.leaves
        points_by_node = {1: points}
        for node in range(1, self.leaves):
            subset = points_by_node.pop(node)
            if len(subset):
                self._axes[node] = int(subset.var(axis=0).argmax())
                self._cuts[node] = float(np.median(subset[:, self._axes[node]]))
            is_right = subset[:, self._axes[node]] > self._cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~is_right],
                subset[is_right],
            )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        axes = np.array(self._axes)
        thresholds = np.array(self._cuts)
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, axes[nodes]] > thresholds[nodes])
        return nodes - self.leaves

    def nearest_leaves(self, point: np.ndarray) -> Iterator[tuple[float, int]]:
        """Lazily yield ``(squared distance, leaf)`` for every leaf, nearest to ``point`` first."""
        coordinates = point.tolist()
        heap = [(0.0, 1, [0.0] * len(coordinates))]
        while heap:
            distance, node, axis_distances = heapq.heappop(heap)
            while node < self.leaves:
                axis = self._axes[node]
                delta = coordinates[axis] - self._cuts[node]
                node = 2 * node + (delta > 0)
                far_axis_distances = axis_distances.copy()
                far_axis_distances[axis] = delta * delta
                heapq.heappush(
                    heap, (sum(far_axis_distances), node ^ 1, far_axis_distances)
                )
            yield distance, node - self.leaves


class PointTree:
    """A kd-tree that stores its points for nearest-neighbour queries."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64):
        self._points = points
        self._leaf_size = leaf_size
        self._tree = KdTree(points, (len(points) // (2 * leaf_size)).bit_length())
        leaf_ids = self._tree.leaf_of(points)
        ends = np.bincount(leaf_ids, minlength=self._tree.leaves).cumsum()
        self._members = np.split(np.argsort(leaf_ids, kind="stable"), ends[:-1])

    def nearest_points(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield the row indices of all points, nearest first, in batches of growing size.

        Each batch is paired with a lower bound on the squared distance of the remaining points.
        """
        leaves = self._tree.nearest_leaves(point)
        rows = np.zeros(0, np.int64)
        distances = np.zeros(0)
        lookahead = [next(leaves)]
        leaf_count = 1
        batch_size = self._leaf_size
        while lookahead:
            leaf_batch = lookahead + list(islice(leaves, leaf_count - 1))
            lookahead = list(islice(leaves, 1))
            leaf_count = 4 * leaf_count
            lower_bound = lookahead[0][0] if lookahead else np.inf
            new_rows = np.concatenate([self._members[leaf] for _, leaf in leaf_batch])
            differences = self._points.take(new_rows, axis=0) - point
            rows = np.concatenate([rows, new_rows])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", differences, differences)]
            )

            # These points are safe to emit: no unvisited leaf can contain a closer one.
            is_ready = distances <= lower_bound
            ready_idx = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready_idx) > batch_size:
                yield rows[ready_idx[:batch_size]], distances[ready_idx[batch_size]]
                ready_idx = ready_idx[batch_size:]
                batch_size = batch_size + self._leaf_size
            yield rows[ready_idx], lower_bound
            rows = rows[~is_ready]
            distances = distances[~is_ready]
