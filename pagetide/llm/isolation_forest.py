"""Isolation forests (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per array row; node ``n`` has children ``2n`` and ``2n + 1``.

    A point goes right if its value for ``feature`` exceeds the ``cut`` threshold. Unsplit nodes send
    all points left. Each leaf stores the ``path_length`` of the points that reach it, normalized by
    the average path length.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, higher for outliers."""
        n_trees, n_leaves = self.cut.shape
        tree_offsets = np.arange(n_trees) * n_leaves
        point_offsets = np.arange(len(points))[:, None] * points.shape[1]
        nodes = np.ones((len(points), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = points.take(
                point_offsets + self.feature.take(tree_offsets + nodes)
            )
            nodes = 2 * nodes + (values > self.cut.take(tree_offsets + nodes))
        return np.exp2(
            -self.path_length.take(tree_offsets + nodes - n_leaves).mean(axis=1)
        )


def grow_forest(
    points: np.ndarray, n_trees: int, max_samples: int, seed: int
) -> IsolationForest:
    """Fit each tree on its own random subsample. With fewer than two points, every score is 0.5."""
    rng = np.random.default_rng(seed)
    sample_size = min(max_samples, len(points))
    n_leaves = 1 << max(sample_size - 1, 0).bit_length()
    shape = (n_trees, n_leaves)
    forest = IsolationForest(
        np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape)
    )
    for tree in range(n_trees if sample_size > 1 else 0):
        stack = [(1, 0, rng.choice(points, sample_size, replace=False))]
        while stack:
            node, depth, samples = stack.pop()
            low = samples.min(axis=0)
            high = samples.max(axis=0)
            if node < n_leaves and (low < high).any():
                feature = rng.choice(np.flatnonzero(low < high))
                threshold = min(
                    rng.uniform(low[feature], high[feature]),
                    _previous_float(high[feature]),
                )
                forest.feature[tree, node], forest.cut[tree, node] = feature, threshold
                goes_right = samples[:, feature] > threshold
                stack += [
                    (2 * node + side, depth + 1, samples[goes_right == side])
                    for side in (0, 1)
                ]
            else:
                leftmost_leaf = node * (n_leaves >> depth) - n_leaves
                path_length = depth + _average_path_length(len(samples))
                forest.path_length[tree, leftmost_leaf] = (
                    path_length / _average_path_length(sample_size)
                )
    return forest


def _previous_float(value: float) -> float:
    return np.nextafter(value, -np.inf)


def _average_path_length(n_points: int) -> float:
    """Return the expected depth at which random splits isolate one of ``n_points`` points."""
    return 2 * (1 / np.arange(2, n_points + 1)).sum()
