"""Isolation forests (Liu, Ting and Zhou, 2008): points isolated by few random splits are anomalous."""

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per row. The root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    Points whose ``feature`` exceeds ``split`` go to the right child, and leaves store ``path`` lengths. A point outside
    a node's ``[low, high]`` range is isolated at that node with the probability that a random split of the range,
    extended to include the point, would isolate it. This distinguishes far outliers from the most extreme training
    point.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    path: np.ndarray
    subsample: int

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. An average path length scores 0.5."""
        n_trees, n_nodes = self.path.shape
        tree_offsets = np.arange(n_trees) * n_nodes
        node = np.ones((len(points), n_trees), np.int64)
        p_reach = 1.0
        lengths = 0.0
        for depth in range(1, n_nodes.bit_length() - 1):
            index = tree_offsets + node
            value = np.take_along_axis(points, self.feature.take(index), axis=1)
            low = self.low.take(index)
            high = self.high.take(index)
            excess = np.maximum(np.maximum(low - value, value - high), 0)
            p_isolated = p_reach * np.divide(
                excess, excess + high - low, out=np.zeros_like(excess), where=excess > 0
            )
            lengths = lengths + p_isolated * depth
            p_reach = p_reach - p_isolated
            node = 2 * node + (value > self.split.take(index))
        lengths = lengths + p_reach * self.path.take(tree_offsets + node)
        return 2 ** (
            -lengths.mean(axis=1) / max(average_path_length(self.subsample), 1)
        )


def fit_isolation_forest(
    points: np.ndarray, n_trees: int, subsample: int, seed: int
) -> IsolationForest:
    """Fit each tree on its own random ``subsample`` of ``points``, limiting its height to the average leaf depth."""
    rng = np.random.default_rng(seed)
    subsample = min(subsample, len(points))
    height = max(subsample - 1, 1).bit_length()
    shape = (n_trees, 2 ** (height + 1))
    feature = np.zeros(shape, np.int64)
    path = np.zeros(shape)
    split = np.full(shape, np.inf)
    low = np.full(shape, -np.inf)
    high = np.full(shape, np.inf)

    def build_subtree(tree: int, node: int, depth: int, rows: np.ndarray) -> None:
        candidate_features = (
            np.flatnonzero(np.ptp(rows, axis=0))
            if depth < height and len(rows) > 1
            else ()
        )
        if not len(candidate_features):
            path[tree, node << (height - depth)] = depth + average_path_length(
                len(rows)
            )
            return
        index = (tree, node)
        feature[index] = candidate_features[rng.integers(len(candidate_features))]
        values = rows[:, feature[index]]
        low[index], high[index] = values.min(), values.max()
        split[index] = rng.uniform(low[index], high[index])
        build_subtree(tree, 2 * node, depth + 1, rows[values <= split[index]])
        build_subtree(tree, 2 * node + 1, depth + 1, rows[values > split[index]])

    for tree in range(n_trees):
        build_subtree(
            tree, 1, 0, points[rng.choice(len(points), subsample, replace=False)]
        )
    return IsolationForest(feature, split, low, high, path, subsample)
