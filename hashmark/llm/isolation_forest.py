"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal points."""

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of `size` points."""
    return 2 * sum(1 / n for n in range(2, size + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in heap order, one per row. The root is node 1, and node n has children 2n and 2n + 1.

    Branches that terminate early are padded with splits that send every point left, so all paths have equal depth.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    tree_size: int

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int = 200, tree_size: int = 256, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on `tree_size` sampled points, splitting on a random feature at a random value in its range."""
        rng = np.random.default_rng(seed)
        tree_size = min(tree_size, len(points))
        max_depth = math.ceil(math.log2(max(tree_size, 2)))
        shape = (n_trees, 1 << max_depth)
        forest = cls(
            np.zeros(shape, dtype=np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            tree_size,
        )

        def build_subtree(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            low = samples.min(axis=0, initial=np.inf)
            high = samples.max(axis=0, initial=-np.inf)
            splittable_features = np.flatnonzero(low < high)
            if depth == max_depth or not len(splittable_features):
                forest.path_lengths[tree, (node << (max_depth - depth)) - shape[1]] = (
                    depth + average_path_length(len(samples))
                )
                return
            feature = forest.features[tree, node] = splittable_features[
                rng.integers(len(splittable_features))
            ]
            threshold = forest.thresholds[tree, node] = rng.uniform(
                low[feature], high[feature]
            )
            build_subtree(tree, 2 * node, samples[samples[:, feature] <= threshold])
            build_subtree(tree, 2 * node + 1, samples[samples[:, feature] > threshold])

        for tree in range(n_trees):
            build_subtree(
                tree, 1, points[rng.choice(len(points), tree_size, replace=False)]
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]: about 0.5 or less for inliers, and 0.5 if `tree_size` is below 2."""
        if self.tree_size < 2:
            return np.full(len(points), 0.5)
        n_trees, n_leaves = self.features.shape
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            nodes = np.ones(len(points), dtype=np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - n_leaves]
        return 2.0 ** (
            -total_path_length / n_trees / average_path_length(self.tree_size)
        )
