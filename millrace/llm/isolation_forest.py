"""Isolation forest (Liu, Ting and Zhou, 2008): detects outliers as points that few random splits can isolate."""

from __future__ import annotations

import math

import numpy as np


def mean_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_points` points."""
    return 2 * sum(1 / i for i in range(2, num_points + 1))


def _kurtosis(points: np.ndarray) -> np.ndarray:
    squared_deviations = (points - points.mean(axis=0)) ** 2
    return (squared_deviations**2).mean(axis=0) / squared_deviations.mean(axis=0) ** 2


class IsolationForest:
    """An ensemble of array-backed complete binary trees, each fitted on `tree_points` rows sampled from `points`.

    Each node samples its split feature weighted by kurtosis, which the paper suggests as an indicator of outliers.
    The root is node 1, and node n has children 2n and 2n + 1. Below a leaf, every point takes the left branch.
    """

    def __init__(self, points: np.ndarray, trees: int, tree_points: int, seed: int):
        rng = np.random.default_rng(seed)
        sample_size = min(tree_points, len(points))
        self._height = math.ceil(math.log2(max(sample_size, 1)))
        self._usual_length = mean_path_length(sample_size)
        self._features = np.zeros((trees, 2**self._height), dtype=np.intp)
        self._splits = np.full((trees, 2**self._height), np.inf)
        self._lengths = np.zeros((trees, 2 ** (self._height + 1)))
        for tree in range(trees):
            self._grow(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self._height or not len(splittable_features):
            self._lengths[tree, node << (self._height - depth)] = (
                depth + mean_path_length(len(points))
            )
            return
        cum_weights = np.cumsum(_kurtosis(points[:, splittable_features]))
        feature = self._features[tree, node] = splittable_features[
            np.searchsorted(cum_weights, rng.uniform(0, cum_weights[-1]))
        ]
        values = points[:, feature]
        threshold = self._splits[tree, node] = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score from 0 to 1: 0.5 at the expected path length, higher for shorter paths.

        A forest fitted on fewer than two points scores every point 0.5.
        """
        if not self._usual_length:
            return np.full(len(points), 0.5)
        tree_indices = np.arange(len(self._splits))
        nodes = np.ones((len(points), len(tree_indices)), dtype=np.intp)
        for _ in range(self._height):
            values = np.take_along_axis(
                points, self._features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self._splits[tree_indices, nodes])
        return 2 ** -(
            self._lengths[tree_indices, nodes].mean(axis=1) / self._usual_length
        )
