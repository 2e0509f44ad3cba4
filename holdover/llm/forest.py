"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored as (tree, node) arrays, where node ``i`` has children ``2i`` and ``2i + 1``.

    Below a leaf all rows go left, so ``path_lengths`` is read at the deepest level. Path lengths are
    normalized by the average path length for the tree's sample size.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, n_trees: int, rows_per_tree: int, seed: int) -> Self:
        rng = np.random.default_rng(seed)
        n_samples = min(rows_per_tree, len(rows))
        max_depth = math.ceil(math.log2(max(n_samples, 2)))
        shape = (n_trees, 2 << max_depth)
        forest = cls(np.zeros(shape, np.int8), np.full(shape, np.inf), np.ones(shape))
        for tree in range(n_trees if n_samples > 1 else 0):
            queue = [(1, rows[rng.choice(len(rows), n_samples, replace=False)])]
            for node, samples in queue:
                depth = node.bit_length() - 1
                mins = samples.min(axis=0)
                maxs = samples.max(axis=0)
                if depth == max_depth or (mins == maxs).all():
                    path_length = depth + _average_path_length(len(samples))
                    forest.path_lengths[tree, node << (max_depth - depth)] = (
                        path_length / _average_path_length(n_samples)
                    )
                    continue
                splittable_features = np.flatnonzero(mins < maxs)
                feature = splittable_features[rng.integers(len(splittable_features))]
                threshold = min(
                    rng.uniform(mins[feature], maxs[feature]),
                    np.nextafter(maxs[feature], -np.inf),
                )
                forest.features[tree, node], forest.cuts[tree, node] = (
                    feature,
                    threshold,
                )
                queue += [
                    (2 * node, samples[samples[:, feature] <= threshold]),
                    (2 * node + 1, samples[samples[:, feature] > threshold]),
                ]
        return forest

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 for typical rows and close to 1 for outliers."""
        total_length = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths, strict=True
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(len(thresholds).bit_length() - 2):
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_length += path_lengths[nodes]
        return 2 ** -(total_length / len(self.cuts))


def _average_path_length(n_samples: int) -> float:
    """Return the expected depth at which a random tree isolates one of ``n_samples`` rows."""
    return 2 * sum(1 / size for size in range(2, n_samples + 1))
