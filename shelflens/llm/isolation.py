"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return (
        2 * (np.sum(1 / np.arange(1, n_rows)) - (n_rows - 1) / n_rows)
        if n_rows > 1
        else 0.0
    )


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as one array row per tree, in heap order: node ``i`` has children ``2i``, ``2i + 1``.

    A sample goes right if its feature value exceeds the split threshold in ``cuts``. Branches that end
    early are padded with infinite thresholds down to the leaf level, which stores the path lengths.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent subsample of ``sample``, which must have at least two rows."""
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(sample))
        depth = (rows_per_tree - 1).bit_length()
        shape = (trees, 1 << depth)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            rows_per_tree,
        )

        def split_node(tree: int, node: int, level: int, rows: np.ndarray) -> None:
            candidate_features = (
                np.flatnonzero(np.ptp(rows, axis=0))
                if len(rows) > 1 and level < depth
                else []
            )
            if len(candidate_features) == 0:
                forest.path_lengths[tree, (node << depth - level) - shape[1]] = (
                    level + expected_path_length(len(rows))
                )
                return
            feature = candidate_features[rng.integers(len(candidate_features))]
            values = rows[:, feature]
            threshold = rng.uniform(values.min(), values.max())
            forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
            split_node(tree, 2 * node, level + 1, rows[values <= threshold])
            split_node(tree, 2 * node + 1, level + 1, rows[values > threshold])

        for tree in range(trees):
            split_node(tree, 1, 0, rng.choice(sample, rows_per_tree, replace=False))
        return forest

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 per row. An average path length scores 0.5; shorter ones score higher."""
        n_trees, n_leaves = self.cuts.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(rows), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[trees, nodes])
        return 2 ** (
            -self.path_lengths[trees, nodes - n_leaves].mean(axis=1)
            / expected_path_length(self.rows_per_tree)
        )
