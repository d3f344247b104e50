"""Isolation forest (Liu, Ting and Zhou): rows isolated by only a few random splits are anomalies."""

from math import ceil, log2

import numpy as np


class IsolationForest:
    """Ensemble of isolation trees, stored in binary heap layout so that traversal is vectorised across trees.

    A row far outside a split's training range is treated as isolated at that node, as it most likely would have been
    had it been in the training sample. Otherwise, extreme outliers would score no higher than the most anomalous
    training example.
    """

    def __init__(self, examples: np.ndarray, trees: int, tree_rows: int, seed: int):
        tree_rows = min(tree_rows, len(examples))
        self._depth = ceil(log2(max(tree_rows, 1)))
        self._usual_path = _usual_path(tree_rows)
        shape = (trees, 2 << self._depth)
        self._feature = np.zeros(shape, np.int64)
        self._low, self._high, self._cut, self._rest = (
            np.zeros(shape) for _ in range(4)
        )
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            self._grow(
                tree, 1, examples[rng.permutation(len(examples))[:tree_rows]], rng
            )

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row, where an average path length scores 0.5.

        All scores are 0.5 if the forest was fitted on fewer than two examples.
        """
        if not self._usual_path:
            return np.full(len(rows), 0.5)
        trees = np.arange(len(self._feature))
        node = np.ones((len(rows), len(trees)), np.int64)
        path_length = np.zeros(node.shape)
        reach_prob = np.ones(node.shape)
        for _ in range(self._depth + 1):
            low = self._low[trees, node]
            high = self._high[trees, node]
            value = np.take_along_axis(rows, self._feature[trees, node], axis=1)
            is_split = low < high
            path_length += reach_prob * np.where(is_split, 1, self._rest[trees, node])
            reach_prob *= (high - low) / np.where(
                is_split, np.maximum(high, value) - np.minimum(low, value), 1
            )
            node = 2 * node + (value >= self._cut[trees, node])
        return 2 ** (-path_length.mean(axis=1) / self._usual_path)

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if node >> self._depth or not len(splittable_features):
            self._rest[tree, node] = _usual_path(len(rows))
            return
        feature = rng.choice(splittable_features)
        values = rows[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._feature[tree, node], self._cut[tree, node] = feature, threshold
        self._low[tree, node], self._high[tree, node] = values.min(), values.max()
        self._grow(tree, 2 * node, rows[values < threshold], rng)
        self._grow(tree, 2 * node + 1, rows[values >= threshold], rng)


def _usual_path(num_rows: int) -> float:
    """Return the average path length: the expected number of splits needed to isolate one of `num_rows` rows."""
    return 2 * sum(1 / i for i in range(2, num_rows + 1))
