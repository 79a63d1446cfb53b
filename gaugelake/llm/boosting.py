"""Gradient-boosted trees for binary classification, with score calibration.

Trees are stored as plain arrays, so a task can score a text's candidates while that text is in
memory. Training runs in memory on a bounded sample.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_PENALTY = 4.0
_BATCH_ROWS = 8192


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. Node `n` has children `2n + 1` and `2n + 2`."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds for each feature row, summed over all trees."""
        batches = np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))
        return np.concatenate([self._margins(batch) for batch in batches])

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.limits[trees, nodes])
        return self.leaves[trees, nodes - n_internal].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 6,
    learning_rate: float = 0.4,
) -> Forest:
    """Fit trees sequentially to minimize logistic loss, using Newton steps on feature histograms."""
    quantiles = np.linspace(0, 1, _BINS)
    edges = np.array(
        [np.quantile(np.unique(column), quantiles, method="lower") for column in rows.T]
    )
    bins = np.column_stack(
        [np.searchsorted(col_edges, column) for col_edges, column in zip(edges, rows.T)]
    )
    n_internal = 2**depth - 1
    forest = Forest(
        np.zeros((trees, n_internal), np.int64),
        np.zeros((trees, n_internal)),
        np.zeros((trees, n_internal + 1)),
    )
    margins = np.zeros(len(rows))
    row_indices = np.arange(len(rows))
    for tree in range(trees):
        probs = sigmoid(margins)
        gradients, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(rows), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level], forest.limits[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (bins[row_indices, feature[nodes]] > split_bin[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        margins += forest.leaves[tree, nodes]
    return forest


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, n_iter: int = 50
) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins and return the slope and intercept."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(n_iter):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    hist_indices = nodes * _BINS + bins.T

    def compute_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, n_nodes * _BINS).reshape(n_nodes, _BINS)
            for idx in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    cum_grad = compute_cumulative_histograms(gradients)
    cum_hess = compute_cumulative_histograms(hessians)
    left_gain = cum_grad**2 / (cum_hess + _L2_PENALTY)
    right_gain = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), _BINS
    )
