"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Attributes:
        bins: Number of quantile bins per feature. Only bin edges are considered as splits.
        l2: L2 regularization strength. Shrinks the values of leaves with little support.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees in heap order, with one tree per row of each array.

    From node ``n``, a row goes to ``2n + 2`` if its feature value exceeds the threshold, and to
    ``2n + 1`` otherwise. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior_log_odds: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict probabilities with a level-by-level traversal, vectorized over rows and trees."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                rows[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(
            self.prior_log_odds + self.leaves[tree, node - n_internal].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit labels in [0, 1] with Newton steps on log loss. With no rows, the model predicts 0.5."""
    n_internal = 2**params.depth - 1
    forest = Forest(
        np.zeros((params.trees, n_internal), np.int64),
        np.full((params.trees, n_internal), np.inf),
        np.zeros((params.trees, n_internal + 1)),
        float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
    )
    if not len(rows):
        return forest
    edges = np.stack([_compute_bin_edges(column, params.bins) for column in rows.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)], axis=1)
    log_odds = np.full(len(rows), forest.prior_log_odds)
    for tree in range(params.trees):
        predicted = _sigmoid(log_odds)
        gradient, hessian = labels - predicted, predicted * (1 - predicted)
        node = np.zeros(len(rows), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node, n_nodes, gradient, hessian, params
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (
                binned[np.arange(len(rows)), feature[node]] > split_bin[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, w, n_internal + 1) for w in (gradient, hessian)
        )
        forest.leaves[tree] = params.learning_rate * grad_sum / (hess_sum + params.l2)
        log_odds += forest.leaves[tree, node]
    return forest


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper edges midway between each quantile and the next value; the last is infinite."""
    quantiles = np.quantile(values, np.arange(1, bins + 1) / bins, method="lower")
    distinct = np.append(np.unique(values), np.inf)
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    width, bins = binned.shape[1], params.bins
    bin_ids = ((node[:, None] * width + np.arange(width)) * bins + binned).ravel()
    left_count, left_grad, left_hess = (
        np.bincount(bin_ids, w, n_nodes * width * bins)
        .reshape(n_nodes, width, bins)
        .cumsum(axis=2)
        for w in (None, gradient.repeat(width), hessian.repeat(width))
    )
    n_rows = left_count[..., -1:]
    grad_sum = left_grad[..., -1:]
    hess_sum = left_hess[..., -1:]
    gain = (
        left_grad**2 / (left_hess + params.l2)
        + (grad_sum - left_grad) ** 2 / (hess_sum - left_hess + params.l2)
        - grad_sum**2 / (hess_sum + params.l2)
    )
    gain[np.minimum(left_count, n_rows - left_count) < params.min_leaf_rows] = 0
    gain = gain.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), bins)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
