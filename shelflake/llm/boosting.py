"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. A split requires at least ``min_rows`` rows in each child."""

    trees: int = 100
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.08
    ridge: float = 2.0
    min_rows: int = 3
    min_gain: float = 1.0


class Forest(NamedTuple):
    """Complete binary trees, one per array row: node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Traversal is vectorised over rows and trees."""
        num_trees, num_internal = self.features.shape
        roots = np.arange(num_trees) * num_internal
        nodes = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(rows, self.features.take(roots + nodes), axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds.take(roots + nodes))
        return _sigmoid(
            self.bias
            + self.leaves[np.arange(num_trees), nodes - num_internal].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no rows, every prediction is 0.5."""
    num_internal = 2**params.depth - 1
    forest = Forest(
        features=np.zeros((params.trees, num_internal), np.int64),
        thresholds=np.full((params.trees, num_internal), np.inf),
        leaves=np.zeros((params.trees, num_internal + 1)),
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(rows):
        return forest
    bin_edges = np.array([_compute_bin_edges(column, params.bins) for column in rows.T])
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    margins = np.full(len(rows), forest.bias)
    row_indices = np.arange(len(rows))

    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        # Subsample half the features per tree, so that equally informative features all get used.
        sampled_features = np.random.default_rng(tree).permutation(len(binned))[
            : -(-len(binned) // 2)
        ]
        columns, nodes = binned[sampled_features], np.zeros(len(rows), np.int64)
        for width in 2 ** np.arange(params.depth):
            split_features, split_bins = _find_best_splits(
                columns, nodes, width, residuals, hessians, params
            )
            level = slice(width - 1, 2 * width - 1)
            forest.features[tree, level] = sampled_features[split_features]
            forest.thresholds[tree, level] = bin_edges[
                sampled_features[split_features], split_bins
            ]
            nodes = 2 * nodes + (
                columns[split_features[nodes], row_indices] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, num_internal + 1)
            for values in (residuals, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * residual_sums / (hessian_sums + params.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute the upper edges of quantile bins, midway between values; the last is infinite."""
    values = np.append(np.unique(column), np.inf).astype(np.float64)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + values[np.searchsorted(values, quantiles, "right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node of a level."""
    bin_indices = binned + nodes * params.bins
    histogram_size = width * params.bins
    weights = residuals, hessians, None
    histograms = [
        [np.bincount(column, values, histogram_size) for column in bin_indices]
        for values in weights
    ]
    left = (
        np.array(histograms).reshape(3, len(binned), width, params.bins).cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.ridge)

    gains = score_node(left) + score_node(right) - score_node(parent)
    gains[np.minimum(left[2], right[2]) < params.min_rows] = 0
    gains = gains.transpose(1, 0, 2).reshape(width, -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, params.bins - 1
    )
