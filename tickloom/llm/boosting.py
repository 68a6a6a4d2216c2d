"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

Every tree is complete and uses a heap layout: node 1 is the root, and node ``n`` has children
``2n`` and ``2n + 1``. This vectorizes traversal across all rows and trees, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_gain: float = 1e-6


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees, each occupying ``2 ** depth`` array elements.

    Rows whose feature value exceeds a node's threshold go to its right child.
    """

    depth: int
    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        n_leaves = 1 << self.depth
        tree_offsets = np.arange(0, len(self.leaves), n_leaves)
        nodes = np.ones((len(samples), len(tree_offsets)), np.intp)
        for _ in range(self.depth):
            values = np.take_along_axis(
                samples, self.features[tree_offsets + nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_offsets + nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_offsets + nodes - n_leaves].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit an ensemble with Newton steps on the logistic loss, splitting at feature quantiles.

    If either class is absent, the model has no trees and predicts the smoothed positive rate for
    every row. That rate is 0.5 for an empty training set.
    """
    n_positive = int(labels.sum())
    prior = float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 0.5)))
    n_trees = params.n_trees if 0 < n_positive < len(labels) else 0
    shape = (n_trees, 1 << params.depth)
    features = np.zeros(shape, np.intp)
    thresholds = np.zeros(shape)
    leaves = np.zeros(shape)
    if n_trees:
        edges = np.array([_bin_edges(values, params.n_bins) for values in samples.T])
        bins = np.array(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, samples.T)
            ]
        )
        margins = np.full(len(labels), prior)
        for tree in range(n_trees):
            probs = _sigmoid(margins)
            fitted_tree = _grow_tree(bins, probs - labels, probs * (1 - probs), params)
            features[tree], split_bins, leaves[tree], leaf_indices = fitted_tree
            thresholds[tree] = edges[features[tree], split_bins]
            margins += leaves[tree][leaf_indices]
    return BoostedTrees(
        params.depth, prior, features.ravel(), thresholds.ravel(), leaves.ravel()
    )


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, placed midway between adjacent distinct values."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Grow a tree and return its split features, split bins, leaf values and per-row leaf indices.

    A node's split bin is the last bin assigned to its left child.
    """
    n_bins = params.n_bins
    penalty = params.l2_penalty
    n_leaves = 1 << params.depth
    features = np.zeros(n_leaves, np.intp)
    split_bins = np.zeros(n_leaves, np.intp)
    row_indices = np.arange(len(gradients))
    node_in_level = np.zeros(len(gradients), np.intp)
    for level in range(params.depth):
        n_nodes = 1 << level
        hist_indices = bins + node_in_level * n_bins
        cum_grad, cum_hess = (
            _cumulative_histograms(hist_indices, weights, n_nodes, n_bins)
            for weights in (gradients, hessians)
        )
        gains = cum_grad**2 / (cum_hess + penalty)
        gains += (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + penalty
        )
        # The last bin sends all rows left (no split) and must outscore splits with an empty child.
        gains[..., -1] += params.min_gain
        best_splits = gains.reshape(n_nodes, -1).argmax(axis=1)
        features[n_nodes : 2 * n_nodes], split_bins[n_nodes : 2 * n_nodes] = divmod(
            best_splits, n_bins
        )
        nodes = n_nodes + node_in_level
        node_in_level = 2 * node_in_level + (
            bins[features[nodes], row_indices] > split_bins[nodes]
        )
    newton_steps = -np.bincount(node_in_level, gradients, n_leaves) / (
        np.bincount(node_in_level, hessians, n_leaves) + penalty
    )
    return features, split_bins, params.learning_rate * newton_steps, node_in_level


def _cumulative_histograms(
    hist_indices: np.ndarray, weights: np.ndarray, n_nodes: int, n_bins: int
) -> np.ndarray:
    """Return cumulative histograms of ``weights``, indexed by node, feature and bin."""
    histograms = [
        np.bincount(indices, weights, n_nodes * n_bins) for indices in hist_indices
    ]
    return (
        np.reshape(histograms, (len(hist_indices), n_nodes, n_bins))
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
