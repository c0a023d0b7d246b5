"""Histogram-based gradient-boosted trees for binary classification (Ke et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 5.0
    min_leaf_weight: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees stored as arrays with one row per tree. Node `i` has children `2i + 1` and `2i + 2`.

    A sample goes right if its feature value exceeds the threshold. Nodes with no useful split have an infinite
    threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-wise traversal, vectorised over samples and trees."""
        tree_ids = np.arange(len(self.features))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, nodes - n_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by minimising logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    n_leaves = 1 << params.depth
    ensemble = TreeEnsemble(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, n_leaves - 1), np.intp),
        thresholds=np.full((params.trees, n_leaves - 1), np.inf),
        leaves=np.zeros((params.trees, n_leaves)),
    )
    if not len(samples):
        return ensemble
    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )

    margins = np.full(len(samples), ensemble.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(params.trees):
        predictions = _sigmoid(margins)
        gradients = predictions - labels
        hessians = predictions * (1 - predictions)
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in (1 << level for level in range(params.depth)):
            features, split_bins = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, params
            )
            ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_indices] > split_bins[nodes]
            )
        newton_steps = np.bincount(nodes, gradients, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + params.l2
        )
        ensemble.leaves[tree] = -params.learning_rate * newton_steps
        margins += ensemble.leaves[tree, nodes]
    return ensemble


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of equal-frequency bins, each midway to the next larger value. The last edge is infinite."""
    sorted_values = np.append(np.sort(column), np.inf)
    quantiles = sorted_values[(np.arange(1, n_bins + 1) * len(column) - 1) // n_bins]
    return (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and highest left-child bin for each node in a level. The final bin means no split."""
    hist_indices = nodes * params.bins + binned

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, n_nodes * params.bins).reshape(n_nodes, -1)
            for idx in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.l2)

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    sum_grad = left_grad[..., -1:]
    sum_hess = left_hess[..., -1:]
    gains = (
        score(left_grad, left_hess)
        + score(sum_grad - left_grad, sum_hess - left_hess)
        - score(sum_grad, sum_hess)
    )
    gains[np.minimum(left_hess, sum_hess - left_hess) < params.min_leaf_weight] = 0
    features, split_bins = np.divmod(
        gains.reshape(n_nodes, -1).argmax(axis=1), params.bins
    )
    return features, np.where(gains.max(axis=(1, 2)) > 0, split_bins, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
