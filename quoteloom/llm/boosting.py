"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 64
_REGULARISATION = 1.0
_MIN_CHILD_WEIGHT = 0.1


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. Node i branches to 2i + 2 above its threshold and to 2i + 1 otherwise."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row. Each level is vectorized over all rows and trees."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            feature_values = np.take_along_axis(
                values, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_boosted_trees(
    values: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees to labels in [0, 1] by Newton steps on the logistic loss. With no rows, the model predicts 0.5."""
    n_splits = 2**depth - 1
    model = BoostedTrees(
        np.zeros((n_trees, n_splits), np.intp),
        np.full((n_trees, n_splits), np.inf),
        np.zeros((n_trees, n_splits + 1)),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(labels):
        return model

    edges = np.array([_compute_bin_edges(column) for column in values.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, values.T)], np.uint8)
    margins = np.full(len(labels), model.prior)
    rows = np.arange(len(labels))
    for tree in range(n_trees):
        predicted = _sigmoid(margins)
        residuals, hessians, nodes = (
            labels - predicted,
            predicted * (1 - predicted),
            np.zeros_like(rows),
        )
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, 2**level, residuals, hessians
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_nodes], model.thresholds[tree, level_nodes] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, n_splits + 1)
            for weights in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _REGULARISATION)
        )
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next distinct value. The last bin is unbounded."""
    distinct = np.append(np.unique(column), np.inf)
    indices = np.searchsorted(
        distinct, np.quantile(column, np.arange(1, _BINS + 1) / _BINS, method="lower")
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and its left child's last bin. Without a positive gain, all bins go left."""
    node_offsets = nodes * _BINS
    histograms = np.array(
        [
            [
                np.bincount(idx, weights, n_nodes * _BINS).reshape(n_nodes, _BINS)
                for weights in (residuals, hessians)
            ]
            for idx in (node_offsets + column for column in bins)
        ]
    )
    left = histograms.transpose(1, 2, 0, 3).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _REGULARISATION)

    is_valid_split = np.minimum(left[1], right[1]) >= _MIN_CHILD_WEIGHT
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, _BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
