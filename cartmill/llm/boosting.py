"""Gradient-boosted decision trees for binary classification, with probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cartmill.llm.recurrent import sigmoid

# Features are integers in [0, BINS), so each value maps to its own histogram bin.
BINS = 48


class Forest(NamedTuple):
    """Ensemble of complete binary trees, stored one per array row.

    The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
    """

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(features))
        num_leaves = self.leaf.shape[1]
        margins = np.zeros(len(features))
        for split_feature, threshold, leaf_values in zip(*self, strict=True):
            node = np.ones(len(features), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    features[row_indices, split_feature[node]] > threshold[node]
                )
            margins += leaf_values[node - num_leaves]
        return margins


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit boosted trees level by level, each taking one Newton step on the logistic loss."""
    (num_rows, num_features), num_leaves = features.shape, 1 << depth
    forest = Forest(
        *np.zeros((2, trees, num_leaves), np.int64), np.zeros((trees, num_leaves))
    )
    feature_bins = features + np.arange(num_features) * BINS
    margins = np.zeros(num_rows)
    for split_feature, threshold, leaf_values in zip(*forest, strict=True):
        probs = sigmoid(margins)
        residual, hessian = labels - probs, probs * (1 - probs)
        weights = [np.repeat(values, num_features) for values in (residual, hessian)]
        node = np.zeros(num_rows, np.int64)
        for num_nodes in 1 << np.arange(depth):
            bin_ids = (feature_bins + node[:, None] * (num_features * BINS)).ravel()
            histograms = [
                np.bincount(bin_ids, w, num_nodes * num_features * BINS)
                for w in weights
            ]
            left = np.reshape(histograms, (2, num_nodes, num_features, BINS)).cumsum(
                axis=-1
            )
            gains = sum(
                side[0] ** 2 / (side[1] + 1) for side in (left, left[..., -1:] - left)
            )
            splits = np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), BINS)
            (
                split_feature[num_nodes : 2 * num_nodes],
                threshold[num_nodes : 2 * num_nodes],
            ) = splits
            node = 2 * node + (
                features[np.arange(num_rows), splits[0][node]] > splits[1][node]
            )
        leaf_values[:] = np.bincount(node, residual, num_leaves) / (
            np.bincount(node, hessian, num_leaves) + 1
        )
        leaf_values *= learning_rate
        margins += leaf_values[node]
    return forest


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds."""
    num_pos = labels.sum()
    targets = np.where(
        labels, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets ``min_precision`` on held-out rows, or inf."""
    for threshold in np.linspace(0.5, 1, 50, endpoint=False):
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf
