"""Histogram-based gradient-boosted decision trees for binary classification, fitted with Newton steps."""

from dataclasses import dataclass, replace

import numpy as np

_MAX_BINS = 64
_LEAF_L2_PENALTY = 1.0
_MIN_LEAF_HESSIAN = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored level by level. A row goes right when its feature exceeds the threshold."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    values: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(rows), np.int64)
        row_indices = np.arange(len(rows))
        for features, thresholds in zip(self.features, self.thresholds):
            nodes = 2 * nodes + (rows[row_indices, features[nodes]] > thresholds[nodes])
        return self.values[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log-odds of the positive class."""

    base: float
    trees: tuple[Tree, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(
            sum(
                (tree.predict(rows) for tree in self.trees),
                np.full(len(rows), self.base),
            )
        )


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin, given histograms indexed by node, feature and bin.

    A node with no positive-gain split sends all its rows left.
    """
    left_grad = gradients.cumsum(axis=2)
    left_hess = hessians.cumsum(axis=2)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    scores = left_grad**2 / (left_hess + _LEAF_L2_PENALTY) + right_grad**2 / (
        right_hess + _LEAF_L2_PENALTY
    )
    is_valid = np.minimum(left_hess, right_hess) >= _MIN_LEAF_HESSIAN
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(len(gradients), -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), _MAX_BINS - 1),
        _MAX_BINS,
    )


def _build_histograms(
    node_bins: np.ndarray, values: np.ndarray, n_nodes: int
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(idx, values, n_nodes * _MAX_BINS).reshape(n_nodes, -1)
            for idx in node_bins
        ],
        axis=1,
    )


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree whose leaf values are full Newton steps on the loss."""
    nodes = np.zeros(len(gradients), np.int64)
    row_indices = np.arange(len(gradients))
    features, thresholds = [], []
    for level in range(depth):
        node_bins = nodes * _MAX_BINS + bins
        feature, split_bin = _find_best_splits(
            *(
                _build_histograms(node_bins, values, 2**level)
                for values in (gradients, hessians)
            )
        )
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        nodes = 2 * nodes + (bins[feature[nodes], row_indices] > split_bin[nodes])
    leaf_values = -np.bincount(nodes, gradients, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + _LEAF_L2_PENALTY
    )
    return Tree(features, thresholds, leaf_values)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit an ensemble by minimizing logistic loss. Single-class input gives a constant model; empty input gives 0.5."""
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if labels.all() or not labels.any():
        return BoostedTrees(base, ())
    edges = np.quantile(
        rows, np.arange(1, _MAX_BINS + 1) / _MAX_BINS, axis=0, method="lower"
    ).T
    edges[:, -1] = np.inf
    bins = np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, rows.T)
        ]
    )
    logits, trees = np.full(len(rows), base), []
    for _ in range(n_trees):
        probabilities = sigmoid(logits)
        tree = _grow_tree(
            bins,
            edges,
            probabilities - labels,
            probabilities * (1 - probabilities),
            depth,
        )
        trees.append(replace(tree, values=learning_rate * tree.values))
        logits += trees[-1].predict(rows)
    return BoostedTrees(base, tuple(trees))
