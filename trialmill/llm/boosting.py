"""Gradient-boosted trees for binary classification, small enough to ship in a task closure."""

from dataclasses import dataclass

import numpy as np

from trialmill.llm.logistic import sigmoid

_N_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row, with nodes in breadth-first order.

    An example goes to the right child if its feature value exceeds the split threshold in `limits`.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of feature values."""
        rows = np.arange(len(examples))[:, None]
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(examples), len(trees)), np.int64)
        for _ in range(self.features.shape[1].bit_length()):
            values = examples[rows, self.features[trees, nodes]]
            nodes = 2 * nodes + 1 + (values > self.limits[trees, nodes])
        return self.leaves[trees, nodes - self.features.shape[1]].sum(axis=1)


def fit_boosted_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit each tree to the Newton step of the log loss, using histogram-based splits."""
    bin_edges = np.full((examples.shape[1], _N_BINS), np.inf)
    for edges, column in zip(bin_edges, examples.T):
        values = np.unique(column)
        if len(values) >= _N_BINS:
            values = np.unique(
                np.quantile(column, np.linspace(0, 1, _N_BINS), method="lower")
            )
        midpoints = (values[1:] + values[:-1]) / 2
        edges[: len(midpoints)] = midpoints
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, examples.T)]
    )

    n_internal = 2**depth - 1
    features = np.zeros((n_trees, n_internal), np.int64)
    thresholds = np.zeros((n_trees, n_internal))
    leaves = np.zeros((n_trees, n_internal + 1))
    margins = np.zeros(len(labels))
    for tree in range(n_trees):
        probs = sigmoid(margins)
        grad_stats = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, width, grad_stats, l2_penalty
            )
            level = slice(width - 1, 2 * width - 1)
            features[tree, level], thresholds[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                bins[np.arange(len(nodes)), feature[nodes]] > split_bin[nodes]
            )
        neg_gradient, hessian = (
            np.bincount(nodes, stat, n_internal + 1) for stat in grad_stats
        )
        leaves[tree] = learning_rate * neg_gradient / (hessian + l2_penalty)
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_stats: tuple,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature and the last bin of the left child."""
    shape = n_nodes, bins.shape[1], _N_BINS
    flat_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * _N_BINS + bins
    ).ravel()
    neg_gradient, hessian = (
        np.bincount(flat_indices, np.repeat(stat, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for stat in grad_stats
    )
    left = neg_gradient**2 / (hessian + l2_penalty)
    right = (neg_gradient[:, :, -1:] - neg_gradient) ** 2 / (
        hessian[:, :, -1:] - hessian + l2_penalty
    )
    return np.divmod((left + right).reshape(n_nodes, -1).argmax(axis=1), _N_BINS)
