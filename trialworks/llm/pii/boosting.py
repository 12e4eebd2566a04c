"""Gradient-boosted trees for binary classification on uint8 features (Friedman, 2001).

The model stores complete binary trees as arrays, so it can be serialized with a task and score
batches of candidates on the executor that generates them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_L2_PENALTY = 1.0


def logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with one array row per tree and nodes indexed from 1.

    Node n branches to 2n + 1 if its split feature (``tested``) exceeds its threshold
    (``borders``), and to 2n otherwise.
    """

    tested: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        rate: float,
    ) -> BoostedTrees:
        """Fit each tree as a Newton step on the logistic loss, grown level-wise from histograms."""
        shape = (n_trees, 1 << depth)
        trees = cls(
            np.zeros(shape, np.intp), np.zeros(shape, np.uint8), np.zeros(shape)
        )
        margins = np.zeros(len(labels))
        rows = np.arange(len(labels))
        for split_features, thresholds, leaves in zip(
            trees.tested, trees.borders, trees.leaves, strict=True
        ):
            probabilities = logistic(margins)
            derivatives = (labels - probabilities, probabilities * (1 - probabilities))
            nodes = np.ones(len(labels), np.intp)
            for width in 1 << np.arange(depth):
                level = slice(width, 2 * width)
                split_features[level], thresholds[level] = _find_best_splits(
                    features, nodes - width, width, derivatives
                )
                nodes = 2 * nodes + (
                    features[rows, split_features[nodes]] > thresholds[nodes]
                )
            nodes -= len(leaves)
            gradient, hessian = (
                np.bincount(nodes, derivative, len(leaves))
                for derivative in derivatives
            )
            leaves[:] = rate * gradient / (hessian + LEAF_L2_PENALTY)
            margins += leaves[nodes]
        return trees

    def margins(self, features: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.leaves.shape
        rows = np.arange(len(features))[:, None]
        trees = np.arange(n_trees)
        nodes = np.ones((len(features), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            above_threshold = (
                features[rows, self.tested[trees, nodes]] > self.borders[trees, nodes]
            )
            nodes = 2 * nodes + above_threshold
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept mapping held-out margins to calibrated log-odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = logistic(inputs @ coefficients)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return coefficients


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the decision threshold that minimizes the cost on held-out data.

    A false negative costs ``miss_cost`` times as much as a false positive. Ties are broken by
    distance to the theoretical optimum for calibrated probabilities.
    """
    bayes_threshold = 1 / (1 + miss_cost)
    thresholds = np.append(np.linspace(0.05, 0.95, 19), bayes_threshold)
    predictions = probabilities >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + miss_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        thresholds[np.lexsort((np.abs(thresholds - bayes_threshold), costs))[0]]
    )


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    gains, thresholds = [], []
    for column in features.T:
        n_bins = int(column.max(initial=0)) + 1
        bins = nodes * n_bins + column
        gradient, hessian = (
            np.bincount(bins, derivative, n_nodes * n_bins)
            .reshape(n_nodes, -1)
            .cumsum(axis=1)
            for derivative in derivatives
        )
        gain = gradient**2 / (hessian + LEAF_L2_PENALTY)
        gain += (gradient[:, -1:] - gradient) ** 2 / (
            hessian[:, -1:] - hessian + LEAF_L2_PENALTY
        )
        gains.append(gain.max(axis=1))
        thresholds.append(gain.argmax(axis=1))
    best_features = np.argmax(gains, axis=0)
    return best_features, np.array(thresholds)[best_features, np.arange(n_nodes)]
