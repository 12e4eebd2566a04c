"""Apply fitted classifiers directly to indexed attribute columns, avoiding vector assembly.

A scorer takes one array per attribute and returns each record's raw score and probability, like
``classifiers.score``. Scorers capture only arrays, so executors need not import this package.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
)
from pyspark.sql import Row, SparkSession

from trialworks.learning.inspection import read_saved_nodes
from trialworks.operators.slots import FeatureLayout

Scorer = Callable[[Sequence[np.ndarray]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Tree:
    """A node with per-class training counts and, for internal nodes, MLlib's split and children."""

    counts: Sequence[float]
    split: Row | None = None
    children: Sequence[Tree] = ()

    @classmethod
    def of(cls, spark: SparkSession, model: DecisionTreeClassificationModel) -> Tree:
        saved_nodes = read_saved_nodes(spark, model)

        def build_subtree(row: Row) -> Tree:
            if row.leftChild < 0:
                return cls(row.impurityStats)
            children = [
                build_subtree(saved_nodes[child_id])
                for child_id in (row.leftChild, row.rightChild)
            ]
            return cls(row.impurityStats, row.split, children)

        return build_subtree(saved_nodes[0])

    @property
    def depth(self) -> int:
        return max((child.depth + 1 for child in self.children), default=0)

    def nodes(self) -> list[Tree]:
        return [self, *(node for child in self.children for node in child.nodes())]

    def top(self, max_depth: int) -> Tree:
        """Return the tree pruned to ``max_depth``, equivalent to refitting with that limit.

        Splits don't depend on descendants. As in MLlib, same-class sibling leaves are merged.
        """
        children = (
            [child.top(max_depth - 1) for child in self.children] if max_depth else []
        )
        predicted_classes = {np.argmax(child.counts) for child in children}
        if len(predicted_classes) > 1 or any(child.children for child in children):
            return Tree(self.counts, self.split, children)
        return Tree(self.counts)


def make_tree_scorer(tree: Tree, layout: FeatureLayout) -> Scorer:
    """Build a vectorized tree scorer that encodes splits as range checks, leaves as self-loops."""
    node_ids = {node: i for i, node in enumerate(tree.nodes())}
    column_indices = {name: i for i, name in enumerate(layout.offsets)}
    range_checks = []
    for node, node_id in node_ids.items():
        if not node.children:
            range_checks.append((0, 0.0, 0.0, node_id, node_id))
            continue
        attribute = layout.describe(node.split.featureIndex).attribute
        (left_value,) = node.split.leftCategoriesOrThreshold
        bounds = (-np.inf, left_value)
        child_ids = [node_ids[child] for child in node.children]
        if attribute in layout.one_hot:
            bounds = (node.split.featureIndex - layout.offsets[attribute],) * 2
            child_ids = child_ids if left_value == 1 else child_ids[::-1]
        range_checks.append((column_indices[attribute], *bounds, *child_ids))
    split_cols, lower, upper, true_child, false_child = map(
        np.array, zip(*range_checks, strict=True)
    )
    counts = np.array([node.counts for node in node_ids])
    depth = tree.depth

    def score(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values = np.array(columns, np.float64)
        row_indices = np.arange(len(columns[0]))
        node_idx = np.zeros_like(row_indices)
        for _ in range(depth):
            value = values[split_cols[node_idx], row_indices]
            node_idx = np.where(
                (lower[node_idx] <= value) & (value <= upper[node_idx]),
                true_child[node_idx],
                false_child[node_idx],
            )
        return counts[node_idx, 1], (counts[:, 1] / counts.sum(axis=1))[node_idx]

    return score


def make_logistic_scorer(
    model: LogisticRegressionModel, layout: FeatureLayout
) -> Scorer:
    """Build a binomial model's scorer. Terms are summed in slot order to match MLlib's margins."""
    weights = np.split(model.coefficients.toArray(), [*layout.offsets.values()][1:])
    one_hot_flags = [name in layout.one_hot for name in layout.offsets]
    intercept = model.intercept

    def score(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        margins = np.zeros(len(columns[0]))
        with np.errstate(over="ignore"):
            for column, column_weights, is_one_hot in zip(
                columns, weights, one_hot_flags, strict=True
            ):
                margins += (
                    column_weights[column] if is_one_hot else column_weights[0] * column
                )
            margins += intercept
            return margins, 1 - 1 / (1 + np.exp(margins))

    return score
