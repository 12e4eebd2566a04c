"""Summarize fitted models as tables, mapping feature indices back to attributes and levels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
)
from pyspark.ml.linalg import SparseVector, Vector
from pyspark.sql import DataFrame, Row, SparkSession

from trialworks.learning.holdout import HoldoutRun
from trialworks.operators.slots import FeatureLayout
from trialworks.sources.folders import new_work_folder
from trialworks.sources.tables import collect_bounded, create_local_dataframe
from trialworks.vocabulary import COEFFICIENTS


class TreeNode(NamedTuple):
    """A decision tree node. The root is 1, and node k has children 2k (true) and 2k + 1 (false).

    The split condition is ``value <= threshold`` or ``value == level``. If neither is set, it
    matches null and unseen values. ``attribute`` is None for leaves.
    """

    node: int
    depth: int
    attribute: str | None
    level: str | None
    threshold: float | None
    n_normal: int
    n_attack: int
    prediction: int
    impurity_fall: float


def summarize_model(model: Transformer) -> dict[str, object]:
    """Return the model-specific report fields of a fitted classifier."""
    if isinstance(model, PipelineModel):
        return summarize_model(model.stages[-1])
    if isinstance(model, LogisticRegressionModel):
        return {
            COEFFICIENTS: format_vector(model.coefficients),
            "model_intercept": model.intercept,
        }
    if isinstance(model, DecisionTreeClassificationModel):
        return {"tree_depth": model.depth, "num_nodes": model.numNodes}
    return {}


def format_vector(vector: Vector) -> str:
    """Format at full precision: ``(<size>,[<indices>],[<values>])``, or ``[<values>]`` if dense."""
    values = ",".join(map(repr, vector.values.tolist()))
    if isinstance(vector, SparseVector):
        return f"({vector.size},[{','.join(map(str, vector.indices.tolist()))}],[{values}])"
    return f"[{values}]"


def coefficient_table(spark: SparkSession, pipeline: PipelineModel) -> DataFrame:
    """Return the intercept and non-zero coefficients on the original feature scale."""
    encoder, model = pipeline.stages
    layout = encoder.layout()
    rows = [("intercept", None, None, model.intercept)]
    for feature_index, coefficient in enumerate(model.coefficients.toArray().tolist()):
        if coefficient != 0:
            attribute, kind, level = _describe_feature(layout, feature_index)
            rows.append((kind, attribute, level, coefficient))
    return create_local_dataframe(
        spark, rows, "kind string, attribute string, level string, coefficient double"
    )


def convergence_table(spark: SparkSession, run: HoldoutRun) -> DataFrame:
    """Return a logistic regression's objective per iteration, with its final training metrics."""
    train_metrics = (run.train.n_rows, run.train.accuracy, run.train.roc_auc)
    return create_local_dataframe(
        spark,
        [
            (*step, *train_metrics)
            for step in enumerate(run.model.summary.objectiveHistory)
        ],
        "iteration int, objective double,"
        " n_train long, train_accuracy double, train_roc_auc double",
    )


def read_saved_nodes(
    spark: SparkSession, model: DecisionTreeClassificationModel
) -> dict[int, Row]:
    """Save the tree and read back MLlib's node rows, keyed by id. The root has id 0."""
    model_path = new_work_folder(spark, "tree")
    model.save(model_path)
    rows = collect_bounded(
        spark.read.parquet(f"{model_path}/data"), model.numNodes, "tree nodes"
    )
    return {row.id: row for row in rows}


def tree_nodes(spark: SparkSession, pipeline: PipelineModel) -> list[TreeNode]:
    """Return the nodes of a fitted tree, which PySpark only exposes through saved model data."""
    encoder, model = pipeline.stages
    layout = encoder.layout()
    saved_nodes = read_saved_nodes(spark, model)

    def walk(saved_id: int, number: int) -> Iterator[TreeNode]:
        row = saved_nodes[saved_id]
        depth = number.bit_length() - 1
        n_normal, n_attack = map(round, row.impurityStats)
        node_stats = (n_normal, n_attack, int(n_attack > n_normal))
        if row.leftChild < 0:
            yield TreeNode(number, depth, None, None, None, *node_stats, 0.0)
            return
        attribute, kind, level = _describe_feature(layout, row.split.featureIndex)
        (left_value,) = row.split.leftCategoriesOrThreshold
        threshold = left_value if kind == "continuous" else None
        yield TreeNode(
            number, depth, attribute, level, threshold, *node_stats, row.gain
        )
        # A one-hot split may send zeros left, in which case the left child is the false branch.
        left_is_true = kind == "continuous" or left_value == 1
        yield from walk(row.leftChild if left_is_true else row.rightChild, 2 * number)
        yield from walk(
            row.rightChild if left_is_true else row.leftChild, 2 * number + 1
        )

    return sorted(walk(0, 1))


def node_table(spark: SparkSession, nodes: list[TreeNode]) -> DataFrame:
    return create_local_dataframe(
        spark,
        nodes,
        "node int, depth int, attribute string, level string, threshold double,"
        " n_normal long, n_attack long, prediction int, impurity_fall double",
    )


def importance_table(spark: SparkSession, pipeline: PipelineModel) -> DataFrame:
    """Rank attributes by normalized impurity decrease, summed over their one-hot features."""
    nodes = tree_nodes(spark, pipeline)
    n_splits, weighted_gain = Counter(), Counter()
    for node in nodes:
        n_splits[node.attribute] += 1
        weighted_gain[node.attribute] += node.impurity_fall * (
            node.n_normal + node.n_attack
        )
    total_gain = sum(weighted_gain.values()) or 1.0
    n_train = nodes[0].n_normal + nodes[0].n_attack
    attributes = pipeline.stages[0].layout().schema.attributes
    importances = {name: weighted_gain[name] / total_gain for name in attributes}
    ranked = sorted(attributes, key=lambda name: (-importances[name], name))
    return create_local_dataframe(
        spark,
        [
            (name, n_splits[name], importances[name], i + 1, n_train)
            for i, name in enumerate(ranked)
        ],
        "attribute string, n_splits int, importance double, importance_rank int, n_train long",
    )


def _describe_feature(
    layout: FeatureLayout, feature_index: int
) -> tuple[str, str, str | None]:
    attribute, kind, level_index = layout.describe(feature_index)
    return (
        attribute,
        kind,
        (
            None
            if level_index is None
            else layout.dictionary.levels[attribute][level_index]
        ),
    )
