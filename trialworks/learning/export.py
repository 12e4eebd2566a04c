"""Export fitted pipelines to the saved-model tables for equivalent scoring without MLlib.

The tables can reference categorical levels but have no one-hot feature for null and unseen values.
Any weight or split on that feature is therefore rewritten in terms of the levels seen in training.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trialworks.learning.inspection import TreeNode, tree_nodes
from trialworks.sources.catalog import LINEAR_MODELS, TREE_NODES
from trialworks.sources.tables import create_local_dataframe


def export_linear_model(
    spark: SparkSession, pipeline: PipelineModel, model_id: int
) -> DataFrame:
    """Export a linear model as a single row.

    The weight for unseen values is added to the intercept and subtracted from each level's weight.
    """
    encoder, model = pipeline.stages
    layout = encoder.layout()
    weights = model.coefficients.toArray().tolist()
    intercept = model.intercept
    terms = [
        (name, None, weights[layout.offsets[name]]) for name in layout.schema.continuous
    ]
    for name in layout.one_hot:
        levels, offset = layout.dictionary.levels[name], layout.offsets[name]
        unseen_weight = weights[offset + len(levels)]
        intercept += unseen_weight
        terms += [
            (name, level, weights[i] - unseen_weight)
            for i, level in enumerate(levels, offset)
        ]
    nonzero_terms = [
        (name, level, weight) for name, level, weight in terms if weight != 0
    ]
    return create_local_dataframe(
        spark, [(model_id, intercept, nonzero_terms)], LINEAR_MODELS.columns
    )


def export_tree_nodes(
    spark: SparkSession, pipeline: PipelineModel, model_id: int, first_node_id: int
) -> DataFrame:
    """Export a decision tree as one row per node.

    A split on unseen values is expanded into a chain of equality splits, one per known level.
    """
    nodes_by_number = {node.node: node for node in tree_nodes(spark, pipeline)}
    levels = pipeline.stages[0].layout().dictionary.levels
    rows = []

    def add_node(
        node: TreeNode, level: str | None, left: int | None, right: int | None
    ) -> int:
        node_id = first_node_id + len(rows)
        split = (node.attribute, node.threshold, level)
        rows.append(
            (
                node_id,
                model_id,
                False,
                *split,
                left,
                right,
                node.n_normal,
                node.n_attack,
            )
        )
        return node_id

    def add_subtree(number: int) -> int:
        node = nodes_by_number[number]
        true_child = 2 * number
        false_child = 2 * number + 1
        if node.attribute is None:
            return add_node(node, None, None, None)
        if node.level is not None or node.threshold is not None:
            return add_node(
                node, node.level, add_subtree(true_child), add_subtree(false_child)
            )
        fallback_id = add_subtree(true_child)
        for level in reversed(levels[node.attribute]):
            fallback_id = add_node(node, level, add_subtree(false_child), fallback_id)
        return fallback_id

    is_root = col("node_id") == add_subtree(1)
    return create_local_dataframe(spark, rows, TREE_NODES.columns).withColumn(
        "is_root", is_root
    )
