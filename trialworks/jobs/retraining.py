"""Retrain both classifiers and compare them with the currently deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.functions.sql import lookup
from trialworks.learning.classifiers import standard_learners, train
from trialworks.learning.data import LabelledRecords
from trialworks.learning.export import export_linear_model, export_tree_nodes
from trialworks.operators.model_checks import build_leaderboard
from trialworks.operators.saved_models import LinearModels, TreeModels
from trialworks.schema import CONNECTION_KEY, CONNECTION_SCHEMA
from trialworks.sources.catalog import CONNECTIONS, LINEAR_MODELS, TREE_NODES
from trialworks.sources.folders import require_path_absent
from trialworks.sources.tables import publish_tables
from trialworks.vocabulary import LOGISTIC, TREE


def run_retraining(
    spark: SparkSession,
    history_path: str,
    records_path: str,
    models_path: str,
    nodes_path: str,
    output: str,
) -> DataFrame:
    """Train on historical data, then rank the new and saved models on the reviewed records.

    Returns the ``leaderboard`` and writes it to ``output``, along with ``linear_models`` and
    ``tree_nodes`` for the streaming jobs. New models are appended under the next available IDs.
    """
    require_path_absent(spark, output)
    linear_models = LINEAR_MODELS.read_path(spark, models_path)
    tree_nodes = TREE_NODES.read_path(spark, nodes_path)
    records = CONNECTIONS.read_path(spark, records_path)
    new_ids = {
        LOGISTIC: _next_id(linear_models, "model_id"),
        TREE: _next_id(tree_nodes, "model_id"),
    }

    train_data = LabelledRecords.of_connections(
        CONNECTIONS.read_path(spark, history_path)
    )
    pipelines = train(train_data, standard_learners())
    first_node_id = _next_id(tree_nodes, "node_id")
    linear_models = linear_models.union(
        export_linear_model(spark, pipelines[LOGISTIC], new_ids[LOGISTIC])
    )
    tree_nodes = tree_nodes.union(
        export_tree_nodes(spark, pipelines[TREE], new_ids[TREE], first_node_id)
    )

    leaderboard = build_leaderboard(
        LinearModels.load(linear_models, CONNECTION_SCHEMA),
        TreeModels.load(tree_nodes, CONNECTION_SCHEMA),
        records,
        copies_by=CONNECTION_KEY,
    ).selectExpr("*", f"model_id = {lookup(new_ids, 'kind')} AS is_new")
    tables = {
        "leaderboard": leaderboard,
        "linear_models": linear_models,
        "tree_nodes": tree_nodes,
    }
    return publish_tables(spark, output, **tables)[0]


def _next_id(df: DataFrame, id_col: str) -> int:
    return df.selectExpr(f"nvl(max({id_col}), 0) + 1").first()[0]
