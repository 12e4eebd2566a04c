"""Queries that apply the saved logistic models and decision trees to connection records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.jobs.retraining import run_retraining
from trialworks.jobs.scoring import score_with_linear_models, score_with_trees
from trialworks.operators.explanations import explain_alerts
from trialworks.operators.model_checks import build_leaderboard, node_traffic
from trialworks.operators.saved_models import LinearModels, TreeModels
from trialworks.schema import CONNECTION_KEY, CONNECTION_SCHEMA
from trialworks.sources.catalog import (
    CONNECTIONS,
    LINEAR_MODELS,
    NEW_CONNECTIONS,
    TREE_NODES,
)
from trialworks.sources.folders import new_work_folder


def saved_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved logistic model's margin and probability for every complete new record."""
    models = LINEAR_MODELS.read(spark, folder)
    new_records = NEW_CONNECTIONS.read(spark, folder)
    return score_with_linear_models(
        models, new_records, new_work_folder(spark, "scores")
    )


def alert_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three contributing attributes for each alert from a saved logistic model."""
    models = LinearModels.load(LINEAR_MODELS.read(spark, folder), CONNECTION_SCHEMA)
    history = CONNECTIONS.read(spark, folder)
    new_records = NEW_CONNECTIONS.read(spark, folder)
    return explain_alerts(models, history, new_records, CONNECTION_KEY)


def saved_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved tree's leaf node and prediction for every new record."""
    nodes = TREE_NODES.read(spark, folder)
    new_records = NEW_CONNECTIONS.read(spark, folder)
    return score_with_trees(nodes, new_records, new_work_folder(spark, "scores"))


def saved_tree_node_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class counts and Gini impurity per saved tree node on labelled historical records."""
    tree_models = TreeModels.load(TREE_NODES.read(spark, folder), CONNECTION_SCHEMA)
    return node_traffic(tree_models, CONNECTIONS.read(spark, folder))


def saved_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all saved logistic and tree models by accuracy on labelled historical records."""
    linear_models = LinearModels.load(
        LINEAR_MODELS.read(spark, folder), CONNECTION_SCHEMA
    )
    tree_models = TreeModels.load(TREE_NODES.read(spark, folder), CONNECTION_SCHEMA)
    return build_leaderboard(
        linear_models, tree_models, CONNECTIONS.read(spark, folder)
    )


def retrained_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank retrained and saved models on labelled new records to check if retraining helps."""
    input_tables = (CONNECTIONS, NEW_CONNECTIONS, LINEAR_MODELS, TREE_NODES)
    paths = [table.path_in(folder) for table in input_tables]
    return run_retraining(spark, *paths, new_work_folder(spark, "retraining"))
