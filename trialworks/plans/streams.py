"""Queries that run a streaming job over all available data in a table and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.sources.catalog import (
    ATTRIBUTE_LINES,
    CONNECTION_LINES,
    CONNECTIONS,
    LINEAR_MODELS,
    NEW_CONNECTIONS,
    PREDICTIONS,
    REPORT_LINES,
    RUN_METRICS_LOG,
    TREE_NODES,
    Table,
)
from trialworks.sources.folders import new_work_folder
from trialworks.streaming import connections, experiments, reports
from trialworks.streaming.runner import Stream


def stream_connection_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of raw lines and return accepted and quarantined line counts per file."""
    stream = _create_stream(spark, folder, CONNECTION_LINES)
    return connections.ingest_lines(stream, ATTRIBUTE_LINES.path_in(folder))


def stream_logistic_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever a saved logistic model classifies an incoming record as an attack."""
    stream = _create_stream(spark, folder, NEW_CONNECTIONS)
    return connections.raise_alerts(stream, LINEAR_MODELS.path_in(folder))


def stream_tree_hourly_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved tree's hourly alarm count and accuracy on the connection stream."""
    stream = _create_stream(spark, folder, NEW_CONNECTIONS)
    return connections.watch_trees(stream, TREE_NODES.path_in(folder))


def stream_fitted_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the connection stream with a decision tree trained on historical records."""
    stream = _create_stream(spark, folder, NEW_CONNECTIONS)
    return connections.score_with_own_tree(stream, CONNECTIONS.path_in(folder))


def stream_running_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Update each run's accuracy and weighted metrics as predictions arrive."""
    return experiments.track_metrics(_create_stream(spark, folder, PREDICTIONS))


def stream_results_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert log entries into the latest results, handling updates, retractions and late data."""
    return experiments.track_results(_create_stream(spark, folder, RUN_METRICS_LOG))


def stream_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Update each model's metric summary as report lines arrive."""
    return reports.track_report_summaries(_create_stream(spark, folder, REPORT_LINES))


def _create_stream(spark: SparkSession, folder: str, table: Table) -> Stream:
    return Stream(spark, table.path_in(folder), new_work_folder(spark, "stream"))
