"""Streaming jobs for connection records: ingestion, alerting, scoring and accuracy monitoring.

Redelivered records are deduplicated no matter how late they arrive. Scoring happens before
deduplication, so only a few columns are shuffled and only IDs are kept in state.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from trialworks.functions.sql import alias_columns
from trialworks.jobs.ingest import RecordStore
from trialworks.jobs.scoring import train_and_save
from trialworks.learning.classifiers import decision_tree, score_records
from trialworks.operators.csv_lines import LineLayout
from trialworks.operators.records import deduplicate
from trialworks.operators.saved_models import LinearModels, TreeModels
from trialworks.schema import ATTACK, CONNECTION_KEY, CONNECTION_SCHEMA, LABEL, NORMAL
from trialworks.sources.catalog import (
    CONNECTIONS,
    LINEAR_MODELS,
    NEW_CONNECTIONS,
    TREE_NODES,
)
from trialworks.sources.folders import exists
from trialworks.sources.text import read_schema
from trialworks.streaming.runner import Stream
from trialworks.streaming.tables import HOURLY_STATS
from trialworks.vocabulary import TREE


def ingest_lines(stream: Stream, schema_path: str) -> DataFrame:
    """Ingest CSV lines into a record store, one load per batch, and return per-file counts."""
    layout = LineLayout(read_schema(stream.spark, schema_path))
    store = RecordStore(stream.spark, stream.output)
    stream.for_each_batch(
        stream.lines(), lambda df, batch_id: store.load(df, layout, batch_id)
    )
    return store.tally()


def raise_alerts(stream: Stream, models_path: str) -> DataFrame:
    """Append one row to ``alerts`` per saved logistic model and record it flags as an attack."""
    models_df = LINEAR_MODELS.read_path(stream.spark, models_path)
    models = LinearModels.load(models_df, CONNECTION_SCHEMA)
    alerts = models.alerts(
        stream.rows(NEW_CONNECTIONS), CONNECTION_KEY, ["seen_at", "service"]
    )
    return stream.append(alerts, "alerts")


def watch_trees(stream: Stream, nodes_path: str) -> DataFrame:
    """Maintain ``hourly``: each saved tree's alarm count and accuracy per tumbling hour window."""
    trees = TreeModels.load(
        TREE_NODES.read_path(stream.spark, nodes_path), CONNECTION_SCHEMA
    )
    timestamped_df = stream.rows(NEW_CONNECTIONS).filter("seen_at IS NOT NULL")
    is_correct = f"CASE {LABEL} WHEN '{ATTACK}' THEN prediction WHEN '{NORMAL}' THEN 1 - prediction END"
    aggregations = alias_columns(
        n_records="count(*)",
        n_alarms="sum(prediction)",
        n_labelled=f"count({is_correct})",
        accuracy=f"avg({is_correct})",
    )
    hourly_stats = (
        trees.score(timestamped_df, CONNECTION_KEY, ["seen_at", LABEL])
        .selectExpr("*", "window(seen_at, '1 hour').start AS hour_start")
        .groupBy("model_id", "hour_start")
        .agg(*aggregations)
    )
    table = stream.table(HOURLY_STATS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply(batch_df, batch_id):
            # The batch is already committed, but must still be computed to advance Spark's state.
            batch_df.write.format("noop").mode("append").save()

    stream.for_each_batch(hourly_stats, process_batch)
    return table.read()


def score_with_own_tree(stream: Stream, history_path: str) -> DataFrame:
    """Score records with a decision tree trained on historical data and append to ``scores``.

    The model is saved to the output folder before the stream starts and is reused on restart.
    """
    models_path = f"{stream.output}/models"
    if exists(stream.spark, models_path):
        pipeline = PipelineModel.load(f"{models_path}/{TREE}")
    else:
        history = CONNECTIONS.read_path(stream.spark, history_path)
        pipeline = train_and_save(history, {TREE: decision_tree()}, models_path)[TREE]
    keep_cols = [CONNECTION_KEY, "seen_at", LABEL]
    scores = score_records(pipeline, stream.rows(NEW_CONNECTIONS), keep_cols).drop(
        "raw_score"
    )
    return stream.append(deduplicate(scores, CONNECTION_KEY), "scores")
