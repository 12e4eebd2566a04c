"""Streaming jobs that incrementally update experiment result tables.

The tables themselves hold all state. Each micro-batch is reduced to a change set and committed
under its batch ID, so neither arrival order nor batch replays affect the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from trialworks.operators.confusion import confusion_cells, weighted_metrics
from trialworks.operators.joins import build_broadcast_key_filter
from trialworks.sources.catalog import PREDICTIONS, RUN_METRICS_LOG
from trialworks.sources.versioned import VersionedTable, collect_partition_ids
from trialworks.streaming import tables
from trialworks.streaming.runner import Stream
from trialworks.vocabulary import SPLIT_KEY


def track_metrics(stream: Stream) -> DataFrame:
    """Maintain ``metrics``: accuracy and weighted metrics per run and split, as predictions arrive.

    Each batch adds its counts to the stored confusion matrix ``cells``. Metrics are recomputed
    only for the experiments in that batch.
    """
    cells = stream.table(tables.CONFUSION_COUNTS)
    metrics = stream.table(tables.METRICS)

    def process_batch(predictions: DataFrame, batch_id: int) -> None:
        cells.apply(confusion_cells(predictions, SPLIT_KEY), batch_id)
        read_affected = make_pruned_reader(predictions, batch_id)
        metrics.apply(weighted_metrics(read_affected(cells), SPLIT_KEY), batch_id)

    stream.for_each_batch(stream.rows(PREDICTIONS), process_batch)
    return metrics.read()


def track_results(stream: Stream) -> DataFrame:
    """Maintain ``results`` by applying change log entries as inserts, updates and deletes."""
    results = stream.table(tables.RESULTS)

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        results.apply(results.merge(entries), batch_id)

    stream.for_each_batch(stream.rows(RUN_METRICS_LOG), process_batch)
    return results.read()


def make_pruned_reader(
    batch_df: DataFrame, batch_id: int
) -> Callable[[VersionedTable], DataFrame]:
    """Return a function that reads a table's rows for the batch's experiments, pruning partitions.

    With too many IDs to broadcast, it falls back to a range filter; the extra rows are harmless.
    """
    if batch_id == 0:
        return VersionedTable.read
    partitions = collect_partition_ids(batch_df, "experiment_id")
    if (
        key_filter := build_broadcast_key_filter(batch_df, "experiment_id")
    ) is not None:
        return lambda table: key_filter(table.read(partitions))
    min_id, max_id = batch_df.selectExpr(
        "min(experiment_id)", "max(experiment_id)"
    ).first()
    return lambda table: table.read(partitions).filter(
        f"experiment_id BETWEEN {min_id} AND {max_id}"
    )
