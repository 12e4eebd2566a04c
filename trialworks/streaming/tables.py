"""Sink tables that streaming queries maintain in their output directory.

Any Spark session can read a table while its query is running:
``METRICS.open(spark, output_dir).read()``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from trialworks.functions.numbers import is_finite
from trialworks.operators.merge_rules import sum_counts, append_only, keep_latest
from trialworks.sources.catalog import REPORT_LINES, RUN_METRICS_LOG
from trialworks.sources.versioned import MergeRule, VersionedTable
from trialworks.vocabulary import (
    QUALITY_METRICS,
    RESULT_KEY,
    RUN_KEY,
    SERIES_KEY,
    SPLIT_KEY,
)

_SPLIT_COLUMNS = "experiment_id long, trial long, model string, split string"
_SERIES_COLUMNS = "experiment_id long, model string, metric string"
_SUMMARY_COLUMNS = (
    "n_trials long, min_value double, max_value double, mean double, std double"
)


@dataclass(frozen=True)
class SinkTable:
    name: str
    columns: str
    merge: MergeRule
    divided_by: str = "experiment_id"
    visible: str = "true"
    changes_per_compaction: int = VersionedTable.changes_per_compaction

    def open(self, spark: SparkSession, output_dir: str) -> VersionedTable:
        table_options = (
            self.merge,
            self.divided_by,
            self.visible,
            self.changes_per_compaction,
        )
        return VersionedTable(
            spark, f"{output_dir}/{self.name}", self.columns, *table_options
        )


HOURLY_STATS = SinkTable(
    "hourly",
    "model_id long, hour_start timestamp_ntz,"
    " n_records long, n_alarms long, n_labelled long, accuracy double",
    keep_latest(["model_id", "hour_start"]),
    divided_by="model_id",
)

CONFUSION_COUNTS = SinkTable(
    "cells",
    f"{_SPLIT_COLUMNS}, label int, prediction int, n_rows long",
    sum_counts([*SPLIT_KEY, "label", "prediction"]),
)

METRICS = SinkTable(
    "metrics",
    f"{_SPLIT_COLUMNS}, n_rows long, accuracy double,"
    " weighted_precision double, weighted_recall double, weighted_f1 double",
    keep_latest(SPLIT_KEY),
)

# A withdrawal soft-deletes its result. The tombstone is retained but hidden from reads, so
# that a late-arriving older entry cannot restore the result.
RESULTS = SinkTable(
    "results",
    RUN_METRICS_LOG.columns,
    keep_latest(RESULT_KEY, by="entry_id"),
    visible=is_finite("value"),
)

# Append-only rows need no merge on read, so compaction only limits the number of directories.
LINES = SinkTable(
    "lines", REPORT_LINES.columns, append_only(), changes_per_compaction=1000
)

SECTIONS = SinkTable(
    "sections",
    "experiment_id long, trial long, model string, heading_no long, stretch long, "
    + ", ".join(f"{metric} double" for metric in QUALITY_METRICS),
    keep_latest([*RUN_KEY, "heading_no", "stretch"]),
)

BUCKET_SUMMARIES = SinkTable(
    "stretches",
    f"{_SERIES_COLUMNS}, stretch long, {_SUMMARY_COLUMNS}",
    keep_latest([*SERIES_KEY, "stretch"]),
)

SUMMARY = SinkTable(
    "summary",
    f"{_SERIES_COLUMNS}, {_SUMMARY_COLUMNS}",
    keep_latest(SERIES_KEY),
    visible="n_trials > 0",
)
