"""Names and schemas of the input Parquet tables.

Explicit schemas avoid schema inference on each read and let a stream start on an empty folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trialworks.schema import CONNECTION_SCHEMA


@dataclass(frozen=True)
class Table:
    name: str
    columns: str

    def path_in(self, folder: str) -> str:
        """Return this table's path under the given folder."""
        return f"{folder.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.read_path(spark, self.path_in(folder))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.columns).parquet(path)


# Labelled historical training data, one row per conn_id.
CONNECTIONS = Table("connections", f"conn_id long, {CONNECTION_SCHEMA.ddl}")

# The live feed. Records may be late, unlabelled or exact duplicates.
NEW_CONNECTIONS = Table(
    "new_connections", f"conn_id long, seen_at timestamp_ntz, {CONNECTION_SCHEMA.ddl}"
)

# Archived text files, one row per line: headerless CSV with its schema file, pre-split train and
# test CSVs without a schema file, and one text report per experiment.
LINE_COLUMNS = "line_id long, file_name string, line string"
CONNECTION_LINES = Table("connection_lines", LINE_COLUMNS)
ATTRIBUTE_LINES = Table("attribute_lines", "line_no long, line string")
TRAIN_LINES = Table("train_lines", "line_id long, line string")
TEST_LINES = Table("test_lines", "line_id long, line string")
REPORT_LINES = Table("report_lines", "experiment_id long, line_no long, line string")

# Saved logistic regression models. A term has a level only if its attribute is categorical.
LINEAR_MODELS = Table(
    "linear_models",
    "model_id long, intercept double,"
    " terms array<struct<attribute: string, level: string, weight: double>>",
)

# Saved decision trees, one row per node. node_id is unique across all trees.
TREE_NODES = Table(
    "tree_nodes",
    "node_id long, model_id long, is_root boolean, attribute string, threshold double,"
    " level string, left_id long, right_id long, n_normal long, n_attack long",
)

# Per-record predictions from experiment runs. probability and raw_score refer to class 1.
PREDICTIONS = Table(
    "predictions",
    "experiment_id long, trial long, model string, split string, conn_id long,"
    " label int, prediction int, probability double, raw_score double",
)

# An append-only change log of results. The entry with the highest entry_id per result is current,
# and a non-finite value is a tombstone that deletes the result.
RUN_METRICS_LOG = Table(
    "run_metrics",
    "experiment_id long, trial long, model string, metric string,"
    " entry_id long, value double, logged_at timestamp_ntz",
)
