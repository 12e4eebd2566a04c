"""Reproduce the train/test splits of legacy experiments that used Spark's ``randomSplit``.

These splits depend on column types and input partitioning, so the files are read as they were
originally, using Spark's CSV reader with schema inference. The session also needs the same file
settings and parallelism. New experiments should use ``operators.splits``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trialworks.functions.sql import alias_columns
from trialworks.operators.splits import trial_seeds
from trialworks.schema import LABEL
from trialworks.session import cached
from trialworks.sources.folders import require_path_absent
from trialworks.sources.tables import publish_tables
from trialworks.sources.text import read_schema
from trialworks.vocabulary import SPLITS

SPLIT_WEIGHTS = [0.7, 0.3]


def run_split_replay(
    spark: SparkSession,
    data_path: str,
    schema_path: str,
    output: str,
    seeds: Sequence[int] = trial_seeds(),
) -> DataFrame:
    """Write ``records`` with split assignments; return row counts by trial, split and label."""
    require_path_absent(spark, output)
    column_names = read_schema(spark, schema_path).columns
    records = spark.read.csv(data_path, inferSchema=True)
    records = records.withColumnsRenamed(
        dict(zip(records.columns, column_names, strict=False))
    )
    # The first line determines the column count, so if it is truncated there is no label column.
    label_expr = LABEL if LABEL in records.columns else "string(NULL)"
    with cached(records):
        split_dfs = [
            split_df.selectExpr(f"{seed}L AS trial", f"'{split}' AS split", "*")
            for seed in seeds
            for split, split_df in zip(
                SPLITS, records.randomSplit(SPLIT_WEIGHTS, seed), strict=True
            )
        ]
        (assignments,) = publish_tables(
            spark, output, records=reduce(DataFrame.union, split_dfs)
        )
    return assignments.groupBy("trial", "split", *alias_columns(label=label_expr)).agg(
        *alias_columns(n_rows="count(*)")
    )
