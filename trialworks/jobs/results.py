"""Jobs that maintain the results table by evaluating scored records and merging in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.operators.evaluation import unpivot_metrics, evaluate
from trialworks.operators.joins import build_broadcast_key_filter
from trialworks.operators.merge_rules import replace_groups
from trialworks.operators.report_parsing import parse_results
from trialworks.operators.results import get_latest_results, merge_results
from trialworks.sources.catalog import PREDICTIONS, RUN_METRICS_LOG
from trialworks.sources.text import read_reports
from trialworks.sources.versioned import VERSION, VersionedTable, collect_partition_ids
from trialworks.vocabulary import (
    MODEL_STATS,
    RESULT_KEY,
    RUN_KEY,
    RUN_METRICS,
    SPLIT_KEY,
)

# ``outcome`` records how a row was last written: evaluated, logged, or a merge outcome.
RESULT_COLUMNS = "experiment_id long, trial long, model string, metric string, value double, outcome string"


def results_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned results table, in which updates replace whole experiments."""
    merge_rule = replace_groups(["experiment_id"], spread_by="trial")
    return VersionedTable(
        spark, path, RESULT_COLUMNS, merge_rule, divided_by="experiment_id"
    )


def run_evaluation(
    spark: SparkSession, predictions_path: str, table_path: str
) -> DataFrame:
    """Evaluate scored records, write the metrics to the results table and return all results.

    Rows of re-evaluated experiments are replaced; other experiments are unchanged.
    """
    table = results_table(spark, table_path)
    evaluation = evaluate(PREDICTIONS.read_path(spark, predictions_path), SPLIT_KEY)
    table.apply(
        unpivot_metrics(evaluation, RUN_KEY).selectExpr("*", "'evaluated' AS outcome")
    )
    return table.read().drop("outcome")


def run_report_merge(
    spark: SparkSession, reports_path: str, table_path: str, log_path: str | None = None
) -> DataFrame:
    """Merge values parsed from text reports into the results table, and return the table.

    If the table doesn't exist, it is bootstrapped from the results log at ``log_path``. Only
    the reported experiments are rewritten, or their whole partitions if there are very many.
    The merge commits as one new version, so an interruption leaves the old or the new table.
    """
    table = results_table(spark, table_path)
    if log_path is not None and not table.exists():
        logged_results = get_latest_results(RUN_METRICS_LOG.read_path(spark, log_path))
        table.replace(logged_results.selectExpr("*", "'logged' AS outcome"))
    lines = read_reports(spark, reports_path)
    version = table.next_version()
    existing_results = table.read(collect_partition_ids(lines, "experiment_id"))
    reported_results = parse_results(lines, (*RUN_METRICS, *MODEL_STATS))
    if (
        experiment_filter := build_broadcast_key_filter(lines, "experiment_id")
    ) is not None:
        existing_results = experiment_filter(existing_results)
    table.apply(merge_results(existing_results, reported_results))
    outcome_expr = f"if({VERSION} = {version}, outcome, 'kept') AS outcome"
    return table.read_with_versions().selectExpr(*RESULT_KEY, "value", outcome_expr)
