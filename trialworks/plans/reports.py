"""Queries that read text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.jobs import reports
from trialworks.jobs.results import run_report_merge
from trialworks.operators import coefficients, report_parsing
from trialworks.sources.catalog import REPORT_LINES, RUN_METRICS_LOG
from trialworks.sources.folders import new_work_folder
from trialworks.sources.text import read_reports
from trialworks.vocabulary import MODEL_STATS, RUN_METRICS


def report_significance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether decision tree and logistic regression differ significantly, per report and metric."""
    return reports.run_significance(
        spark, _report_lines_path(folder), new_work_folder(spark, "significance")
    )


def report_zscore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's mean z-score per report, by test metric and overall."""
    return reports.run_z_score_rating(
        spark, _report_lines_path(folder), new_work_folder(spark, "z-scores")
    )


def report_chart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store each report's box, point, radar and violin plot data and return the box plot statistics."""
    return reports.run_chart_tables(
        spark, _report_lines_path(folder), new_work_folder(spark, "charts")
    )


def report_results_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the values parsed from the reports into the logged results."""
    table_path = new_work_folder(spark, "results")
    return run_report_merge(
        spark, _report_lines_path(folder), table_path, RUN_METRICS_LOG.path_in(folder)
    )


def report_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report lines that parsing would silently skip or override."""
    return reports.run_validation(
        spark, _report_lines_path(folder), new_work_folder(spark, "quarantine")
    )


def report_metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every parseable metric line with the trial and model of its block."""
    return report_parsing.parse_metric_lines(
        _lines(spark, folder), (*RUN_METRICS, *MODEL_STATS)
    )


def report_summary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each report's summary blocks with the underlying runs."""
    return report_parsing.audit_summaries(_lines(spark, folder))


def variant_report_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each variant with its baseline in the reports of the fixed train/test jobs."""
    return report_parsing.compare_variants(_lines(spark, folder))


def report_coefficient_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the reported logistic regression coefficient vectors into rows."""
    return coefficients.parse_coefficients(_lines(spark, folder))


def coefficient_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how consistently logistic regression selects and weights each feature across trials."""
    return coefficients.slot_stability(_lines(spark, folder))


def _report_lines_path(folder: str) -> str:
    return REPORT_LINES.path_in(folder)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_reports(spark, _report_lines_path(folder))
