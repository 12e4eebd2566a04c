"""Summary statistics, significance tests and chart data for logged experiment results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialworks.jobs.reports import run_report_writing
from trialworks.operators import charts, results, significance
from trialworks.operators.z_scores import compute_z_scores
from trialworks.sources.catalog import RUN_METRICS_LOG
from trialworks.sources.folders import new_work_folder
from trialworks.vocabulary import (
    EXPERIMENT_METRIC_KEY,
    QUALITY_METRICS,
    RUN_METRICS,
    TEST_METRICS,
)


def run_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each experiment's text report, with a block per run and a summary per model."""
    log_path = RUN_METRICS_LOG.path_in(folder)
    return run_report_writing(spark, log_path, new_work_folder(spark, "reports"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute min, max, mean and standard deviation per experiment, model and metric."""
    return results.summarize(
        results.get_latest_results(_read_metrics_log(spark, folder))
    )


def metric_means_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mean quality metrics to one row per experiment and model, one column per metric."""
    return results.mean_by_model(_read_latest_runs(spark, folder, QUALITY_METRICS))


def paired_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pair decision tree and logistic regression results by trial and label the winner."""
    return results.with_winner(results.pair_models(_read_metrics_log(spark, folder)))


def paired_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the decision tree and logistic regression with a paired t-test across trials."""
    return significance.t_test(
        results.pair_models(_read_metrics_log(spark, folder)), EXPERIMENT_METRIC_KEY
    )


def corrected_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the corrected resampled t-test, which accounts for overlapping training sets."""
    return significance.corrected_resampled_t_test(
        results.pair_models(_read_metrics_log(spark, folder)), EXPERIMENT_METRIC_KEY
    )


def wilcoxon_signed_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the two models with a Wilcoxon signed-rank test, which does not assume normality."""
    return significance.signed_rank_test(
        results.pair_models(_read_metrics_log(spark, folder)), EXPERIMENT_METRIC_KEY
    )


def metric_z_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the z-score of each test result within its experiment and metric."""
    return compute_z_scores(_read_latest_runs(spark, folder, TEST_METRICS))


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per experiment, model and quality metric."""
    runs = _read_latest_runs(spark, folder, QUALITY_METRICS)
    return charts.box_plot_statistics(results.unpivot_runs(runs, QUALITY_METRICS))


def radar_points(spark: SparkSession, folder: str) -> DataFrame:
    """Build a closed radar chart polygon of mean metrics per experiment, model and split."""
    return charts.radar_polygons(_read_latest_runs(spark, folder, QUALITY_METRICS))


def violin_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute kernel density estimates of each model's test z-scores for violin plots."""
    return charts.z_score_densities(_read_latest_runs(spark, folder, TEST_METRICS))


def train_test_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure overfitting as each model's training metrics minus its test metrics."""
    return results.compute_train_test_gaps(
        _read_latest_runs(spark, folder, QUALITY_METRICS)
    )


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing or incomplete runs to execute when a sweep restarts."""
    return results.find_incomplete_runs(
        results.get_latest_runs(_read_metrics_log(spark, folder), RUN_METRICS)
    )


def _read_metrics_log(spark: SparkSession, folder: str) -> DataFrame:
    return RUN_METRICS_LOG.read(spark, folder)


def _read_latest_runs(
    spark: SparkSession, folder: str, metrics: Sequence[str]
) -> DataFrame:
    return results.get_latest_runs(
        results.filter_metrics(_read_metrics_log(spark, folder), metrics), metrics
    )
