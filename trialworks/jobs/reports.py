"""Jobs that write and analyse text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.operators.charts import (
    box_plot_statistics,
    radar_polygons,
    z_score_densities,
)
from trialworks.operators.report_layout import (
    pivot_mean_z_scores,
    build_report_rows,
    build_report_sections,
    format_report_text,
    format_significance_text,
)
from trialworks.operators.report_parsing import (
    find_faulty_lines,
    parse_results_log,
    parse_runs,
)
from trialworks.operators.results import unpivot_runs, get_latest_runs, pair_models
from trialworks.operators.significance import compare_models
from trialworks.operators.z_scores import compute_mean_z_scores
from trialworks.sources.catalog import RUN_METRICS_LOG
from trialworks.sources.folders import publishing
from trialworks.sources.tables import (
    materialize,
    read_with_same_schema,
    write_table,
    write_tables,
)
from trialworks.sources.text import read_reports, write_reports
from trialworks.vocabulary import (
    EXPERIMENT_METRIC_KEY,
    QUALITY_METRICS,
    RUN_METRICS,
    TEST_METRICS,
)


def run_report_writing(
    spark: SparkSession, log_path: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Write each experiment's latest results as a text file in partition ``experiment_id=<n>``.

    Returns the report lines as caption/value rows.
    """
    with publishing(spark, output, replace=overwrite) as staging:
        runs = get_latest_runs(RUN_METRICS_LOG.read_path(spark, log_path), RUN_METRICS)
        sections = build_report_sections(runs)
        write_reports(format_report_text(sections), staging)
    return build_report_rows(sections)


def run_significance(spark: SparkSession, reports_path: str, output: str) -> DataFrame:
    """Test whether the tree and logistic regression differ significantly, per report and metric.

    Writes the parsed ``values``, the ``findings`` table and ``findings_text`` to ``output``.
    """
    with publishing(spark, output) as staging:
        parsed = parse_results_log(read_reports(spark, reports_path), QUALITY_METRICS)
        metric_values = write_table(parsed, f"{staging}/values")
        pairs = materialize(pair_models(metric_values, order="line_no"))
        findings = write_table(
            compare_models(pairs, EXPERIMENT_METRIC_KEY), f"{staging}/findings"
        )
        format_significance_text(findings).write.text(f"{staging}/findings_text")
    return read_with_same_schema(findings, f"{output}/findings")


def run_z_score_rating(
    spark: SparkSession, reports_path: str, output: str
) -> DataFrame:
    """Compute the mean z-score of each report's models, per test metric and overall.

    Writes the ``means`` table and the rounded, pivoted ``means_by_model`` CSV to ``output``.
    """
    with publishing(spark, output) as staging:
        runs = parse_runs(read_reports(spark, reports_path), TEST_METRICS)
        means = write_table(compute_mean_z_scores(runs), f"{staging}/means")
        means_by_model = pivot_mean_z_scores(means).orderBy("experiment_id", "metric")
        means_by_model.write.csv(f"{staging}/means_by_model", header=True)
    return read_with_same_schema(means, f"{output}/means")


def run_chart_tables(spark: SparkSession, reports_path: str, output: str) -> DataFrame:
    """Write chart data for the reports: ``points``, ``boxes``, ``radars`` and ``violins``.

    Returns the box plot statistics.
    """
    with publishing(spark, output) as staging:
        runs = materialize(
            parse_runs(read_reports(spark, reports_path), QUALITY_METRICS)
        )
        points = unpivot_runs(runs, QUALITY_METRICS)
        box_stats, *_ = write_tables(
            spark,
            staging,
            boxes=box_plot_statistics(points),
            points=points,
            radars=radar_polygons(runs),
            violins=z_score_densities(runs),
        )
    return read_with_same_schema(box_stats, f"{output}/boxes")


def run_validation(spark: SparkSession, reports_path: str, output: str) -> DataFrame:
    """Quarantine the report lines that parsing would silently skip or override."""
    return write_table(find_faulty_lines(read_reports(spark, reports_path)), output)
