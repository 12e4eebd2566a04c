"""Tests for the jobs that write and analyse reports and maintain the results table."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import NAN, assert_rows_equal, write_text
from trialworks.jobs import reports, results
from trialworks.operators import joins
from trialworks.operators.report_parsing import parse_results
from trialworks.operators.results import get_latest_results, filter_metrics
from trialworks.sources.catalog import PREDICTIONS, RUN_METRICS_LOG
from trialworks.sources.tables import create_local_dataframe
from trialworks.sources.text import read_reports, write_reports
from trialworks.vocabulary import RUN_METRICS


@pytest.fixture
def report(tmp_path):
    """Write a synthetic report for experiment 1 in which DT beats LR by 0.1, 0.2 and 0.3."""
    lines = []
    for seed, (logistic_f1, tree_f1) in enumerate([(0.5, 0.6), (0.5, 0.7), (0.6, 0.9)]):
        lines += [f"SEED {seed} - LOGISTIC REGRESSION", f"test_f1: {logistic_f1}", ""]
        lines += [f"SEED {seed} - DECISION TREE", f"test_f1: {tree_f1}", ""]
    return write_text(tmp_path / "reports" / "experiment_id=1" / "report.txt", lines)


def read_text_output(output_dir):
    return "".join(path.read_text() for path in sorted(Path(output_dir).glob("part-*")))


def test_reports_round_trip_logged_results(spark, small_tables, output):
    log_path = RUN_METRICS_LOG.path_in(small_tables)
    reports.run_report_writing(spark, log_path, output)
    with pytest.raises(FileExistsError):
        reports.run_report_writing(spark, log_path, output)
    reports.run_report_writing(spark, log_path, output, overwrite=True)

    logged_df = filter_metrics(
        get_latest_results(RUN_METRICS_LOG.read_path(spark, log_path)), RUN_METRICS
    )
    expected = sorted(logged_df.where("model IN ('LR', 'DT')").collect())
    assert (
        sorted(parse_results(read_reports(spark, output), RUN_METRICS).collect())
        == expected
    )
    assert len(list(Path(output).glob("*/part-*"))) == len(
        {row.experiment_id for row in expected}
    )


@pytest.mark.parametrize("lines_per_task", [5, 100])
def test_report_with_missing_values_is_written_from_one_row_per_section(
    spark, tmp_path, output, monkeypatch, lines_per_task
):
    entries = [
        (1, 9, "DT", "runtime_sec", 1, 2.5),
        (1, 9, "DT", "runtime_sec", 1, 2.5),
        (1, 9, "LR", "test_f1", 2, 0.25),
        (1, None, "LR", "test_f1", 3, 0.75),
        (1, 10, "LR", "test_f1", 4, 0.1),
        (1, 10, "LR", "test_f1", 5, NAN),
        (1, 9, "LR", "train_accuracy", 6, None),
        (1, 9, "LR", None, 7, 0.1),
        (1, 9, None, "test_f1", 8, 0.1),
        (None, 9, "LR", "test_f1", 9, 0.1),
    ]
    log_df = create_local_dataframe(
        spark, [(*entry, None) for entry in entries], RUN_METRICS_LOG.columns
    )
    log_df.write.parquet(log_path := str(tmp_path / "log"))
    row_counts = []

    def write_reports_spy(lines_df, path):
        row_counts.append(lines_df.count())
        write_reports(lines_df, path, lines_per_task)

    monkeypatch.setattr(reports, "write_reports", write_reports_spy)
    report_df = reports.run_report_writing(spark, log_path, output)
    expected = [
        *("", "test_f1: 0.75", ""),
        *("SEED 9 - LOGISTIC REGRESSION", "test_f1: 0.25", ""),
        *("SEED 9 - DECISION TREE", "runtime_sec: 2.5", ""),
        *("LR SUMMARY", "test_f1 - min: 0.25", "test_f1 - max: 0.75"),
        *("test_f1 - avg: 0.5", "test_f1 - std: 0.25", ""),
        *("DT SUMMARY", "runtime_sec - min: 2.5", "runtime_sec - max: 2.5"),
        *("runtime_sec - avg: 2.5", "runtime_sec - std: 0.0", ""),
    ]
    assert read_text_output(f"{output}/experiment_id=1").splitlines() == expected
    formatted_df = report_df.selectExpr(
        "line_no", "concat_ws(': ', caption, string(value))"
    )
    assert_rows_equal(formatted_df, enumerate(expected, start=1))
    assert_rows_equal(report_df.where("caption IS NULL"), [(1, 1, None, None)])
    assert row_counts == [5]


def test_findings_are_written_as_text(spark, report, output):
    reports.run_significance(spark, report, output)
    assert read_text_output(f"{output}/findings_text").splitlines() == [
        "TEST_F1 (experiment 1, 3 pairs)",
        "  DT mean: 0.7333, std: 0.1528",
        "  LR mean: 0.5333, std: 0.0577",
        "  t-statistic: 3.4641, p-value: 0.074180",
        "  Wilcoxon p-value: 0.2500",
        "  Significant: NO",
        "",
    ]
    assert spark.read.parquet(f"{output}/values").count() == 6


def test_mean_z_scores_are_rounded_and_pivoted_by_model(spark, report, output):
    reports.run_z_score_rating(spark, report, output)
    assert read_text_output(f"{output}/means_by_model").splitlines() == [
        "experiment_id,metric,LR,DT",
        "1,overall,-0.7276,0.7276",
        "1,test_f1,-0.7276,0.7276",
    ]


def test_chart_tables_have_closed_radar_polygons_and_normalized_densities(
    spark, report, output
):
    box_stats_df = reports.run_chart_tables(spark, report, output)
    assert_rows_equal(
        box_stats_df.select("model", "median"), [("LR", 0.5), ("DT", 0.7)]
    )
    assert spark.read.parquet(f"{output}/radars").count() == 2 * 6
    for _, curve in spark.read.parquet(f"{output}/violins").toPandas().groupby("model"):
        area = curve.density.sum() * (curve.z.max() - curve.z.min()) / 99
        assert 0.95 < area < 1


def test_reevaluating_an_experiment_replaces_only_its_rows(spark, tmp_path, output):
    def evaluate(name, runs):
        rows = [(*run[:2], "LR", "test", 1, 1, run[2], 0.5, 0.0) for run in runs]
        create_local_dataframe(spark, rows, PREDICTIONS.columns).write.parquet(
            str(tmp_path / name)
        )
        stored_df = results.run_evaluation(spark, str(tmp_path / name), output)
        return stored_df.where("metric = 'test_accuracy'").select(
            "experiment_id", "trial", "value"
        )

    initial_runs = [(1, 1, 1), (1, 2, 1), (2, 1, 1)]
    assert_rows_equal(
        evaluate("first", initial_runs), [(1, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0)]
    )
    assert_rows_equal(evaluate("again", [(1, 1, 0)]), [(1, 1, 0.0), (2, 1, 1.0)])


def test_merge_is_atomic_and_idempotent(spark, report, output, monkeypatch):
    table = results.results_table(spark, output)
    existing_rows = [
        (1, 0, "LR", "test_f1", 0.1, "logged"),
        (2, 0, "LR", "test_f1", 0.2, "logged"),
    ]
    table.replace(create_local_dataframe(spark, existing_rows, table.columns))

    def fail_while_writing(stored_df, _):
        return stored_df.where("assert_true(experiment_id != 1, 'stopped') IS NULL")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(results, "merge_results", fail_while_writing)
        results.run_report_merge(spark, report, output)
    assert_rows_equal(table.read(), existing_rows)

    merged_df = results.run_report_merge(spark, report, output)
    outcomes_df = merged_df.groupBy("outcome").count()
    assert_rows_equal(outcomes_df, [("inserted", 5), ("kept", 1), ("updated", 1)])
    rerun_df = results.run_report_merge(spark, report, output)
    assert_rows_equal(rerun_df.drop("outcome"), merged_df.drop("outcome").collect())


@pytest.mark.parametrize(
    ("max_broadcast", "n_changes", "written"),
    [(1, 16, [(1,)]), (0, 16, [(1,), (2,)]), (1, 0, [(1,), (2,)])],
    ids=["few reports", "many reports", "compaction due"],
)
def test_small_merge_writes_only_reported_experiments(
    spark, report, output, monkeypatch, max_broadcast, n_changes, written
):
    table = replace(
        results.results_table(spark, output), changes_per_compaction=n_changes
    )
    existing_rows = [
        (1, 0, "LR", "test_f1", 0.1, "logged"),
        (2, 0, "LR", "test_f1", 0.2, "inserted"),
    ]
    table.replace(create_local_dataframe(spark, existing_rows, table.columns))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(results, "results_table", lambda *_: table)

    outcomes_df = (
        results.run_report_merge(spark, report, output).groupBy("outcome").count()
    )
    assert_rows_equal(outcomes_df, [("inserted", 5), ("kept", 1), ("updated", 1)])
    second_version_df = spark.read.parquet(f"{output}/*1/*/part=*")
    assert_rows_equal(second_version_df.select("experiment_id").distinct(), written)
