"""Test queries on small synthetic inputs against hand-calculated results."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import NAN, assert_rows_equal
from trialworks.plans import predictions, records, reports, results
from trialworks.vocabulary import RUN_METRICS


@pytest.fixture
def given(small_tables, tmp_path):
    """Return a helper that writes rows and constants to a table; unset non-ID columns are null."""

    def write(table, columns, rows, **constants):
        row_dicts = [
            {
                "experiment_id": 1,
                "trial": 1,
                "entry_id": row_id,
                "line_no": row_id,
                "conn_id": row_id,
            }
            | constants
            | dict(zip(columns.split(), row, strict=True))
            for row_id, row in enumerate(rows, start=1)
        ]
        schema = pq.read_schema(f"{small_tables}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), tmp_path / f"{table}.parquet"
        )
        return str(tmp_path)

    return write


def make_log_with_differences(given, diffs_by_metric):
    """Write a results log with the given per-trial differences (DT minus LR) for each metric."""
    rows = [
        (trial, model, metric, value)
        for metric, diffs in diffs_by_metric.items()
        for trial, diff in enumerate(diffs)
        for model, value in (("LR", 10.0), ("DT", 10.0 + diff))
    ]
    return given("run_metrics", "trial model metric value", rows)


def make_report(given, *lines):
    return given("report_lines", "line", zip(lines))


def test_f1_tie_selects_higher_threshold(spark, given):
    train = [(1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6), (1, NAN), (None, 0.95)]
    rows = [("LR", "train", *row) for row in train]
    rows += [("LR", "test", *row) for row in [(1, 0.9), (0, 0.95), (1, 0.5)]]
    rows += [
        ("DT", "train", 1, 0.5),
        ("DT", "train", 0, 0.5),
        ("other", "train", 0, 0.5),
    ]
    folder = given("predictions", "model split label probability", rows)
    expected = [(1, 1, "LR", 0.9, 2 / 3, 0.5), (1, 1, "DT", 0.5, 2 / 3, None)]
    assert_rows_equal(predictions.best_f1_threshold(spark, folder), expected)


def test_comparison_uses_only_records_scored_by_both_models(spark, given):
    pairs = [(1, 1), (1, 1), (0, 0), (1, 0), *[(0, 1)] * 5, (None, 1)]
    rows = [
        (conn_id, *run)
        for conn_id, pair in enumerate(pairs)
        for run in zip(("LR", "DT"), pair)
    ]
    rows += [rows[0], (99, "LR", 1)]
    folder = given(
        "predictions", "conn_id model prediction", rows, split="test", label=1
    )
    assert_rows_equal(
        predictions.model_disagreement(spark, folder), [(1, 1, 9, 2, 1, 5, 1, 6 / 9)]
    )
    # Six discordant pairs have 64 outcomes; in 7 of them, a given model is correct at most once.
    assert_rows_equal(
        predictions.mcnemar_test(spark, folder).select("p_value"), [(2 * 7 / 64,)]
    )


def test_probability_of_one_falls_into_last_bin(spark, given):
    rows = [(1, 1.0), (0, 0.9), (0, 0.1), (None, 0.1), (1, NAN), (1, None)]
    folder = given("predictions", "label probability", rows, split="test", model="LR")
    expected = [(1, "LR", 9, 2, 0.95, 0.5, 0.405), (1, "LR", 1, 1, 0.1, 0.0, 0.01)]
    assert_rows_equal(predictions.probability_calibration(spark, folder), expected)


def test_misclassifications_are_aggregated_by_service_and_record(spark, given):
    given(
        "connections",
        "service label",
        [("web", "normal"), ("Web", "attack"), (None, None)],
    )
    rows = [
        (1, 1, 0, 1),
        (1, 1, 0, 1),
        (2, 1, 0, 0),
        (1, 2, 1, 0),
        (1, 3, 1, 1),
        (1, 9, 1, 0),
    ]
    rows += [(2, 2, None, 0)]
    folder = given(
        "predictions", "trial conn_id label prediction", rows, split="test", model="DT"
    )
    assert_rows_equal(
        predictions.errors_by_service(spark, folder).drop("model"),
        [("web", 3, 2, 0, 2 / 3), ("Web", 1, 0, 1, 1.0), (None, 2, 0, 1, 0.5)],
    )
    assert_rows_equal(
        predictions.most_misclassified_records(spark, folder).drop("model"),
        [
            (1, 2, 1, 1, "Web", "attack"),
            (2, 9, 1, 1, None, None),
            (3, 1, 2, 1, "web", "normal"),
        ],
    )


def test_split_audit_requires_disjoint_nonempty_train_and_test_sets(spark, given):
    leaking = [
        (1, "train", 1, 1),
        (1, "train", 1, 1),
        (1, "train", 2, 0),
        (1, "test", 1, 1),
    ]
    others = [(2, "train", 1, 1), (2, "test", 2, None), (3, "test", 1, 0)]
    folder = given(
        "predictions", "trial split conn_id label", leaking + others, model="LR"
    )
    assert_rows_equal(
        predictions.split_audit(spark, folder).drop("experiment_id", "model"),
        [
            (1, 2, 1, 1, 2 / 3, 0.5, 1.0, False),
            (2, 1, 1, 0, 0.5, 1.0, None, True),
            (3, 0, 1, 0, 0.0, None, 0.0, False),
        ],
    )


def test_corrected_t_test_adds_test_train_ratio_to_variance_factor(spark, given):
    result_df = results.corrected_t_test(
        spark, make_log_with_differences(given, {"test_f1": [1, 2, 3, NAN]})
    )
    t_uncorrected = 2 / math.sqrt(1 / 3)
    t_corrected = 2 / math.sqrt(1 / 3 + 3 / 7)
    # With two degrees of freedom, p = 1 - t / sqrt(2 + t * t).
    p_uncorrected, p_corrected = (
        1 - t / math.sqrt(2 + t * t) for t in (t_uncorrected, t_corrected)
    )
    assert_rows_equal(
        result_df.select("n_pairs", "uncorrected_p", "t_stat", "p_value"),
        [(3, p_uncorrected, t_corrected, p_corrected)],
    )


def test_wilcoxon_assigns_average_rank_to_ties(spark, given):
    diffs = {"test_f1": [1, -1, 2, 2, 2, 0], "train_f1": [1, -2, 3], "test_recall": [0]}
    # The ranks are 1.5, 1.5, 4, 4, 4. The rank sum has mean 7.5 and variance 13.75 - (6 + 24) / 48.
    normal_p = math.erfc(6 / math.sqrt(2 * 13.125))
    assert_rows_equal(
        results.wilcoxon_signed_rank(spark, make_log_with_differences(given, diffs)),
        [
            (1, "test_f1", 6, 5, 13.5, 1.5, False, normal_p),
            (1, "train_f1", 3, 3, 4.0, 2.0, True, 2 * 3 / 8),
            (1, "test_recall", 1, 0, 0.0, 0.0, False, None),
        ],
    )


def test_unfinished_runs_reports_retracted_metrics_and_missing_runs(spark, given):
    runs = [(trial, model) for trial in range(5, 15) for model in ("LR", "DT")][:-1]
    rows = [(*run, metric, 0.5) for run in runs for metric in RUN_METRICS]
    rows += [
        (6, "LR", "test_f1", NAN),
        (6, "LR", "runtime_sec", None),
        (40, "DT", "other", 3.0),
    ]
    folder = given("run_metrics", "trial model metric value", rows)
    missing_metrics = sorted(RUN_METRICS)
    missing_runs = [(14, "DT"), (40, "LR"), (40, "DT")]
    expected = [(*run, 11, ",".join(missing_metrics), "absent") for run in missing_runs]
    expected += [(6, "LR", 2, "runtime_sec,test_f1", "incomplete")]
    assert_rows_equal(
        results.unfinished_runs(spark, folder).drop("experiment_id"), expected
    )


def test_train_test_gap_requires_both_metrics_from_same_run(spark, given):
    f1_pairs = [(1.0, 0.5), (0.5, 0.75), (0.5, 0.5), (0.9, NAN)]
    metrics = ("train_f1", "test_f1")
    rows = [
        (trial, *entry)
        for trial, pair in enumerate(f1_pairs)
        for entry in zip(metrics, pair)
    ]
    folder = given(
        "run_metrics", "trial metric value", [*rows, (0, "test_f1", 0.0)], model="DT"
    )
    assert_rows_equal(
        results.train_test_gap(spark, folder), [(1, "DT", "f1", 3, 1, 0.25, 1.0)]
    )


def test_report_validation_lists_invalid_and_superseded_lines(spark, given):
    folder = make_report(
        given,
        *[
            "test_f1: 0.1",
            "SEED 1 - DECISION TREE",
            "test_f1: 0.2",
            "SEED x",
            "test_f1: 0.3: ok",
        ],
        *[
            "test_f1: 0,4",
            "TEST_F1: n/a",
            "SEED 1 - LOGISTIC REGRESSION",
            "test_f1: 0.5",
        ],
    )
    errors_df = reports.report_validation(spark, folder).select("line_no", "reason")
    assert_rows_equal(
        errors_df, [(3, "superseded"), (4, "bad_heading"), (6, "bad_value")]
    )


def test_variants_are_compared_with_their_baseline(spark, given):
    folder = make_report(
        given,
        *["BASELINE", "test_acc: 0.5", "runtime: 2", "", "test_acc: 0.9"],
        *["PCA", "test_acc: 0.1", "test_acc: 0.75", "NORMALISED", "test_acc: n/a"],
        *["DECISION TREE RESULTS", "test_accuracy: 0.75", "test_roc_auc: 0.6"],
    )
    assert_rows_equal(
        reports.variant_report_comparison(spark, folder).drop("experiment_id"),
        [
            ("BASELINE", 0.5, None, 2.0, 0.0, False),
            ("PCA", 0.75, None, None, 0.25, True),
            ("NORMALISED", None, None, None, None, False),
            ("DECISION TREE RESULTS", 0.75, 0.6, None, 0.25, True),
        ],
    )


def test_omitted_sparse_coefficients_count_as_zero(spark, given):
    vectors = [
        "(3,[0,2],[1.0,0.0])",
        "(3,[0],[-4.0])",
        "(3,[],[])",
        "(2,[1],[5])",
        "(3,[0,1],[1])",
    ]
    folder = make_report(
        given, *[f"model_coefficients: {vector}" for vector in vectors]
    )
    expected = [
        (1, 3, 0, 3, 1, 1, -1.0, math.sqrt(14 / 3)),
        (1, 2, 1, 1, 1, 0, 5.0, 0.0),
    ]
    assert_rows_equal(reports.coefficient_stability(spark, folder), expected)


def test_unseen_level_counts_exclude_duplicates(spark, given):
    given("connections", "service", [("web",)])
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    rows = [
        (1, "Web", "attack", late),
        (1, "Web", "attack", late),
        (2, "Web", None, early),
    ]
    rows += [
        (3, "web", "attack", early),
        (4, None, "attack", early),
        (5, "web ", "normal", None),
    ]
    folder = given("new_connections", "conn_id service label seen_at", rows)
    expected = [
        ("service", "Web", 2, 1, 0.4, early),
        ("service", "web ", 1, 0, 0.2, None),
    ]
    assert_rows_equal(records.unseen_level_audit(spark, folder), expected)
