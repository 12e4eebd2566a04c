"""Tests for seed sweeps: restarts, hyperparameter searches, significance tests and timings."""

import math
import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests.support import assert_rows_equal, read_labelled_records, write_text
from trialworks.learning import holdout, selection
from trialworks.learning.classifiers import (
    decision_tree,
    logistic_regression,
    score_examples,
)
from trialworks.learning.data import LabelledRecords
from trialworks.learning.sweep import Sweep
from trialworks.operators.splits import assign_splits
from trialworks.plans import records, training
from trialworks.sources.catalog import CONNECTIONS


@pytest.fixture
def few_records(spark, small_tables):
    return LabelledRecords.of_connections(CONNECTIONS.read(spark, small_tables))


@pytest.fixture(scope="module")
def assert_sizes(spark, tables):
    """Return a helper that checks each run's row counts against the seeded splits."""
    usable_ids = read_labelled_records(tables).conn_id
    splits = records.seeded_splits(spark, tables).toPandas()
    n_test = (
        splits[splits.conn_id.isin(usable_ids) & (splits.split == "test")]
        .groupby("trial")
        .size()
    )

    def check(runs):
        assert set(runs.n_usable) == {len(usable_ids)}
        assert runs.n_test.tolist() == n_test[runs.trial].tolist()

    return check


def test_restart_executes_only_missing_runs(spark, tables, assert_sizes):
    runs = training.seed_sweep_restart(spark, tables).toPandas()
    sorted_runs = runs.sort_values(["trial", "model"], ascending=[True, False])
    assert sorted_runs.attempt.tolist() == [1] * 7 + [2] * 13
    assert_sizes(runs)
    assert runs.test_accuracy.min() > 0.88


def test_sweep_retries_partial_write_and_is_idempotent_once_complete(
    few_records, output
):
    sweep = Sweep(few_records, "conn_id", {"DT": decision_tree(2)}, [1, 2], output)
    sweep.run(max_runs=1)
    # Simulate the partial staging output left by a process killed mid-write.
    write_text(Path(output, "_staging-run_2_DT-0", "run.json"), ['{"trial": 2, "mod'])
    assert sweep.pending() == [(2, "DT")]
    sweep.run()
    mtimes = {path: path.stat().st_mtime_ns for path in Path(output).rglob("*")}
    sweep.run()
    assert mtimes == {path: path.stat().st_mtime_ns for path in Path(output).rglob("*")}
    assert_rows_equal(sweep.runs().select("trial", "attempt"), [(1, 1), (2, 2)])

    other_records = replace(
        few_records, records=few_records.records.where("duration = 0")
    )
    with pytest.raises(ValueError, match="were made from"):
        replace(sweep, data=other_records, seeds=[1, 2, 3]).run()


def test_completed_sweep_rejects_changed_data_or_hyperparameters(few_records, output):
    sweep = Sweep(few_records, "conn_id", {"DT": decision_tree(2)}, [1], output).run()
    repartitioned = replace(few_records, records=few_records.records.repartition(3))
    replace(sweep, data=repartitioned, learners={"DT": decision_tree(2)}).run()

    relabelled_df = few_records.records.replace("normal", "attack", "label")
    with pytest.raises(ValueError, match="other records"):
        replace(sweep, data=replace(few_records, records=relabelled_df)).run()
    with pytest.raises(ValueError, match="maxDepth=2"):
        replace(sweep, learners={"DT": decision_tree(3)}).run()


def test_small_training_set_does_not_coalesce_test_set(few_records, monkeypatch):
    n_partitions = []

    def score_spy(model, examples, keep):
        n_partitions.append(examples.rdd.getNumPartitions())
        return score_examples(model, examples, keep)

    monkeypatch.setattr(holdout, "score_examples", score_spy)
    test_df = few_records.records.repartition(6)
    holdout.fit_and_evaluate(few_records, {"DT": decision_tree(1)}, test_df)
    assert n_partitions == [1, 6]


def test_no_data_leakage_from_test_split(few_records, tmp_path):
    spark = few_records.spark
    splits_df = assign_splits(few_records.records, "conn_id", [1]).drop("trial")
    test_ids = [row.conn_id for row in splits_df.where("split = 'test'").collect()]
    rows = few_records.records.toPandas()
    corrupted = rows.copy()
    corrupted.loc[rows.conn_id.isin(test_ids), ["service", "count", "label"]] = [
        "new",
        1e6,
        "attack",
    ]
    runs = []
    for name, variant in {"clean": rows, "spoiled": corrupted}.items():
        df = spark.createDataFrame(variant, few_records.records.schema).coalesce(1)
        learners = {"LR": logistic_regression(0.1)}
        data = replace(few_records, records=df)
        sweep = Sweep(data, "conn_id", learners, [1], str(tmp_path / name))
        runs.append(sweep.run().runs().first())
    assert runs[0].model_coefficients == runs[1].model_coefficients
    assert runs[0].test_accuracy != runs[1].test_accuracy


def test_winner_matches_paired_t_test_on_accuracies(spark, tables, assert_sizes):
    trials = training.sweep_model_verdict(spark, tables).toPandas()
    assert_sizes(trials)
    assert trials[["lr_accuracy", "dt_accuracy"]].min(axis=None) > 0.88
    diffs = trials.dt_accuracy - trials.lr_accuracy
    t_stat = diffs.mean() / diffs.std() * math.sqrt(10)
    # Two-sided 5% critical value of Student's t distribution with nine degrees of freedom.
    is_significant = abs(t_stat) > 2.2622
    assert trials.t_stat.tolist() == pytest.approx([t_stat] * 10)
    assert set(trials.t_p < 0.05) == {is_significant}
    assert set(trials.winner) == {
        ("DT" if t_stat > 0 else "LR") if is_significant else "NONE"
    }


def test_larger_penalty_yields_fewer_nonzero_coefficients(spark, tables, assert_sizes):
    runs = training.logistic_penalty_search(spark, tables).toPandas()
    assert_sizes(runs)
    means = runs.groupby(["candidate", "penalty"]).mean()
    assert means.index.tolist() == [(1, 0.001), (2, 0.01), (3, 0.1)] and len(runs) == 9
    assert means.n_nonzero.diff().max() < 0
    assert (
        means.is_best.tolist()
        == (means.test_roc_auc == means.test_roc_auc.max()).tolist()
    )
    assert means.test_roc_auc.max() > 0.9


def test_train_accuracy_increases_with_tree_depth(spark, tables, assert_sizes):
    runs = training.tree_depth_search(spark, tables).toPandas().sort_values("max_depth")
    assert_sizes(runs)
    assert (
        runs.groupby("trial").train_accuracy.is_monotonic_increasing.all()
        and len(runs) == 9
    )
    assert all(runs.tree_depth <= runs.max_depth) and all(runs.num_nodes % 2 == 1)
    means = runs.groupby("max_depth").mean()
    assert (
        means.is_best.tolist() == (means.index == means.test_accuracy.idxmax()).tolist()
    )
    assert means.test_accuracy.max() > 0.9


def test_mark_best_applies_tie_breaker(spark):
    rows = [(depth, trial, 0.1 * trial) for depth in (2, 5) for trial in (1, 2, 3)] + [
        (9, 1, None)
    ]
    runs_df = spark.createDataFrame(rows, "depth int, trial int, accuracy double")
    marked_df = selection.mark_best(runs_df, "depth", "accuracy", on_ties="depth DESC")
    assert_rows_equal(marked_df.where("is_best").select("depth"), [(5,)] * 3)


def test_steady_state_timings_exclude_warm_up_trial(few_records):
    timings = selection.compare_speed(few_records, "conn_id", [1, 2]).toPandas()
    steady = timings[~timings.is_warm_up]
    assert steady.trial.tolist() == [2, 2] and len(timings) == 4
    assert steady.steady_fit_sec.tolist() == steady.fit_sec.tolist()
    assert (
        steady.fit_slowdown.tolist() == (steady.fit_sec / steady.fit_sec.min()).tolist()
    )
    assert timings[["encode_sec", "fit_sec", "score_sec"]].min(axis=None) > 0


def test_fits_preserve_input_partitions_and_run_sequentially(
    few_records, output, monkeypatch
):
    original_fit = DecisionTreeClassifier.fit
    calls = []

    def fit_spy(learner, examples):
        calls.append((examples.rdd.getNumPartitions(), threading.current_thread()))
        return original_fit(learner, examples)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", fit_spy)
    data = replace(few_records, records=few_records.records.repartition(16))
    learners = {"shallow": decision_tree(1), "deeper": decision_tree(2)}
    Sweep(data, "conn_id", learners, [1], output).run()
    holdout.fit_and_evaluate(data, learners)
    assert calls == [(16, threading.current_thread())] * 4


def test_tree_scores_are_aggregated_by_leaf_split_and_label(few_records, output):
    sweep = Sweep(
        few_records, "conn_id", {"DT": decision_tree(2)}, [1], output, keep_scores=True
    )
    counts = [row.n_rows for row in sweep.run().scores().collect()]
    assert len(counts) <= 4 * 2 * 2 and sum(counts) == few_records.records.count()


@pytest.mark.parametrize("limit", ["max_levels", "max_level_bytes"])
def test_encoding_rejects_levels_over_cardinality_or_size_limit(few_records, limit):
    with pytest.raises(ValueError, match="too much for a model"):
        replace(few_records, **{limit: 20}).learn_encoding()


def test_learning_curve_increases_train_fraction_with_fixed_test_split(
    spark, tables, assert_sizes
):
    runs = training.learning_curve_job(spark, tables).toPandas()
    assert_sizes(runs.assign(trial=296))
    expected = 0.007 * runs.percent * runs.n_usable
    assert len(runs) == 8 and all(
        abs(runs.n_train - expected) < 2.5 * runs.n_usable**0.5
    )
    assert all((runs.n_train + runs.n_test == runs.n_usable) == (runs.percent == 100))
    assert runs[runs.n_train > 2000].iloc[:, -3:].min(axis=None) > 0.88
