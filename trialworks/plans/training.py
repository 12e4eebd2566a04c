"""Queries that train, inspect and evaluate models."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from trialworks.jobs.holdout import run_logistic_variants, run_tree_holdout
from trialworks.jobs.scoring import check_reloaded_models, score_with_pipeline
from trialworks.jobs.seed_sweep import stream_seed_sweep, run_seed_sweep
from trialworks.learning import components, inspection, selection
from trialworks.learning.classifiers import (
    decision_tree,
    logistic_regression,
    standard_learners,
    train,
)
from trialworks.learning.data import LabelledRecords
from trialworks.learning.holdout import fit_and_evaluate
from trialworks.learning.sweep import MAX_CONCURRENT_UNTIMED_FITS, Sweep
from trialworks.operators.records import deduplicate
from trialworks.operators.splits import BASE_SEED, trial_seeds
from trialworks.plans.inputs import csv_paths, train_test_files
from trialworks.schema import CONNECTION_KEY, CONNECTION_SCHEMA
from trialworks.sources.catalog import CONNECTIONS, NEW_CONNECTIONS
from trialworks.sources.folders import new_work_folder
from trialworks.vocabulary import LOGISTIC

PENALTIES = (0.001, 0.01, 0.1)
DEPTHS = (2, 5, 10)
TRAIN_PERCENTAGES = (10, 25, 50, 100)
SEARCH_SEEDS = trial_seeds(n_trials=3)
# Three complete trials plus the fourth trial's logistic run, so the sweep stops mid-trial.
RUNS_BEFORE_RESTART = 7


def seed_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw lines, evaluate both classifiers on ten seeded 70/30 splits and write a report."""
    return run_seed_sweep(
        spark, *csv_paths(folder), new_work_folder(spark, "seed-sweep")
    )


def sweep_console_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seed sweep, print metrics after each trial and return the printed output."""
    return stream_seed_sweep(
        spark, *csv_paths(folder), new_work_folder(spark, "seed-sweep")
    )


def tree_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a decision tree on the training set and evaluate it on the test set."""
    return run_tree_holdout(
        spark, train_test_files(folder), new_work_folder(spark, "tree-holdout")
    )


def logistic_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare logistic regression on raw, unit-normalized and PCA features."""
    return run_logistic_variants(
        spark, train_test_files(folder), new_work_folder(spark, "variants")
    )


def seed_sweep_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a ten-seed sweep partway through, then resume it, skipping the persisted runs."""
    history = _read_training_records(spark, folder)
    store_path = new_work_folder(spark, "sweep")
    sweep = Sweep(
        history, CONNECTION_KEY, standard_learners(), trial_seeds(), store_path
    )
    sweep.run(max_runs=RUNS_BEFORE_RESTART, concurrent_fits=MAX_CONCURRENT_UNTIMED_FITS)
    sweep.run(concurrent_fits=MAX_CONCURRENT_UNTIMED_FITS)
    return sweep.runs().select(
        "trial", "model", "attempt", "n_usable", "n_test", "test_accuracy"
    )


def sweep_model_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both classifiers' accuracy on ten splits and test for a significant difference."""
    return selection.select_best_model(
        _read_training_records(spark, folder), CONNECTION_KEY, trial_seeds()
    )


def logistic_penalty_search(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate three penalties on the same three splits and flag the best by test AUC."""
    history = _read_training_records(spark, folder)
    return selection.search_penalty(history, CONNECTION_KEY, PENALTIES, SEARCH_SEEDS)


def tree_depth_search(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate three max depths on the same three splits; the train/test gap shows overfitting."""
    return selection.search_depth(
        _read_training_records(spark, folder), CONNECTION_KEY, DEPTHS, SEARCH_SEEDS
    )


def learning_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate both classifiers at increasing training set sizes to check if more data helps."""
    history = _read_training_records(spark, folder)
    return selection.learning_curve(
        history, CONNECTION_KEY, TRAIN_PERCENTAGES, BASE_SEED
    )


def fit_time_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Measure both classifiers' training and scoring times in seconds, excluding warm-up."""
    return selection.compare_speed(
        _read_training_records(spark, folder), CONNECTION_KEY, trial_seeds()
    )


def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top five principal axes of the unscaled feature vectors."""
    return components.compute_principal_axes(
        CONNECTIONS.read(spark, folder), CONNECTION_SCHEMA
    )


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each complete record onto the top five principal components."""
    history = CONNECTIONS.read(spark, folder)
    return components.project(history, CONNECTION_KEY, CONNECTION_SCHEMA)


def scaled_pca_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether standardizing before five-component PCA improves results on new records."""
    labelled = LabelledRecords.of_connections(NEW_CONNECTIONS.read(spark, folder))
    test_records = deduplicate(labelled.records, CONNECTION_KEY)
    return selection.compare_scaling(
        _read_training_records(spark, folder), test_records
    )


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nonzero elastic net coefficients by attribute and level."""
    return inspection.coefficient_table(
        spark, _fit(spark, folder, logistic_regression())
    )


def logistic_training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistic regression's objective history and training metrics."""
    runs = fit_and_evaluate(
        _read_training_records(spark, folder), {LOGISTIC: logistic_regression()}
    )
    return inspection.convergence_table(spark, runs[LOGISTIC])


def logistic_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score new records with a logistic regression trained on historical records."""
    scores = _score_new_records(spark, folder, logistic_regression())
    return scores.withColumnRenamed("raw_score", "margin")


def tree_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted tree's nodes with their split conditions and training record counts."""
    nodes = inspection.tree_nodes(spark, _fit(spark, folder, decision_tree()))
    return inspection.node_table(spark, nodes).drop("impurity_fall")


def tree_attribute_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank attributes by their feature importance in the fitted tree."""
    return inspection.importance_table(spark, _fit(spark, folder, decision_tree()))


def tree_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score new records with a decision tree trained on historical records."""
    return _score_new_records(spark, folder, decision_tree())


def model_save_reload_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score new records with both classifiers before saving and after reloading the models."""
    history = CONNECTIONS.read(spark, folder)
    new_records = NEW_CONNECTIONS.read(spark, folder)
    output_path = new_work_folder(spark, "reload")
    return check_reloaded_models(history, new_records, standard_learners(), output_path)


def _read_training_records(spark: SparkSession, folder: str) -> LabelledRecords:
    return LabelledRecords.of_connections(CONNECTIONS.read(spark, folder))


def _fit(spark: SparkSession, folder: str, learner: Estimator) -> PipelineModel:
    (pipeline,) = train(
        _read_training_records(spark, folder), {"only": learner}
    ).values()
    return pipeline


def _score_new_records(
    spark: SparkSession, folder: str, learner: Estimator
) -> DataFrame:
    new_records = NEW_CONNECTIONS.read(spark, folder)
    output_path = new_work_folder(spark, "scores")
    return score_with_pipeline(_fit(spark, folder, learner), new_records, output_path)
