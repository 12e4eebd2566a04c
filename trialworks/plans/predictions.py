"""Queries that evaluate model predictions across experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.jobs.results import run_evaluation
from trialworks.operators import (
    confusion,
    error_analysis,
    probabilities,
    roc,
    significance,
)
from trialworks.schema import LABEL
from trialworks.sources.catalog import CONNECTIONS, PREDICTIONS
from trialworks.sources.folders import new_work_folder
from trialworks.vocabulary import RUN_KEY, SPLIT_KEY, TEST


def run_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's accuracy, AUC and weighted precision, recall and F1, stored in long format."""
    predictions_path = PREDICTIONS.path_in(folder)
    return run_evaluation(spark, predictions_path, new_work_folder(spark, "results"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each run and split."""
    cells_df = confusion.confusion_cells(PREDICTIONS.read(spark, folder), SPLIT_KEY)
    return confusion.with_label_shares(cells_df, SPLIT_KEY)


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-class precision, recall and F1 used in the weighted averages."""
    cells_df = confusion.confusion_cells(PREDICTIONS.read(spark, folder), SPLIT_KEY)
    return confusion.class_metrics(cells_df, SPLIT_KEY)


def roc_auc_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact AUC from probabilities and from raw scores. The two differ for trees."""
    return roc.roc_auc(
        PREDICTIONS.read(spark, folder), SPLIT_KEY, roc.ALL_SCORE_COLUMNS
    )


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the AUC in a single pass, using about 1,000 score bins."""
    return roc.compute_binned_roc_auc(PREDICTIONS.read(spark, folder), SPLIT_KEY)


def roc_auc_hard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AUC and accuracy of the hard (0/1) predictions."""
    return confusion.hard_roc_auc(PREDICTIONS.read(spark, folder), SPLIT_KEY)


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's full ROC curve on the test split."""
    return roc.compute_roc_curve(_read_test_predictions(spark, folder), RUN_KEY)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximizes each run's training F1 and evaluate it on the test split."""
    return roc.find_best_f1_thresholds(PREDICTIONS.read(spark, folder), RUN_KEY)


def score_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of the test scores per experiment, model and true label."""
    labelled_df = _read_test_predictions(spark, folder).filter("label IS NOT NULL")
    return probabilities.compute_score_quartiles(
        labelled_df, ["experiment_id", "model", "label"]
    )


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the observed attack rate in ten equal-width bins of each model's test probabilities."""
    return probabilities.compute_calibration_bins(
        _read_test_predictions(spark, folder), ["experiment_id", "model"]
    )


def errors_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Count false positives and false negatives per model type and network service."""
    connections_df = CONNECTIONS.read(spark, folder)
    return error_analysis.errors_by_attribute(
        PREDICTIONS.read(spark, folder), connections_df, "service"
    )


def model_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare logistic regression and decision tree predictions on the same test records."""
    return error_analysis.disagreement(PREDICTIONS.read(spark, folder))


def mcnemar_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run McNemar's test per trial to check whether the models' test accuracy differs significantly."""
    contingency_df = error_analysis.disagreement(PREDICTIONS.read(spark, folder))
    return significance.mcnemar_test(contingency_df, ["experiment_id", "trial"])


def most_misclassified_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most often misclassified records per model type, as relabelling candidates."""
    details_df = CONNECTIONS.read(spark, folder).select("conn_id", "service", LABEL)
    return error_analysis.most_misclassified(
        PREDICTIONS.read(spark, folder), details_df
    )


def split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report split sizes, class balance and train/test overlap for each run."""
    return error_analysis.audit_splits(PREDICTIONS.read(spark, folder))


def _read_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return PREDICTIONS.read(spark, folder).filter(f"split = '{TEST}'")
