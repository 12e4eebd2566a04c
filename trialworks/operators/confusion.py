"""Classification metrics from ``label`` and ``prediction``, for any number of groups at once.

Predictions are scanned once and aggregated map-side into each group's confusion matrix cells.
All metrics are derived from those cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialworks.functions.numbers import ratio_or_zero
from trialworks.functions.sql import alias_columns

IS_CLASSIFIED = "label IS NOT NULL AND prediction IS NOT NULL"
IS_TWO_CLASS = "label IN (0, 1) AND prediction IN (0, 1)"


def confusion_cells(
    predictions: DataFrame,
    keys: Sequence[str],
    all_groups: bool = False,
    weight: str = "1",
) -> DataFrame:
    """Count ``n_rows`` per group, label and prediction, excluding null labels and predictions.

    With ``all_groups``, the excluded rows produce zero-count cells so that every group appears.
    Each row counts as ``weight`` records.
    """
    rows = predictions if all_groups else predictions.filter(IS_CLASSIFIED)
    grouped = rows.groupBy(*keys, "label", "prediction")
    return grouped.agg(*alias_columns(n_rows=f"sum(if({IS_CLASSIFIED}, {weight}, 0))"))


def with_label_shares(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each cell's share of its group's rows with the same label."""
    label_window = f"OVER (PARTITION BY {', '.join(keys)}, label)"
    return cells.selectExpr("*", f"n_rows / sum(n_rows) {label_window} AS label_share")


def class_metrics(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and weight for each class seen as a label or prediction."""
    weight = f"n_labelled / sum(n_labelled) OVER (PARTITION BY {', '.join(keys)})"
    return _aggregate_by_class(cells, keys).selectExpr("*", f"{weight} AS weight")


def weighted_metrics(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, accuracy, and support-weighted precision, recall and F1 per group."""
    metrics = alias_columns(
        n_rows="sum(n_labelled)",
        accuracy="try_divide(sum(n_correct), sum(n_labelled))",
        weighted_precision="try_divide(sum(class_precision * n_labelled), sum(n_labelled))",
        weighted_recall="try_divide(sum(n_correct), sum(n_labelled))",
        weighted_f1="try_divide(sum(class_f1 * n_labelled), sum(n_labelled))",
    )
    return _aggregate_by_class(cells, keys).groupBy(*keys).agg(*metrics)


def hard_roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy and ROC AUC from hard 0/1 predictions (a single-point ROC curve)."""
    metrics = alias_columns(
        n_rows="count(*)",
        accuracy="avg(int(label = prediction))",
        true_positive_rate="avg(prediction) FILTER (WHERE label = 1)",
        false_positive_rate="avg(prediction) FILTER (WHERE label = 0)",
    )
    return (
        predictions.filter(IS_TWO_CLASS)
        .groupBy(*keys)
        .agg(*metrics)
        .selectExpr(
            "*", "(1 + true_positive_rate - false_positive_rate) / 2 AS roc_auc_hard"
        )
    )


def _aggregate_by_class(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class metrics, counting each cell towards its true and its predicted class.

    Each group has few cells. Repartitioning by group once avoids shuffles in later per-group steps.
    """
    counts = alias_columns(
        n_labelled="sum(if(role = 0, n_rows, 0))",
        n_predicted="sum(if(role = 1, n_rows, 0))",
        n_correct="sum(if(role = 0 AND label = prediction, n_rows, 0))",
    )
    metrics = alias_columns(
        class_precision=ratio_or_zero("n_correct", "n_predicted"),
        class_recall=ratio_or_zero("n_correct", "n_labelled"),
        class_f1=ratio_or_zero("2 * n_correct", "n_labelled + n_predicted"),
    )
    return (
        cells.repartition(*keys)
        .selectExpr("*", "posexplode(array(label, prediction)) AS (role, class_id)")
        .groupBy(*keys, "class_id")
        .agg(*counts)
        .select("*", *metrics)
    )
