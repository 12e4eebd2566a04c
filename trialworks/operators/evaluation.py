"""Evaluation metrics for scored records, in wide or long format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from trialworks.operators.confusion import confusion_cells, weighted_metrics
from trialworks.operators.joins import merge_join
from trialworks.operators.roc import PROBABILITY_SCORE_COLUMNS, roc_auc
from trialworks.vocabulary import MEASURES


def evaluate(
    scored_df: DataFrame,
    keys: Sequence[str],
    scores: Mapping[str, str] = PROBABILITY_SCORE_COLUMNS,
    weight: str = "1",
    few_groups: bool = False,
) -> DataFrame:
    """Compute accuracy, weighted metrics and AUC per group; null where data is insufficient."""
    metrics_df = weighted_metrics(
        confusion_cells(scored_df, keys, all_groups=True, weight=weight), keys
    )
    auc_df = roc_auc(scored_df, keys, scores, weight, few_groups).select(*keys, *scores)
    return merge_join(metrics_df, auc_df, keys, "left")


def unpivot_metrics(metrics_df: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Unpivot the metrics of each run and split into ``metric`` (e.g. test_f1) and ``value``."""
    rename_map = {
        f"weighted_{measure}": measure for measure in ("precision", "recall", "f1")
    }
    return (
        metrics_df.withColumnsRenamed(rename_map)
        .unpivot([*run_keys, "split"], list(MEASURES), "measure", "value")
        .selectExpr(*run_keys, "concat_ws('_', split, measure) AS metric", "value")
    )
