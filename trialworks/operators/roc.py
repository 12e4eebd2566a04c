"""ROC AUC, ROC curves and threshold selection, with label 1 as the positive class."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from trialworks.functions.numbers import all_finite
from trialworks.functions.sql import array, alias_columns
from trialworks.operators.ordered import (
    packed_rank_statistics,
    rank_statistics,
    with_running_totals,
    with_value_blocks,
)
from trialworks.operators.sketches import compute_group_quantiles
from trialworks.vocabulary import SPLITS

PROBABILITY_SCORE_COLUMNS = {"roc_auc": "probability"}
# A tree's raw score is its leaf's class 1 count, which ranks differently from the probability.
ALL_SCORE_COLUMNS = {"roc_auc": "probability", "roc_auc_raw": "raw_score"}


def filter_valid_scores(
    scored_df: DataFrame, score_columns: Iterable[str] = ("probability",)
) -> DataFrame:
    """Keep rows with label 0 or 1 and finite scores."""
    return scored_df.filter(f"label IN (0, 1) AND {all_finite(score_columns)}")


def roc_auc(
    scored_df: DataFrame,
    keys: Sequence[str],
    score_columns: Mapping[str, str] = PROBABILITY_SCORE_COLUMNS,
    weight: str = "1",
    few_groups: bool = False,
) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if either class is missing.

    ``score_columns`` maps output to input column names. Each row represents ``weight`` records.
    ``few_groups`` gives identical results but is faster for a small number of large groups.
    """
    input_columns = list(score_columns.values())
    valid_df = filter_valid_scores(scored_df, input_columns)
    if few_groups:
        rank_stats = packed_rank_statistics(
            valid_df, keys, input_columns, "label = 1", weight
        )
    else:
        unpivoted_df = valid_df.selectExpr(
            "*", f"posexplode({array(input_columns)}) AS (score_no, _score)"
        )
        rank_stats = rank_statistics(
            unpivoted_df, [*keys, "score_no"], "_score", "label = 1", weight
        )
    auc_expr = "try_divide(wins, double(n_positive) * n_negative)"
    auc_by_score = {
        name: f"max({auc_expr}) FILTER (WHERE score_no = {i})"
        for i, name in enumerate(score_columns)
    }
    agg_exprs = alias_columns(
        n_positive="max(n_positive)", n_negative="max(n_negative)", **auc_by_score
    )
    return rank_stats.groupBy(*keys).agg(*agg_exprs)


def compute_binned_roc_auc(
    scored_df: DataFrame, keys: Sequence[str], n_bins: int = 1000
) -> DataFrame:
    """Approximate the ROC AUC to within ``4 / n_bins``, using at most ``n_bins`` curve points.

    A sketch reduces each class to equally weighted quantiles; a small class keeps its original
    scores. Only sketches are shuffled, so large groups and skewed scores are not a problem.
    """
    bins_per_class = n_bins // 2
    quantile_probs = [(i + 0.5) / bins_per_class for i in range(bins_per_class)]
    n_points = f"least(n_values, {bins_per_class})"
    points = (
        compute_group_quantiles(
            filter_valid_scores(scored_df),
            [*keys, "label"],
            "probability",
            quantile_probs,
            1 / n_bins,
        )
        .selectExpr("*", f"explode(sequence(1, {n_points})) AS at")
        .selectExpr(
            "*", f"quantiles[int((at - 0.5D) / {n_points} * {bins_per_class})] AS score"
        )
    )
    count_exprs = alias_columns(
        positives="count_if(label = 1)",
        negatives="count_if(label = 0)",
        n_positive="max(if(label = 1, n_values, 0))",
        n_negative="max(if(label = 0, n_values, 0))",
    )
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY score ROWS UNBOUNDED PRECEDING)"
    )
    auc_expr = "try_divide(sum(positives * beaten), sum(positives) * sum(negatives))"
    return (
        points.repartition(*keys)
        .groupBy(*keys, "score")
        .agg(*count_exprs)
        .selectExpr(
            "*", f"sum(negatives) {cumulative_window} - negatives / 2 AS beaten"
        )
        .groupBy(*keys)
        .agg(
            *alias_columns(
                n_positive="max(n_positive)",
                n_negative="max(n_negative)",
                roc_auc=auc_expr,
            )
        )
    )


def compute_roc_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one ROC point per group and distinct probability, numbered by descending threshold."""
    count_exprs = {
        "points": "1",
        "positives": "count_if(label = 1)",
        "negatives": "count_if(label = 0)",
    }
    return _cumulative_counts_by_threshold(scored_df, keys, count_exprs).selectExpr(
        *keys,
        "points_so_far AS point_no",
        "probability AS threshold",
        "positives_so_far AS true_positives",
        "negatives_so_far AS false_positives",
        "try_divide(positives_so_far, positives_total) AS true_positive_rate",
        "try_divide(negatives_so_far, negatives_total) AS false_positive_rate",
    )


def find_best_f1_thresholds(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes train F1 for each run, along with its test F1.

    Both splits are counted over the same sorted thresholds, so the test F1 needs no second
    pass. Ties are broken by the highest threshold.
    """
    count_exprs = {
        f"{split}_{name}": f"count_if(split = '{split}' AND label = {label})"
        for split in SPLITS
        for name, label in (("positives", 1), ("negatives", 0))
    }
    f1_scores = [
        f"try_divide(2 * {split}_positives_so_far, {split}_positives_so_far"
        f" + {split}_negatives_so_far + {split}_positives_total) AS {split}_f1"
        for split in SPLITS
    ]
    return (
        _cumulative_counts_by_threshold(scored_df, keys, count_exprs)
        .filter("train_positives > 0")
        .selectExpr(*keys, "probability AS threshold", *f1_scores)
        .groupBy(*keys)
        .agg(*alias_columns(best="max(struct(train_f1, threshold, test_f1))"))
        .selectExpr(*keys, "best.threshold", "best.train_f1", "best.test_f1")
    )


def _cumulative_counts_by_threshold(
    scored_df: DataFrame, keys: Sequence[str], count_exprs: Mapping[str, str]
) -> DataFrame:
    """Count per distinct probability, then add running totals in descending probability order."""
    valid_df = filter_valid_scores(scored_df)
    counts_df = valid_df.groupBy(*keys, "probability").agg(
        *alias_columns(**count_exprs)
    )
    bucketed_df = with_value_blocks(
        counts_df, keys, "probability", descending=True, learn_from=valid_df
    )
    return with_running_totals(bucketed_df, keys, "probability DESC", list(count_exprs))
