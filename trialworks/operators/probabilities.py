"""Distribution and calibration of predicted probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialworks.functions.numbers import is_finite
from trialworks.functions.sql import alias_columns
from trialworks.operators.sketches import (
    group_by_salted_keys,
    merge_quantile_sketches,
    quantile_sketch_expr,
)


def compute_score_quartiles(
    scored_df: DataFrame, keys: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Compute the exact min and max and approximate quartiles of finite probabilities per group."""
    sketch_expr = quantile_sketch_expr("probability", rank_error)
    partial_sketches_df = group_by_salted_keys(
        scored_df.filter(is_finite("probability")), keys
    ).agg(
        *alias_columns(
            sketch=sketch_expr, low="min(probability)", high="max(probability)"
        )
    )
    merged_df = merge_quantile_sketches(
        partial_sketches_df,
        keys,
        [0.25, 0.5, 0.75],
        rank_error,
        min_score="min(low)",
        max_score="max(high)",
    )
    quartile_exprs = [
        f"quantiles[{idx}] AS {name}" for idx, name in enumerate(("q1", "median", "q3"))
    ]
    return merged_df.selectExpr(
        *keys, "n_values AS n_rows", "min_score", *quartile_exprs, "max_score"
    )


def compute_calibration_bins(
    scored_df: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the points of a reliability diagram from rows labelled 0 or 1.

    The range 0..1 is split into equal-width bins, numbered from 0; a probability of 1 falls in
    the last bin. A well-calibrated model has a ``positive_share`` near its ``mean_probability``.
    """
    agg_exprs = alias_columns(
        n_rows="count(*)",
        mean_probability="avg(probability)",
        positive_share="avg(label)",
        brier_score="avg((probability - label) * (probability - label))",
    )
    return (
        scored_df.filter("label IN (0, 1) AND probability >= 0 AND probability <= 1")
        .groupBy(
            *keys,
            *alias_columns(bin_no=f"least(int(probability * {n_bins}), {n_bins - 1})"),
        )
        .agg(*agg_exprs)
    )
