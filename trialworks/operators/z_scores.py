"""Standardize results as z-scores within each experiment and metric, pooling all models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialworks.functions.numbers import population_std
from trialworks.functions.sql import literal, alias_columns, inline_rows
from trialworks.operators.joins import with_group_aggregates
from trialworks.vocabulary import RUN_KEY, SERIES_KEY, TEST_METRICS

OVERALL = "overall"

# Buckets of 64 trials spread a large experiment over many tasks while keeping a small one together.
TRIAL_BUCKET_EXPR = "shiftright(trial, 6)"


def compute_z_scores(
    runs_df: DataFrame, metrics: Sequence[str] = TEST_METRICS
) -> DataFrame:
    """Unpivot run metrics to long format and add a ``z_score``, null if the group has zero variance."""
    mean_exprs = {f"{name}_centre": f"avg({name})" for name in metrics}
    std_exprs = {f"{name}_unit": population_std(name) for name in metrics}
    unpivot_expr = inline_rows(
        {
            "metric": literal(name),
            "value": name,
            "z_score": f"try_divide({name} - {name}_centre, {name}_unit)",
        }
        for name in metrics
    )
    return (
        with_group_aggregates(
            runs_df, ["experiment_id"], TRIAL_BUCKET_EXPR, **mean_exprs, **std_exprs
        )
        .selectExpr(*RUN_KEY, unpivot_expr)
        .filter("value IS NOT NULL")
    )


def compute_mean_z_scores(
    runs_df: DataFrame, metrics: Sequence[str] = TEST_METRICS
) -> DataFrame:
    """Compute each model's mean z-score per metric, and across all metrics as ``overall``."""
    metric_and_overall_expr = f"explode(array(metric, '{OVERALL}')) AS metric"
    return (
        compute_z_scores(runs_df, metrics)
        .filter("z_score IS NOT NULL")
        .selectExpr("experiment_id", "model", metric_and_overall_expr, "z_score")
        .groupBy(*SERIES_KEY)
        .agg(*alias_columns(n_values="count(*)", mean_z="avg(z_score)"))
    )
