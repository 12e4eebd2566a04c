"""Statistics for box, radar and violin plots of results, usable with any plotting library."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialworks.functions.sql import literal, alias_columns, inline_rows
from trialworks.operators.joins import merge_join, with_group_aggregates
from trialworks.operators.ordered import BLOCK, with_running_totals, with_value_blocks
from trialworks.operators.results import mean_by_model
from trialworks.operators.z_scores import TRIAL_BUCKET_EXPR, compute_z_scores
from trialworks.session import shuffle_partitions
from trialworks.vocabulary import MEASURES, EXPERIMENT_METRIC_KEY, SERIES_KEY, SPLITS

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
# Values within this distance of a Tukey fence count as on it, to allow for rounding error.
FENCE_TOLERANCE = 1e-12
# Number of bandwidths a density curve extends beyond the minimum and maximum values.
DENSITY_MARGIN = 2

_CURVE_KEY = (*EXPERIMENT_METRIC_KEY, "model")
_SCORES_PER_ROW = 16
_FITS_ONE_ROW = f"(n_scores <= {_SCORES_PER_ROW})"


def box_plot_statistics(
    results: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute exact, linearly interpolated quartiles, Tukey whiskers and outlier counts.

    Spark's ``percentile`` holds a whole group in one task's memory, so the quartiles are derived
    from distributed ranks instead, and joined back to each block of their group.
    """
    value_counts = results.groupBy(*keys, "value").agg(*alias_columns(n="count(*)"))
    blocked = with_value_blocks(value_counts, keys, "value", learn_from=results)
    quartile_exprs = {
        name: _quantile_sql(quantile) for name, quantile in QUARTILES.items()
    }
    quartiles = (
        with_running_totals(blocked, keys, "value", ["n"])
        .groupBy(*keys)
        .agg(*alias_columns(**quartile_exprs, blocks=f"collect_set({BLOCK})"))
        .selectExpr(*keys, *QUARTILES, f"explode(blocks) AS {BLOCK}")
    )
    fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    aggregates = alias_columns(
        n_trials="sum(n)",
        whisker_low="min(if(is_low, q1, least(value, q1)))",
        **{name: f"max({name})" for name in QUARTILES},
        whisker_high="max(if(is_high, q3, greatest(value, q3)))",
        n_low_outliers="sum(if(is_low, n, 0))",
        n_high_outliers="sum(if(is_high, n, 0))",
    )
    return (
        merge_join(blocked, quartiles, [*keys, BLOCK])
        .selectExpr(
            "*",
            f"(q1 - {fence_offset}) - value > {FENCE_TOLERANCE} AS is_low",
            f"value - (q3 + {fence_offset}) > {FENCE_TOLERANCE} AS is_high",
        )
        .groupBy(*keys)
        .agg(*aggregates)
    )


def radar_polygons(runs: DataFrame) -> DataFrame:
    """Return radar chart points per model and split, with each measure's mean on its own axis.

    The last point repeats the first to close the polygon.
    """
    points = []
    for split in SPLITS:
        axes = [f"{split}_{measure}" for measure in sorted(MEASURES)]
        points += [
            {
                "split": literal(split),
                "point_no": literal(point_no),
                "metric": literal(metric),
                "axis_label": literal(metric.replace("_", " ").title()),
                "angle": literal(2 * math.pi * axes.index(metric) / len(axes)),
                "mean": metric,
                "has_values": f"coalesce({', '.join(axes)}) IS NOT NULL",
            }
            for point_no, metric in enumerate([*axes, axes[0]])
        ]
    polygons = mean_by_model(runs).selectExpr(
        "experiment_id", "model", inline_rows(points)
    )
    return polygons.filter("has_values").drop("has_values")


def z_score_densities(runs: DataFrame, n_points: int = 100) -> DataFrame:
    """Estimate the Gaussian kernel density of each model's z-scores, with Scott's bandwidth.

    Every z-score contributes to every grid point of its curve. Terms are summed in small batches
    within a row, so far fewer rows reach the aggregation. A single-batch curve needs no further
    aggregation, so its points, which outnumber its z-scores, are never shuffled.
    """
    margin = f"{DENSITY_MARGIN} * bandwidth"
    z = f"lowest - {margin} + (highest - lowest + 2 * {margin}) * point_no / {n_points - 1}"
    distances = [f"(z - get(z_scores, {i}))" for i in range(_SCORES_PER_ROW)]
    kernel_sum = " + ".join(
        f"nvl(exp(decay * {dist} * {dist}), 0)" for dist in distances
    )
    density = "height / (n_scores * bandwidth * sqrt(2 * pi()))"
    aggregates = {
        "z": "max(z)",
        "height": "sum(height)",
        "n_scores": "max(n_scores)",
        "bandwidth": "max(bandwidth)",
    }
    points = (
        _batch_z_scores(runs)
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .selectExpr("*", f"{z} AS z", "-0.5D / (bandwidth * bandwidth) AS decay")
        .selectExpr("*", f"{kernel_sum} AS height")
        .select(*_CURVE_KEY, "point_no", *aggregates)
    )
    partial_sums = points.filter(f"NOT {_FITS_ONE_ROW}")
    return (
        points.filter(_FITS_ONE_ROW)
        .unionByName(
            partial_sums.groupBy(*_CURVE_KEY, "point_no").agg(
                *alias_columns(**aggregates)
            )
        )
        .selectExpr(*_CURVE_KEY, "point_no", "z", f"{density} AS density", "bandwidth")
    )


def _batch_z_scores(runs: DataFrame) -> DataFrame:
    """Batch scores into short ``z_scores`` arrays with their curve's count, range and bandwidth.

    These rows are small but expensive to process, so they are repartitioned across all tasks.
    """
    curve_stats = {
        "n_scores": "count(*)",
        "lowest": "min(z_score)",
        "highest": "max(z_score)",
        "bandwidth": "if(min(value) < max(value), stddev_samp(z_score) * pow(count(*), -0.2D), 0)",
    }
    passthrough_aggs = {name: f"max({name})" for name in curve_stats}
    # The join below implies this filter. Applying it explicitly lets all branches share one scan.
    scores = compute_z_scores(runs.filter("model IS NOT NULL"))
    return (
        with_group_aggregates(scores, _CURVE_KEY, TRIAL_BUCKET_EXPR, **curve_stats)
        .filter("bandwidth > 0")
        .selectExpr("*", f"if({_FITS_ONE_ROW}, 0, {TRIAL_BUCKET_EXPR}) AS stretch")
        .repartition(shuffle_partitions(runs.sparkSession), *_CURVE_KEY, "stretch")
        .groupBy(*_CURVE_KEY, "stretch")
        .agg(*alias_columns(**passthrough_aggs, z_scores="collect_list(z_score)"))
        .selectExpr(
            "*", f"explode(sequence(1, size(z_scores), {_SCORES_PER_ROW})) AS start"
        )
        .selectExpr(
            *_CURVE_KEY,
            *curve_stats,
            f"slice(z_scores, start, {_SCORES_PER_ROW}) AS z_scores",
        )
    )


def _quantile_sql(quantile: float) -> str:
    """Build a SQL aggregate that computes a quantile from ranked value counts.

    The value is interpolated at zero-based position ``quantile * (n - 1)``.
    """
    position = f"{quantile}D * (n_total - 1)"
    lower = f"min(value) FILTER (WHERE n_so_far > floor({position}))"
    upper = f"min(value) FILTER (WHERE n_so_far > ceil({position}))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
