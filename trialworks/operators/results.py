"""Deduplicate, reshape and summarize experiment results.

Results arrive as a *log* with last-write-wins semantics per key, where a non-finite value is a
tombstone that deletes the result. The current state has two formats: long *results*
(``experiment_id, trial, model, metric, value``) support arbitrary metrics, while wide *runs*,
with one column per known metric, shuffle about a tenth as many rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trialworks.functions.numbers import finite_or_null, is_finite, population_std
from trialworks.functions.sql import (
    array,
    literal,
    alias_columns,
    is_in,
    index_of,
    inline_rows,
)
from trialworks.operators.splits import N_TRIALS
from trialworks.vocabulary import (
    LOGISTIC,
    MEASURES,
    MODELS,
    QUALITY_METRICS,
    RESULT_KEY,
    RUN_KEY,
    RUN_METRICS,
    SERIES_KEY,
    TEST,
    TRAIN,
    TREE,
)

# Output columns of ``summarize``, in the same order as a report's summary statistics.
SUMMARY_COLUMNS = ("min_value", "max_value", "mean", "std")


def get_latest_results(log: DataFrame, order: str = "entry_id") -> DataFrame:
    """Return the latest result per key. A deleted result never falls back to an older entry."""
    latest = log.groupBy(*RESULT_KEY).agg(
        *alias_columns(value=f"max_by(value, {order})")
    )
    return latest.filter(is_finite("value"))


def get_latest_runs(
    log: DataFrame, metrics: Sequence[str], order: str = "entry_id"
) -> DataFrame:
    """Return one row per logged run with each metric's latest value (null if missing or deleted)."""
    conditions = {metric: f"metric_no = {i}" for i, metric in enumerate(metrics)}
    return _pivot_latest_entries(log, metrics, RUN_KEY, conditions, order)


def unpivot_runs(runs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the metric columns of ``runs`` to long format, dropping null values."""
    unpivot_expr = inline_rows(
        {"metric": literal(metric), "value": metric} for metric in metrics
    )
    return runs.selectExpr(*RUN_KEY, unpivot_expr).filter("value IS NOT NULL")


def filter_metrics(results: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return results.filter(is_in("metric", metrics))


def summary_agg_exprs(value_expr: str) -> dict[str, str]:
    """Build aggregate expressions for min, max, mean and population standard deviation."""
    agg_exprs = (
        f"min({value_expr})",
        f"max({value_expr})",
        f"avg({value_expr})",
        population_std(value_expr),
    )
    return dict(zip(SUMMARY_COLUMNS, agg_exprs, strict=True))


def summarize(results: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute the trial count and summary statistics for each series of results."""
    agg_exprs = alias_columns(n_trials="count(value)", **summary_agg_exprs("value"))
    return results.groupBy(*keys).agg(*agg_exprs)


def combine_summaries(
    partial_summaries: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Merge a bounded number of partial ``summarize`` outputs into one summary per series.

    Variance is the sum of within-group and between-group variance, avoiding catastrophic cancellation.
    """
    series_window = f"OVER (PARTITION BY {', '.join(keys)})"
    weighted_mean = f"try_divide(sum(n_trials * mean) {series_window}, sum(n_trials) {series_window})"
    variance = (
        "try_divide(sum(n_trials * (std * std + offset * offset)), sum(n_trials))"
    )
    agg_exprs = alias_columns(
        n_trials="sum(n_trials)",
        min_value="min(min_value)",
        max_value="max(max_value)",
        mean="max(centre)",
        std=f"if(min(min_value) = max(max_value), 0D, sqrt({variance}))",
    )
    with_mean = partial_summaries.selectExpr("*", f"{weighted_mean} AS centre")
    return (
        with_mean.selectExpr("*", "mean - centre AS offset")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def mean_by_model(
    runs: DataFrame, metrics: Sequence[str] = QUALITY_METRICS
) -> DataFrame:
    """Average each metric across trials per experiment and model, dropping all-null groups."""
    means = alias_columns(**{metric: f"avg({metric})" for metric in metrics})
    return (
        runs.groupBy("experiment_id", "model")
        .agg(*means)
        .dropna(how="all", subset=metrics)
    )


def pair_models(log: DataFrame, order: str = "entry_id") -> DataFrame:
    """Pair the latest tree and logistic values for each trial and quality metric.

    Deduplication and pairing share one aggregation. Values are paired by key, so a trial
    missing for one model does not misalign the other pairs.
    """
    conditions = {
        f"{model}_{metric}": f"metric_no = {i} AND model = '{model}'"
        for i, metric in enumerate(QUALITY_METRICS)
        for model in MODELS
    }
    pairs_expr = inline_rows(
        {
            "metric": literal(metric),
            "dt_value": f"{TREE}_{metric}",
            "lr_value": f"{LOGISTIC}_{metric}",
        }
        for metric in QUALITY_METRICS
    )
    filtered_log = filter_metrics(log, QUALITY_METRICS).filter(is_in("model", MODELS))
    return (
        _pivot_latest_entries(
            filtered_log, QUALITY_METRICS, ["experiment_id", "trial"], conditions, order
        )
        .selectExpr("experiment_id", "trial", pairs_expr)
        .selectExpr("experiment_id", "metric", "trial", "dt_value", "lr_value")
        .selectExpr("*", "dt_value - lr_value AS difference")
        .filter("difference IS NOT NULL")
    )


def winner_expr(difference: str) -> str:
    """Build SQL that maps a tree-minus-logistic difference to the higher-scoring model or TIE."""
    return f"CASE sign({difference}) WHEN 1 THEN '{TREE}' WHEN -1 THEN '{LOGISTIC}' ELSE 'TIE' END"


def with_winner(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("*", f"{winner_expr('difference')} AS winner")


def compute_train_test_gaps(runs: DataFrame) -> DataFrame:
    """Summarize the train-minus-test gap per experiment, model and measure."""
    gaps = {measure: f"{TRAIN}_{measure} - {TEST}_{measure}" for measure in MEASURES}
    stats_expr = inline_rows(
        {
            "measure": literal(measure),
            "n_trials": f"count({gap})",
            "n_worse_on_test": f"count_if({gap} > 0)",
            "mean_gap": f"avg({gap})",
            "max_gap": f"max({gap})",
        }
        for measure, gap in gaps.items()
    )
    return (
        runs.groupBy("experiment_id", "model")
        .agg(expr(stats_expr))
        .filter("n_trials > 0")
    )


def find_incomplete_runs(runs: DataFrame, n_trials: int = N_TRIALS) -> DataFrame:
    """Return runs that have missing metrics or are absent entirely.

    An experiment's expected trials are those with any run, plus ``n_trials`` consecutive trials
    starting at the lowest of them. The metrics present in each run are tracked in a bitmask.
    """
    required_metrics = sorted(RUN_METRICS)
    bitmask_expr = " + ".join(
        f"nvl2({metric}, {1 << i}, 0)" for i, metric in enumerate(required_metrics)
    )
    expected_trials = (
        runs.groupBy("experiment_id")
        .agg(*alias_columns(lowest="min(trial)"))
        .selectExpr("*", f"explode(sequence(0, {n_trials - 1})) AS step")
        .selectExpr("experiment_id", "try_add(lowest, step) AS trial")
        .filter("trial IS NOT NULL")
    )
    model_bitmasks = {
        model: f"max(if(model = '{model}', {bitmask_expr}, 0))" for model in MODELS
    }
    missing_metrics = [
        f"if(getbit(bits, {i}) = 0, '{metric}', NULL)"
        for i, metric in enumerate(required_metrics)
    ]
    return (
        runs.unionByName(expected_trials, allowMissingColumns=True)
        .groupBy("experiment_id", "trial")
        .agg(*alias_columns(**model_bitmasks))
        .unpivot(["experiment_id", "trial"], list(MODELS), "model", "bits")
        .selectExpr(
            *RUN_KEY,
            f"{len(required_metrics)} - bit_count(bits) AS n_missing",
            f"array_join({array(missing_metrics)}, ',') AS missing_metrics",
            "if(bits = 0, 'absent', 'incomplete') AS state",
        )
        .filter("n_missing > 0")
    )


def merge_results(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming results into existing ones; ``outcome`` is inserted, updated or kept."""
    outcome_expr = "if(new IS NULL, 'kept', if(old IS NULL, 'inserted', 'updated'))"
    return (
        existing.selectExpr(*RESULT_KEY, "value AS old")
        .join(
            incoming.selectExpr(*RESULT_KEY, "value AS new"), list(RESULT_KEY), "full"
        )
        .selectExpr(*RESULT_KEY, "nvl(new, old) AS value", f"{outcome_expr} AS outcome")
    )


def _pivot_latest_entries(
    log: DataFrame,
    metrics: Sequence[str],
    keys: Sequence[str],
    conditions: Mapping[str, str],
    order: str,
) -> DataFrame:
    """Pivot to one row per key, with the latest value per condition (null if non-finite).

    A trial's entries are clustered in the log, so partial aggregation combines them before the shuffle.
    """
    agg_exprs = {
        name: finite_or_null(f"max_by(value, {order}) FILTER (WHERE {condition})")
        for name, condition in conditions.items()
    }
    indexed_log = log.selectExpr("*", f"{index_of(metrics, 'metric')} AS metric_no")
    return indexed_log.groupBy(*keys).agg(*alias_columns(**agg_exprs))
