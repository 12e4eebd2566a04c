"""Per-attribute distribution drift between each day of a feed and the historical baseline.

Both inputs are first aggregated to value counts. Both distance metrics can be computed from just
the values observed on a given day, so the historical counts are never replicated for every day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from trialworks.functions.numbers import finite_or_null
from trialworks.functions.sql import alias_columns, quoted
from trialworks.operators.joins import lookup_join, merge_join
from trialworks.operators.ordered import with_range_blocks, with_running_totals
from trialworks.operators.profiling import column_name, stack_columns
from trialworks.operators.records import deduplicate
from trialworks.schema import RecordSchema
from trialworks.session import map_concurrently
from trialworks.sources.tables import materialize


def daily_drift(
    history: DataFrame, feed: DataFrame, key: str, schema: RecordSchema
) -> DataFrame:
    """Compute sample sizes and distance from the history per attribute and ``day`` of ``seen_at``.

    Uses the exact Kolmogorov-Smirnov distance for finite numeric values and the total variation
    distance for non-null categorical values. The distance is null if either sample is empty.
    The feed is deduplicated on ``key``.
    """
    dated = feed.filter("seen_at IS NOT NULL").selectExpr(
        key, "date(seen_at) AS day", *map(quoted, schema.attributes)
    )
    dated = materialize(deduplicate(dated, key))
    attributes_by_fn = {
        _numeric_drift: schema.continuous,
        _categorical_drift: schema.symbolic,
    }
    results = map_concurrently(
        feed.sparkSession,
        lambda drift_fn: drift_fn(history, dated, attributes_by_fn[drift_fn]),
        [drift_fn for drift_fn, names in attributes_by_fn.items() if names],
    )
    return reduce(DataFrame.union, results)


def _numeric_drift(
    history: DataFrame, dated: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per attribute and day.

    The largest gap between the empirical CDFs occurs at or just below one of the day's values.
    """
    counts = _value_counts(history, dated, names, finite_or_null("value"))
    counts_by_value = with_range_blocks(
        _group_counts_by_value(counts), "column_no", "value"
    )
    daily_counts = with_running_totals(
        counts_by_value, ["column_no"], "value", ["old"]
    ).selectExpr("column_no", "value", "old", "old_so_far", "old_total", "inline(days)")
    blocked = with_range_blocks(daily_counts, "column_no", "day", "value")
    cdf_gap_at = "try_divide(old_so_far, old_total) - n_so_far / n_total"
    cdf_gap_below = "try_divide(old_so_far - old, old_total) - (n_so_far - n) / n_total"
    distances = (
        with_running_totals(blocked, ["column_no", "day"], "value", ["n"])
        .groupBy("column_no", "day")
        .agg(
            *alias_columns(
                distance=f"max(greatest(abs({cdf_gap_at}), abs({cdf_gap_below})))"
            )
        )
    )
    return _build_drift_report(_sample_sizes(counts), distances, names)


def _categorical_drift(
    history: DataFrame, dated: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compute the total variation distance per attribute and day.

    Half the sum of absolute differences equals the sum of the positive differences, so only
    values whose daily share exceeds their historical share contribute.
    """
    counts = _value_counts(history, dated, names, "value")
    daily_counts = _group_counts_by_value(counts).selectExpr(
        "column_no", "value", "old", "inline(days)"
    )
    share_diff = "n / n_day - try_divide(old, n_history)"
    distances = (
        lookup_join(
            daily_counts, _sample_sizes(counts), ["column_no", "day"], spread_by="value"
        )
        .groupBy("column_no", "day")
        .agg(*alias_columns(distance=f"sum(if({share_diff} < 0, 0D, {share_diff}))"))
    )
    return _build_drift_report(_sample_sizes(counts), distances, names)


def _value_counts(
    history: DataFrame, dated: DataFrame, names: Sequence[str], value_expr: str
) -> DataFrame:
    """Return value counts as ``column_no, value, day, n``.

    A null day marks the history, and a null value marks missing or invalid data.
    """
    history_values = stack_columns(history, names, keep=["date(NULL) AS day"])
    all_values = history_values.union(stack_columns(dated, names, keep=["day"]))
    return materialize(
        all_values.groupBy("column_no", *alias_columns(value=value_expr), "day").agg(
            *alias_columns(n="count(*)")
        )
    )


def _group_counts_by_value(counts: DataFrame) -> DataFrame:
    """Return each non-null value's historical count (``old``) and daily counts (``days``)."""
    aggregates = alias_columns(
        old="sum(nvl2(day, 0, n))", days="collect_list(nvl2(day, struct(day, n), NULL))"
    )
    return (
        counts.filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(*aggregates)
    )


def _sample_sizes(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("column_no", "day")
        .agg(*alias_columns(n_day="sum(nvl2(value, n, 0))"))
        .selectExpr(
            "*", "sum(nvl2(day, 0, n_day)) OVER (PARTITION BY column_no) AS n_history"
        )
        .filter("day IS NOT NULL")
    )


def _build_drift_report(
    sample_sizes: DataFrame, distances: DataFrame, names: Sequence[str]
) -> DataFrame:
    return merge_join(sample_sizes, distances, ["column_no", "day"], "left").selectExpr(
        "day", f"{column_name(names)} AS attribute", "n_history", "n_day", "distance"
    )
