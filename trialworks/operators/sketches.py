"""Mergeable sketch aggregations for groups of any size.

A plain aggregation shuffles a group's partial sketches from every task to a single reducer. That
can be terabytes if the group spans all partitions of a large table, so sketches are first merged
per salt bucket, which is derived from the partition ID.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trialworks.functions.sql import array, alias_columns, inline_rows

N_SALT_BUCKETS = 1024
# A KLL sketch of size k has a normalized rank error below 3/k with 99% confidence.
_RANK_ERROR_TIMES_SIZE = 3
_MAX_SKETCH_SIZE = 65_535


def group_by_salted_keys(df: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    """Group by the keys and a salt derived from each row's partition ID."""
    return df.selectExpr(
        "*", f"spark_partition_id() % {N_SALT_BUCKETS} AS _lot"
    ).groupBy(*keys, "_lot")


def quantile_sketch_expr(value_expr: str, rank_error: float) -> str:
    """Return a SQL aggregate that sketches non-null values, exact for up to 3 / rank_error values."""
    return f"kll_sketch_agg_double(double({value_expr}), {_sketch_size(rank_error)})"


def merge_quantile_sketches(
    sketches_df: DataFrame,
    keys: Sequence[str],
    probabilities: Iterable[float],
    rank_error: float,
    **extra_aggs: str,
) -> DataFrame:
    """Merge the partial sketches in ``sketch`` into ``n_values`` and a ``quantiles`` array per group.

    Groups without values are dropped. The count is exact and every quantile is an input value.
    ``extra_aggs`` maps output column names to additional aggregate expressions.
    """
    merge_expr = f"kll_merge_agg_double(sketch, {_sketch_size(rank_error)})"
    ranks_expr = array(f"{probability}D" for probability in probabilities)
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, {ranks_expr})"
    return (
        sketches_df.groupBy(*keys)
        .agg(*alias_columns(sketch=merge_expr, **extra_aggs))
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS n_values")
        .filter("n_values > 0")
        .selectExpr(*keys, "n_values", f"{quantiles_expr} AS quantiles", *extra_aggs)
    )


def compute_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    probabilities: Iterable[float],
    rank_error: float,
) -> DataFrame:
    """Compute ``n_values`` and approximate ``quantiles`` per group. Values must be finite."""
    sketches_df = group_by_salted_keys(df, keys).agg(
        *alias_columns(sketch=quantile_sketch_expr(value_expr, rank_error))
    )
    return merge_quantile_sketches(sketches_df, keys, probabilities, rank_error)


def compute_column_quantiles(
    df: DataFrame,
    value_exprs: Sequence[str],
    probabilities: Iterable[float],
    rank_error: float,
) -> DataFrame:
    """Compute ``n_values`` and approximate ``quantiles`` per ``column_no``. Values must be finite."""
    sketches_df = sketch_columns(
        df, [{"sketch": quantile_sketch_expr(expr, rank_error)} for expr in value_exprs]
    )
    return merge_quantile_sketches(
        sketches_df, ["column_no"], probabilities, rank_error
    )


def sketch_columns(df: DataFrame, aggregates: Sequence[Mapping[str, str]]) -> DataFrame:
    """Return one row per salt bucket and column, with ``column_no`` and that column's aggregates."""
    indexed_aggs = [
        {"column_no": str(i), **column_aggs} for i, column_aggs in enumerate(aggregates)
    ]
    return group_by_salted_keys(df).agg(F.expr(inline_rows(indexed_aggs))).drop("_lot")


def _sketch_size(rank_error: float) -> int:
    return min(round(_RANK_ERROR_TIMES_SIZE / rank_error), _MAX_SKETCH_SIZE)
