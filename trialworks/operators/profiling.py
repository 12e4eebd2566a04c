"""Column-level data profiling. Each profile scans every column once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from trialworks.functions.numbers import finite_or_null, sample_std
from trialworks.functions.sql import array, alias_columns, is_in, value_at_index, quoted
from trialworks.operators.sketches import compute_column_quantiles, sketch_columns
from trialworks.schema import LABEL, RecordSchema

# A theta sketch keeps the hashes of up to 2^14 values. Beyond that its standard error is 0.8%.
_DISTINCT_SKETCH_BITS = 14


def stack_columns(
    records: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type into one ``column_no, value`` row per record and column.

    Grouping by index is cheaper than by name; use ``column_name`` to resolve the name afterwards.
    """
    values_expr = array(map(quoted, columns))
    return records.selectExpr(*keep, f"posexplode({values_expr}) AS (column_no, value)")


def column_name(columns: Sequence[str]) -> str:
    return value_at_index(columns, "column_no")


def compute_null_impact(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column, count the rows where it is null and those where it is the only null.

    Rows are first aggregated by null pattern, since there are usually few distinct patterns.
    """
    null_indexes = array(
        f"if({quoted(name)} IS NULL, {idx}, -1)" for idx, name in enumerate(columns)
    )
    patterns_df = records.groupBy(
        *alias_columns(nulls=f"array_remove({null_indexes}, -1)")
    ).agg(*alias_columns(n="count(*)"))
    agg_exprs = alias_columns(
        n_null="sum(if(array_contains(nulls, column_no), n, 0))",
        n_only_null="sum(if(nulls = array(column_no), n, 0))",
        n_rows="sum(n)",
        n_complete="sum(if(size(nulls) = 0, n, 0))",
    )
    return (
        patterns_df.selectExpr(
            "*", f"explode(sequence(0, {len(columns) - 1})) AS column_no"
        )
        .unionByName(
            _zero_counts_per_column(records, columns), allowMissingColumns=True
        )
        .groupBy(*alias_columns(column_name=column_name(columns)))
        .agg(*agg_exprs)
    )


def count_distinct_values(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Compute exact distinct counts (including null) and flag the columns to one-hot encode."""
    distinct_dfs = [
        stack_columns(records, names).distinct().selectExpr(column_name(names), "1L")
        for names in (schema.continuous, (*schema.symbolic, LABEL))
        if names
    ]
    zero_counts_df = _zero_counts_per_column(records, schema.columns).selectExpr(
        f"{column_name(schema.columns)} AS column_name", "n"
    )
    return (
        reduce(DataFrame.union, distinct_dfs, zero_counts_df)
        .groupBy("column_name")
        .agg(*alias_columns(n_distinct="sum(n)", is_constant="sum(n) <= 1"))
        .selectExpr(
            "*",
            f"{is_in('column_name', schema.symbolic)} AND NOT is_constant AS one_hot",
        )
    )


def estimate_distinct_counts(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count (including null) with a fixed-size theta sketch.

    The sketch is exact up to thousands of distinct values, so ``is_constant`` is always exact.
    """
    hash_exprs = {
        name: f"nvl2({name}, xxhash64({name}), NULL)" for name in map(quoted, columns)
    }
    sketch_exprs = [
        {
            "n": "count(*)",
            "n_values": f"count({name})",
            "sketch": f"theta_sketch_agg({hash_expr}, {_DISTINCT_SKETCH_BITS})",
        }
        for name, hash_expr in hash_exprs.items()
    ]
    merge_exprs = alias_columns(
        n_null="sum(n - nvl(n_values, 0))",
        n_distinct=f"theta_sketch_estimate(theta_union_agg(sketch, {_DISTINCT_SKETCH_BITS}))",
    )
    return (
        sketch_columns(records, sketch_exprs)
        .unionByName(
            _zero_counts_per_column(records, columns), allowMissingColumns=True
        )
        .groupBy(*alias_columns(column_name=column_name(columns)))
        .agg(*merge_exprs)
        .selectExpr(
            "column_name", "n_null", "n_distinct + int(n_null > 0) AS distinct_estimate"
        )
        .selectExpr("*", "distinct_estimate <= 1 AS is_constant")
    )


def summarize_by_label(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute the min, max, mean and sample stddev of each attribute's finite values per label."""
    agg_exprs = {
        "n_values": "count(value)",
        "n_missing": "count(*) - count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean": "avg(value)",
        "std": sample_std("value"),
    }
    return (
        stack_columns(records.filter(f"{LABEL} IS NOT NULL"), attributes, keep=[LABEL])
        .selectExpr(LABEL, "column_no", f"{finite_or_null('value')} AS value")
        .groupBy(LABEL, "column_no")
        .agg(*alias_columns(**agg_exprs))
        .selectExpr(LABEL, f"{column_name(attributes)} AS attribute", *agg_exprs)
    )


def compute_bin_edges(
    records: DataFrame,
    attributes: Sequence[str],
    n_bins: int = 32,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each attribute's finite values."""
    value_exprs = [finite_or_null(quoted(name)) for name in attributes]
    probabilities = [edge_no / n_bins for edge_no in range(1, n_bins)]
    return (
        compute_column_quantiles(records, value_exprs, probabilities, rank_error)
        .selectExpr(
            "*", f"{column_name(attributes)} AS attribute", "posexplode(quantiles)"
        )
        .selectExpr("attribute", "pos + 1 AS edge_no", "col AS edge", "n_values")
    )


def _zero_counts_per_column(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a row with ``n`` = 0 per ``column_no``, so an empty table still gets a profile."""
    indexes_df = records.sparkSession.range(len(columns), numPartitions=1)
    return indexes_df.selectExpr("int(id) AS column_no", "0L AS n")
