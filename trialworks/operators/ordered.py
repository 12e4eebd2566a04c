"""Order-dependent operations that scale to groups of any size.

A window partitioned by group sends the whole group to one task, and one experiment may hold a
third of a table. Each group is therefore split into *blocks*, contiguous ranges of its sort
order. Windows run within a block; a second window over per-block aggregates carries over the
state from preceding blocks. Group keys must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from trialworks.functions.sql import alias_columns, is_in
from trialworks.operators.joins import merge_join
from trialworks.operators.sketches import compute_column_quantiles
from trialworks.session import shuffle_partitions
from trialworks.sources.tables import materialize

BLOCK = "block"
POSITIONS_PER_BLOCK = 1 << 14
MAX_VALUE_BLOCKS = 1 << 15
# Number of Arrow batches (10,000 rows each by default) a task buffers to pack into arrays.
BATCHES_PER_PACKING = 32

_CLASS_COUNTS = ("n_positive", "n_negative")
_RUNNING_FRAME = "UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_value_blocks(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    descending: bool = False,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Assign each row to a block by bucketing a finite numeric column.

    Block boundaries are quantiles across all groups, with two blocks per task, so no block is too
    large however skewed a group's values are. Small groups stay in a single block. Tied values
    share a block, so the caller must first aggregate them to one row per group.

    Boundaries affect only how work is distributed, never the results, so they can be estimated
    from another DataFrame that is cheaper to scan (``learn_from``).
    """
    group_hash = f"hash({', '.join(keys)})"
    boundaries, large_group_hashes = _block_quantiles(
        learn_from or df, [column, group_hash]
    )
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    bucketed_df = Bucketizer(splits=splits, inputCol=column, outputCol=BLOCK).transform(
        df
    )
    # Any group with more than one block's worth of rows appears among the hash quantiles.
    block_expr = (
        f"if({is_in(group_hash, map(int, large_group_hashes))}, int({BLOCK}), 0)"
    )
    # Make the block non-nullable so Spark does not recompute it in a join's inferred null filter.
    return bucketed_df.withColumn(
        BLOCK, expr(f"{-1 if descending else 1} * nvl({block_expr}, 0)")
    )


def with_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Assign blocks by range partitioning on sort columns of any type.

    ``order_by`` must start with the group keys. Spark resamples the range boundaries on every
    evaluation, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def with_running_totals(
    blocked_df: DataFrame, keys: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<col>_so_far`` and ``<col>_total`` within each group."""
    block_window = _over_clause([*keys, BLOCK], order_by, _RUNNING_FRAME)
    offsets_df = (
        blocked_df.groupBy(*keys, BLOCK)
        .agg(*alias_columns(**{name: f"sum({name})" for name in sum_cols}))
        .selectExpr(
            *keys,
            BLOCK,
            *[
                f"sum({name}) {_over_clause(keys, BLOCK, _PRECEDING_FRAME)} AS {name}_before"
                for name in sum_cols
            ],
            *[
                f"sum({name}) {_over_clause(keys, BLOCK, _UNBOUNDED_FRAME)} AS {name}_total"
                for name in sum_cols
            ],
        )
    )
    running_sum_exprs = [
        f"sum({name}) {block_window} AS {name}_within" for name in sum_cols
    ]
    return merge_join(
        blocked_df.selectExpr("*", *running_sum_exprs), offsets_df, [*keys, BLOCK]
    ).selectExpr(
        *blocked_df.columns,
        *[
            f"nvl({name}_before, 0) + {name}_within AS {name}_so_far"
            for name in sum_cols
        ],
        *[f"{name}_total" for name in sum_cols],
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], position_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in each column with the last preceding non-null value in the group.

    ``position_col`` must hold integers that are unique within each group. Fixed-width columns
    (numbers, booleans) are cheapest to fill, as Spark aggregates them without sorting.
    """
    blocked_df = df.selectExpr(
        "*", f"{position_col} div {POSITIONS_PER_BLOCK} AS {BLOCK}"
    )
    block_window = _over_clause([*keys, BLOCK], position_col, _RUNNING_FRAME)
    preceding_window = _over_clause(keys, BLOCK, _PRECEDING_FRAME)
    last_value_exprs = {
        name: f"max_by({name}, nvl2({name}, {position_col}, NULL))" for name in columns
    }
    carryover_df = (
        blocked_df.groupBy(*keys, BLOCK)
        .agg(*alias_columns(**last_value_exprs))
        .selectExpr(
            *keys,
            BLOCK,
            *[
                f"last({name}, true) {preceding_window} AS {name}_before"
                for name in columns
            ],
        )
        .dropna(how="all", subset=[f"{name}_before" for name in columns])
    )
    fill_exprs = {name: expr(f"last({name}, true) {block_window}") for name in columns}
    return (
        merge_join(
            blocked_df.withColumns(fill_exprs), carryover_df, [*keys, BLOCK], "left"
        )
        .withColumns({name: expr(f"nvl({name}, {name}_before)") for name in columns})
        .selectExpr(*df.columns)
    )


def rank_statistics(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    is_positive: str,
    weight: str = "1",
) -> DataFrame:
    """Compute exact Mann-Whitney rank statistics of a finite score for each group.

    Returns ``n_positive``, ``n_negative``, ``n_neither`` (unranked rows where ``is_positive`` is
    null), ``wins`` (the U statistic: pairs in which the positive row scores higher, with ties
    counting half) and ``tie_term`` (the sum of t^3 - t over all tie sizes t). Pairs are counted
    from running totals and never materialized. Each row is counted ``weight`` times.
    """
    score_counts_df = df.groupBy(*keys, score_col).agg(
        *alias_columns(
            n_positive=f"sum(if({is_positive}, {weight}, 0))",
            n_negative=f"sum(if(NOT ({is_positive}), {weight}, 0))",
            n_neither=f"sum(if(({is_positive}) IS NULL, {weight}, 0))",
        )
    )
    tie_size = "double(n_positive + n_negative)"
    partial_stats_df = with_value_blocks(
        score_counts_df, keys, score_col, learn_from=df
    ).selectExpr(
        "*",
        "double(n_positive) * n_negative / 2 AS wins",
        f"({tie_size} - 1) * {tie_size} * ({tie_size} + 1) AS tie_term",
    )
    return _merge_ordered_partitions(
        _merge_ordered_partitions(partial_stats_df, [*keys, BLOCK], score_col),
        keys,
        BLOCK,
    )


def packed_rank_statistics(
    df: DataFrame,
    keys: Sequence[str],
    scores: Sequence[str],
    is_positive: str,
    weight: str = "1",
) -> DataFrame:
    """Compute class counts and ``wins`` as in ``rank_statistics``, per group and ``score_no``.

    Scores are shuffled and sorted as arrays instead of row by row. This is faster for a few large
    groups and slower for many small ones. Weights must be integers.
    """
    score_exprs = {
        f"_score{idx}": f"double({score})" for idx, score in enumerate(scores)
    }
    count_exprs = alias_columns(
        n_positive=f"nvl(bigint(if({is_positive}, {weight}, 0)), 0L)",
        n_negative=f"nvl(bigint(if(NOT ({is_positive}), {weight}, 0)), 0L)",
    )
    packed_df = _pack_by_block(
        df.select(*keys, *alias_columns(**score_exprs), *count_exprs),
        keys,
        list(score_exprs),
    )
    score_keys = [*keys, "score_no"]
    return _merge_ordered_partitions(
        _rank_packed(packed_df, [*score_keys, BLOCK]), score_keys, BLOCK
    )


def _pack_by_block(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Pack scores and their class counts into arrays by group, block and ``score_no``.

    Ties are aggregated before packing, so a very frequent score does not skew its block.
    """
    boundaries = _block_quantiles(df, score_cols)
    array_cols = ["_score", *_CLASS_COUNTS]
    fields = {
        BLOCK: "0L",
        "_score": "array(0D)",
        **dict.fromkeys(_CLASS_COUNTS, "array(0L)"),
    }
    schema = df.select(*keys, *alias_columns(**fields, score_no="0L")).schema

    def aggregate_by(
        table: pa.Table, group_cols: list[str], agg_func: str, agg_cols: Sequence[str]
    ) -> pa.Table:
        groups = table.group_by(group_cols, use_threads=False)
        return groups.aggregate([(name, agg_func) for name in agg_cols]).rename_columns(
            [*group_cols, *agg_cols]
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, BATCHES_PER_PACKING)):
            for idx, score_col in enumerate(score_cols):
                score_counts = aggregate_by(
                    table, [*keys, score_col], "sum", _CLASS_COUNTS
                )
                block_ids = np.searchsorted(
                    boundaries[idx], score_counts[score_col].to_numpy()
                )
                blocked = score_counts.rename_columns(
                    [*keys, *array_cols]
                ).append_column(BLOCK, [block_ids])
                packed = aggregate_by(blocked, [*keys, BLOCK], "list", array_cols)
                yield from packed.append_column(
                    "score_no", [np.full(len(packed), idx)]
                ).to_batches()

    return df.mapInArrow(pack_batches, schema)


def _rank_packed(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts and ``wins`` from the packed scores of each key."""
    schema = packed_df.select(
        *keys, *alias_columns(n_positive="0L", n_negative="0L", wins="0D")
    ).schema

    def compute_block_stats(block: pa.Table) -> pa.Table:
        scores, *class_counts = (
            np.concatenate([chunk.flatten().to_numpy() for chunk in block[name].chunks])
            for name in ("_score", *_CLASS_COUNTS)
        )
        sort_order = np.argsort(scores)
        sorted_scores = scores[sort_order]
        tie_starts = np.flatnonzero(
            np.append(True, sorted_scores[1:] != sorted_scores[:-1])
        )
        positives, negatives = (
            np.add.reduceat(counts[sort_order], tie_starts) for counts in class_counts
        )
        wins = positives * (np.cumsum(negatives) - negatives / 2)
        totals = [values.sum(keepdims=True) for values in (positives, negatives, wins)]
        return pa.table([*(block[name][:1] for name in keys), *totals], schema.names)

    return packed_df.groupBy(*keys).applyInArrow(compute_block_stats, schema)


def _block_quantiles(df: DataFrame, value_exprs: Sequence[str]) -> list[list[float]]:
    """Return the distinct quantiles of each expression that split rows into two blocks per task."""
    n_blocks = min(2 * shuffle_partitions(df.sparkSession), MAX_VALUE_BLOCKS)
    probabilities = [step / n_blocks for step in range(1, n_blocks)]
    quantile_rows = compute_column_quantiles(
        df, value_exprs, probabilities, rank_error=0.25 / n_blocks
    ).collect()
    quantiles_by_column = {row.column_no: row.quantiles for row in quantile_rows}
    return [
        sorted(set(quantiles_by_column.get(idx, []))) for idx in range(len(value_exprs))
    ]


def _merge_ordered_partitions(
    partial_stats_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge the rank statistics of consecutive score ranges.

    The positives in each range also outrank all negatives in lower ranges, which adds to ``wins``.
    """
    sum_cols = [
        name
        for name in (*_CLASS_COUNTS, "n_neither", "tie_term")
        if name in partial_stats_df.columns
    ]
    sum_exprs = {name: f"sum({name})" for name in sum_cols}
    return (
        partial_stats_df.selectExpr(
            "*",
            f"sum(n_negative) {_over_clause(keys, order_by, _PRECEDING_FRAME)} AS negatives_below",
        )
        .groupBy(*keys)
        .agg(
            *alias_columns(
                **sum_exprs,
                wins="sum(wins + double(n_positive) * nvl(negatives_below, 0))",
            )
        )
    )


def _over_clause(keys: Sequence[str], order_by: str, frame: str) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS BETWEEN {frame})"
