"""Joins that scale to any input size, including heavily skewed keys.

By default, Spark chooses broadcast joins using size estimates from compressed files, which can
be far too low. Every join here therefore either counts its small side first or uses sort-merge.

To handle skew, each row gets a *salt* derived from an expression that varies within its key,
and the other side is replicated once per salt that occurs with the key. A hot key then spreads
over up to ``N_SALT_BUCKETS`` tasks, while rare keys are not needlessly replicated. Salts are
deterministic hashes, so a retried task sends its rows to the same partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from trialworks.functions.sql import alias_columns, quoted
from trialworks.sources.tables import collect_if_small, create_local_dataframe

MAX_BROADCAST_ROWS = 100_000
N_SALT_BUCKETS = 1 << 14

RowFilter = Callable[[DataFrame], DataFrame]


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two potentially large DataFrames. Assumes the join keys are not skewed."""
    return left.join(right.hint("merge"), list(keys), how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join a lookup table with unique keys, broadcasting if small and salting otherwise."""
    if (lookup_rows := collect_if_small(lookup_df, max_broadcast_rows)) is None:
        return salted_left_join(df, lookup_df, keys, spread_by)
    local_lookup_df = create_local_dataframe(
        df.sparkSession, lookup_rows, lookup_df.schema
    )
    return df.join(broadcast(local_lookup_df), list(keys), "left")


def build_broadcast_key_filter(others: DataFrame, key: str) -> RowFilter | None:
    """Build a shuffle-free filter that keeps rows whose integer key appears in ``others``.

    Returns None if there are too many keys to broadcast. The caller then processes more rows,
    which is cheaper than a shuffle join that sends the hottest key to a single task.
    """
    keys_df = others.select(key).distinct()
    if (key_rows := collect_if_small(keys_df, MAX_BROADCAST_ROWS)) is None:
        return None
    if not key_rows:
        return lambda df: df.filter("false")
    # The range predicate is pushed down to the Parquet scan, which skips files outside the range.
    in_range = col(key).between(min(key_rows)[0], max(key_rows)[0])
    broadcast_keys_df = broadcast(
        create_local_dataframe(others.sparkSession, key_rows, keys_df.schema)
    )
    return lambda df: df.filter(in_range).join(broadcast_keys_df, key, "left_semi")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join a lookup table of any size using salting. Lookup keys must be unique."""
    salted_df = _with_salt(df, spread_by)
    salted_lookup_df = merge_join(
        salted_df.selectExpr(*map(quoted, keys), "_salt").distinct(), lookup_df, keys
    )
    return merge_join(salted_df, salted_lookup_df, [*keys, "_salt"], "left").drop(
        "_salt"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window's single task per group."""
    salted_df = _with_salt(df, spread_by)
    aggregates_df = (
        salted_df.groupBy(*keys)
        .agg(*alias_columns(**aggregates, _salts="collect_set(_salt)"))
        .selectExpr(*keys, *aggregates, "explode(_salts) AS _salt")
    )
    return merge_join(salted_df, aggregates_df, [*keys, "_salt"]).drop("_salt")


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.selectExpr("*", f"hash({spread_by}) & {N_SALT_BUCKETS - 1} AS _salt")
