"""Rules for merging rows across the versions of a versioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialworks.functions.sql import alias_columns
from trialworks.operators.joins import lookup_join
from trialworks.sources.versioned import VERSION, MergeRule


def append_only() -> MergeRule:
    """Return a rule that keeps all rows from every version."""
    return lambda df: df


def keep_latest(keys: Sequence[str], by: str = VERSION) -> MergeRule:
    """Return an upsert rule that keeps the row with the highest ``by`` value for each key."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = {
            name: f"max_by({name}, {by})" for name in df.columns if name not in keys
        }
        return df.groupBy(*keys).agg(*alias_columns(**agg_exprs))

    return merge


def sum_counts(keys: Sequence[str]) -> MergeRule:
    """Return a rule that sums the counts for each key across versions."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = {name: f"sum({name})" for name in df.columns if name not in keys}
        if VERSION in agg_exprs:
            agg_exprs[VERSION] = f"max({VERSION})"
        return df.groupBy(*keys).agg(*alias_columns(**agg_exprs))

    return merge


def replace_groups(keys: Sequence[str], spread_by: str) -> MergeRule:
    """Return a rule that keeps only the rows from each group's latest version.

    The lookup holds only overwritten groups, so the table is not shuffled as long as there are
    few enough of them to broadcast.
    """

    def merge(df: DataFrame) -> DataFrame:
        version_ranges_df = df.groupBy(*keys).agg(
            *alias_columns(oldest=f"min({VERSION})", newest=f"max({VERSION})")
        )
        joined_df = lookup_join(
            df, version_ranges_df.filter("oldest < newest"), keys, spread_by
        )
        return joined_df.filter(f"newest IS NULL OR {VERSION} = newest").select(
            *df.columns
        )

    return merge
