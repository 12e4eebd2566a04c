"""Dictionaries that map the levels of symbolic (categorical) columns to integer indexes.

Levels are indexed from 0 by descending frequency, with ties broken in code point order. Null
and unseen values share the index after the last level. Strings are matched exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from trialworks.functions.sql import literal, alias_columns, is_in, index_of, quoted
from trialworks.operators.joins import merge_join, salted_left_join
from trialworks.operators.ordered import with_range_blocks, with_running_totals
from trialworks.operators.profiling import column_name, stack_columns
from trialworks.operators.records import deduplicate
from trialworks.schema import ATTACK, LABEL
from trialworks.sources.tables import create_local_dataframe, materialize

MAX_LEVELS_IN_MEMORY = 250_000
MAX_BYTES_IN_MEMORY = 64_000_000

# Up to this size, searching a frequency-ordered literal list is faster than a hash join.
_MAX_INLINE_LEVELS = 256
# Limits on the number and byte length of levels inlined as literals in a filter.
_MAX_COMMON_LEVELS = 1000
_MAX_COMMON_BYTES = 256


@dataclass(frozen=True)
class InMemoryLevelDictionary:
    """A level dictionary that fits in driver memory and indexes records without a shuffle."""

    levels: Mapping[str, Sequence[str]]
    with_nulls: frozenset[str] = frozenset()

    @classmethod
    def from_counts(
        cls, columns: Sequence[str], counts: Iterable[tuple[str, str | None, int]]
    ) -> InMemoryLevelDictionary:
        """Build a dictionary from ``(column, level, row count)`` tuples; None represents null."""
        sort_keys: dict[str, list[tuple[int, str]]] = {name: [] for name in columns}
        columns_with_nulls = set()
        for name, level, n_rows in counts:
            if n_rows == 0 or name not in sort_keys:
                continue
            if level is None:
                columns_with_nulls.add(name)
            else:
                sort_keys[name].append((-n_rows, level))
        ranked_levels = {
            name: [level for _, level in sorted(sort_keys[name])] for name in columns
        }
        return cls(ranked_levels, frozenset(columns_with_nulls))

    @property
    def sizes(self) -> dict[str, int]:
        return {name: len(levels) for name, levels in self.levels.items()}

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the dictionary as a DataFrame of ``column_name, level, level_index``."""
        rows = [
            (name, level, index)
            for name, levels in self.levels.items()
            for index, level in enumerate(levels)
        ]
        return create_local_dataframe(
            spark, rows, "column_name string, level string, level_index int"
        )

    def index(self, records: DataFrame) -> DataFrame:
        """Replace levels with their indexes, preserving column names and order."""
        inline_exprs = {
            name: expr(f"nvl({index_of(levels, quoted(name))}, {len(levels)})")
            for name, levels in self.levels.items()
            if len(levels) <= _MAX_INLINE_LEVELS
        }
        indexed_df = records.withColumns(inline_exprs)
        for name, n_levels in self.sizes.items():
            if name not in inline_exprs:
                lookup_df = broadcast(
                    _get_column_levels(self.table(records.sparkSession), name)
                )
                indexed_df = _replace_with_index(
                    indexed_df.join(lookup_df, name, "left"), name, n_levels, records
                )
        return indexed_df


@dataclass(frozen=True)
class DistributedLevelDictionary:
    """A level dictionary of any size, with the same interface as ``InMemoryLevelDictionary``.

    The levels of the ``small`` columns are broadcast; the others are indexed by a salted join.
    """

    ranked: DataFrame
    sizes: Mapping[str, int]
    with_nulls: frozenset[str]
    small: frozenset[str]

    def table(self, spark: SparkSession) -> DataFrame:
        return self.ranked.select("column_name", "level", "level_index")

    def index(self, records: DataFrame) -> DataFrame:
        indexed_df = records
        for name, n_levels in self.sizes.items():
            lookup_df = _get_column_levels(self.ranked, name)
            if name in self.small:
                joined_df = indexed_df.join(broadcast(lookup_df), name, "left")
            else:
                joined_df = materialize(
                    salted_left_join(indexed_df, lookup_df, [name], "struct(*)")
                )
            indexed_df = _replace_with_index(joined_df, name, n_levels, records)
        return indexed_df


LevelDictionary = InMemoryLevelDictionary | DistributedLevelDictionary


def level_counts(
    records: DataFrame, columns: Sequence[str], **sum_exprs: str
) -> DataFrame:
    """Return ``column_name, level, n_rows``, including a null level for columns with nulls.

    Each of ``sum_exprs``, a boolean or small integer expression, is summed under its own name.
    """
    agg_exprs = {"n_rows": "count(*)"} | {
        name: f"sum(nvl(int({name}), 0))" for name in sum_exprs
    }
    return (
        stack_columns(
            records.select("*", *alias_columns(**sum_exprs)),
            columns,
            keep=list(sum_exprs),
        )
        .groupBy("column_no", "value")
        .agg(*alias_columns(**agg_exprs))
        .selectExpr(
            f"{column_name(columns)} AS column_name", "value AS level", *agg_exprs
        )
    )


def rank_levels(counts_df: DataFrame) -> DataFrame:
    """Add ``level_index`` to the non-null rows of ``level_counts``, at any cardinality."""
    levels_df = counts_df.filter("level IS NOT NULL").selectExpr(
        "*", "-n_rows AS rarity", "1 AS n"
    )
    blocked_df = with_range_blocks(levels_df, "column_name", "rarity", "level")
    ranked_df = with_running_totals(blocked_df, ["column_name"], "rarity, level", ["n"])
    return ranked_df.selectExpr(
        "column_name", "level", "n_rows", "int(n_so_far - 1) AS level_index"
    )


def fit_level_dictionary(
    records: DataFrame,
    columns: Sequence[str],
    max_in_memory: int = MAX_LEVELS_IN_MEMORY,
) -> LevelDictionary:
    """Fit a dictionary in one pass, collecting levels to the driver only if they fit in memory."""
    if not columns:
        return InMemoryLevelDictionary({}, frozenset())
    counts_df = materialize(level_counts(records, columns))
    size_exprs = alias_columns(
        n_levels="count(level)",
        n_values="count(*)",
        n_bytes="nvl(sum(octet_length(level)), 0)",
    )
    column_stats = counts_df.groupBy("column_name").agg(*size_exprs).collect()

    def fits_in_memory(*stats: Row) -> bool:
        within_level_limit = sum(row.n_levels for row in stats) <= max_in_memory
        return (
            within_level_limit
            and sum(row.n_bytes for row in stats) <= MAX_BYTES_IN_MEMORY
        )

    if fits_in_memory(*column_stats):
        return InMemoryLevelDictionary.from_counts(columns, counts_df.collect())
    return DistributedLevelDictionary(
        materialize(rank_levels(counts_df)),
        {row.column_name: row.n_levels for row in column_stats},
        frozenset(
            row.column_name for row in column_stats if row.n_values > row.n_levels
        ),
        frozenset(row.column_name for row in column_stats if fits_in_memory(row)),
    )


def find_unseen_levels(
    history_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Find levels in incoming connections that are absent from history, with their traffic.

    Incoming records are deduplicated by ``conn_id``. Most contain only common levels and are
    filtered out before any shuffle; the rest are anti-joined against all known levels.
    """
    candidates_df = incoming_df.filter(_has_uncommon_level(history_df, columns))
    records = candidates_df.selectExpr(
        "conn_id", "seen_at", LABEL, *map(quoted, columns)
    )
    agg_exprs = alias_columns(
        n_records="count(*)",
        n_attacks=f"count_if({LABEL} = '{ATTACK}')",
        first_seen_at="min(seen_at)",
    )
    incoming_levels_df = (
        stack_columns(deduplicate(records, "conn_id"), columns, keep=["seen_at", LABEL])
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(*agg_exprs)
    )
    known_levels_df = stack_columns(history_df, columns).distinct()
    return (
        merge_join(
            incoming_levels_df, known_levels_df, ["column_no", "value"], "left_anti"
        )
        .withColumn(
            "n_arrivals", incoming_df.selectExpr("count(DISTINCT conn_id)").scalar()
        )
        .selectExpr(
            f"{column_name(columns)} AS attribute",
            "value AS level",
            "n_records",
            "n_attacks",
            "n_records / n_arrivals AS share",
            "first_seen_at",
        )
    )


def _has_uncommon_level(history_df: DataFrame, columns: Sequence[str]) -> str:
    """Build a predicate matching records with a level outside the most frequent in history."""
    counts_df = level_counts(history_df, columns).filter(
        f"octet_length(level) <= {_MAX_COMMON_BYTES}"
    )
    common_levels = {name: [] for name in columns}
    for name, level, _ in counts_df.orderBy(desc("n_rows")).take(_MAX_COMMON_LEVELS):
        common_levels[name].append(level)
    return " OR ".join(
        f"NOT ({is_in(quoted(name), common_levels[name])})" for name in columns
    )


def _get_column_levels(levels_df: DataFrame, name: str) -> DataFrame:
    return levels_df.filter(f"column_name = {literal(name)}").selectExpr(
        f"level AS {quoted(name)}", "level_index AS _index"
    )


def _replace_with_index(
    joined_df: DataFrame, name: str, n_levels: int, original_df: DataFrame
) -> DataFrame:
    indexed_df = joined_df.withColumn(name, expr(f"nvl(_index, {n_levels})"))
    return indexed_df.selectExpr(*map(quoted, original_df.columns))
