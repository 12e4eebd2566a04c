"""Corpus-wide word and n-gram counts, with frequency filters for building models.

Counts are aggregated by *key*: a non-negative long whose high bits identify a *group*, such as a
language, and whose remaining bits identify the item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, get, lit

from trialworks.functions.sql import index_of
from trialworks.sources.tables import materialize

ITEM_BITS = 55
N_GROUPS = 256
KEY_GROUP_EXPR = f"int(shiftright(key, {ITEM_BITS}))"

_MAX_BUFFERED_KEYS = 1 << 21
_ROWS_PER_BATCH = 1 << 16


def pack_group_keys(groups: np.ndarray, items: np.ndarray) -> np.ndarray:
    return (
        groups.astype(np.int64) << ITEM_BITS
        | items.view(np.int64) & (1 << ITEM_BITS) - 1
    )


def get_top_languages(documents: DataFrame) -> list[str]:
    """Return the most frequent languages, one per group. Null and the rest share the last group."""
    language_counts = documents.filter("lang IS NOT NULL").groupBy("lang").count()
    return [
        row.lang
        for row in language_counts.orderBy(desc("count"), "lang").take(N_GROUPS - 1)
    ]


def language_index(languages: list[str]) -> Column:
    return expr(f"nvl({index_of(languages, 'lang')}, {len(languages)})")


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> DataFrame:
    """Return materialized ``key`` and ``n`` counts, pre-aggregating to reduce the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for keys in extract_keys(batch):
                buffer.append(keys)
                if sum(map(len, buffer)) >= _MAX_BUFFERED_KEYS:
                    yield from _count_buffered_keys(buffer)
                    buffer = []
        yield from _count_buffered_keys(buffer)

    partial_counts = df.mapInArrow(count_partition, "key long, n long")
    return materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))


def filter_most_frequent(
    counts: DataFrame, limit: int, per_group: bool = False
) -> DataFrame:
    """Return at most ``limit`` rows with the largest ``n``, overall or per group.

    Ties are kept or dropped together. To avoid sorting the counts, the threshold comes from the
    histogram of ``n``, which has at most sqrt(2 * total) rows.
    """
    group = expr(KEY_GROUP_EXPR) if per_group else lit(0)
    histogram = counts.select(group.alias("group"), "n").groupBy("group", "n").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group").orderBy(desc("n"))
    )
    selected_bins = histogram.withColumn("as_frequent", cumulative_count).filter(
        f"as_frequent <= {limit}"
    )
    return _filter_by_min_count(counts, selected_bins, group)


def filter_by_coverage(counts: DataFrame, fraction: float) -> DataFrame:
    """Return each group's most frequent rows, enough to cover ``fraction`` of its occurrences."""
    group = expr(KEY_GROUP_EXPR)
    histogram = counts.groupBy(group.alias("group"), "n").agg(F.sum("n").alias("mass"))
    window = Window.partitionBy("group")
    preceding_mass = F.sum("mass").over(window.orderBy(desc("n"))) - col("mass")
    flagged_bins = histogram.withColumn(
        "needed", preceding_mass < fraction * F.sum("mass").over(window)
    )
    return _filter_by_min_count(counts, flagged_bins.filter("needed"), group)


def _filter_by_min_count(
    counts: DataFrame, selected_bins: DataFrame, group: Column
) -> DataFrame:
    thresholds = dict(selected_bins.groupBy("group").agg(F.min("n")).collect())
    thresholds_sql = ", ".join(
        str(thresholds.get(i, "NULL")) for i in range(max(thresholds, default=0) + 1)
    )
    return counts.filter(col("n") >= get(expr(f"array({thresholds_sql})"), group))


def collect_as_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver as a NumPy array. ``df`` must have a bounded size."""
    return [column.to_numpy() for column in df.toArrow().columns]


def compute_group_totals(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct keys and the total occurrences for each group."""
    totals_df = counts.groupBy(expr(KEY_GROUP_EXPR)).agg(count("*"), F.sum("n"))
    groups, *aggregates = collect_as_arrays(totals_df)
    totals = np.zeros((2, N_GROUPS), np.int64)
    totals[:, groups] = aggregates
    return totals[0], totals[1]


def _count_buffered_keys(buffer: list[np.ndarray]) -> list[pa.RecordBatch]:
    if not buffer:
        return []
    keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
    return pa.table({"key": keys, "n": counts}).to_batches(_ROWS_PER_BATCH)
