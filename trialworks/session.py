"""SparkSession setup and helpers for temporary configs, caching and concurrent actions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Whole-stage codegen emits one huge method to score or encode a wide row, which runs several
# times slower until HotSpot JIT-compiles it. Compilation takes seconds and is skipped for methods
# over 8,000 bytes. Above this limit, Spark falls back to generating many small methods.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "2500"}
# When wide rows are only counted, the single large method is worth the JIT warm-up.
COUNTING_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# These configs must be set before the session starts. Iterative jobs reuse a few hundred
# generated classes, but the codegen cache holds only 100 by default. A single-user session
# needs neither an isolated class loader nor the Python call site of every expression.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

# Number of active contexts using each temporary setting, keyed by session ID and config key.
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def session_builder(app_name: str, enable_ui: bool = False) -> SparkSession.Builder:
    """Return a builder for a SparkSession dedicated to this library."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return builder.config("spark.ui.enabled", enable_ui)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session.

    The settings are visible to other threads, so they may affect performance but never results.
    When contexts overlap, a setting is unset only after the last one exits.
    """
    with _setting_ref_counts_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        managed_keys = [
            key
            for key in settings
            if key in unset_keys or _setting_ref_counts[id(spark), key]
        ]
        _setting_ref_counts.update((id(spark), key) for key in managed_keys)
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[id(spark), key] -= 1
                if not _setting_ref_counts[id(spark), key]:
                    del _setting_ref_counts[id(spark), key]
                    spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    with default_settings(rows.sparkSession, WIDE_ROW_SETTINGS):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Collection[Item],
    n_threads: int | None = None,
) -> list[Result]:
    """Apply ``func`` to the items concurrently, in the caller's job group and scheduler pool.

    If a call fails, pending calls are cancelled and its exception is re-raised.
    """
    if n_threads == 1 or len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(n_threads or len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
