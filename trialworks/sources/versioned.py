"""A keyed, merge-on-read Parquet table whose write cost is proportional to the change size.

The table is partitioned by ranges of an integer column, and its files are sorted by that column.
Each version is one atomically published folder. It contains the new ``rows``, the ``merged`` rows
of any partitions it compacted, and a manifest listing the folders that currently make up each
partition. Partitions unaffected by a change are neither read nor written.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trialworks.sources.folders import (
    list_child_names,
    publishing,
    read_small_file,
    write_small_file,
)
from trialworks.sources.tables import create_local_dataframe

VERSION = "version"

# Ranges of 2 ** RANGE_BITS keys map to partitions round-robin, which bounds the partition count.
RANGE_BITS = 10
N_PARTITIONS = 1024

_MANIFEST_FILE = "parts.json"

MergeRule = Callable[[DataFrame], DataFrame]
Manifest = dict[int, list[str]]


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table whose versions become visible to readers atomically.

    Rows to be merged must have the same value in the partition key ``divided_by``. Rows that fail
    the ``visible`` predicate are tombstones: they take part in merges but are hidden from reads.
    """

    spark: SparkSession
    path: str
    columns: str
    merge: MergeRule
    divided_by: str
    visible: str = "true"
    changes_per_compaction: int = 16

    def exists(self) -> bool:
        return self.next_version() > 0

    def next_version(self) -> int:
        return (
            max(map(int, list_child_names(self.spark, self.path, "[0-9]*")), default=-1)
            + 1
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return self.read_with_versions(partitions).drop(VERSION)

    def read_with_versions(
        self, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) with the ``version`` that wrote each row."""
        selected = [
            folders
            for partition, folders in self._manifest().items()
            if partitions is None or partition in partitions
        ]
        df = self._scan(folders[0] for folders in selected if len(folders) == 1)
        if unmerged := [
            folder for folders in selected if len(folders) > 1 for folder in folders
        ]:
            df = df.unionByName(self.merge(self._scan(unmerged)))
        return df.filter(self.visible)

    def last_change(self) -> DataFrame:
        """Read the rows added by the latest version, without merging. The table must exist."""
        latest_folder = f"{_version_folder(self.next_version() - 1)}/rows"
        return self._scan(
            _list_partitions(self.spark, self.path, latest_folder).values()
        )

    def superseded(self) -> list[str]:
        """List the data folders that are no longer read and can be deleted by the table owner."""
        live_folders = {
            folder for folders in self._manifest().values() for folder in folders
        }
        return [
            f"{self.path}/{folder}"
            for version in list_child_names(self.spark, self.path, "[0-9]*")[:-1]
            for subfolder in ("rows", "merged")
            for folder in _list_partitions(
                self.spark, self.path, f"{version}/{subfolder}"
            ).values()
            if folder not in live_folders
        ]

    def apply(self, changes: DataFrame, version: int | None = None) -> bool:
        """Merge changes into the table. They must be pre-merged, e.g. to one row per key.

        Returns False without writing if the table is already at or past ``version``. Streams
        pass their batch ID as the version, which makes batch replays idempotent.
        """
        next_version = self.next_version()
        if version is not None and version < next_version:
            return False
        self._publish(
            changes, next_version if version is None else version, self._manifest()
        )
        return True

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._publish(df, self.next_version(), {})

    def _manifest(self) -> Manifest:
        if not (next_version := self.next_version()):
            return {}
        text = read_small_file(
            self.spark,
            f"{self.path}/{_version_folder(next_version - 1)}/{_MANIFEST_FILE}",
        )
        return {
            int(partition): folders for partition, folders in json.loads(text).items()
        }

    def _publish(self, df: DataFrame, version: int, manifest: Manifest) -> None:
        version_folder = _version_folder(version)
        with publishing(self.spark, f"{self.path}/{version_folder}") as staging:
            added = self._write(
                df.withColumn(VERSION, expr(f"{version}L")), staging, "rows"
            )
            threshold = self.changes_per_compaction
            if to_compact := [
                partition
                for partition in added
                if len(manifest.get(partition, ())) > threshold
            ]:
                existing_df = self._scan(
                    folder
                    for partition in to_compact
                    for folder in manifest.pop(partition)
                )
                new_df = self._scan(
                    [added.pop(partition) for partition in to_compact], staging
                )
                added |= self._write(
                    self.merge(existing_df.union(new_df)), staging, "merged"
                )
            for partition, folder in added.items():
                manifest.setdefault(partition, []).append(f"{version_folder}/{folder}")
            write_small_file(
                self.spark, f"{staging}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

    def _write(self, df: DataFrame, root: str, subfolder: str) -> dict[int, str]:
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        rebalanced_df = df.selectExpr("*", _partition_expr(self.divided_by)).hint(
            "rebalance", "part"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("part", self.divided_by)
        sorted_df.write.partitionBy("part").parquet(f"{root}/{subfolder}")
        return _list_partitions(self.spark, root, subfolder)

    def _scan(self, folders: Iterable[str], root: str | None = None) -> DataFrame:
        schema = f"{self.columns}, {VERSION} long"
        if paths := [f"{root or self.path}/{folder}" for folder in folders]:
            return self.spark.read.schema(schema).parquet(*paths)
        return create_local_dataframe(self.spark, [], schema)


def collect_partition_ids(df: DataFrame, key: str) -> set[int]:
    """Return the partition IDs that the rows map to in a table partitioned by ``key``."""
    return {
        row.part for row in df.selectExpr(_partition_expr(key)).distinct().collect()
    }


def _partition_expr(key: str) -> str:
    return f"nvl(int(shiftright({key}, {RANGE_BITS}) & {N_PARTITIONS - 1}), 0) AS part"


def _version_folder(version: int) -> str:
    return f"{version:012d}"


def _list_partitions(spark: SparkSession, root: str, folder: str) -> dict[int, str]:
    names = list_child_names(spark, f"{root}/{folder}", "part=*")
    return {int(name.removeprefix("part=")): f"{folder}/{name}" for name in names}
