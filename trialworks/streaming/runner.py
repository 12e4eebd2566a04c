"""Shared streaming setup: file source, checkpoint, trigger, and Parquet and foreachBatch sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from trialworks.session import (
    SHUFFLE_PARTITIONS,
    WIDE_ROW_SETTINGS,
    default_settings,
    is_local,
)
from trialworks.sources.catalog import CONNECTION_LINES, Table
from trialworks.sources.tables import read_with_same_schema
from trialworks.sources.text import LINE_SCAN_EXPRS, is_archive
from trialworks.sources.versioned import VersionedTable
from trialworks.streaming.tables import SinkTable

# Duplicates can arrive arbitrarily late, so there is no watermark to evict state. RocksDB
# keeps that state on disk rather than on the heap, and checkpoints only the changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Stream:
    """A streaming job that reads files from ``source`` and writes to the ``output`` folder.

    The checkpoint is stored in the output folder, so restarting with the same output resumes the
    job. With a trigger ``interval`` (such as "1 minute") the job runs indefinitely; without one
    it processes the files available at startup and stops.
    """

    spark: SparkSession
    source: str
    output: str
    files_per_batch: int = 10_000
    interval: str | None = None

    def rows(self, table: Table) -> DataFrame:
        """Stream Parquet files from the source using the table's schema."""
        return self._reader().schema(table.columns).parquet(self._pattern())

    def lines(self) -> DataFrame:
        """Stream lines from text files or a Parquet archive, with the ``read_lines`` schema."""
        if is_archive(self.source):
            return self.rows(CONNECTION_LINES)
        return self._reader().text(self._pattern()).selectExpr(*LINE_SCAN_EXPRS)

    def table(self, sink_table: SinkTable) -> VersionedTable:
        """Open a sink table in the output folder for ``for_each_batch`` to update."""
        return sink_table.open(self.spark, self.output)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append to an output Parquet table with exactly-once semantics and return that table."""
        path = f"{self.output}/{name}"
        self._run(df.writeStream.format("parquet").option("path", path))
        return read_with_same_schema(df, path)

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each micro-batch's new or updated rows. Batches may be replayed."""
        self._run(df.writeStream.outputMode("update").foreachBatch(handler))

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def _pattern(self) -> str:
        """Return the source as a glob, the only form in which a stream accepts a single file."""
        parent, separator, name = self.source.rstrip("/").rpartition("/")
        return f"{parent}{separator}{{{name}}}"

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.output}/_checkpoint"
        ).trigger(**trigger)
        settings = _STATE_STORE_SETTINGS | WIDE_ROW_SETTINGS
        if is_local(self.spark):
            # Spark never coalesces state partitions, and the default of 200 overloads one machine.
            settings[SHUFFLE_PARTITIONS] = str(
                self.spark.sparkContext.defaultParallelism
            )
        # The query snapshots the session's settings when it starts.
        with default_settings(self.spark, settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
