"""Ingest headerless CSV files into a typed table and quarantine malformed lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trialworks.functions.sql import literal, alias_columns, is_in
from trialworks.operators.csv_lines import (
    BAD_NUMBER,
    FIELD_COUNT,
    LineLayout,
    parse_lines,
    rejected_lines,
    parse_line_ids,
)
from trialworks.operators.joins import lookup_join, merge_join
from trialworks.operators.merge_rules import sum_counts
from trialworks.schema import ATTACK, LABEL
from trialworks.sources.folders import list_child_names, publishing
from trialworks.sources.tables import (
    create_local_dataframe,
    materialize,
    write_table,
    write_tables,
)
from trialworks.sources.text import (
    is_archive,
    list_files,
    read_lines,
    read_schema,
    with_line_ids,
)

FILES_PER_LOAD = 10_000

_AUDIT_AGGREGATES = {
    "n_lines": "count_if(fate = 'read')",
    "n_field_count": f"count_if(fate = '{FIELD_COUNT}')",
    "n_bad_number": f"count_if(fate = '{BAD_NUMBER}')",
    "n_accepted": "count_if(fate = 'accepted')",
    "n_attack": "count_if(is_attack)",
}
_AUDIT_COLUMNS = ", ".join(
    ["file_name string", *[f"{name} long" for name in _AUDIT_AGGREGATES]]
)
_SIZE_COLUMNS = "file_name string, size long"


@dataclass(frozen=True)
class RecordStore:
    """A store of ``load-<n>`` batches, each with ``accepted``, ``quarantine`` and ``tally`` tables.

    A load's three tables are published atomically, and only after their row counts reconcile.
    """

    spark: SparkSession
    path: str

    def loads(self) -> list[int]:
        names = list_child_names(self.spark, self.path, "load-*")
        return [int(name.removeprefix("load-")) for name in names]

    def load(
        self,
        lines: DataFrame,
        layout: LineLayout,
        number: int,
        file_sizes: DataFrame | None = None,
    ) -> None:
        """Write whole files' lines and any ``file_sizes`` as load ``number``, unless it exists."""
        if number in self.loads():
            return
        lines = with_line_ids(lines)
        with publishing(self.spark, f"{self.path}/load-{number:012d}") as staging:
            if file_sizes is not None:
                write_table(file_sizes.coalesce(1), f"{staging}/sizes")
            accepted, rejected = write_tables(
                self.spark,
                staging,
                accepted=parse_lines(lines, layout),
                quarantine=rejected_lines(lines, layout),
            )
            audit_counts = write_table(
                _compute_audit_counts(lines, accepted, rejected), f"{staging}/tally"
            )
            mismatch = audit_counts.filter(
                "n_lines != n_accepted + n_field_count + n_bad_number"
            ).first()
            if mismatch is not None:
                raise RuntimeError(
                    f"accepted and quarantined lines don't add up: {mismatch}"
                )

    def accepted(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/load-*/accepted")

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/load-*/quarantine")

    def tally(self) -> DataFrame:
        """Return per-file counts of lines read, rejected, accepted and labelled as attacks."""
        if not self.loads():
            return create_local_dataframe(self.spark, [], _AUDIT_COLUMNS)
        audit_counts = self.spark.read.schema(_AUDIT_COLUMNS).parquet(
            f"{self.path}/load-*/tally"
        )
        return sum_counts(["file_name"])(audit_counts)

    def sizes(self) -> DataFrame:
        """Return each text file's size in bytes at load time, where recorded."""
        if not list_child_names(self.spark, self.path, "load-*/sizes"):
            return create_local_dataframe(self.spark, [], _SIZE_COLUMNS)
        return self.spark.read.schema(_SIZE_COLUMNS).parquet(
            f"{self.path}/load-*/sizes"
        )


def run_ingest(
    spark: SparkSession,
    data_path: str,
    schema_path: str,
    output: str,
    files_per_load: int = FILES_PER_LOAD,
    quoting: bool = False,
    stated_ids: bool = False,
) -> DataFrame:
    """Incrementally load new CSV files and return all accepted records.

    Files are tracked by name, so reruns skip those already loaded; the job fails if a loaded
    file's size has changed. Completed loads survive an interruption. A line archive is ingested
    as a single load. ``quoting`` enables double-quoted fields. ``line_id`` is the line number
    within the file, or the line's first field if ``stated_ids`` is set.
    """
    store = RecordStore(spark, output)
    layout = LineLayout(read_schema(spark, schema_path), quoting=quoting)
    # List sizes before reading lines, so the next run detects a file that grew in between.
    files = None if is_archive(data_path) else list_files(spark, data_path)
    lines = read_lines(spark, data_path)
    if stated_ids:
        lines = parse_line_ids(lines)
    if files is None:
        batches = _get_new_archived_lines(lines, store)
    else:
        batches = _batch_new_files(lines, files, store, files_per_load)
    for load_number, (batch, file_sizes) in enumerate(
        batches, start=max(store.loads(), default=-1) + 1
    ):
        store.load(batch, layout, load_number, file_sizes)
    if not store.loads():
        # All files are empty. Write an empty load so that the tables still have a schema.
        store.load(lines, layout, 0)
    return store.accepted()


def run_quarantine(
    spark: SparkSession, data_path: str, schema_path: str, output: str
) -> DataFrame:
    """Write only the CSV lines that fail schema validation, with their location and reason."""
    layout = LineLayout(read_schema(spark, schema_path))
    return write_table(
        rejected_lines(with_line_ids(read_lines(spark, data_path)), layout), output
    )


def _batch_new_files(
    lines: DataFrame, files: DataFrame, store: RecordStore, files_per_load: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield lines and sizes per batch of new files. Filtering by name lets Spark prune files."""
    if store.loads():
        _validate_files_unchanged(files, store.sizes(), "bytes")
    remaining_files = new_files = materialize(
        merge_join(files, store.tally(), ["file_name"], "anti")
    )
    while batch := remaining_files.orderBy("file_name").take(files_per_load):
        file_names = [file.file_name for file in batch]
        file_sizes = create_local_dataframe(store.spark, batch, _SIZE_COLUMNS)
        yield lines.filter(is_in("file_name", file_names)), file_sizes
        remaining_files = new_files.filter(f"file_name > {literal(file_names[-1])}")


def _get_new_archived_lines(
    lines: DataFrame, store: RecordStore
) -> list[tuple[DataFrame, None]]:
    if not store.loads():
        return [(lines, None)]
    loaded_counts = store.tally().select("file_name", "n_lines")
    _validate_files_unchanged(
        lines.groupBy("file_name").count(), loaded_counts, "lines"
    )
    joined = lookup_join(lines, loaded_counts, ["file_name"], spread_by="line_id")
    new_lines = joined.filter("n_lines IS NULL").select(*lines.columns)
    return [] if new_lines.isEmpty() else [(new_lines, None)]


def _validate_files_unchanged(
    current_sizes: DataFrame, loaded_sizes: DataFrame, unit: str
) -> None:
    size_dfs = current_sizes.toDF("file_name", "size"), loaded_sizes.toDF(
        "file_name", "loaded"
    )
    if (
        changed_file := merge_join(*size_dfs, ["file_name"])
        .filter("size != loaded")
        .first()
    ):
        name, size, loaded_size = changed_file
        raise ValueError(
            f"{name} was loaded with {loaded_size:,} {unit}, but now has {size:,}"
        )


def _compute_audit_counts(
    lines: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count input and output rows independently so that they can be reconciled.

    An ``Observation`` would avoid the extra input scan, but after using one, a Spark 4.1 session
    can no longer score with a newly fitted logistic model.
    """
    line_statuses = (
        lines.selectExpr("file_name", "'read' AS fate", "false AS is_attack")
        .union(rejected.selectExpr("file_name", "reason", "false"))
        .union(accepted.selectExpr("file_name", "'accepted'", f"{LABEL} = '{ATTACK}'"))
    )
    return line_statuses.groupBy("file_name").agg(*alias_columns(**_AUDIT_AGGREGATES))
