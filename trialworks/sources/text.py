"""Read and write text files as DataFrames of lines.

Every reader accepts a file, a folder or a glob of text files. A path ending in ``.parquet``
is treated as an archive of such files: a table that already has the reader's output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trialworks.functions.sql import alias_columns, is_in
from trialworks.operators.joins import lookup_join
from trialworks.schema import RecordSchema
from trialworks.session import shuffle_partitions
from trialworks.sources.catalog import ATTRIBUTE_LINES, LINE_COLUMNS, REPORT_LINES
from trialworks.sources.folders import list_child_names, concat_files, new_work_folder
from trialworks.sources.tables import collect_bounded, materialize

MAX_SCHEMA_LINES = 10_000
LINES_PER_TASK = 20_000_000
# Each file split is broadcast as four numbers. This limit equals 64 MB, or about 250 TB of input.
MAX_BROADCAST_SPLITS = 2_000_000

_FILE_NAME_EXPR = "_metadata.file_path AS file_name"
LINE_SCAN_EXPRS = (
    _FILE_NAME_EXPR,
    "_metadata.file_block_start AS split_start",
    "value AS line",
)


def is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name, split_start, line``. Archives have ``line_id``, not ``split_start``."""
    if is_archive(path):
        return spark.read.schema(LINE_COLUMNS).parquet(path)
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(*LINE_SCAN_EXPRS)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Return ``line_id, file_name, line`` for complete files from ``read_lines``, scanned once.

    For text files, the ID is the 1-based line number in the file. Archived lines keep their IDs.
    """
    if "line_id" in lines.columns:
        return lines
    numbered_df = _number_lines(
        _with_row_ids(lines).selectExpr("*", "file_name AS document")
    )
    return numbered_df.selectExpr("line_no AS line_id", "file_name", "line")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``file_name`` (as in ``read_lines``) and ``size`` without opening it."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(_FILE_NAME_EXPR, "length AS size")


def read_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id, line`` with IDs for data splitting, independent of file names and order.

    For text files, the ID is a hash of the line's content and its line number in the file.
    """
    line_id_expr = (
        "line_id" if is_archive(path) else "xxhash64(line_id, line) AS line_id"
    )
    return with_line_ids(read_lines(spark, path)).selectExpr(line_id_expr, "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id, file_name, line``, numbering lines from 1 across files in name order."""
    if is_archive(path):
        return read_lines(spark, path)
    numbered_df = _number_lines(_scan(spark, path).selectExpr("*", "0 AS document"))
    return numbered_df.selectExpr("line_no AS line_id", "file_name", "line")


def read_schema(spark: SparkSession, path: str) -> RecordSchema:
    """Parse the attribute declarations in a schema file."""
    lines = (
        ATTRIBUTE_LINES.read_path(spark, path)
        if is_archive(path)
        else _scan(spark, path)
    )
    rows = collect_bounded(lines, MAX_SCHEMA_LINES, "lines in the schema file")
    return RecordSchema.from_declarations(row.line for row in sorted(rows))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read text reports as ``experiment_id, line_no, line``.

    Files in an ``experiment_id=<n>`` folder, in name order, form the report for experiment
    ``n``. Any other file is a separate report, identified by a hash of its path.
    """
    if is_archive(path):
        return REPORT_LINES.read_path(spark, path)
    parsed_id = "try_cast(regexp_extract(file_name, '/experiment_id=(-?[0-9]+)/[^/]+$') AS long)"
    hashed_id = "shiftrightunsigned(xxhash64(file_name), 1)"
    lines = _scan(spark, path).selectExpr(
        "*", f"nvl({parsed_id}, {hashed_id}) AS document"
    )
    return _number_lines(lines).selectExpr(
        "document AS experiment_id", "line_no", "line"
    )


def write_reports(
    lines: DataFrame, path: str, lines_per_task: int = LINES_PER_TASK
) -> None:
    """Write ``experiment_id, line_no, line`` as one text file per experiment, in line order.

    Reports longer than ``lines_per_task`` are sorted and written by multiple tasks, and the part
    files are then concatenated. A row may contain several lines; its ``line_no`` is the last one's.
    """
    spark = lines.sparkSession
    n_tasks = shuffle_partitions(lines.sparkSession)
    long_reports_df = (
        lines.filter(f"line_no > {lines_per_task}").select("experiment_id").distinct()
    )
    long_report_ids = [row.experiment_id for row in long_reports_df.collect()]
    is_long = is_in("experiment_id", long_report_ids)
    _write_in_order(
        lines.filter(f"NOT ({is_long})").repartition(n_tasks, "experiment_id"), path
    )
    if not long_report_ids:
        return
    chunk_id = expr(f"(line_no - 1) div {lines_per_task}")
    staging = new_work_folder(spark, "parts")
    repartitioned_df = lines.filter(is_long).repartitionByRange(
        n_tasks, "experiment_id", chunk_id
    )
    _write_in_order(repartitioned_df, staging)
    for folder in (f"experiment_id={report_id}" for report_id in long_report_ids):
        file_names = list_child_names(spark, f"{staging}/{folder}", "part-*")
        file_names.sort(key=lambda name: int(name.split("-")[1]))
        part_paths = [f"{staging}/{folder}/{name}" for name in file_names]
        concat_files(spark, part_paths, f"{path}/{folder}/{file_names[0]}")


def _write_in_order(lines: DataFrame, path: str) -> None:
    sorted_df = lines.sortWithinPartitions("experiment_id", "line_no").select(
        "experiment_id", "line"
    )
    sorted_df.write.partitionBy("experiment_id").mode("append").text(path)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return _with_row_ids(read_lines(spark, path))


def _with_row_ids(lines: DataFrame) -> DataFrame:
    """Add ``row_id``, consecutive within each file split, and put the sort keys before ``line``."""
    row_id_expr = "monotonically_increasing_id() AS row_id"
    return lines.selectExpr("file_name", "split_start", row_id_expr, "line")


def _number_lines(scanned_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` within each ``document``, sorting only one row per file split.

    File splits depend on the executors available at scan time, so they can differ between
    scans. The scan is therefore materialized before the lines in each split are counted.
    """
    # The upper bits of row_id identify the task, so the hash only has to distinguish a few splits.
    split_keys = {
        "task": "shiftright(row_id, 33)",
        "split_hash": "xxhash64(file_name, split_start)",
    }
    lines = materialize(scanned_df).select("*", *alias_columns(**split_keys))
    running_total = (
        "sum(n_lines) OVER (PARTITION BY document ORDER BY file_name, split_start)"
    )
    offsets = (
        lines.groupBy("document", "file_name", "split_start", *split_keys)
        .agg(*alias_columns(n_lines="count(*)", last_row_id="max(row_id)"))
        .selectExpr(*split_keys, f"{running_total} - last_row_id AS shift")
    )
    salt_expr = "shiftright(row_id, 20)"
    joined_df = lookup_join(
        lines, offsets, list(split_keys), salt_expr, MAX_BROADCAST_SPLITS
    )
    return joined_df.selectExpr(
        "document", "row_id + shift AS line_no", "file_name", "line"
    )
