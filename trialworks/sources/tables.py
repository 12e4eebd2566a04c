"""Helpers for writing Parquet tables, creating local DataFrames and collecting with a row limit."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialworks.session import WIDE_ROW_SETTINGS, default_settings, map_concurrently
from trialworks.sources.folders import new_work_folder, publishing

# Without this, shuffle files remain until the JVM garbage-collects the plan that produced them.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Keep row groups small, since readers and writers buffer several copies of each. By default,
# Parquet doesn't check a row group's size until it has 100 rows.
_LARGE_VALUE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back."""
    with default_settings(df.sparkSession, WIDE_ROW_SETTINGS):
        df.write.parquet(path)
    return read_with_same_schema(df, path)


def write_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> list[DataFrame]:
    """Write independent tables concurrently to ``<folder>/<name>`` and return them in order."""
    with default_settings(spark, WIDE_ROW_SETTINGS):
        return map_concurrently(
            spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
        )


def publish_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> list[DataFrame]:
    """Like ``write_tables``, but publish a new folder atomically once all writes succeed."""
    with publishing(spark, folder) as staging:
        write_tables(spark, staging, **tables)
    return [
        read_with_same_schema(df, f"{folder}/{name}") for name, df in tables.items()
    ]


def read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table using the schema of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss."""
    return write_table(df, new_work_folder(df.sparkSession, "table"))


def repartition_by_bucket(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Repartition by bucket ID so that ``materialize_bucketed`` writes one file per bucket."""
    return df.repartitionById(n_buckets, pmod(F.hash(key), lit(n_buckets)))


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize already compressed data as a bucketed table, freeing shuffle files eagerly.

    Tables with the same bucketing can be grouped together by ``key`` without a shuffle.
    """
    spark = df.sparkSession
    name = f"trialworks_{uuid.uuid4().hex}"
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        writer = df.write.bucketBy(n_buckets, key)
        writer.saveAsTable(
            name,
            "parquet",
            path=new_work_folder(spark, "table"),
            **_LARGE_VALUE_WRITE_OPTIONS,
        )
    # Bucketing metadata is only available via the catalog. Dropping the table keeps its files.
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows. Its size is known and scans need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``."""
    with default_settings(df.sparkSession, WIDE_ROW_SETTINGS):
        rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows that must fit on the driver (e.g. model parameters); raise if over ``limit``."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise ValueError(f"more than {limit:,} {description}")
    return rows
