"""Test helpers: Spark-free table readers, result assertions and brute-force reference metrics."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trialworks.schema import CONNECTION_CLASSES
from trialworks.schema import CONNECTION_SCHEMA as SCHEMA

NAN, INF = math.nan, math.inf


def read_arrow(data_dir: str, table: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table}.parquet")


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    return read_arrow(data_dir, table).to_pandas()


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:10],
        expected_rows[:10],
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row)
        assert all(map(_values_match, row, expected_row)), (row, expected_row)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes written."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def read_complete_records(data_dir: str, table: str) -> pd.DataFrame:
    """Read connections with finite continuous features, deduplicated and sorted by ``conn_id``."""
    records = (
        read_pandas(data_dir, table).drop_duplicates("conn_id").sort_values("conn_id")
    )
    return records[np.isfinite(records[list(SCHEMA.continuous)]).all(axis=1)]


def read_labelled_records(data_dir: str, table: str = "connections") -> pd.DataFrame:
    records = read_complete_records(data_dir, table)
    return records[records.label.isin(CONNECTION_CLASSES)]


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairs = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return float(pairs.mean() + 1) / 2 if pairs.size else None


def _sort_key(row: tuple) -> list:
    exact = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    rounded = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [repr(exact), repr([value is None for value in row]), rounded]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-7, abs_tol=1e-10)
    return value == wanted
