"""Completeness filters for model input, and record deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialworks.functions.numbers import all_finite
from trialworks.schema import RecordSchema


def filter_complete_records(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return records whose continuous attributes are all finite. Symbolic ones may be null."""
    return records.filter(all_finite(schema.continuous))


def filter_incomplete_records(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return the records that ``filter_complete_records`` excludes."""
    return records.filter(f"{all_finite(schema.continuous)} IS NOT TRUE")


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical in every column.

    Streaming queries then only need to keep the keys in state. In batch, ``distinct`` gives the
    same result and avoids the sort needed to pick one string value per key.
    """
    return df.dropDuplicates([key]) if df.isStreaming else df.distinct()
