"""Helpers for extending and selecting rows that may have extra columns or null or duplicate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json, xxhash64

from trialworks.operators.joins import merge_join

ROW_KEY = "row_key"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    struct_df = df.withColumn(temp_col, struct_col)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def row_key(content_cols: Sequence[str]) -> Column:
    """Build a compact, non-null surrogate key that distinguishes rows sharing an id by content."""
    digest = xxhash64(*content_cols, *[isnull(name) for name in content_cols])
    return struct("doc_id", digest.alias("digest")).alias(ROW_KEY)


def fetch_rows(
    documents: DataFrame, content_cols: Sequence[str], keys: DataFrame
) -> DataFrame:
    """Return the full document for each row of ``keys``; duplicate keys yield duplicate rows.

    Texts are shuffled once. Each task deduplicates documents by key before the shuffle.
    """
    # Cast both keys to string so their types match exactly and the window and join share a shuffle.
    join_key = row_key(content_cols).cast("string").alias(ROW_KEY)
    requested_keys = keys.select(col(ROW_KEY).cast("string"))
    keyed_df = documents.select(join_key, struct("*").alias("document"))
    tiebreaker = to_json(col("document").dropFields(*content_cols))
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(tiebreaker))
    deduplicated_df = keyed_df.withColumn("place", row_number).filter("place = 1")
    return merge_join(requested_keys, deduplicated_df, [ROW_KEY]).select("document.*")
