"""Infer CSV field types from a full scan of the values.

Each field gets the narrowest type (integer, double or string) that fits all its non-empty
values, defaulting to string if there are none. Fields tend to have low cardinality, so values
are counted first and each distinct value is parsed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialworks.functions.numbers import INTEGER_PATTERN, parse_decimal
from trialworks.functions.sql import matches_regex, alias_columns, value_at_index
from trialworks.operators.csv_lines import FIELDS, LAST_FIELD, has_field_count
from trialworks.schema import LABEL, RecordSchema
from trialworks.vocabulary import SPLITS, TEST, TRAIN

# Value formats, from narrowest to widest, and the field type each one maps to.
_EMPTY, _INTEGER, _DECIMAL, _TEXT = range(4)
_FIELD_TYPES = ("string", "integer", "double", "string")


def check_declared_kinds(lines_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Compare each field's declared kind with the kind inferred from its values."""
    n_fields = len(schema.columns)
    declared_kinds = [
        "continuous" if name in schema.continuous else "symbolic"
        for name in schema.columns
    ]
    agg_exprs = alias_columns(
        n_values=f"sum(if(form > {_EMPTY}, n, 0))",
        n_not_numbers=f"sum(if(form = {_TEXT}, n, 0))",
    )
    return (
        _fill_missing_fields(
            _count_value_formats(lines_df.select("line"), n_fields), n_fields
        )
        .groupBy("field_no")
        .agg(*agg_exprs)
        .selectExpr(
            "field_no",
            f"{value_at_index(schema.columns, 'field_no')} AS attribute",
            f"{value_at_index(declared_kinds, 'field_no')} AS declared_kind",
            "n_values",
            "n_not_numbers",
            "if(n_values > 0 AND n_not_numbers = 0, 'continuous', 'symbolic') AS inferred_kind",
        )
        .selectExpr("*", "declared_kind = inferred_kind AS agrees")
    )


def compare_field_types(
    train_df: DataFrame, test_df: DataFrame, n_fields: int
) -> DataFrame:
    """Infer field types separately for a training and a test file, and compare them."""
    lines_df = train_df.selectExpr(f"'{TRAIN}' AS split", "line").union(
        test_df.selectExpr(f"'{TEST}' AS split", "line")
    )
    type_exprs = {
        f"{split}_type": value_at_index(
            _FIELD_TYPES, f"max(if(split = '{split}', form, {_EMPTY}))"
        )
        for split in SPLITS
    }
    empty_count_exprs = {
        f"{split}_empty": f"sum(if(split = '{split}' AND form = {_EMPTY}, n, 0))"
        for split in SPLITS
    }
    return (
        _fill_missing_fields(_count_value_formats(lines_df, n_fields), n_fields)
        .groupBy("field_no")
        .agg(*alias_columns(**type_exprs, **empty_count_exprs))
        .selectExpr(
            "*",
            "train_type = 'string' AS categorical",
            "train_type = test_type AS agrees",
        )
    )


def text_fields_by_label(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Return ``n_rows`` and the fields with non-numeric values (``text_fields``) per label."""
    agg_exprs = alias_columns(
        n_rows="sum(if(field_no = 0, n, 0))",
        text_fields=f"collect_set(if(form = {_TEXT}, field_no, NULL))",
    )
    labelled_df = lines_df.selectExpr(f"{LAST_FIELD} AS {LABEL}", "line")
    return _count_value_formats(labelled_df, n_fields).groupBy(LABEL).agg(*agg_exprs)


def most_common_field_count(lines_df: DataFrame) -> int:
    counts_df = lines_df.groupBy(*alias_columns(n_fields=f"size({FIELDS})")).count()
    most_common = counts_df.orderBy("count", "n_fields", ascending=False).first()
    if most_common is None:
        raise ValueError("there are no lines to take the number of fields from")
    return most_common.n_fields


def _count_value_formats(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Return ``field_no``, format (``form``) and count ``n`` for each distinct field value.

    All columns other than ``line`` are used as additional grouping keys.
    """
    group_cols = [name for name in lines_df.columns if name != "line"]
    format_expr = f"""CASE
        WHEN text = '' THEN {_EMPTY}
        WHEN {matches_regex("text", INTEGER_PATTERN)} THEN {_INTEGER}
        WHEN {parse_decimal("text")} IS NOT NULL THEN {_DECIMAL}
        ELSE {_TEXT} END"""
    return (
        lines_df.filter(has_field_count(n_fields))
        .selectExpr(*group_cols, f"posexplode({FIELDS}) AS (field_no, text)")
        .groupBy(*group_cols, "field_no", "text")
        .agg(*alias_columns(n="count(*)"))
        .selectExpr(*group_cols, "field_no", f"{format_expr} AS form", "n")
    )


def _fill_missing_fields(formats_df: DataFrame, n_fields: int) -> DataFrame:
    """Add a placeholder row per field, so every field appears even if the input is empty."""
    fields_df = formats_df.sparkSession.range(n_fields, numPartitions=1).selectExpr(
        "int(id) AS field_no"
    )
    return formats_df.unionByName(fields_df, allowMissingColumns=True)
