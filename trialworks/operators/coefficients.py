"""Parse and summarise logistic regression coefficient vectors from text reports.

Vectors contain no spaces and are either sparse, ``(<width>,[<slots>],[<values>])``, or dense,
``[<values>]``. Malformed lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialworks.functions.numbers import is_finite, population_std
from trialworks.functions.sql import matches_regex, alias_columns
from trialworks.operators.report_parsing import (
    LINE_KEY,
    RUN_HEADING_EXPRS,
    forward_fill_headings,
)
from trialworks.vocabulary import COEFFICIENTS

# Match lists by character class only and validate their elements afterwards: a repeated
# regex group would overflow the stack on a long vector.
_SLOTS_PATTERN = r"\[(?![,0-9]*[0-9]{10})[,0-9]*+\]"
_VALUES_PATTERN = r"\[[-+.,0-9eE]*+\]"
_SPARSE_VECTOR_PATTERN = rf"\([0-9]{{1,9}},{_SLOTS_PATTERN},{_VALUES_PATTERN}\)"

# Every valid vector gets an entry in this slot so that vectors can be counted after exploding.
_SENTINEL_SLOT = -1


def parse_coefficients(lines: DataFrame) -> DataFrame:
    """Return one row per vector line and non-zero slot, with the preceding heading's trial."""
    is_vector_line = _is_vector_line_sql(f"{_SPARSE_VECTOR_PATTERN}|{_VALUES_PATTERN}")
    return (
        _explode_vector_entries(
            forward_fill_headings(lines, RUN_HEADING_EXPRS, is_vector_line, line="line")
        )
        .filter(f"slot != {_SENTINEL_SLOT}")
        .select(*LINE_KEY, "slot", "trial", "width", "coefficient")
    )


def slot_stability(lines: DataFrame) -> DataFrame:
    """Compute sign counts, mean and std over sparse vectors, per experiment, width and slot.

    Unlisted slots count as zeros but are never materialised: the moments of the non-zero values
    are adjusted by the number of models. Each window partition is bounded by the vector width.
    """
    moments = alias_columns(
        n="count(*)",
        n_positive="count_if(coefficient > 0)",
        centre="avg(coefficient)",
        spread=population_std("coefficient"),
    )
    return (
        _explode_vector_entries(
            lines.filter(_is_vector_line_sql(_SPARSE_VECTOR_PATTERN))
        )
        .groupBy("experiment_id", "width", "slot")
        .agg(*moments)
        .selectExpr("*", "max(n) OVER (PARTITION BY experiment_id, width) AS n_models")
        .filter(f"slot != {_SENTINEL_SLOT}")
        .selectExpr(
            "experiment_id",
            "width",
            "slot",
            "n_models",
            "n_positive",
            "n - n_positive AS n_negative",
            "centre * (n / n_models) AS mean",
            "sqrt(n / n_models) * hypot(spread, centre * sqrt((n_models - n) / n_models)) AS std",
        )
    )


def _is_vector_line_sql(pattern: str) -> str:
    is_full_match = matches_regex("line", f"{COEFFICIENTS}: (?:{pattern})")
    return f"(startswith(line, '{COEFFICIENTS}') AND {is_full_match})"


def _explode_vector_entries(vector_lines: DataFrame) -> DataFrame:
    """Emit ``width, slot, coefficient`` for each valid vector's non-zero slots and sentinel."""
    is_sparse = "endswith(line, ')')"
    sparse_width = "int(substring_index(substring_index(line, ',', 1), '(', -1))"
    sparse_slots = _parse_array_sql(
        "substring_index(substring_index(line, ']', 1), '[', -1)", "int"
    )
    values = _parse_array_sql(
        "substring_index(substring_index(line, '[', -1), ']', 1)", "double"
    )
    is_valid = f"""size(slots) = size(values)
        AND forall(values, value -> {is_finite("value")})
        AND forall(slots, slot -> slot < width)
        AND slots = array_distinct(sort_array(slots))"""
    entries = (
        f"arrays_zip(array_append(slots, {_SENTINEL_SLOT}), array_append(values, 1D))"
    )
    # Drop invalid lines by having the generator emit no rows. A filter would be pushed down
    # below the parsing and repeat it for every predicate.
    return (
        vector_lines.selectExpr("*", f"{values} AS values")
        .selectExpr(
            "*",
            f"if({is_sparse}, {sparse_width}, size(values)) AS width",
            f"if({is_sparse}, {sparse_slots}, sequence(0, size(values) - 1)) AS slots",
        )
        .selectExpr(
            "*", f"inline(if({is_valid}, {entries}, NULL)) AS (slot, coefficient)"
        )
        .filter("coefficient != 0")
    )


def _parse_array_sql(csv_expr: str, item_type: str) -> str:
    """Build SQL that parses a comma-separated list into an array; uncastable items become null."""
    return f"try_cast(if({csv_expr} = '', array(), split({csv_expr}, ',')) AS array<{item_type}>)"
