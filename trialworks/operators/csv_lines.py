"""Parse headerless CSV lines into typed records and rejected lines.

Lines are split at every comma, and quotes are literal unless the layout enables quoting. Spaces in
text are preserved, empty fields become null, and the last field is the label. All functions read
the ``line`` column.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trialworks.functions.numbers import parse_decimal
from trialworks.functions.sql import (
    literal,
    matches_regex,
    is_in,
    value_at_index,
    quoted,
)
from trialworks.schema import RecordSchema

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

FIELDS = "split(line, ',')"
LAST_FIELD = "substring_index(line, ',', -1)"

# The common number format. Matches are valid and finite, so they need no further validation.
_PLAIN_NUMBER = " ?+-?+[0-9]{1,18}+(?:[.][0-9]*+)?+"
_ANY_TEXT = "[^,]*+"
# A field and its trailing comma. It counts as quoted only if it starts and ends with a quote.
_QUOTED_FIELD = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_AND_COMMA = rf"(?s)({_QUOTED_FIELD}|{_ANY_TEXT}),"


@dataclass(frozen=True)
class LineLayout:
    """Positional mapping from CSV fields to schema columns, ignoring the ``skipped`` fields.

    With ``quoting``, a field may be enclosed in double quotes. A quoted field may contain commas,
    and any quotes or backslashes inside it are escaped with a backslash.
    """

    schema: RecordSchema
    skipped: tuple[int, ...] = ()
    allow_empty: bool = True
    quoting: bool = False

    @property
    def fields(self) -> str:
        """SQL expression that splits a line into an array of strings."""
        if not self.quoting:
            return FIELDS
        raw_fields = (
            f"regexp_extract_all(concat(line, ','), {literal(_FIELD_AND_COMMA)})"
        )
        escape_pattern = literal(r'\\(["\\])')
        unquoted = f"regexp_replace(substr(field, 2, length(field) - 2), {escape_pattern}, '$1')"
        is_quoted = matches_regex("field", f"(?s){_QUOTED_FIELD}")
        return f"transform({raw_fields}, field -> if({is_quoted}, {unquoted}, field))"

    @property
    def n_fields(self) -> int:
        return len(self.schema.columns) + len(self.skipped)

    @property
    def names(self) -> list[str | None]:
        """The column name of each field, or None if the field is skipped."""
        columns = iter(self.schema.columns)
        return [
            None if i in self.skipped else next(columns) for i in range(self.n_fields)
        ]

    @property
    def numeric_fields(self) -> list[int]:
        continuous = set(self.schema.continuous)
        return [i for i, name in enumerate(self.names) if name in continuous]

    @property
    def required_fields(self) -> list[int]:
        included = [i for i in range(self.n_fields) if i not in self.skipped]
        return [] if self.allow_empty else included

    @classmethod
    def by_position(
        cls, n_fields: int, skipped: Collection[int], text_fields: Collection[int]
    ) -> LineLayout:
        """Build a layout without a schema file, naming the attributes c0, c1 and so on.

        All fields that are not skipped must be non-empty.
        """
        included = [i for i in range(n_fields - 1) if i not in skipped]
        names = {i: f"c{column_no}" for column_no, i in enumerate(included)}
        symbolic = tuple(name for i, name in names.items() if i in text_fields)
        excluded = tuple(i for i in range(n_fields - 1) if i in skipped)
        return cls(
            RecordSchema(tuple(names.values()), symbolic), excluded, allow_empty=False
        )


def has_field_count(n_fields: int) -> str:
    return matches_regex("line", ",".join([_ANY_TEXT] * n_fields))


def matches_layout(layout: LineLayout, fields: str | None = None) -> str:
    """Build a predicate that validates a line, or its pre-split ``fields``, against the layout.

    A single regex accepts typical lines; only the rest are validated field by field.
    """
    fields = fields or layout.fields
    is_valid = f"size({fields}) = {layout.n_fields} AND {_first_invalid_field(layout, fields)} < 0"
    return f"({_matches_fast_path(layout)} OR ({is_valid}))"


def parse_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Parse valid lines into typed columns, placed after any passthrough columns."""
    values = {i: f"nullif(_fields[{i}], '')" for i in range(layout.n_fields)}
    values |= {i: f"try_cast({values[i]} AS double)" for i in layout.numeric_fields}
    columns = [
        f"{values[i]} AS {quoted(name)}" for i, name in enumerate(layout.names) if name
    ]
    valid_lines = _with_fields(lines, layout).filter(matches_layout(layout, "_fields"))
    return valid_lines.selectExpr(*_passthrough_columns(lines), *columns)


def rejected_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Return invalid lines with ``reason``, ``n_fields`` and the first invalid ``attribute``."""
    count_matches = f"size(_fields) = {layout.n_fields}"
    attribute = value_at_index(layout.names, _first_invalid_field(layout, "_fields"))
    slow_path_lines = _with_fields(
        lines.filter(f"NOT {_matches_fast_path(layout)}"), layout
    )
    return slow_path_lines.filter(
        f"NOT {matches_layout(layout, '_fields')}"
    ).selectExpr(
        *_passthrough_columns(lines),
        f"if({count_matches}, '{BAD_NUMBER}', '{FIELD_COUNT}') AS reason",
        "size(_fields) AS n_fields",
        f"if({count_matches}, {attribute}, NULL) AS attribute",
        "line",
    )


def parse_line_ids(lines: DataFrame) -> DataFrame:
    """Split the leading unquoted ID field off each line, returning ``line_id, file_name, line``.

    A line whose first field is not an integer is left unchanged and gets a null ID.
    """
    first_field = "substring_index(line, ',', 1)"
    remainder = f"nvl2(line_id, substr(line, length({first_field}) + 2), line) AS line"
    with_ids = lines.selectExpr(
        f"try_cast({first_field} AS long) AS line_id", "file_name", "line"
    )
    return with_ids.selectExpr("line_id", "file_name", remainder)


def _matches_fast_path(layout: LineLayout) -> str:
    """Build a regex predicate for valid lines with plain numbers and nothing to unquote."""
    number_pattern = f"(?:{_PLAIN_NUMBER})?+" if layout.allow_empty else _PLAIN_NUMBER
    patterns = (
        dict.fromkeys(range(layout.n_fields), _ANY_TEXT)
        | dict.fromkeys(layout.required_fields, "[^,]++")
        | dict.fromkeys(layout.numeric_fields, number_pattern)
    )
    no_quotes_lookahead = '(?![^"]*+")' if layout.quoting else ""
    return matches_regex("line", no_quotes_lookahead + ",".join(patterns.values()))


def _with_fields(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Add ``_fields`` via a generator, so filter pushdown cannot repeat the split per field."""
    return lines.selectExpr("*", f"explode(array({layout.fields})) AS _fields")


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [quoted(name) for name in lines.columns if name != "line"]


def _first_invalid_field(layout: LineLayout, fields: str) -> str:
    """Build SQL for the index of the first field that violates the layout, or -1 if none does."""
    is_bad_number = (
        f"{is_in('at', layout.numeric_fields)} AND {parse_decimal('text')} IS NULL"
    )
    is_invalid = (
        f"if(text = '', {is_in('at', layout.required_fields)}, {is_bad_number})"
    )
    return f"int(array_position(transform({fields}, (text, at) -> {is_invalid}), true) - 1)"
