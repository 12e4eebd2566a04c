"""Build SQL strings for identifiers, literals and small lookups."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

Constant = str | int | float | None

_NEEDS_NO_ESCAPE = re.compile(r"[A-Za-z0-9_ .:,/=%-]*")
_MAX_INLINE_NUMBERS = 256


def alias_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format an exact SQL literal, hex-encoding strings with special characters to avoid escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if not isinstance(value, str):
        return str(value)
    if _NEEDS_NO_ESCAPE.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode one row into several, each given as a mapping of column name to expression."""
    row_fields = (
        ", ".join(f"{sql} AS {name}" for name, sql in row.items()) for row in rows
    )
    return f"inline({array(f'struct({fields})' for fields in row_fields)})"


def is_in(value: str, options: Iterable[Constant]) -> str:
    literals = ", ".join(map(literal, options))
    return f"{value} IN ({literals})" if literals else "false"


def matches_regex(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    anchored = literal(rf"^(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def lookup(mapping: Mapping[str, Constant], key_expr: str) -> str:
    """Look up a key in a map literal, returning null if absent. Keys are searched in order."""
    pairs = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"try_element_at(map({pairs}), {key_expr})" if pairs else "NULL"


def index_of(options: Sequence[str], text: str) -> str:
    """Return the zero-based index of ``text`` in ``options``, or null if not found."""
    return (
        f"int({lookup({option: index for index, option in enumerate(options)}, text)})"
    )


def value_at_index(values: Iterable[Constant], index: str) -> str:
    """Return the value at a zero-based index, or null if out of bounds."""
    return f"get({literal_array(values)}, {index})"


def literal_array(values: Iterable[Constant]) -> str:
    """Build an array literal, encoding large numeric arrays as one string to speed up planning."""
    values = list(values)
    value_types = set(map(type, values))
    if len(values) <= _MAX_INLINE_NUMBERS or value_types not in ({int}, {float}):
        return array(map(literal, values))
    element_type = "bigint" if value_types == {int} else "double"
    return f"CAST(split('{','.join(map(repr, values))}', ',') AS array<{element_type}>)"
