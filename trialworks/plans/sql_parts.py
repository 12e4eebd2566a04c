"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are reference implementations that favour clarity over performance and
scalability. They are deliberately independent of the Spark implementation.
"""

from __future__ import annotations

from collections.abc import Iterable

from trialworks.schema import CONNECTION_SCHEMA

ALL_FINITE = " AND ".join(
    f'isfinite("{name}")' for name in CONNECTION_SCHEMA.continuous
)


def string_literals(values: Iterable[str]) -> str:
    """Format the values as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to a double, or yields null if it is not a finite decimal."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def unpivot_sql(table: str, columns: Iterable[str], id_columns: str = "conn_id") -> str:
    """Build SQL that unpivots ``columns`` into ``name, value`` rows, retaining ``id_columns``."""
    return " UNION ALL ".join(
        f"""SELECT {id_columns}, '{name}' AS name, "{name}" AS value FROM {table}"""
        for name in columns
    )


def population_std(expr: str) -> str:
    return f"if(min({expr}) = max({expr}), 0, stddev_pop({expr}))"


def sample_std(expr: str) -> str:
    return (
        f"if(count({expr}) > 1 AND min({expr}) = max({expr}), 0, stddev_samp({expr}))"
    )
