"""Strict number parsing, and arithmetic that returns null instead of an error or NaN."""

from __future__ import annotations

from collections.abc import Iterable

from trialworks.functions.sql import matches_regex, quoted

# ASCII digits with optional sign, decimal point and exponent. Spark's cast is more lenient:
# it also accepts "NaN", "1d", hexadecimal floats and surrounding control characters.
DECIMAL_PATTERN = (
    r" *+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
)
# At most 18 digits, so the value always fits in a bigint.
INTEGER_PATTERN = r" *+[+-]?+[0-9]{1,18}+ *+"


def is_finite(value: str) -> str:
    """Check that a value is finite: false for NaN or infinity, null for null input."""
    return f"(abs({value}) < double('Infinity'))"


def all_finite(columns: Iterable[str]) -> str:
    """Check that all given columns are finite; never true if any is null.

    Each column gets its own predicate. Spark's constraint propagation expands a predicate for every
    combination of column aliases, so a single predicate over dozens of columns would hang planning.
    """
    return (
        f"({' AND '.join(is_finite(quoted(column)) for column in columns) or 'true'})"
    )


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse a string as a double, returning null unless it is a finite decimal number."""
    number = finite_or_null(f"try_cast({text} AS double)")
    return f"if({matches_regex(text, DECIMAL_PATTERN)}, {number}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"nvl(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(margin: str) -> str:
    """Convert log odds to a probability; extreme margins saturate at exactly 0 or 1."""
    return f"(1 / (1 + exp(-({margin}))))"


def population_std(value: str) -> str:
    """Build a population standard deviation aggregate that is exactly 0 for constant values."""
    return f"if(min({value}) = max({value}), 0D, stddev_pop({value}))"


def sample_std(value: str) -> str:
    """Build a sample standard deviation aggregate: null for one value, exactly 0 if constant."""
    return f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"
