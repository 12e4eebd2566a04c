"""Two-sided p-values for the significance tests.

Spark SQL has no special functions, but Spark ships Apache Commons Math. Calling it through
``java_method`` keeps the computation in the JVM and stays accurate far into the tails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MIN_P_VALUE = 1e-100

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def student_t_p(t_stat: str, dof: str) -> str:
    """Return P(|T| >= |t_stat|) under Student's t distribution, or null if ``t_stat`` is null."""
    t_squared = f"({t_stat}) * ({t_stat})"
    denominator = f"(({dof}) + {t_squared})"
    shape = f"({dof}) / 2"
    # The two forms are mathematically equivalent, but each loses precision in the other's range.
    centre = f"1 - {_regularized_beta(f'{t_squared} / {denominator}', '0.5', shape)}"
    tail = _regularized_beta(f"({dof}) / {denominator}", shape, "0.5")
    return (
        f"CASE WHEN {t_squared} < 1 THEN {centre} WHEN {t_squared} >= 1 THEN {tail} END"
    )


def normal_p(z: str) -> str:
    """Return P(|Z| >= |z|) under the standard normal distribution, or null if ``z`` is null."""
    return f"nvl2({z}, {_call_special_function('Erf', 'erfc', f'abs({z}) / sqrt(2)')}, NULL)"


def binomial_test_p(successes: str, failures: str) -> str:
    """Return the two-sided exact binomial p-value for a success rate of 0.5; 1 for zero trials."""
    min_count = f"least({successes}, {failures})"
    max_count = f"greatest({successes}, {failures})"
    one_tail = _regularized_beta("0.5", max_count, f"{min_count} + 1")
    return f"if({max_count} - {min_count} <= 1, 1D, 2 * {one_tail})"


def zero_if_negligible(p: str) -> str:
    """Replace probabilities below ``MIN_P_VALUE`` with 0."""
    return f"if({p} < {MIN_P_VALUE}, 0D, {p})"


def exact_signed_rank_p(max_n: int) -> Iterator[tuple[int, int, float]]:
    """Yield exact Wilcoxon signed-rank p-values as ``(n, w, p)`` for up to ``max_n`` untied ranks.

    ``w`` takes every possible value of the smaller rank sum. ``subset_counts[s]`` is the number of
    subsets of ranks 1..n that sum to ``s``, built by including or excluding each new rank.
    """
    subset_counts = np.ones(1, dtype=np.int64)
    for n in range(1, max_n + 1):
        subset_counts = np.pad(subset_counts, (0, n)) + np.pad(subset_counts, (n, 0))
        cumulative_counts = np.cumsum(subset_counts[: n * (n + 1) // 4 + 1]).tolist()
        for w, count in enumerate(cumulative_counts):
            yield n, w, min(1.0, 2 * count / 2**n)


def _regularized_beta(x: str, a: str, b: str) -> str:
    return _call_special_function("Beta", "regularizedBeta", x, a, b)


def _call_special_function(class_name: str, method: str, *args: str) -> str:
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(java_method('{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}', '{method}', {double_args}))"
