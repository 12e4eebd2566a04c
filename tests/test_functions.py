"""Tests for SQL literals, number parsing and tail probabilities."""

import math
from itertools import product

import pytest

from tests.awkward_tables import CATEGORY_LEVELS
from tests.support import INF, NAN
from trialworks.functions import distributions, numbers, sql


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_sql_literals_round_trip_exactly(spark):
    values = [
        *CATEGORY_LEVELS,
        "a\nb",
        "\0",
        0.1,
        5e-324,
        -1.7976931348623157e308,
        INF,
        -(2**63),
        7,
    ]
    assert evaluate(spark, *map(sql.literal, values)) == values


def test_quotes_column_names_with_special_characters(spark):
    name = "a.b `c` d"
    df = spark.range(1).select(*sql.alias_columns(**{name: "id + 4"}))
    assert df.selectExpr(sql.quoted(name)).first().asDict() == {name: 4}


def test_empty_lookups_return_null_or_false(spark):
    actual = evaluate(
        spark, sql.index_of([], "'a'"), sql.value_at_index([], "0"), sql.is_in("1", [])
    )
    assert actual == [None, None, False]


def test_only_finite_decimal_numbers_are_parsed(spark):
    valid = {" 17": 17.0, "+3 ": 3.0, "1.2e2": 120.0, "-.5": -0.5, "5.": 5.0}
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "12kB",
        "1d",
        "0x1p3",
        "1,5",
        "1\n",
        "٣",
        None,
    ]
    parsed = evaluate(
        spark,
        *[numbers.parse_decimal(sql.literal(text)) for text in [*valid, *invalid]],
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_all_finite_checks_every_column_without_overflow(spark):
    rows = list(product([0.0, -1.7e308, 5e-324, INF, -INF, NAN, None], repeat=3))
    df = spark.createDataFrame(rows, "a double, b double, c double")
    finite_rows = df.filter(numbers.all_finite("abc")).collect()
    assert sorted(finite_rows) == sorted(product([0.0, -1.7e308, 5e-324], repeat=3))


@pytest.mark.parametrize("t", [0.0, 1e-9, -0.5, 1.0, 4.0, -63.9, 1e12])
def test_student_t_p_value_matches_closed_forms(spark, t):
    expected_dof_1 = 2 / math.pi * math.atan2(1, abs(t))
    root = math.sqrt(2 + t * t)
    expected_dof_2 = 2 / (root * (root + abs(t)))
    actual = evaluate(
        spark, *[distributions.student_t_p(sql.literal(t), dof) for dof in "12"]
    )
    assert actual == pytest.approx([expected_dof_1, expected_dof_2], rel=1e-10, abs=0)


@pytest.mark.parametrize("z", [0.0, 0.3, -1.96, 6.0])
def test_student_t_converges_to_normal_for_large_degrees_of_freedom(spark, z):
    normal_p, student_p = evaluate(
        spark,
        distributions.normal_p(f"{z}D"),
        distributions.student_t_p(f"{z}D", "100000000"),
    )
    assert normal_p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-12, abs=0)
    assert student_p == pytest.approx(normal_p, rel=1e-4, abs=0)


def test_exact_signed_rank_p_values_match_brute_force():
    for n, w, p in distributions.exact_signed_rank_p(8):
        rank_sums = [
            sum(ranks) for ranks in product(*[(0, rank) for rank in range(1, n + 1)])
        ]
        assert p == min(1, 2 * sum(rank_sum <= w for rank_sum in rank_sums) / 2**n)
