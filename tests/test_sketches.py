"""Tests that approximate queries stay within their error bounds, even after sketch compaction."""

import numpy as np
import pandas as pd
import pytest

from tests.support import INF, NAN, assert_rows_equal, pairwise_auc, read_pandas
from trialworks.operators import probabilities, profiling
from trialworks.plans import predictions, records
from trialworks.vocabulary import SPLIT_KEY

N_LARGE = 300_000


def assert_near_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_distinct_estimates_are_close_to_exact_counts(spark, tables):
    exact = (
        records.constant_column_check(spark, tables).toPandas().set_index("column_name")
    )
    null_counts = (
        records.incomplete_row_losses(spark, tables)
        .toPandas()
        .set_index("column_name")
        .n_null
    )
    estimates = records.distinct_counts_approx(spark, tables).collect()
    assert len(estimates) == len(exact)
    for column, n_null, estimate, is_constant in estimates:
        assert estimate == pytest.approx(exact.n_distinct[column], rel=0.03)
        assert (n_null, is_constant) == (null_counts[column], exact.is_constant[column])


def test_distinct_estimates_ignore_duplicates_and_order(spark):
    unique_df = spark.range(N_LARGE, numPartitions=1)
    duplicated_df = unique_df.union(unique_df).repartition(5)
    first, second = (
        profiling.estimate_distinct_counts(df, ["id"]).first()
        for df in (unique_df, duplicated_df)
    )
    assert first == second
    assert first.distinct_estimate == pytest.approx(N_LARGE, rel=0.03)


def test_distinct_estimates_compare_numbers_by_value_and_count_null_once(spark):
    rows = [(0.0, NAN, None, 1.0, ""), (-0.0, -NAN, None, None, " ")]
    df = spark.createDataFrame(
        rows, "zero double, nan double, no double, some double, t string"
    )
    assert_rows_equal(
        profiling.estimate_distinct_counts(df, df.columns),
        [
            ("zero", 0, 1, True),
            ("nan", 0, 1, True),
            ("no", 2, 1, True),
            ("some", 1, 2, False),
            ("t", 0, 2, False),
        ],
    )


def test_bin_edges_are_within_rank_error(spark, tables):
    connections = read_pandas(tables, "connections")
    edges = (
        records.attribute_bin_edges_approx(spark, tables)
        .toPandas()
        .sort_values("edge_no")
    )
    assert len(edges) == 34 * 31
    for attribute, attribute_edges in edges.groupby("attribute"):
        values = connections[attribute][np.isfinite(connections[attribute])].to_numpy()
        assert set(attribute_edges.n_values) == {len(values)}
        assert attribute_edges.edge.is_monotonic_increasing
        for edge_no, edge in zip(
            attribute_edges.edge_no, attribute_edges.edge, strict=True
        ):
            assert_near_quantile(edge, values, edge_no / 32, rank_error=0.002)


def test_bin_edges_exclude_non_finite_values_on_large_input(spark):
    df = spark.range(N_LARGE).selectExpr(
        f"if(id % 3 = 0, double('{INF}'), id * id) AS squares",
        "double('NaN') AS nothing",
    )
    values = np.array([float(n * n) for n in range(N_LARGE) if n % 3])
    edges = profiling.compute_bin_edges(df, df.columns).collect()
    assert {(row.attribute, row.n_values) for row in edges} == {
        ("squares", len(values))
    }
    for row in edges:
        assert_near_quantile(row.edge, values, row.edge_no / 32, rank_error=0.002)


def test_score_quartiles_are_within_rank_error(spark, tables):
    scored = (
        read_pandas(tables, "predictions")
        .query("split == 'test'")
        .dropna(subset="label")
    )
    groups = scored[np.isfinite(scored.probability)].groupby(
        ["experiment_id", "model", "label"]
    )
    quartile_rows = predictions.score_quartiles_approx(spark, tables).collect()
    assert len(quartile_rows) == groups.ngroups
    for row in quartile_rows:
        values = groups.get_group(row[:3]).probability.to_numpy()
        assert (row.n_rows, row.min_score, row.max_score) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert_near_quantile(estimate, values, quantile, rank_error=0.004)


def test_score_quartiles_on_large_input(spark):
    scores_df = spark.range(N_LARGE).selectExpr(f"id / {N_LARGE} AS probability")
    row = probabilities.compute_score_quartiles(scores_df, []).first()
    assert [row.q1, row.median, row.q3] == pytest.approx([0.25, 0.5, 0.75], abs=0.004)


def test_binned_auc_is_close_to_exact_auc_for_every_run(spark, tables):
    scored = read_pandas(tables, "predictions").query("label in (0, 1)")
    groups = scored[np.isfinite(scored.probability)].groupby(list(SPLIT_KEY))
    auc_rows = predictions.roc_auc_binned(spark, tables).collect()
    assert len(auc_rows) == groups.ngroups
    for row in auc_rows:
        split: pd.DataFrame = groups.get_group(row[:4])
        exact_auc = pairwise_auc(split.label, split.probability)
        assert (row.n_positive, row.n_negative) == (
            sum(split.label == 1),
            sum(split.label == 0),
        )
        assert row.roc_auc == pytest.approx(exact_auc, abs=0.004)
