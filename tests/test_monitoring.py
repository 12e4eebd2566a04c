"""Test correlations, drift and alert explanations against pandas on edge-case and empty tables."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.awkward_tables import write_awkward_tables, write_empty_tables
from tests.support import (
    assert_rows_equal,
    read_complete_records,
    read_arrow,
    read_pandas,
)
from trialworks.operators import correlations
from trialworks.operators.joins import merge_join
from trialworks.plans import records, saved_models
from trialworks.schema import CONNECTION_SCHEMA as SCHEMA
from trialworks.schema import RecordSchema


@pytest.fixture(scope="module")
def folder(small_tables, tmp_path_factory):
    return write_awkward_tables(small_tables, tmp_path_factory.mktemp("tables"))


def reference_drift_distance(baseline, current, is_symbolic):
    baseline, current = (
        sample.dropna() if is_symbolic else sample[np.isfinite(sample)]
        for sample in (baseline, current)
    )
    if baseline.empty or current.empty:
        return len(baseline), len(current), None
    frequencies = [
        sample.value_counts(normalize=True) for sample in (baseline, current)
    ]
    diffs = frequencies[0].sub(frequencies[1], fill_value=0).sort_index()
    return (
        len(baseline),
        len(current),
        diffs.abs().sum() / 2 if is_symbolic else diffs.cumsum().abs().max(),
    )


def reference_contributions(model, pdf):
    contributions = defaultdict(float)
    for attribute, level, weight in (term.values() for term in model["terms"]):
        if weight is not None and attribute in SCHEMA.attributes:
            values = (
                pdf[attribute]
                if attribute in SCHEMA.continuous
                else pdf[attribute] == level
            )
            contributions[attribute] += weight * values.to_numpy()
    return contributions


def test_pearson_and_spearman_correlations_match_pandas(spark, folder):
    values = read_complete_records(folder, "connections")[list(SCHEMA.continuous)]
    matrices = [
        values.corr(method).replace(np.nan, None) for method in ("pearson", "spearman")
    ]
    expected = [
        (*pair, len(values), *(matrix.loc[pair] for matrix in matrices))
        for pair in combinations(SCHEMA.continuous, 2)
    ]
    assert_rows_equal(records.attribute_correlations(spark, folder), expected)


def test_only_rare_values_are_joined_to_their_ranks(spark, monkeypatch):
    rows = [(float(n % 3), float(n % 2), -0.0 if n % 2 else 0.0) for n in range(90)]
    rows += [(float(n % 3), 5.0 + n, -1.0 - n // 2) for n in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    join_row_counts = []

    def merge_join_spy(left, right, keys):
        joined_df = merge_join(left, right, keys)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(correlations, "merge_join", merge_join_spy)
    actual_df = correlations.attribute_correlations(
        df, RecordSchema(("a", "b", "c"), ()), 6
    )
    matrix = df.toPandas().corr("spearman")
    expected = [(*pair, matrix.loc[pair]) for pair in combinations("abc", 2)]
    assert_rows_equal(
        actual_df.select("attribute_a", "attribute_b", "spearman"), expected
    )
    assert join_row_counts == [20, 10]


def test_drift_matches_reference_distribution_distance(spark, folder):
    baseline_pdf = read_pandas(folder, "connections")
    feed_pdf = read_pandas(folder, "new_connections").drop_duplicates("conn_id")
    expected = [
        (
            day,
            name,
            *reference_drift_distance(
                baseline_pdf[name], daily_pdf[name], name in SCHEMA.symbolic
            ),
        )
        for day, daily_pdf in feed_pdf.groupby(feed_pdf.seen_at.dt.date)
        for name in SCHEMA.attributes
    ]
    assert_rows_equal(records.feed_drift_job(spark, folder), expected)


def test_alert_explanations_return_top_contributions(spark, folder):
    baseline_pdf, feed_pdf = (
        read_complete_records(folder, name)
        for name in ("connections", "new_connections")
    )
    expected = []
    for model in read_arrow(folder, "linear_models").to_pylist():
        means = {
            name: values.mean()
            for name, values in reference_contributions(model, baseline_pdf).items()
        }
        contributions = reference_contributions(model, feed_pdf)
        for i, conn_id in enumerate(feed_pdf.conn_id):
            margin = model["intercept"] + sum(
                values[i] for values in contributions.values()
            )
            deltas = sorted(
                (means[name] - values[i], name)
                for name, values in contributions.items()
            )
            expected += [
                (model["model_id"], conn_id, rank, name, -delta, margin)
                for rank, (delta, name) in enumerate(deltas[:3], start=1)
                if margin > 0 and delta < -1e-9
            ]
    assert_rows_equal(saved_models.alert_explanations(spark, folder), expected)


def test_empty_tables_return_null_correlations_and_no_drift_or_alerts(
    spark, small_tables, tmp_path
):
    empty_tables = write_empty_tables(small_tables, tmp_path)
    correlations_df = records.attribute_correlations(spark, empty_tables).drop(
        "attribute_a", "attribute_b"
    )
    assert_rows_equal(correlations_df, [(0, None, None)] * 561)
    assert records.feed_drift_job(spark, empty_tables).isEmpty()
    assert saved_models.alert_explanations(spark, empty_tables).isEmpty()
