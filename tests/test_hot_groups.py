"""Data skew tests: results stay exact and tasks stay balanced when one key has half the rows."""

import re

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows_equal, pairwise_auc
from trialworks.operators import charts, joins, ordered, roc
from trialworks.session import default_settings

N_ROWS = 6000
# Prevent Spark from coalescing partitions or broadcasting the small test data.
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed():
    """Generate skewed data with a tiny score range for the hot key and many ties for other keys."""
    rng = np.random.default_rng(1)
    group = np.where(np.arange(N_ROWS) % 2, 0, rng.integers(1, 30, N_ROWS))
    label = rng.integers(0, 2, N_ROWS)
    signal = (rng.random(N_ROWS) + 0.3 * label) / 1.3
    score = np.where(group == 0, 0.55 + signal * 1e-9, signal.round(1))
    return pd.DataFrame(
        {"g": group, "row_no": range(N_ROWS), "label": label, "probability": score}
    )


@pytest.fixture
def rows(spark, skewed):
    with default_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        yield spark.createDataFrame(skewed)


def largest_task_share(df):
    """Return the largest fraction of the hot key's rows in any partition of the final stage."""
    partition_ids = df.selectExpr("g", "spark_partition_id() AS task").toPandas()
    return partition_ids[partition_ids.g == 0].task.value_counts(normalize=True).max()


def test_value_blocks_split_hot_key_evenly_and_keep_most_small_groups_intact(rows):
    blocks_pdf = ordered.with_value_blocks(rows, ["g"], "probability").toPandas()
    hot_key_pdf = blocks_pdf[blocks_pdf.g == 0]
    assert hot_key_pdf.block.value_counts(normalize=True).max() < 0.25
    assert hot_key_pdf.sort_values("probability").block.is_monotonic_increasing
    assert (blocks_pdf.groupby("g").block.nunique() == 1).mean() > 0.5


def test_auc_matches_pairwise_reference(rows, skewed):
    expected = [
        (g, pairwise_auc(group.label, group.probability))
        for g, group in skewed.groupby("g")
    ]
    scored_df = rows.selectExpr("*", "-probability AS raw_score")
    auc_df = roc.roc_auc(scored_df, ["g"], roc.ALL_SCORE_COLUMNS).select(
        "g", "roc_auc", "roc_auc_raw"
    )
    assert_rows_equal(auc_df, [(g, auc, 1 - auc) for g, auc in expected])


@pytest.mark.parametrize("kept", ["g < 4", "g = 0 AND label = 1", "g < 0"])
def test_packed_score_auc_equals_row_based_auc(rows, kept):
    edge_case_expr = "array(0D, -0D, double('NaN'), NULL, 1.7e308D, -1.7e308D, probability)[row_no % 7]"
    scored_df = rows.where(kept).selectExpr(
        "*", f"{edge_case_expr} AS raw_score", "row_no % 5 AS n"
    )
    args = (scored_df.repartition(3), ["g"], roc.ALL_SCORE_COLUMNS, "n")
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    with default_settings(rows.sparkSession, small_batch_conf):
        actual = roc.roc_auc(*args, few_groups=True).collect()
    assert sorted(actual) == sorted(roc.roc_auc(*args).collect())


def test_binned_auc_is_close_for_hot_key_and_exact_for_small_groups(rows, skewed):
    for actual in roc.compute_binned_roc_auc(rows, ["g"]).collect():
        group = skewed[skewed.g == actual.g]
        exact_auc = pairwise_auc(group.label, group.probability)
        assert (actual.n_negative, actual.n_positive) == tuple(np.bincount(group.label))
        assert actual.roc_auc == pytest.approx(
            exact_auc, abs=0.004 if actual.g == 0 else 1e-12
        )


def test_roc_curve_distributes_hot_key_across_partitions(rows, skewed):
    curve_df = roc.compute_roc_curve(rows, ["g"])
    true_positives = (
        skewed[skewed.g == 0].groupby("probability").label.sum()[::-1].cumsum()
    )
    hot_key_df = curve_df.where("g = 0").select("point_no", "true_positives")
    assert_rows_equal(hot_key_df, enumerate(true_positives.tolist(), start=1))
    assert largest_task_share(curve_df) < 0.5


def test_quartiles_match_numpy_percentiles(rows, skewed):
    stats_df = charts.box_plot_statistics(
        rows.selectExpr("g", "double(row_no % 997) AS value"), ["g"]
    )
    expected = [
        (g, *np.percentile(group.row_no % 997, [25, 50, 75]))
        for g, group in skewed.groupby("g")
    ]
    assert_rows_equal(stats_df.select("g", "q1", "median", "q3"), expected)


def test_forward_fill_propagates_across_all_null_blocks(rows, skewed):
    sparse_expr = "if(row_no % 701 = 9, row_no, NULL)"
    sparse_df = rows.selectExpr("g", "row_no * 500 AS at", f"{sparse_expr} AS mark")
    filled_df = ordered.forward_fill(sparse_df, ["g"], "at", ["mark"])
    expected = skewed.row_no.where(skewed.row_no % 701 == 9).groupby(skewed.g).ffill()
    np.testing.assert_array_equal(filled_df.orderBy("at").toPandas().mark, expected)
    assert largest_task_share(filled_df) < 0.35


def test_group_aggregates_join_to_every_row_without_partition_skew(rows, skewed):
    actual_df = joins.with_group_aggregates(rows, ["g"], "row_no", n="count(*)")
    group_sizes = skewed.groupby("g").g.transform("size")
    assert_rows_equal(actual_df.select("row_no", "n"), enumerate(group_sizes.tolist()))
    assert largest_task_share(actual_df) < 0.2


@pytest.mark.parametrize(
    ("max_broadcast", "strategy"), [(20, "Broadcast"), (19, "SortMergeJoin")]
)
def test_lookup_join_respects_broadcast_threshold(
    spark, rows, capsys, max_broadcast, strategy
):
    lookup_df = spark.range(0, 20).selectExpr("id AS g", "id * 10 AS found")
    joined_df = joins.lookup_join(
        rows.repartition(8), lookup_df, ["g"], "row_no", max_broadcast
    )
    joined_df.explain()
    assert set(re.findall("Broadcast|SortMergeJoin", capsys.readouterr().out)) == {
        strategy
    }
    assert_rows_equal(joined_df, rows.join(lookup_df, "g", "left").collect())
    assert largest_task_share(joined_df) < 0.2
