"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from trialworks.operators.saved_models import LinearModels, TreeModels
from trialworks.plans import predictions, records, reports, results
from trialworks.schema import CONNECTION_SCHEMA
from trialworks.session import default_settings
from trialworks.sources.catalog import LINEAR_MODELS, NEW_CONNECTIONS, TREE_NODES

# HotSpot does not JIT-compile methods larger than this.
MAX_JIT_METHOD_BYTES = 8000

# Maximum number of shuffles allowed in each query plan.
SHUFFLE_BUDGETS = {
    records.seeded_splits: 0,
    records.l2_normalized_features: 0,
    records.indexed_records: 1,
    records.one_hot_encode: 1,
    records.attribute_summary_by_label: 1,
    records.distinct_counts_approx: 2,
    records.attribute_bin_edges_approx: 2,
    predictions.roc_auc_hard: 1,
    predictions.score_quartiles_approx: 2,
    predictions.per_class_metrics: 2,
    predictions.roc_auc_binned: 3,
    predictions.model_disagreement: 2,
    predictions.split_audit: 2,
    predictions.roc_auc_by_score: 4,
    predictions.roc_curve_points: 5,
    predictions.best_f1_threshold: 6,
    results.paired_scores: 1,
    results.paired_t_test: 2,
    results.run_summary: 2,
    results.radar_points: 2,
    results.metric_z_scores: 4,
    results.box_summary: 9,
    results.violin_density: 9,
    reports.coefficient_stability: 2,
}


@pytest.fixture
def plan_of(spark, capsys):
    """Capture plans with AQE disabled, as AQE only shows reuse and codegen after execution."""

    def explain(df, mode="formatted"):
        with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("query", SHUFFLE_BUDGETS)
def test_queries_scan_once_and_stay_within_shuffle_and_jit_limits(
    spark, small_tables, plan_of, query
):
    df = query(spark, small_tables)
    plan = plan_of(df)
    assert operators(plan).count("Scan") == 1
    assert operators(plan).count("Exchange") <= SHUFFLE_BUDGETS[query]
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(predictions.errors_by_service(spark, small_tables))
    assert re.search(r"PushedFilters: .*EqualTo\(split,test\)", plan)
    assert "ReadSchema: struct<conn_id:bigint,service:string>" in plan
    assert "probability" not in plan


@pytest.mark.parametrize("query", [results.paired_t_test, results.metric_z_scores])
def test_metric_filter_is_pushed_down(spark, small_tables, plan_of, query):
    assert re.search(
        r"PushedFilters: .*In\(metric", plan_of(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    ("kind", "table"), [(LinearModels, LINEAR_MODELS), (TreeModels, TREE_NODES)]
)
def test_saved_models_score_without_a_join(spark, small_tables, plan_of, kind, table):
    models = kind.load(table.read(spark, small_tables), CONNECTION_SCHEMA)
    plan = plan_of(models.score(NEW_CONNECTIONS.read(spark, small_tables), "conn_id"))
    assert "Join" not in plan and operators(plan).count("Exchange") == 1
