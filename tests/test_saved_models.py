"""Tests for saved model size edge cases. Typical behaviour is checked against SQL elsewhere."""

import pytest

from tests.awkward_tables import write_awkward_tables
from tests.support import NAN, assert_matches_sql, assert_rows_equal
from tests.test_sql_agreement import REFERENCE_SQL
from trialworks.operators import saved_models
from trialworks.operators.model_checks import build_leaderboard, node_traffic
from trialworks.operators.saved_models import LinearModels, TreeModels
from trialworks.plans import saved_models as plans
from trialworks.plans.streams import stream_tree_hourly_accuracy
from trialworks.schema import RecordSchema
from trialworks.sources.catalog import LINEAR_MODELS, TREE_NODES
from trialworks.sources.tables import create_local_dataframe

SCHEMA = RecordSchema(("size", "host"), ("host",))


@pytest.fixture
def records(spark):
    rows = [
        (1, 0.0, "h7", "normal"),
        (2, 41.5, "h999", "attack"),
        (3, NAN, None, "attack"),
    ]
    return create_local_dataframe(
        spark, [*rows, (4, 1.0, "unseen", None)], f"id long, {SCHEMA.ddl}"
    )


def linear_models(spark, rows):
    return LinearModels.load(
        create_local_dataframe(spark, rows, LINEAR_MODELS.columns), SCHEMA
    )


def trees(spark, rows):
    return TreeModels.load(
        create_local_dataframe(spark, rows, TREE_NODES.columns), SCHEMA
    )


def test_linear_model_supports_high_cardinality_features(spark, records):
    terms = [("size", None, 2.0), *[("host", f"h{i}", float(i)) for i in range(1000)]]
    scores_df = linear_models(spark, [(5, -10.0, terms)]).score(records, "id", ["host"])
    expected = [(1, "h7", -3.0), (2, "h999", 1072.0), (4, "unseen", -8.0)]
    assert_rows_equal(scores_df.select("id", "host", "margin"), expected)


def test_supports_very_deep_trees(spark, records):
    nodes = [
        (i, 1, i == 0, "size", float(i), None, None, i + 1, 1, i) for i in range(100)
    ]
    deep_tree = trees(spark, nodes)
    leaves_df = deep_tree.score(records, "id").select("id", "leaf_id")
    assert_rows_equal(leaves_df, [(1, 0), (2, 42), (3, 99), (4, 1)])
    attack_counts_df = node_traffic(deep_tree, records).select("depth", "seen_attack")
    assert_rows_equal(
        attack_counts_df, [(depth, 2 if depth <= 42 else 1) for depth in range(100)]
    )


def test_full_tree_of_depth_16_matches_reference_traversal(spark):
    def get_split(node_id):
        return (
            ("host", None, f"h{node_id % 5}")
            if node_id % 3 == 0
            else ("size", node_id % 97.0, None)
        )

    def find_leaf(size, host, node_id=1):
        while node_id < 2**16:
            attribute, threshold, level = get_split(node_id)
            node_id = 2 * node_id + (
                not (host == level if attribute == "host" else size <= threshold)
            )
        return node_id

    nodes = [
        (i, 1, i == 1, *get_split(i), 2 * i, 2 * i + 1, 1, i) for i in range(1, 2**17)
    ]
    rows = [
        (i, i % 101 or NAN, f"h{i % 7}" if i % 11 else None, None) for i in range(2000)
    ]
    scores_df = trees(spark, nodes).score(
        create_local_dataframe(spark, rows, f"id long, {SCHEMA.ddl}"), "id"
    )
    expected = [(key, find_leaf(size, host)) for key, size, host, _ in rows]
    assert_rows_equal(scores_df.select("id", "leaf_id"), expected)


@pytest.mark.parametrize(
    "query", [plans.saved_model_leaderboard, stream_tree_hourly_accuracy]
)
def test_traversal_fallback_matches_reference_sql(
    spark, small_tables, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(saved_models, "MAX_NESTED_NODES", 1)
    tables_dir = write_awkward_tables(small_tables, tmp_path)
    assert_matches_sql(query(spark, tables_dir), REFERENCE_SQL[query], tables_dir)


def test_empty_model_tables_produce_no_rows(spark, records):
    empty_linear = linear_models(spark, [])
    empty_trees = trees(spark, [])
    assert empty_linear.score(records, "id").isEmpty()
    assert empty_linear.alerts(records, "id").isEmpty()
    assert empty_trees.score(records, "id").isEmpty()
    assert node_traffic(empty_trees, records).isEmpty()
    assert build_leaderboard(empty_linear, empty_trees, records).isEmpty()


def test_models_over_term_limit_are_rejected_not_truncated(spark):
    models_df = create_local_dataframe(
        spark, [(1, 0.0, [("size", None, 1.0)] * 2)], LINEAR_MODELS.columns
    )
    with pytest.raises(ValueError, match="more than 1 terms"):
        LinearModels.load(models_df, SCHEMA, max_terms=1)
