"""Tests that exported models match their pipelines' scores and are ranked against saved models."""

import pytest

from tests.support import assert_rows_equal, read_pandas, read_labelled_records
from trialworks.jobs.retraining import run_retraining
from trialworks.learning.classifiers import score_records, standard_learners, train
from trialworks.learning.data import LabelledRecords
from trialworks.learning.export import export_linear_model, export_tree_nodes
from trialworks.learning.inspection import coefficient_table, tree_nodes
from trialworks.operators.saved_models import LinearModels, TreeModels
from trialworks.plans import saved_models, training
from trialworks.schema import RecordSchema
from trialworks.sources.tables import create_local_dataframe

SCHEMA = RecordSchema(("size", "host", "site"), ("host", "site"))
COLUMNS = f"id long, {SCHEMA.ddl}"


@pytest.fixture(scope="module")
def history(spark):
    """Create synthetic records in which a null host or a large size indicates an attack."""
    hosts = ["a", "", "it's", None]
    rows = [
        (
            i,
            i % 7.0,
            hosts[i % 4],
            "only",
            "attack" if i % 4 == 3 or i % 7 == 6 else "normal",
        )
        for i in range(280)
    ]
    return create_local_dataframe(spark, rows, COLUMNS)


@pytest.fixture(scope="module")
def pipelines(history):
    return train(LabelledRecords.among(history, SCHEMA), standard_learners())


@pytest.fixture
def records(spark, history):
    unseen_rows = [(-1, 0.0, "new", "elsewhere", None), (-2, 1e9, "a", None, None)]
    return history.union(create_local_dataframe(spark, unseen_rows, COLUMNS))


def test_exported_logistic_model_matches_pipeline_margins(spark, pipelines, records):
    assert (
        coefficient_table(spark, pipelines["LR"]).where("kind = 'other'").count() == 1
    )
    exported = LinearModels.load(export_linear_model(spark, pipelines["LR"], 1), SCHEMA)
    expected = score_records(pipelines["LR"], records, ["id"]).collect()
    assert_rows_equal(exported.score(records, "id").drop("model_id"), expected)


def test_exported_tree_matches_pipeline_scores(spark, pipelines, records):
    root = tree_nodes(spark, pipelines["DT"])[0]
    assert (root.attribute, root.level) == ("host", None)
    nodes_df = export_tree_nodes(spark, pipelines["DT"], 1, first_node_id=50)
    expected = score_records(pipelines["DT"], records, ["id"]).collect()
    scores_df = TreeModels.load(nodes_df, SCHEMA).score(records, "id")
    assert_rows_equal(scores_df.drop("model_id", "leaf_id"), expected)
    child_ids_df = nodes_df.selectExpr(
        "explode(array_compact(array(left_id, right_id)))"
    )
    assert_rows_equal(
        child_ids_df, nodes_df.where("NOT is_root").select("node_id").collect()
    )


def test_retrained_models_are_ranked_by_holdout_accuracy(spark, tables):
    leaderboard = saved_models.retrained_model_leaderboard(spark, tables).toPandas()
    assert set(leaderboard.n_rows) == {
        len(read_labelled_records(tables, "new_connections"))
    }
    assert leaderboard.sort_values("accuracy_rank").accuracy.is_monotonic_decreasing
    retrained_accuracy = leaderboard[leaderboard.is_new].set_index("kind").accuracy
    queries = {
        "LR": training.logistic_holdout_scores,
        "DT": training.tree_holdout_scores,
    }
    for model_type, query in queries.items():
        labelled_df = query(spark, tables).where("label IN ('normal', 'attack')")
        (accuracy,) = labelled_df.selectExpr(
            "avg(int(prediction = int(label = 'attack')))"
        ).first()
        assert (
            retrained_accuracy[model_type] == pytest.approx(accuracy)
            and accuracy > 0.88
        )


def test_published_tables_retain_saved_models(spark, small_tables, output):
    table_names = ("connections", "new_connections", "linear_models", "tree_nodes")
    run_retraining(
        spark, *[f"{small_tables}/{name}.parquet" for name in table_names], output
    )
    for name, key in (("linear_models", "model_id"), ("tree_nodes", "node_id")):
        saved = read_pandas(small_tables, name)
        published = spark.read.parquet(f"{output}/{name}").toPandas()
        assert published[key].is_unique and set(published[key]) > set(saved[key])
        assert published.model_id.nunique() == saved.model_id.nunique() + 1
