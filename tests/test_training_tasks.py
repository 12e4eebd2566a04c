"""Tests that the number of records per training task stays bounded regardless of file size."""

import threading

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from trialworks.learning import data
from trialworks.learning.classifiers import decision_tree, train
from trialworks.learning.data import LabelledRecords
from trialworks.learning.sweep import Sweep
from trialworks.schema import RecordSchema
from trialworks.session import default_settings
from trialworks.sources.tables import write_table

N_RECORDS, RECORDS_PER_TASK = 2_000, 100


@pytest.fixture
def history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(data, "SLOTS_PER_TASK", 2 * RECORDS_PER_TASK)
    source_df = spark.range(N_RECORDS, numPartitions=1).selectExpr(
        "id",
        "double(id % 7) AS x",
        "double(id) AS y",
        "if(id % 7 > 3, 'yes', 'no') AS label",
    )
    records_df = write_table(source_df, str(tmp_path / "records"))
    return LabelledRecords(records_df, RecordSchema(("x", "y"), ()), ("no", "yes"))


@pytest.fixture
def fits(monkeypatch):
    """Capture each tree fit's partition sizes and whether its input was shuffled."""
    original_fit = DecisionTreeClassifier.fit
    calls = []

    def fit_spy(learner, examples):
        sizes = examples.select("target").rdd.glom().map(len).collect()
        calls.append(
            (
                sizes,
                "Exchange" in examples._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return original_fit(learner, examples)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", fit_spy)
    return calls


def test_file_with_many_records_is_repartitioned_before_training(history, fits):
    train(history, {"DT": decision_tree(1)})
    ((sizes, _),) = fits
    assert sum(sizes) == N_RECORDS and max(sizes) <= RECORDS_PER_TASK


def test_sweep_uses_more_input_splits_to_avoid_per_trial_shuffle(
    history, fits, tmp_path
):
    spark = history.spark
    folder = str(tmp_path / "parts")
    history.records.write.option("maxRecordsPerFile", RECORDS_PER_TASK // 4).parquet(
        folder
    )
    multi_file_data = LabelledRecords(
        spark.read.parquet(folder), history.schema, history.classes
    )
    Sweep(
        multi_file_data, "id", {"DT": decision_tree(1)}, [1], str(tmp_path / "runs")
    ).run()
    ((sizes, is_shuffled),) = fits
    assert max(sizes) <= RECORDS_PER_TASK and not is_shuffled


def test_file_with_many_input_splits_but_one_row_group_is_repartitioned(history, fits):
    with default_settings(history.spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = history.records.select("*")
        assert df.rdd.getNumPartitions() > N_RECORDS / RECORDS_PER_TASK
        train(
            LabelledRecords(df, history.schema, history.classes),
            {"DT": decision_tree(1)},
        )
    ((sizes, _),) = fits
    assert sum(sizes) == N_RECORDS and max(sizes) <= RECORDS_PER_TASK


def test_memory_intensive_fits_run_sequentially(history, tmp_path, monkeypatch):
    original_fit = DecisionTreeClassifier.fit
    threads = []

    def fit_spy(learner, examples):
        threads.append(threading.current_thread())
        return original_fit(learner, examples)

    n_tasks = 3 * history.spark.sparkContext.defaultParallelism
    monkeypatch.setattr(data, "SLOTS_PER_TASK", 2 * N_RECORDS // n_tasks)
    monkeypatch.setattr(DecisionTreeClassifier, "fit", fit_spy)
    sweep = Sweep(
        history, "id", {"DT": decision_tree(1)}, [1, 2], str(tmp_path / "runs")
    )
    sweep.run(concurrent_fits=6)
    assert threads == [threading.current_thread()] * 2
