"""Tests that a sweep shares input scans across trials but fits encodings per training split."""

import numpy as np
import pytest
from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import expr, udf

from tests.support import assert_rows_equal, write_text
from trialworks.jobs.seed_sweep import stream_seed_sweep
from trialworks.learning.classifiers import (
    decision_tree,
    score_examples,
    standard_learners,
)
from trialworks.learning.data import LabelledRecords
from trialworks.learning.selection import search_depth
from trialworks.learning.sweep import Sweep
from trialworks.learning.trials import trial_records
from trialworks.operators.splits import is_train, split_name_expr
from trialworks.schema import RecordSchema

CLASSES = ("no", "yes")
LABEL_EXPR = "if(id % 7 > 3, 'yes', 'no') AS label"


@pytest.fixture
def noisy(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "double(id % 13 - 6) AS x",
        "if(id % 11 = 0, NULL, string(if(id < 40, id, id % 5))) AS host",
        f"if({is_train('id', 1)}, 'usual', 'odd') AS constant_in_training",
        "if((id % 13 > 8 OR id % 5 = 2) != (id % 17 = 0), 'yes', 'no') AS label",
    )
    feature_cols = tuple(df.columns[1:-1])
    return LabelledRecords(df, RecordSchema(feature_cols, feature_cols[1:]), CLASSES)


def collect_dense_rows(examples):
    return [(row.features.toArray().tolist(), row.target) for row in examples.collect()]


def test_scan_count_is_independent_of_trial_count(spark, tmp_path):
    n_reads = spark.sparkContext.accumulator(0)

    @udf("double")
    def counting_udf(row_id):
        n_reads.add(1)
        return float(row_id % 7)

    ids_df = spark.range(50, numPartitions=1)
    df = ids_df.select("id", counting_udf("id").alias("x"), expr(LABEL_EXPR))
    data = LabelledRecords(df, RecordSchema(("x",), ()), CLASSES)
    Sweep(data, "id", {"DT": decision_tree(1)}, [1, 2, 3], str(tmp_path / "runs")).run()
    assert n_reads.value == 2 * 50


def test_split_vectors_and_feature_metadata_match_trial_encoding(spark):
    df = spark.range(60, numPartitions=3).selectExpr(
        "id",
        "double(id % 3 - 1) AS x",
        "if(id % 11 = 0, NULL, string(id % 23)) AS `host.name`",
        f"if({is_train('id', 1)}, 'usual', string(id % 2)) AS constant_in_training",
        "string(NULL) AS empty",
        LABEL_EXPR,
    )
    feature_cols = tuple(df.columns[1:-1])
    data = LabelledRecords(df, RecordSchema(feature_cols, feature_cols[1:]), CLASSES)
    seeds = [1, -2]
    full_encoding, *encodings = data.learn_encodings(
        [is_train("id", seed) for seed in seeds]
    )
    with trial_records(data, full_encoding, "id", seeds) as trial_data:
        for seed, encoding in zip(seeds, encodings, strict=True):
            for split, examples in trial_data.sides(seed, encoding).items():
                expected = encoding.encode(
                    df.where(f"{split_name_expr('id', seed)} = '{split}'")
                )
                assert examples.schema == expected.schema
                assert collect_dense_rows(examples) == collect_dense_rows(expected)


def test_sweep_matches_mllib_scores_without_transforming_vectors(
    noisy, tmp_path, monkeypatch
):
    original_transform = Model.transform
    had_features = []

    def transform_spy(model, df):
        had_features.append("features" in df.columns)
        return original_transform(model, df)

    monkeypatch.setattr(Model, "transform", transform_spy)
    sweep = Sweep(
        noisy, "id", standard_learners(), [1], str(tmp_path / "runs"), True
    ).run()
    assert not any(had_features)
    _, encoding = noisy.learn_encodings([is_train("id", 1)])
    splits_df = noisy.records.selectExpr("*", f"{split_name_expr('id', 1)} AS split")
    examples = encoding.encode(splits_df, ["split"])
    stored_scores = sweep.scores().toPandas()
    exact_cols = ["split", "label", "raw_score", "prediction"]
    for name, learner in standard_learners().items():
        model = learner.fit(examples.where("split = 'train'"))
        expected = (
            score_examples(model, examples, ["split"])
            .toPandas()
            .sort_values(exact_cols)
        )
        model_scores = stored_scores[stored_scores.model == name]
        actual = model_scores.loc[
            model_scores.index.repeat(model_scores.n_rows)
        ].sort_values(exact_cols)
        assert (
            actual[exact_cols].values.tolist() == expected[exact_cols].values.tolist()
        )
        assert np.allclose(actual.probability, expected.probability, rtol=0, atol=1e-15)


def test_stream_seed_sweep_does_not_shuffle_one_row_per_score(spark, tmp_path, output):
    n_lines = 20_000
    lines_path = str(tmp_path / "lines.parquet")
    sc = spark.sparkContext
    line_expr = (
        "concat_ws(',', id, if(id + id % 7 * 1000 > 12000, 'yes', 'no')) AS line"
    )
    spark.range(n_lines, numPartitions=2).selectExpr(
        "id AS line_id", line_expr
    ).write.parquet(lines_path)
    schema_path = write_text(tmp_path / "schema", ["x: continuous."])
    sc.setLocalProperty("spark.jobGroup.id", output)
    try:
        stream_seed_sweep(spark, lines_path, schema_path, output, n_trials=1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(output))
    # Long-running sessions evict skipped stages from the status store; these wrote no shuffle data.
    stage_infos = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    stages = [
        store.lastStageAttempt(info.stageId)
        for info in stage_infos
        if info.numCompletedTasks
    ]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < n_lines / 10


def test_sweep_without_keep_scores_evaluates_only_aggregated_counts(
    noisy, tmp_path, monkeypatch
):
    original_assess = Sweep._assess
    captured_counts = []

    def assess_spy(sweep, counts, folder):
        captured_counts.append(counts.collect())
        return original_assess(sweep, counts, folder)

    args = (noisy, "id", standard_learners(), [1])
    with_scores = Sweep(*args, str(tmp_path / "scored"), keep_scores=True).run().runs()
    monkeypatch.setattr(Sweep, "_assess", assess_spy)
    without_scores = Sweep(*args, str(tmp_path / "counted")).run().runs()
    assert max(map(len, captured_counts)) <= 8 * noisy.records.rdd.getNumPartitions()
    assert [sum(row.n_rows for row in rows) for rows in captured_counts] == [600, 600]
    columns = ["model", "n_test", "train_accuracy", "test_accuracy"]
    assert_rows_equal(
        without_scores.select(columns), with_scores.select(columns).collect()
    )


def test_depth_search_fits_only_deepest_tree(noisy, tmp_path, monkeypatch):
    original_fit = DecisionTreeClassifier.fit
    depths = [0, 1, 2, 3, 4, 6, 10]
    fitted_depths = []

    def fit_spy(learner, examples):
        fitted_depths.append(learner.getMaxDepth())
        return original_fit(learner, examples)

    learners = {str(depth): decision_tree(depth) for depth in depths}
    expected = (
        Sweep(noisy, "id", learners, [1], str(tmp_path / "runs"))
        .run(concurrent_fits=4)
        .runs()
    )
    monkeypatch.setattr(DecisionTreeClassifier, "fit", fit_spy)
    metric_cols = ["tree_depth", "num_nodes", "train_accuracy", "test_accuracy"]
    actual = search_depth(noisy, "id", depths, [1]).selectExpr(
        "string(max_depth)", *metric_cols
    )
    assert_rows_equal(actual, expected.select("model", *metric_cols).collect())
    assert fitted_depths == [10]
