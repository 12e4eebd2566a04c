"""Holdout evaluation jobs for pre-split train and test CSV files that have no schema file."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession

from trialworks.functions.sql import is_in
from trialworks.jobs.report_text import write_report
from trialworks.learning.classifiers import decision_tree, logistic_regression
from trialworks.learning.components import logistic_on_components
from trialworks.learning.data import LabelledRecords, get_top_two_labels
from trialworks.learning.features import FEATURES_COL
from trialworks.learning.holdout import fit_and_evaluate
from trialworks.learning.inspection import summarize_model
from trialworks.operators.csv_lines import (
    LAST_FIELD,
    LineLayout,
    matches_layout,
    parse_lines,
)
from trialworks.operators.field_types import (
    most_common_field_count,
    text_fields_by_label,
)
from trialworks.operators.roc import ALL_SCORE_COLUMNS
from trialworks.sources.folders import publishing, require_path_absent
from trialworks.sources.tables import create_local_dataframe, publish_tables
from trialworks.sources.text import read_lines, read_numbered_lines
from trialworks.vocabulary import BASELINE, NORMALISED, PCA, TEST, TRAIN, TREE_RESULTS

# Zero-based indices of input fields that no model uses.
UNUSED_FIELDS = (24,)
# Indices of protocol, service and flag. Without a schema file, binary fields are read as numeric.
CATEGORICAL_FIELDS = (1, 2, 3)


@dataclass(frozen=True)
class TrainTestFiles:
    """Train and test file paths. ``n_fields`` defaults to the most common training field count."""

    train_path: str
    test_path: str
    n_fields: int | None = None
    unused_fields: Collection[int] = UNUSED_FIELDS

    def read(
        self, spark: SparkSession, numbered: bool = False
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return the training lines, the test lines and the expected field count."""
        reader = read_numbered_lines if numbered else read_lines
        train_lines = reader(spark, self.train_path).drop("file_name", "split_start")
        test_lines = reader(spark, self.test_path).drop("file_name", "split_start")
        return (
            train_lines,
            test_lines,
            self.n_fields or most_common_field_count(train_lines),
        )


def load_train_test_records(
    spark: SparkSession, pair: TrainTestFiles
) -> tuple[LabelledRecords, DataFrame]:
    """Load both splits, inferring labels and field types in one pass over the training data."""
    train_lines, test_lines, n_fields = pair.read(spark)
    untyped_layout = LineLayout.by_position(
        n_fields, pair.unused_fields, text_fields=range(n_fields)
    )
    top_labels = get_top_two_labels(
        text_fields_by_label(
            train_lines.filter(matches_layout(untyped_layout)), n_fields
        )
    )
    classes = tuple(row.label for row in top_labels)
    text_fields = {field_index for row in top_labels for field_index in row.text_fields}
    layout = LineLayout.by_position(n_fields, pair.unused_fields, text_fields)

    def parse_records(lines: DataFrame) -> DataFrame:
        return parse_lines(lines.filter(is_in(LAST_FIELD, classes)), layout)

    return LabelledRecords(
        parse_records(train_lines), layout.schema, classes
    ), parse_records(test_lines)


def prepare_pair(
    spark: SparkSession,
    pair: TrainTestFiles,
    output: str,
    text_fields: Collection[int] = CATEGORICAL_FIELDS,
) -> DataFrame:
    """Apply the same cleaning to both files and write the ``train`` and ``test`` tables.

    Lines with an empty field, or a non-numeric value outside ``text_fields``, are dropped.
    """
    train_lines, test_lines, n_fields = pair.read(spark, numbered=True)
    layout = LineLayout.by_position(n_fields, pair.unused_fields, text_fields)
    train_df, test_df = publish_tables(
        spark,
        output,
        train=parse_lines(train_lines, layout),
        test=parse_lines(test_lines, layout),
    )
    return train_df.selectExpr(f"'{TRAIN}' AS split", "*").union(
        test_df.selectExpr(f"'{TEST}'", "*")
    )


def run_tree_holdout(
    spark: SparkSession, pair: TrainTestFiles, output: str
) -> DataFrame:
    """Train one decision tree, evaluate it on the test file and write ``report.txt``."""
    require_path_absent(spark, output)
    train_data, test_df = load_train_test_records(spark, pair)
    learners = {TREE_RESULTS: decision_tree()}
    runs = fit_and_evaluate(
        train_data, learners, test_df, assess_train=False, rank_by=ALL_SCORE_COLUMNS
    )
    run = runs[TREE_RESULTS]
    metrics = {
        "test_accuracy": run.test.accuracy,
        "test_roc_auc": run.test.roc_auc,
        "test_roc_auc_raw": run.test.roc_auc_raw,
    }
    model_stats = summarize_model(run.model)
    with publishing(spark, output) as staging:
        write_report(
            spark,
            staging,
            {TREE_RESULTS: metrics | {"runtime_sec": run.fit_sec} | model_stats},
        )
    return create_local_dataframe(
        spark,
        [(run.train.n_rows, run.test.n_rows, *metrics.values(), *model_stats.values())],
        "n_train long, n_test long, test_accuracy double, test_roc_auc double,"
        " test_roc_auc_raw double, tree_depth int, num_nodes int",
    )


def run_logistic_variants(
    spark: SparkSession, pair: TrainTestFiles, output: str
) -> DataFrame:
    """Compare logistic regression on baseline, L2-normalized and PCA features.

    In ``report.txt`` and the result, ``train_roc`` is the AUC of the probabilities, whereas
    ``test_roc`` is the AUC of the hard 0/1 predictions. The two are not comparable.
    """
    require_path_absent(spark, output)
    train_data, test_df = load_train_test_records(spark, pair)
    normalizer = Normalizer(inputCol=FEATURES_COL, outputCol="unit_features", p=2.0)
    learners = {
        BASELINE: logistic_regression(),
        NORMALISED: Pipeline(
            stages=[normalizer, logistic_regression(features="unit_features")]
        ),
        PCA: logistic_on_components(),
    }
    blocks, rows = {}, []
    for variant, run in fit_and_evaluate(train_data, learners, test_df).items():
        metrics = {
            "train_acc": run.train.accuracy,
            "test_acc": run.test.accuracy,
            "train_roc": run.train.roc_auc,
            "test_roc": run.test.roc_auc_hard,
        }
        blocks[variant] = (
            metrics | {"runtime": run.fit_sec} | summarize_model(run.model)
        )
        intercept = blocks[variant]["model_intercept"]
        rows.append(
            (variant, run.train.n_rows, run.test.n_rows, *metrics.values(), intercept)
        )
    with publishing(spark, output) as staging:
        write_report(spark, staging, blocks)
    return create_local_dataframe(
        spark,
        rows,
        "variant string, n_train long, n_test long, train_acc double, test_acc double,"
        " train_roc double, test_roc double, intercept double",
    )
