"""Default configurations of the two classifiers, and generic training and scoring helpers."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from trialworks.learning.data import LabelledRecords
from trialworks.learning.features import FEATURES_COL, TARGET_COL
from trialworks.operators.records import filter_complete_records
from trialworks.session import map_concurrently
from trialworks.vocabulary import LOGISTIC, TREE

Result = TypeVar("Result")


def logistic_regression(
    reg_param: float = 0.01, features: str = FEATURES_COL
) -> LogisticRegression:
    """Create a binomial logistic regression with a 50/50 elastic net on standardized features."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=TARGET_COL,
        family="binomial",
        regParam=reg_param,
        elasticNetParam=0.5,
        maxIter=100,
    )


def decision_tree(max_depth: int = 5) -> DecisionTreeClassifier:
    """Create a Gini decision tree. The seed fixes the rows MLlib samples for split candidates."""
    return DecisionTreeClassifier(
        featuresCol=FEATURES_COL,
        labelCol=TARGET_COL,
        maxDepth=max_depth,
        maxBins=32,
        seed=0,
    )


def standard_learners() -> dict[str, Estimator]:
    return {LOGISTIC: logistic_regression(), TREE: decision_tree()}


def settings_of(learner: Estimator | Transformer) -> str:
    """Format a learner's class and explicitly set params as a string stable across sessions."""
    if isinstance(learner, Pipeline):
        return " | ".join(map(settings_of, learner.getStages()))
    param_names = sorted(param.name for param in learner.params if learner.isSet(param))
    formatted_params = ", ".join(
        f"{name}={learner.getOrDefault(name)!r}" for name in param_names
    )
    return f"{type(learner).__name__}({formatted_params})"


def train(
    data: LabelledRecords, learners: Mapping[str, Estimator]
) -> dict[str, PipelineModel]:
    """Fit learners on a shared encoding and return saveable pipelines that score raw records."""
    encoding = data.learn_encoding()
    with encoding.examples(data.records) as examples:
        models = map_concurrently(
            data.spark,
            lambda learner: PipelineModel([encoding.encoder, learner.fit(examples)]),
            learners.values(),
        )
    return dict(zip(learners, models, strict=True))


def score(model: Transformer, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` plus ``raw_score``, ``probability`` and ``prediction`` for class 1.

    The raw score is the margin for a logistic model, or the leaf's class 1 count for a tree.
    """
    # Classifiers output dense vectors, so their values can be read without conversion.
    score_arrays = {
        name: unwrap_udt(name)["values"] for name in ("rawPrediction", "probability")
    }
    return (
        model.transform(df)
        .withColumns(score_arrays)
        .selectExpr(
            *keep_cols,
            "rawPrediction[1] AS raw_score",
            "probability[1] AS probability",
            "int(probability[1] > 0.5D) AS prediction",
        )
    )


def score_examples(
    model: Transformer, examples: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score examples and include the true class as ``label``, as evaluation operators expect."""
    return score(model, examples, [*keep_cols, f"{TARGET_COL} AS label"])


def score_records(
    pipeline: PipelineModel, records: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score records with a fitted pipeline, skipping incomplete ones."""
    return score(
        pipeline,
        filter_complete_records(records, pipeline.stages[0].layout().schema),
        keep_cols,
    )


def timed(func: Callable[..., Result], *args: object) -> tuple[Result, float]:
    """Call ``func`` and return its result and the elapsed time in seconds."""
    start_time = time.perf_counter()
    result = func(*args)
    return result, time.perf_counter() - start_time
