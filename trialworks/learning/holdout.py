"""Fit and evaluate multiple estimators on a fixed train/test split."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from trialworks.functions.sql import literal
from trialworks.learning.classifiers import score_examples, timed
from trialworks.learning.data import LabelledRecords
from trialworks.operators.confusion import hard_roc_auc
from trialworks.operators.roc import PROBABILITY_SCORE_COLUMNS, roc_auc
from trialworks.session import cached, map_concurrently
from trialworks.vocabulary import TEST, TRAIN


@dataclass(frozen=True)
class SplitMetrics:
    """Evaluation metrics for one split. A metric is None if it is undefined or not requested."""

    n_rows: int = 0
    accuracy: float | None = None
    roc_auc: float | None = None
    roc_auc_raw: float | None = None
    roc_auc_hard: float | None = None


@dataclass(frozen=True)
class HoldoutRun:
    model: Transformer
    fit_sec: float
    train: SplitMetrics
    test: SplitMetrics


def fit_and_evaluate(
    data: LabelledRecords,
    learners: Mapping[str, Estimator],
    test_records: DataFrame | None = None,
    assess_train: bool = True,
    rank_by: Mapping[str, str] = PROBABILITY_SCORE_COLUMNS,
    concurrent_fits: int = 1,
) -> dict[str, HoldoutRun]:
    """Fit the encoder and all estimators on ``data``, then evaluate the models.

    ``test_records`` must meet the same completeness and label requirements as ``data``.
    Each split is encoded once for all estimators, and all scores are evaluated together.
    ``fit_sec`` measures a fit in isolation only when ``concurrent_fits`` is 1.
    """
    encoding = data.learn_encoding()
    with ExitStack() as stack:
        train_df = stack.enter_context(encoding.examples(data.records))
        splits = {TRAIN: train_df} if assess_train else {}
        if test_records is not None:
            splits[TEST] = encoding.encode(test_records)
            if len(learners) > 1:
                stack.enter_context(cached(splits[TEST]))
        fit_results = map_concurrently(
            data.spark,
            lambda name: (name, *timed(learners[name].fit, train_df)),
            learners,
            concurrent_fits,
        )
        scores = [
            score_examples(
                model, split_df, [f"{literal(name)} AS model", f"'{split}' AS split"]
            )
            for name, model, _ in fit_results
            for split, split_df in splits.items()
        ]
        metrics = _evaluate(reduce(DataFrame.union, scores), rank_by)
    return {
        name: HoldoutRun(
            model,
            fit_sec,
            metrics.get((name, TRAIN), SplitMetrics(encoding.n_rows)),
            metrics.get((name, TEST), SplitMetrics()),
        )
        for name, model, fit_sec in fit_results
    }


def _evaluate(
    scores: DataFrame, rank_by: Mapping[str, str]
) -> dict[tuple[str, str], SplitMetrics]:
    keys = ["model", "split"]
    with cached(scores):
        metrics_df = hard_roc_auc(scores, keys).join(
            roc_auc(scores, keys, rank_by), keys
        )
        rows = metrics_df.collect()
    metric_names = [
        field.name for field in fields(SplitMetrics) if field.name in metrics_df.columns
    ]
    return {
        (row.model, row.split): SplitMetrics(
            **{name: row[name] for name in metric_names}
        )
        for row in rows
    }
