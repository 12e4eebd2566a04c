"""Model selection and hyperparameter tuning, comparing candidates on the same records.

Window functions in this module only cover the runs of one sweep: one row per estimator and seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import chain

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from trialworks.functions.sql import literal, alias_columns, value_at_index
from trialworks.learning.classifiers import (
    decision_tree,
    logistic_regression,
    standard_learners,
)
from trialworks.learning.components import logistic_on_components
from trialworks.learning.data import LabelledRecords
from trialworks.learning.holdout import fit_and_evaluate
from trialworks.learning.sweep import MAX_CONCURRENT_UNTIMED_FITS, DepthSweep, Sweep
from trialworks.operators.roc import roc_auc
from trialworks.operators.significance import significant_winner_expr, t_test
from trialworks.operators.splits import TRAIN_FRACTION, is_train
from trialworks.session import map_concurrently
from trialworks.sources.folders import new_work_folder
from trialworks.sources.tables import create_local_dataframe
from trialworks.vocabulary import LOGISTIC, SPLITS, TEST, TREE


def search_penalty(
    data: LabelledRecords, key: str, penalties: Sequence[float], seeds: Sequence[int]
) -> DataFrame:
    """Sweep penalties and flag the one with the best mean test AUC. Ties go to the largest."""
    learners = {
        str(i + 1): logistic_regression(penalty) for i, penalty in enumerate(penalties)
    }
    sweep = _create_sweep(data, key, learners, seeds, keep_scores=True, sides=[TEST])
    sweep.run(concurrent_fits=MAX_CONCURRENT_UNTIMED_FITS)
    auc_df = roc_auc(
        sweep.scores(), ["trial", "model"], weight="n_rows", few_groups=True
    )
    runs = (
        sweep.runs()
        .join(auc_df, ["trial", "model"], "left")
        .selectExpr(
            "int(model) AS candidate",
            "trial",
            f"double({value_at_index(penalties, 'int(model) - 1')}) AS penalty",
            "n_usable",
            "n_test",
            "n_nonzero",
            "test_accuracy",
            "roc_auc AS test_roc_auc",
        )
    )
    return mark_best(runs, "candidate", "test_roc_auc", on_ties="penalty DESC")


def search_depth(
    data: LabelledRecords, key: str, depths: Sequence[int], seeds: Sequence[int]
) -> DataFrame:
    """Sweep max depths and flag the best by mean test accuracy. Ties go to the smallest."""
    learners = {str(depth): decision_tree(depth) for depth in depths}
    sweep = DepthSweep(data, key, learners, seeds, new_work_folder(data.spark, "sweep"))
    sweep.run(concurrent_fits=MAX_CONCURRENT_UNTIMED_FITS)
    runs = sweep.runs().selectExpr(
        "int(model) AS max_depth",
        "trial",
        "n_usable",
        "n_test",
        "tree_depth",
        "num_nodes",
        "train_accuracy",
        "test_accuracy",
    )
    return mark_best(runs, "max_depth", "test_accuracy", on_ties="max_depth")


def mark_best(
    runs: DataFrame, candidate_col: str, metric_col: str, on_ties: str
) -> DataFrame:
    """Add an ``is_best`` column flagging all runs of the candidate with the highest mean metric.

    Trials are summed in a fixed order so that floating-point rounding cannot break a tie.
    """
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    mean_expr = f"avg({metric_col}) OVER (PARTITION BY {candidate_col} ORDER BY trial {full_frame})"
    is_best_expr = f"rank() OVER (ORDER BY mean DESC, {on_ties}) = 1"
    runs_with_means = runs.selectExpr("*", f"{mean_expr} AS mean")
    return runs_with_means.selectExpr(*runs.columns, f"{is_best_expr} AS is_best")


def select_best_model(
    data: LabelledRecords, key: str, seeds: Sequence[int]
) -> DataFrame:
    """Return both classifiers' test accuracy per trial, with a paired t-test and its winner."""
    sweep = _create_sweep(data, key, standard_learners(), seeds, sides=[TEST])
    sweep.run(concurrent_fits=MAX_CONCURRENT_UNTIMED_FITS)
    accuracy_cols = alias_columns(
        lr_accuracy=f"max(test_accuracy) FILTER (WHERE model = '{LOGISTIC}')",
        dt_accuracy=f"max(test_accuracy) FILTER (WHERE model = '{TREE}')",
    )
    paired_df = sweep.runs().groupBy("trial", "n_usable", "n_test").agg(*accuracy_cols)
    t_test_df = t_test(
        paired_df.selectExpr("dt_accuracy - lr_accuracy AS difference").dropna(), []
    )
    result = t_test_df.selectExpr(
        "*", f"{significant_winner_expr('mean_difference')} AS winner"
    ).first()
    return paired_df.selectExpr(
        "*",
        f"double({literal(result.t_stat)}) AS t_stat",
        f"double({literal(result.p_value)}) AS t_p",
        f"{literal(result.winner)} AS winner",
    )


def compare_speed(data: LabelledRecords, key: str, seeds: Sequence[int]) -> DataFrame:
    """Benchmark both classifiers, one run at a time.

    The first trial includes JVM warm-up, so it is excluded from the per-model ``steady_*``
    medians. ``fit_slowdown`` is the steady-state fit time relative to the faster model.
    """
    sweep = _create_sweep(data, key, standard_learners(), seeds).run()
    steady_state_exprs = [
        f"median(if(is_warm_up, NULL, {timing_col})) OVER (PARTITION BY model) AS steady_{timing_col}"
        for timing_col in ("fit_sec", "score_sec")
    ]
    return (
        sweep.runs()
        .select(
            "trial", "model", "n_usable", "n_test", "encode_sec", "fit_sec", "score_sec"
        )
        .selectExpr("*", f"trial = {seeds[0]} AS is_warm_up")
        .selectExpr("*", *steady_state_exprs)
        .selectExpr(
            "*",
            "try_divide(steady_fit_sec, min(steady_fit_sec) OVER ()) AS fit_slowdown",
        )
    )


def compare_scaling(data: LabelledRecords, test_records: DataFrame) -> DataFrame:
    """Compare logistic regression on principal components with and without standardization."""
    learners = {
        "unscaled": logistic_on_components(standardize=False),
        "scaled": logistic_on_components(standardize=True),
    }
    runs = fit_and_evaluate(
        data,
        learners,
        test_records,
        assess_train=False,
        concurrent_fits=MAX_CONCURRENT_UNTIMED_FITS,
    )
    rows = []
    for variant, run in runs.items():
        variance_ratio = float(sum(run.model.stages[-2].explainedVariance))
        test = run.test
        rows.append(
            (
                variant,
                run.train.n_rows,
                test.n_rows,
                variance_ratio,
                test.accuracy,
                test.roc_auc,
            )
        )
    return create_local_dataframe(
        data.spark,
        rows,
        "variant string, n_train long, n_test long, variance_share double,"
        " test_accuracy double, test_roc_auc double",
    )


def learning_curve(
    data: LabelledRecords, key: str, percents: Sequence[int], seed: int
) -> DataFrame:
    """Fit both classifiers on growing samples of a train split and evaluate on the full test split.

    Samples are taken by lowering the train/test split threshold, so each contains all smaller ones.
    """
    test_records = data.records.filter(f"NOT {is_train(key, seed)}")
    n_usable = data.records.count()

    def evaluate_sample(percent: int) -> list[tuple]:
        sample_df = data.records.filter(
            is_train(key, seed, TRAIN_FRACTION * percent / 100)
        )
        runs = fit_and_evaluate(
            replace(data, records=sample_df),
            standard_learners(),
            test_records,
            concurrent_fits=2,
        )
        return [
            (percent, model_name, n_usable, run.train.n_rows, run.test.n_rows)
            + (run.train.accuracy, run.test.accuracy, run.test.roc_auc)
            for model_name, run in runs.items()
        ]

    return create_local_dataframe(
        data.spark,
        chain.from_iterable(
            map_concurrently(
                data.spark, evaluate_sample, percents, MAX_CONCURRENT_UNTIMED_FITS // 2
            )
        ),
        "percent int, model string, n_usable long, n_train long, n_test long,"
        " train_accuracy double, test_accuracy double, test_roc_auc double",
    )


def _create_sweep(
    data: LabelledRecords,
    key: str,
    learners: Mapping[str, Estimator],
    seeds: Sequence[int],
    keep_scores: bool = False,
    sides: Sequence[str] = SPLITS,
) -> Sweep:
    path = new_work_folder(data.spark, "sweep")
    return Sweep(data, key, learners, seeds, path, keep_scores, sides)
