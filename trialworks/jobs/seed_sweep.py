"""Main job: compare logistic regression and a decision tree on ten seeded splits of a CSV."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trialworks.jobs.report_text import (
    ReportBlocks,
    format_block,
    print_blocks,
    write_report,
)
from trialworks.learning.classifiers import standard_learners
from trialworks.learning.data import LabelledRecords
from trialworks.learning.sweep import Sweep
from trialworks.operators.csv_lines import LineLayout, parse_lines
from trialworks.operators.evaluation import unpivot_metrics, evaluate
from trialworks.operators.results import SUMMARY_COLUMNS, summarize
from trialworks.operators.roc import ALL_SCORE_COLUMNS
from trialworks.operators.splits import BASE_SEED, N_TRIALS, trial_seeds
from trialworks.sources.folders import new_work_folder, publishing, require_path_absent
from trialworks.sources.tables import create_local_dataframe, materialize, write_table
from trialworks.sources.text import read_keyed_lines, read_schema
from trialworks.vocabulary import (
    COEFFICIENTS,
    MEASURES,
    MODEL_STATS,
    MODEL_TITLES,
    MODELS,
    RUN_METRICS,
    SPLITS,
    SUMMARY_HEADINGS,
    SUMMARY_STATS,
)

_RUN_KEY = ("trial", "model")
_SUMMARY_ORDER = (
    *(f"{split}_{name}" for split in SPLITS for name in MEASURES),
    "runtime_sec",
)


def run_seed_sweep(
    spark: SparkSession,
    data_path: str,
    schema_path: str,
    output: str,
    base_seed: int = BASE_SEED,
    n_trials: int = N_TRIALS,
    run_store: str | None = None,
    concurrent_fits: int = 1,
    report_raw_auc: bool = False,
    show: Callable[[int, ReportBlocks], None] | None = None,
) -> DataFrame:
    """Train and evaluate both classifiers on seeded splits of a CSV, and write the report.

    Writes ``report.txt`` and the long-format ``results`` table to ``output``. Set ``run_store``
    to checkpoint completed runs, so that an interrupted job can resume without repeating them.
    The written AUC uses probabilities, or raw scores (the MLlib evaluator's default) if
    ``report_raw_auc`` is set. ``show`` is called with each trial's seed and report blocks as soon
    as the trial completes. Returns one row of metrics per trial, model and split.
    """
    require_path_absent(spark, output)
    schema = read_schema(spark, schema_path)
    records = materialize(
        parse_lines(read_keyed_lines(spark, data_path), LineLayout(schema))
    )
    sweep = Sweep(
        LabelledRecords.among(records, schema),
        "line_id",
        standard_learners(),
        trial_seeds(base_seed, n_trials),
        run_store or new_work_folder(spark, "sweep"),
        keep_scores=True,
    )
    auc_col = "roc_auc_raw" if report_raw_auc else "roc_auc"
    # Evaluations have only a few rows per trial, regardless of input size.
    evaluations_by_seed: dict[int, DataFrame] = {}

    def show_trial(seed: int) -> None:
        trial = replace(sweep, seeds=[seed])
        evaluations_by_seed[seed] = _evaluate(trial)
        show(
            seed,
            _build_run_blocks(
                trial, _build_results(trial, evaluations_by_seed[seed], auc_col)
            ),
        )

    sweep.run(concurrent_fits=concurrent_fits, after_trial=show_trial if show else None)
    evaluation_dfs = [evaluations_by_seed[seed] for seed in sorted(evaluations_by_seed)]
    if remaining_seeds := [
        seed for seed in sweep.seeds if seed not in evaluations_by_seed
    ]:
        evaluation_dfs.append(_evaluate(replace(sweep, seeds=remaining_seeds)))
    evaluation = reduce(DataFrame.union, evaluation_dfs)
    with publishing(spark, output) as staging:
        results = write_table(
            _build_results(sweep, evaluation, auc_col).coalesce(1), f"{staging}/results"
        )
        write_report(
            spark,
            staging,
            _build_run_blocks(sweep, results) | _build_summary_blocks(results),
        )
    n_usable_expr = f"{sweep.runs().first().n_usable}L AS n_usable"
    return evaluation.selectExpr(
        *_RUN_KEY, "split", n_usable_expr, "* EXCEPT (trial, model, split)"
    )


def stream_seed_sweep(
    spark: SparkSession,
    data_path: str,
    schema_path: str,
    output: str,
    n_trials: int = N_TRIALS,
) -> DataFrame:
    """Print each trial's report (raw-score AUC) as it completes, and return the printed lines."""
    printed_rows = []

    def print_trial(seed: int, blocks: ReportBlocks) -> None:
        print_blocks(blocks)
        for line in (line for block in blocks.items() for line in format_block(*block)):
            caption, _, value = line.partition(": ")
            printed_rows.append((len(printed_rows) + 1, seed, caption, value or None))

    run_seed_sweep(
        spark,
        data_path,
        schema_path,
        output,
        n_trials=n_trials,
        report_raw_auc=True,
        show=print_trial,
    )
    return create_local_dataframe(
        spark, printed_rows, "line_no long, trial long, caption string, value string"
    )


def _evaluate(sweep: Sweep) -> DataFrame:
    group_keys = [*_RUN_KEY, "split"]
    split_metrics = evaluate(
        sweep.scores(), group_keys, ALL_SCORE_COLUMNS, weight="n_rows", few_groups=True
    )
    return create_local_dataframe(
        sweep.data.spark, sorted(split_metrics.collect()), split_metrics.schema
    )


def _build_results(sweep: Sweep, evaluation: DataFrame, auc_col: str) -> DataFrame:
    runtimes = sweep.runs().selectExpr(*_RUN_KEY, "'runtime_sec'", "fit_sec")
    return unpivot_metrics(
        evaluation.withColumn("roc_auc", evaluation[auc_col]), _RUN_KEY
    ).union(runtimes)


def _build_run_blocks(sweep: Sweep, results: DataFrame) -> ReportBlocks:
    metric_values = {
        (row.trial, row.model, row.metric): row.value for row in results.collect()
    }
    blocks = {}
    for run in sorted(
        sweep.runs().collect(), key=lambda run: (run.trial, MODELS.index(run.model))
    ):
        metrics = {
            metric: metric_values.get((run.trial, run.model, metric))
            for metric in RUN_METRICS
        }
        model_stats = {
            name: run[name]
            for name in (COEFFICIENTS, *MODEL_STATS)
            if run[name] is not None
        }
        blocks[f"SEED {run.trial} - {MODEL_TITLES[run.model]}"] = metrics | model_stats
    return blocks


def _build_summary_blocks(results: DataFrame) -> ReportBlocks:
    summary_rows = summarize(results, ["model", "metric"]).collect()
    summary_by_key = {(row.model, row.metric): row for row in summary_rows}
    return {
        heading: {
            f"{metric} - {stat}": summary_by_key[model, metric][column]
            for metric in _SUMMARY_ORDER
            for stat, column in zip(SUMMARY_STATS, SUMMARY_COLUMNS, strict=True)
        }
        for model, heading in SUMMARY_HEADINGS.items()
    }
