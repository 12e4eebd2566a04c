"""Command-line interface for batch jobs, streaming jobs and named queries.

Arguments are validated before Spark starts. Each subcommand passes them as keyword arguments
to a library function and prints the first rows of the result.
"""

from __future__ import annotations

import sys
from argparse import (
    SUPPRESS,
    ArgumentParser,
    ArgumentTypeError,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

import trialworks
from trialworks.jobs import (
    holdout,
    ingest,
    reports,
    results,
    retraining,
    scoring,
    seed_sweep,
)
from trialworks.jobs.report_text import REPORT_FILE, print_blocks
from trialworks.jobs.split_replay import run_split_replay
from trialworks.learning.classifiers import standard_learners
from trialworks.operators.splits import N_TRIALS
from trialworks.plans.registry import all_queries
from trialworks.session import session_builder
from trialworks.sources.catalog import CONNECTIONS
from trialworks.sources.folders import (
    exists,
    read_small_file,
    cleanup_workspace,
    require_path_absent,
)
from trialworks.sources.tables import write_table
from trialworks.streaming import connections, experiments
from trialworks.streaming.reports import track_report_summaries
from trialworks.streaming.runner import Stream

MAX_DISPLAY_ROWS = 40

Job = Callable[..., DataFrame | None]
AddCommand = Callable[[str, Job, str, str], ArgumentParser]

_PATH_HELP = {
    "data_path": "headerless CSV files whose last field is the label",
    "schema_path": "a line '<name>: continuous.' or '<name>: symbolic.' per attribute",
    "train_path": "headerless CSV files to train on",
    "test_path": "headerless CSV files to test on",
    "history_path": "a Parquet table of labelled connections",
    "records_path": "a Parquet table of connections to score",
    "model_path": "the folder of one trained model, such as <output of train>/DT",
    "models_path": "a Parquet table of saved logistic models",
    "nodes_path": "a Parquet table of the nodes of saved trees",
    "predictions_path": "a Parquet table of scored records",
    "log_path": "a Parquet log of results",
    "reports_path": "text reports: a file, a folder or a glob",
    "table_path": "the folder of the stored results table",
    "source": "the folder in which files arrive",
    "output": "the output folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    run_in_new_session(**vars(build_parser().parse_args(argv)))


def run_in_new_session(spark_ui: bool = False, **options: object) -> None:
    """Run a parsed command in a new Spark session, then clean up its intermediate tables."""
    spark = session_builder(f"trialworks {options['command']}", spark_ui).getOrCreate()
    try:
        run_command(spark, **options)
    except (FileExistsError, ValueError) as error:
        sys.exit(f"trialworks: {error}")
    finally:
        cleanup_workspace(spark)
        spark.stop()


def run_command(spark: SparkSession, command: str, job: Job, **kwargs: object) -> None:
    """Run a parsed command in the given Spark session."""
    spark.sparkContext.setJobDescription(command)
    if (result := job(spark, **kwargs)) is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="trialworks", description=trialworks.__doc__)
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        default=SUPPRESS,
        help="serve Spark's web page",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Job, paths: str, description: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description,
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for path in paths.split():
            subparser.add_argument(path, help=_PATH_HELP[path])
        subparser.set_defaults(job=job)
        return subparser

    for add_group in (
        _add_csv_jobs,
        _add_model_jobs,
        _add_report_jobs,
        _add_streams,
        _add_query,
    ):
        add_group(add_command)
    return parser


def _add_csv_jobs(add: AddCommand) -> None:
    sweep_parser = add(
        "seed-sweep",
        partial(seed_sweep.run_seed_sweep, show=lambda _, blocks: print_blocks(blocks)),
        "data_path schema_path output",
        "evaluate logistic regression and a decision tree on seeded splits",
    )
    sweep_parser.add_argument("base_seed", type=int, help="the seed of the first trial")
    sweep_parser.add_argument(
        "--n-trials", type=positive, default=N_TRIALS, help="default: %(default)s"
    )
    sweep_parser.add_argument(
        "--run-store", help="a folder that keeps finished runs for a restart"
    )
    sweep_parser.add_argument(
        "--concurrent-fits",
        type=positive,
        default=1,
        help="more is faster, but skews fit times",
    )
    sweep_parser.add_argument(
        "--report-raw-auc",
        action="store_true",
        help="rank by raw score instead of probability",
    )
    add(
        "replay-splits",
        run_split_replay,
        "data_path schema_path output",
        "split CSV files as Spark's randomSplit does, to reproduce older experiments",
    )
    ingest_parser = add(
        "ingest",
        ingest.run_ingest,
        "data_path schema_path output",
        "load new CSV files into a typed table and quarantine bad lines",
    )
    ingest_parser.add_argument(
        "--files-per-load",
        type=positive,
        default=ingest.FILES_PER_LOAD,
        help="how many files are published together; default: %(default)s",
    )
    ingest_parser.add_argument(
        "--quoting", action="store_true", help="honour double quotes around fields"
    )
    ingest_parser.add_argument(
        "--stated-ids", action="store_true", help="each line starts with its id"
    )
    for name, job, description in (
        ("tree-holdout", holdout.run_tree_holdout, "evaluate one decision tree"),
        (
            "logistic-variants",
            holdout.run_logistic_variants,
            "compare three kinds of features",
        ),
        ("prepare-pair", holdout.prepare_pair, "store typed, complete records"),
    ):
        paths = "train_path test_path output"
        add(
            name,
            partial(_run_holdout_job, job),
            paths,
            f"{description} from a training and a test CSV",
        )


def _add_model_jobs(add: AddCommand) -> None:
    add(
        "train",
        _train,
        "history_path output",
        "train both classifiers and save them as LR and DT",
    )
    add(
        "score",
        _score,
        "model_path records_path output",
        "score records with a trained model",
    )
    add(
        "retrain",
        retraining.run_retraining,
        "history_path records_path models_path nodes_path output",
        "add newly trained models to the saved ones and rank them all",
    )
    add(
        "evaluate",
        results.run_evaluation,
        "predictions_path table_path",
        "evaluate scored records into the results table",
    )


def _add_report_jobs(add: AddCommand) -> None:
    write_parser = add(
        "write-reports",
        reports.run_report_writing,
        "log_path output",
        "write a text report for each experiment in a results log",
    )
    write_parser.add_argument(
        "--overwrite", action="store_true", help="replace an existing output"
    )
    merge_parser = add(
        "merge-reports",
        results.run_report_merge,
        "reports_path table_path",
        "merge the values of reports into the results table",
    )
    merge_parser.add_argument(
        "--log-path", help="a results log from which to fill a new table first"
    )
    for name, job, description in (
        (
            "significance",
            reports.run_significance,
            "test whether the reported models differ",
        ),
        (
            "z-scores",
            reports.run_z_score_rating,
            "rate the reported models by mean z-score",
        ),
        (
            "charts",
            reports.run_chart_tables,
            "write the figures of box, radar and violin plots",
        ),
        ("validate-reports", reports.run_validation, "quarantine faulty report lines"),
    ):
        add(name, job, "reports_path output", description)


def _add_streams(add: AddCommand) -> None:
    for name, job, extra_path, description in (
        ("ingest", connections.ingest_lines, "schema_path", "load CSV files"),
        (
            "alerts",
            connections.raise_alerts,
            "models_path",
            "raise alerts for connections",
        ),
        (
            "accuracy",
            connections.watch_trees,
            "nodes_path",
            "check saved trees on connections",
        ),
        (
            "scores",
            connections.score_with_own_tree,
            "history_path",
            "score connections",
        ),
        ("metrics", experiments.track_metrics, "", "evaluate predictions"),
        (
            "results",
            experiments.track_results,
            "",
            "apply the entries of a results log",
        ),
        ("reports", track_report_summaries, "", "summarise report lines"),
    ):
        paths = f"source {extra_path} output"
        stream_parser = add(
            f"stream-{name}",
            partial(_run_streaming_job, job),
            paths,
            f"{description} as they arrive",
        )
        stream_parser.add_argument(
            "--interval", help="keep watching at this pace, such as '1 minute'"
        )
        stream_parser.add_argument(
            "--files-per-batch", type=positive, default=Stream.files_per_batch
        )


def _add_query(add: AddCommand) -> None:
    queries = all_queries()
    query_parser = add(
        "query", _run_query, "", "run a named query on a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the names below"
    )
    query_parser.add_argument(
        "folder", help="the folder that holds the tables as <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result as a Parquet table"
    )
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )


def _run_holdout_job(
    job: Job, spark: SparkSession, output: str, **paths: str
) -> DataFrame:
    result = job(spark, holdout.TrainTestFiles(**paths), output)
    if exists(spark, report_path := f"{output}/{REPORT_FILE}"):
        print(read_small_file(spark, report_path), end="")
    return result


def _run_streaming_job(
    job: Job,
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int,
    interval: str | None,
    **paths: str,
) -> DataFrame:
    return job(Stream(spark, source, output, files_per_batch, interval), **paths)


def _train(spark: SparkSession, history_path: str, output: str) -> None:
    scoring.train_and_save(
        CONNECTIONS.read_path(spark, history_path), standard_learners(), output
    )


def _score(
    spark: SparkSession, model_path: str, records_path: str, output: str
) -> DataFrame:
    records_df = CONNECTIONS.read_path(spark, records_path)
    return scoring.score_with_pipeline(
        PipelineModel.load(model_path), records_df, output
    )


def _run_query(
    spark: SparkSession, name: str, folder: str, output: str | None
) -> DataFrame:
    if output:
        require_path_absent(spark, output)
    result = all_queries()[name](spark, folder)
    return write_table(result, output) if output else result


def positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a positive whole number, not {text!r}")
    return int(text)
