"""Test CLI usage errors and argument dispatch to jobs."""

import inspect

import pytest

from tests.support import read_complete_records
from trialworks import cli
from trialworks.plans.registry import all_queries


def run(spark, *args):
    cli.run_command(spark, **vars(cli.build_parser().parse_args(map(str, args))))


@pytest.mark.parametrize(
    "line",
    [
        "",
        "seed-sweep data schema output",
        "seed-sweep data schema output seed",
        "seed-sweep data schema output 296 --n-trials 0",
        "tree-holdout train test",
        "logistic-variants train test output more",
        "query no_such_query folder",
    ],
)
def test_invalid_arguments_exit_with_usage_error(line, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(line.split())
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage:")


@pytest.mark.parametrize(
    "line",
    [
        "seed-sweep data schema output 296 --run-store runs --report-raw-auc",
        "ingest data schema output --files-per-load 5",
        "retrain history records models nodes output",
        "evaluate predictions table",
        "write-reports log output --overwrite",
        "merge-reports reports table --log-path log",
        "significance reports output",
        "z-scores reports output",
        "charts reports output",
        "validate-reports reports output",
    ],
)
def test_parsed_arguments_match_job_signature(line):
    options = vars(cli.build_parser().parse_args(line.split()))
    del options["command"]
    inspect.signature(options.pop("job")).bind("session", **options)


def test_help_lists_every_query_with_its_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    for name, query in all_queries().items():
        assert f"{name}\n    {query.__doc__.strip()}" in help_text


def test_query_command_prints_and_writes_results(spark, small_tables, output, capsys):
    run(spark, "query", "constant_column_check", small_tables, "--output", output)
    assert "n_distinct" in capsys.readouterr().out
    assert spark.read.parquet(output).count() == 42


def test_score_command_loads_model_from_its_directory(
    spark, small_tables, tmp_path, output
):
    run(spark, "train", f"{small_tables}/connections.parquet", tmp_path / "models")
    run(
        spark,
        "score",
        tmp_path / "models/LR",
        f"{small_tables}/new_connections.parquet",
        output,
    )
    n_scored, n_rejected, n_input = (
        spark.read.parquet(path).select("conn_id").distinct().count()
        for path in (
            f"{output}/scores",
            f"{output}/set_aside",
            f"{small_tables}/new_conn*",
        )
    )
    assert n_scored == len(read_complete_records(small_tables, "new_connections"))
    assert n_scored + n_rejected == n_input


def test_prepare_pair_writes_train_and_test_with_same_schema(
    spark, small_tables, output
):
    paths = [f"{small_tables}/{split}_lines.parquet" for split in ("train", "test")]
    run(spark, "prepare-pair", *paths, output)
    train, test = (
        spark.read.parquet(f"{output}/{split}") for split in ("train", "test")
    )
    assert train.schema == test.schema and train.count() > test.count() > 0


def test_stream_stops_after_processing_available_data(spark, small_tables, output):
    inputs = [
        f"{small_tables}/{name}.parquet"
        for name in ("new_connections", "linear_models")
    ]
    run(spark, "stream-alerts", *inputs, output, "--files-per-batch", 5)
    assert spark.read.parquet(f"{output}/alerts").count() > 0
    assert not spark.streams.active
