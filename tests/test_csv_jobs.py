"""Tests for the CSV-based jobs, run against real text files."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests.support import assert_rows_equal, read_pandas, write_text
from trialworks.jobs import holdout, ingest
from trialworks.jobs.seed_sweep import stream_seed_sweep, run_seed_sweep
from trialworks.jobs.split_replay import run_split_replay
from trialworks.operators import coefficients, report_parsing
from trialworks.operators.csv_lines import LineLayout, parse_lines, rejected_lines
from trialworks.operators.evaluation import unpivot_metrics
from trialworks.plans import records, training
from trialworks.plans.inputs import csv_paths
from trialworks.schema import CONNECTION_SCHEMA, RecordSchema
from trialworks.sources.tables import create_local_dataframe
from trialworks.sources.text import read_reports
from trialworks.vocabulary import QUALITY_METRICS, RUN_METRICS

# Synthetic schema file, much shorter than the connection schema.
SHORT_SCHEMA = ["size: continuous.", "kind: symbolic."]


@pytest.fixture(scope="module")
def files(small_tables, tmp_path_factory):
    """Write the archived line tables as text files and return their paths by name."""
    folder = tmp_path_factory.mktemp("files")
    paths = {}
    for name in ("connection", "attribute", "train", "test"):
        archive = read_pandas(small_tables, f"{name}_lines")
        paths[name] = write_text(
            folder / name, archive.sort_values(archive.columns[0]).line
        )
    return paths


def parse_report_blocks(output):
    """Parse a report into {heading: {metric: value}}, keeping values as strings."""
    blocks = [
        block.split("\n")
        for block in Path(output, "report.txt").read_text().split("\n\n")
    ]
    return {
        heading: dict(line.split(": ") for line in lines)
        for heading, *lines in blocks
        if heading
    }


def count_valid_lines(folder):
    """Count the valid training and test lines in plain Python, as a reference."""
    is_number = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *").fullmatch
    splits = []
    for name in ("train_lines", "test_lines"):
        rows = [line.split(",") for line in read_pandas(folder, name).line]
        splits.append(
            [row for row in (r[:24] + r[25:] for r in rows if len(r) == 42) if all(row)]
        )
    top_labels = dict(Counter(row[-1] for row in splits[0]).most_common(2))
    train, test = ([row for row in split if row[-1] in top_labels] for split in splits)
    numeric_indices = [i for i in range(40) if all(is_number(row[i]) for row in train)]
    return len(train), sum(
        all(is_number(row[i]) for i in numeric_indices) for row in test
    )


def test_seed_sweep_trains_on_ten_distinct_splits(spark, tables):
    metrics = training.seed_sweep_job(spark, tables).toPandas()
    accepted = records.connection_ingest_job(spark, tables).toPandas()
    labels = accepted.dropna(subset=list(CONNECTION_SCHEMA.continuous)).label
    n_usable = labels.value_counts().iloc[:2].sum()
    assert len(metrics) == 40 and set(metrics.n_usable) == {n_usable}
    assert set(metrics.groupby(["trial", "model"]).n_rows.sum()) == {n_usable}
    assert set(metrics.groupby(["trial", "split"]).n_rows.nunique()) == {1}
    assert metrics.roc_auc.is_unique
    assert metrics[["accuracy", "roc_auc"]].min(axis=None) > 0.88
    assert metrics.weighted_recall.equals(metrics.accuracy)


def test_seed_sweep_report_round_trips(spark, files, output):
    metrics_df = run_seed_sweep(
        spark, files["connection"], files["attribute"], output, 7, n_trials=2
    )
    blocks = parse_report_blocks(output)
    titles = ("LOGISTIC REGRESSION", "DECISION TREE")
    headings = [f"SEED {seed} - {title}" for seed in (7, 8) for title in titles]
    assert list(blocks) == [*headings, "LR SUMMARY", "DT SUMMARY"]
    assert list(blocks[headings[0]]) == [
        *RUN_METRICS,
        "model_coefficients",
        "model_intercept",
    ]
    assert list(blocks[headings[1]]) == [*RUN_METRICS, "tree_depth", "num_nodes"]

    report_df = read_reports(spark, f"{output}/report.txt")
    parsed_df = report_parsing.parse_results(report_df, QUALITY_METRICS).drop(
        "experiment_id"
    )
    assert_rows_equal(
        parsed_df, unpivot_metrics(metrics_df, ["trial", "model"]).collect()
    )
    assert_rows_equal(
        report_parsing.audit_summaries(report_df).select("deviation"),
        [(0.0,)] * 2 * 11 * 4,
    )
    assert_rows_equal(
        coefficients.parse_coefficients(report_df).select("trial").distinct(),
        [(7,), (8,)],
    )


def test_tree_holdout_meets_accuracy_threshold(spark, tables):
    run = training.tree_holdout_job(spark, tables).first()
    assert (run.n_train, run.n_test) == count_valid_lines(tables)
    assert run.test_accuracy > 0.88 and run.test_roc_auc > 0.88
    assert run.test_roc_auc_raw != run.test_roc_auc
    assert run.tree_depth == 5 and run.num_nodes in range(11, 64, 2)


def test_logistic_variants_meet_accuracy_thresholds(spark, tables):
    min_accuracy = {"BASELINE": 0.88, "NORMALISED": 0.83, "PCA": 0.62}
    for run in training.logistic_variants_job(spark, tables).collect():
        assert (run.n_train, run.n_test) == count_valid_lines(tables)
        assert run.test_acc > min_accuracy.pop(run.variant)
    assert not min_accuracy


def test_holdout_reports_match_returned_metrics(spark, files, tmp_path):
    input_files = holdout.TrainTestFiles(files["train"], files["test"])
    tree_run = holdout.run_tree_holdout(
        spark, input_files, str(tmp_path / "tree")
    ).first()
    reported = parse_report_blocks(tmp_path / "tree")["DECISION TREE RESULTS"]
    assert float(reported.pop("runtime_sec")) > 0
    assert reported == {name: str(tree_run[name]) for name in tree_run.__fields__[2:]}

    variants = holdout.run_logistic_variants(
        spark, input_files, str(tmp_path / "variants")
    ).collect()
    blocks = parse_report_blocks(tmp_path / "variants")
    assert list(blocks) == ["BASELINE", "NORMALISED", "PCA"]
    for run in variants:
        block = blocks[run.variant]
        assert float(block["runtime"]) > 0 and block["model_coefficients"][0] in "(["
        assert (block["test_roc"], block["model_intercept"]) == (
            str(run[-2]),
            str(run[-1]),
        )


def test_schema_is_inferred_from_training_lines_with_top_two_labels(spark, tmp_path):
    # Synthetic lines: a numeric field, an unused field, a string field and the label.
    train = [
        "1,?, 2,a",
        "2,, x,a",
        "3,0, 2,b",
        "oops,0, 2,rare",
        ",0, 2,rare",
        ",0, 2,rare",
        "1",
    ]
    test = ["4.5,0, new,b", "?,0, 2,a", "5,0, 2,rare"]
    paths = write_text(tmp_path / "train", train), write_text(tmp_path / "test", test)
    train_data, test_df = holdout.load_train_test_records(
        spark, holdout.TrainTestFiles(*paths, None, [1])
    )
    assert train_data.classes == ("a", "b")
    assert_rows_equal(
        train_data.records, [(1.0, " 2", "a"), (2.0, " x", "a"), (3.0, " 2", "b")]
    )
    assert_rows_equal(test_df, [(4.5, " new", "b")])


def test_existing_output_raises_before_reading_input(spark, tmp_path):
    missing_path = str(tmp_path / "missing")
    existing_path = str(tmp_path)
    for job in (holdout.run_tree_holdout, holdout.run_logistic_variants):
        with pytest.raises(FileExistsError):
            job(
                spark, holdout.TrainTestFiles(missing_path, missing_path), existing_path
            )
    with pytest.raises(FileExistsError):
        run_seed_sweep(spark, missing_path, missing_path, existing_path)


def test_incremental_ingest_loads_only_new_files(spark, tmp_path, output):
    schema_path = write_text(tmp_path / "schema", SHORT_SCHEMA)
    data_dir = tmp_path / "data"
    write_text(
        data_dir / "first.csv", ["1,x,attack", "1,x,attack", "?,x,normal", "cut"]
    )
    for _ in range(2):
        assert ingest.run_ingest(spark, str(data_dir), schema_path, output).count() == 2
    write_text(data_dir / "second.csv", [', "y",'])
    accepted_df = ingest.run_ingest(spark, str(data_dir), schema_path, output).drop(
        "file_name"
    )
    duplicate_rows = [(line_id, 1.0, "x", "attack") for line_id in (1, 2)]
    assert_rows_equal(accepted_df, [*duplicate_rows, (1, None, ' "y"', None)])

    store = ingest.RecordStore(spark, output)
    assert store.loads() == [0, 1]
    assert_rows_equal(
        store.quarantined().drop("file_name"),
        [
            (3, "bad_number", 3, "size", "?,x,normal"),
            (4, "field_count", 1, None, "cut"),
        ],
    )
    assert_rows_equal(
        store.tally().drop("file_name"), [(4, 1, 1, 2, 2), (1, 0, 0, 1, 0)]
    )


def test_ingest_raises_when_loaded_file_has_grown(spark, tmp_path, output):
    schema_path = write_text(tmp_path / "schema", SHORT_SCHEMA)
    data_path = tmp_path / "data.csv"
    ingest.run_ingest(spark, write_text(data_path, ["1,x,attack"]), schema_path, output)
    with pytest.raises(ValueError, match="loaded with 11 bytes, but now has 33"):
        ingest.run_ingest(
            spark, write_text(data_path, ["1,x,attack"] * 3), schema_path, output
        )


def test_parser_rejects_numeric_overflow_and_disables_quoting_by_default(spark):
    raw_lines = ["9" * 400 + ",x,a", "1" + "0" * 30 + ",x,a", "2,\ufffeweb,b"]
    lines_df = create_local_dataframe(
        spark, enumerate(raw_lines), "line_id long, line string"
    )
    layout = LineLayout(RecordSchema.from_declarations(SHORT_SCHEMA))
    assert_rows_equal(
        parse_lines(lines_df, layout), [(1, 1e30, "x", "a"), (2, 2.0, "\ufffeweb", "b")]
    )
    assert_rows_equal(
        rejected_lines(lines_df, layout), [(0, "bad_number", 3, "size", raw_lines[0])]
    )


def test_ingest_parses_quoted_fields_when_enabled(spark, tmp_path, output):
    lines = [
        r'7,"1","a,\"b\" \\",""',
        '8,2,half"way,"open',
        '9,"1,5",x,a',
        '10,"1,x",a',
    ]
    paths = write_text(tmp_path / "data", lines), write_text(
        tmp_path / "schema", SHORT_SCHEMA
    )
    accepted_df = ingest.run_ingest(
        spark, *paths, output, quoting=True, stated_ids=True
    )
    expected = [(7, 1.0, 'a,"b" \\', None), (8, 2.0, 'half"way', '"open')]
    assert_rows_equal(accepted_df.drop("file_name"), expected)
    rejected_df = (
        ingest.RecordStore(spark, output).quarantined().select("line_id", "reason")
    )
    assert_rows_equal(rejected_df, [(9, "bad_number"), (10, "field_count")])


def test_load_is_not_published_on_row_count_mismatch(
    spark, tmp_path, output, monkeypatch
):
    original_fn = ingest.rejected_lines
    monkeypatch.setattr(
        ingest, "rejected_lines", lambda *args: original_fn(*args).limit(0)
    )
    data_path = write_text(tmp_path / "data.csv", ["1,x,attack", "cut"])
    with pytest.raises(RuntimeError, match="add up"):
        ingest.run_ingest(
            spark, data_path, write_text(tmp_path / "schema", SHORT_SCHEMA), output
        )
    assert ingest.RecordStore(spark, output).loads() == []


def test_failed_ingest_resumes_without_rereading_committed_files(
    spark, tmp_path, output
):
    schema_path = write_text(tmp_path / "schema", SHORT_SCHEMA)
    data_dir = tmp_path / "raw data"
    data_dir.mkdir()
    paths = [data_dir / f"día {size} 100%.csv.gz" for size in range(3)]
    contents = [gzip.compress(f"{size},x,attack".encode()) for size in range(3)]
    # Deliberately invalid gzip data: reading a file with this content fails.
    corrupt = b"not gzip".ljust(len(contents[0]))

    def write_and_ingest(*file_contents):
        for path, content in zip(paths, file_contents, strict=True):
            path.write_bytes(content)
        return ingest.run_ingest(
            spark, str(data_dir), schema_path, output, files_per_load=2
        )

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        write_and_ingest(contents[0], contents[1], corrupt)
    accepted_df = write_and_ingest(corrupt, corrupt, contents[2])
    assert_rows_equal(accepted_df.select("size"), [(0.0,), (1.0,), (2.0,)])
    assert ingest.RecordStore(spark, output).loads() == [0, 1]


def test_archive_ingest_is_idempotent_and_empty_file_returns_empty_table(
    spark, small_tables, tmp_path, output
):
    first_df, rerun_df = (
        ingest.run_ingest(spark, *csv_paths(small_tables), output) for _ in range(2)
    )
    assert first_df.count() == rerun_df.count() > 0
    empty_path = write_text(tmp_path / "empty", [])
    schema_path = write_text(tmp_path / "kinds", SHORT_SCHEMA)
    empty_df = ingest.run_ingest(
        spark, empty_path, schema_path, str(tmp_path / "nothing")
    )
    assert empty_df.isEmpty()
    assert empty_df.columns == ["line_id", "file_name", "size", "kind", "label"]


def test_seed_sweep_reports_raw_score_auc_when_enabled(spark, files, output):
    paths = files["connection"], files["attribute"], output
    metrics_df = run_seed_sweep(spark, *paths, 7, n_trials=1, report_raw_auc=True)
    tree_run = metrics_df.where("model = 'DT' AND split = 'train'").first()
    reported_auc = float(
        parse_report_blocks(output)["SEED 7 - DECISION TREE"]["train_roc_auc"]
    )
    assert reported_auc == tree_run.roc_auc_raw != tree_run.roc_auc


def test_each_trial_is_printed_before_the_next_begins(
    spark, files, output, capsys, monkeypatch
):
    original_fit = DecisionTreeClassifier.fit
    captured = []

    def capture_stdout_and_fit(estimator, train_df):
        captured.append(capsys.readouterr().out.splitlines())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", capture_stdout_and_fit)
    rows = stream_seed_sweep(
        spark, files["connection"], files["attribute"], output, 2
    ).collect()
    lines = [
        row.caption if row.value is None else f"{row.caption}: {row.value}"
        for row in rows
    ]
    assert [*captured, capsys.readouterr().out.splitlines()] == [
        [],
        lines[:28],
        lines[28:],
    ]
    assert [row[:2] for row in rows] == [(i + 1, 296 + i // 28) for i in range(56)]
    report_lines = Path(output, "report.txt").read_text().splitlines()
    assert [line for line in report_lines if line][:56] == lines


def test_split_replay_matches_random_split(spark, tmp_path, output):
    for part in range(3):
        write_text(
            tmp_path / "data" / f"{part}",
            [f"{n * 3 + part},x,normal" for n in range(50)],
        )
    data_dir = str(tmp_path / "data")
    schema_path = write_text(tmp_path / "schema", SHORT_SCHEMA)
    counts_df = run_split_replay(spark, data_dir, schema_path, output, [5, 6])
    _, test_df = spark.read.csv(data_dir, inferSchema=True).randomSplit([0.7, 0.3], 6)
    split_filter = "trial = 6 AND split = 'test'"
    replayed_df = spark.read.parquet(f"{output}/records").where(split_filter)
    assert_rows_equal(replayed_df.select("size", "kind", "label"), test_df.collect())
    assert_rows_equal(
        counts_df.where(split_filter), [(6, "test", "normal", test_df.count())]
    )
