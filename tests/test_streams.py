"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import write_awkward_tables
from tests.support import assert_matches_sql, assert_rows_equal, read_arrow, write_text
from trialworks.jobs.ingest import RecordStore
from trialworks.plans import streams, streams_sql, training
from trialworks.streaming import connections, experiments, reports
from trialworks.streaming.runner import Stream

# (job, streaming source table, static input tables, reference SQL for the final result)
JOBS = [
    (
        connections.ingest_lines,
        "connection_lines",
        ["attribute_lines"],
        streams_sql.FILE_TALLY,
    ),
    (
        connections.raise_alerts,
        "new_connections",
        ["linear_models"],
        streams_sql.LOGISTIC_ALERTS,
    ),
    (
        connections.watch_trees,
        "new_connections",
        ["tree_nodes"],
        streams_sql.HOURLY_TREE_ACCURACY,
    ),
    (experiments.track_metrics, "predictions", [], streams_sql.WEIGHTED_METRICS),
    (experiments.track_results, "run_metrics", [], streams_sql.CURRENT_ENTRIES),
    (reports.track_report_summaries, "report_lines", [], streams_sql.REPORT_SUMMARIES),
]


@pytest.fixture(scope="module")
def folder(small_tables, tmp_path_factory):
    return write_awkward_tables(small_tables, tmp_path_factory.mktemp("tables"))


def run_with_crash_recovery(spark, table, tmp_path, job):
    """Split the rows randomly into three files and simulate a crash after the first two.

    The crash occurs after the second batch is written but before Spark records it in the
    commit log, so the restarted job replays that batch.
    """
    input_dir = tmp_path / "inbox.parquet"
    input_dir.mkdir()
    stream = Stream(spark, str(input_dir), str(tmp_path / "output"), files_per_batch=1)
    first, second, third = np.array_split(
        np.random.default_rng(1).permutation(len(table)), 3
    )
    pq.write_table(table.take(first), input_dir / "first.parquet")
    pq.write_table(table.take(second), input_dir / "second.parquet")
    job(stream)
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "output" / "_checkpoint" / "commits" / commit_file).unlink()
    pq.write_table(table.take(third), input_dir / "third.parquet")
    return job(stream)


@pytest.mark.parametrize(
    ("job", "arriving", "needed", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_restarted_stream_does_not_drop_or_duplicate_rows(
    spark, folder, tmp_path, job, arriving, needed, sql
):
    static_paths = [f"{folder}/{name}.parquet" for name in needed]
    table = read_arrow(folder, arriving)
    result_df = run_with_crash_recovery(
        spark, table, tmp_path, lambda stream: job(stream, *static_paths)
    )
    assert_matches_sql(result_df, sql, folder)


def test_restarted_stream_reuses_saved_tree(spark, folder, tmp_path):
    training_paths = iter([f"{folder}/connections.parquet", str(tmp_path / "gone")])
    scores_df = run_with_crash_recovery(
        spark,
        read_arrow(folder, "new_connections"),
        tmp_path,
        lambda stream: connections.score_with_own_tree(stream, next(training_paths)),
    )
    assert_rows_equal(
        scores_df, streams.stream_fitted_model_scores(spark, folder).collect()
    )
    batch_scores_df = training.tree_holdout_scores(spark, folder).drop("raw_score")
    assert_rows_equal(scores_df.drop("seen_at"), batch_scores_df.collect())


def test_ingest_starts_on_empty_directory_and_reads_text_files(spark, tmp_path, output):
    # The schema file and input lines are synthetic.
    schema_path = write_text(tmp_path / "schema", ["size: continuous."])
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = Stream(spark, str(input_dir), output)
    assert connections.ingest_lines(stream, schema_path).isEmpty()
    write_text(input_dir / "lines.csv", ["1,attack", "?,normal", ""])
    assert_rows_equal(
        connections.ingest_lines(stream, schema_path).drop("file_name"),
        [(3, 1, 1, 1, 1)],
    )
    store = RecordStore(spark, output)
    assert_rows_equal(store.accepted().drop("file_name"), [(1, 1.0, "attack")])
    assert_rows_equal(
        store.quarantined().select("line_id", "line"), [(2, "?,normal"), (3, "")]
    )


def test_state_store_contains_only_alerted_records(spark, folder, output):
    stream = Stream(spark, f"{folder}/new_connections.parquet", output)
    alerts_df = connections.raise_alerts(stream, f"{folder}/linear_models.parquet")
    state_df = spark.read.format("statestore").load(f"{output}/_checkpoint")
    assert_rows_equal(
        state_df.select("key.conn_id"), alerts_df.select("conn_id").distinct().collect()
    )
