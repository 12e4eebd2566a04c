"""A growing report is resumed near its new lines, and its summary is right after every batch."""

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, assert_rows_equal
from trialworks.operators import joins
from trialworks.operators.results import combine_summaries, summarize
from trialworks.plans.streams_sql import REPORT_SUMMARIES
from trialworks.streaming import reports, tables
from trialworks.streaming.runner import Stream


def make_run_lines(trial):
    """Made-up report lines by their number: a heading and two values, with gaps between."""
    first = 10 * trial + 1
    return {
        first: f"SEED {trial} - DECISION TREE",
        first + 2: f"test_f1: {trial % 97 / 100}",
        first + 4: "train_f1: 0.1",
    }


def make_report_lines(trials):
    return {
        line_no: line
        for trial in trials
        for line_no, line in make_run_lines(trial).items()
    }


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Hands lines to the stream as one batch, and checks the summary against all lines so far."""
    inbox = tmp_path / "inbox"
    so_far = tmp_path / "so_far"
    inbox.mkdir()
    so_far.mkdir()
    batches = count()

    def deliver_lines(lines, experiment_id=1):
        rows = [
            {"experiment_id": experiment_id, "line_no": line_no, "line": line}
            for line_no, line in lines.items()
        ]
        pq.write_table(pa.Table.from_pylist(rows), inbox / f"{next(batches)}.parquet")
        pq.write_table(pq.read_table(inbox), so_far / "report_lines.parquet")
        summary = reports.track_report_summaries(Stream(spark, str(inbox), output))
        assert_matches_sql(summary, REPORT_SUMMARIES, str(so_far))

    return deliver_lines


@pytest.fixture
def redone(spark, output):
    """The values that a column has in the rows that the last batch wrote to a table."""

    def values(table, column):
        return {
            row[column] for row in table.open(spark, output).last_change().collect()
        }

    return values


def test_only_the_end_of_a_long_report_is_read_again(deliver, redone):
    deliver(make_report_lines(range(3000)))
    deliver({29_998: "test_recall: 0.5"} | make_report_lines(range(3000, 3100)))
    assert redone(tables.SECTIONS, "trial") == set(range(2999, 3100))
    assert redone(tables.BUCKET_SUMMARIES, "stretch") == {2, 3}

    # The first trial is appended again, and one of its values overrides the old one.
    deliver(
        {
            31_001: "SEED 0 - DECISION TREE",
            31_002: "train_f1: n/a",
            31_005: "test_f1: 7",
        }
    )
    assert redone(tables.SECTIONS, "trial") == {3099, 0}

    # Late headings claim that value, so that the old one stands again, and the only recall.
    deliver(
        {
            29_997: "SEED 5 - LOGISTIC REGRESSION",
            31_004: "SEED 9000 - LOGISTIC REGRESSION",
        }
    )

    # With no heading shortly before the new line, the report is read from the top.
    deliver({90_000: "test_f1: 0.25"})
    assert len(redone(tables.SECTIONS, "trial")) == 3101


@pytest.mark.parametrize("step", ["run_sections", "summarize", "combine_summaries"])
def test_a_batch_that_stops_between_two_tables_is_completed(deliver, monkeypatch, step):
    def stop(*_):
        raise RuntimeError("stopped")

    deliver(make_report_lines(range(1500)))
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(reports, step, stop)
        deliver({14_002: "SEED 5000 - LOGISTIC REGRESSION"})
    deliver(make_run_lines(1), experiment_id=2)


@pytest.mark.parametrize("max_broadcast", [0, 1])
def test_other_reports_are_left_alone(deliver, redone, monkeypatch, max_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    deliver(make_run_lines(1), experiment_id=1)
    deliver(make_run_lines(2), experiment_id=2)
    assert redone(tables.SUMMARY, "experiment_id") == {2}


def test_a_batch_without_results_changes_nothing(deliver, redone):
    deliver(make_run_lines(1))
    deliver({100: "a remark"})
    assert not redone(tables.SUMMARY, "experiment_id")


def test_summaries_of_parts_combine_without_losing_digits(spark):
    values = spark.range(1000).selectExpr(
        "1 AS series", "id div 300 AS part", "1e9 + id AS value"
    )
    combined = combine_summaries(summarize(values, ["series", "part"]), ["series"])
    assert_rows_equal(combined, summarize(values, ["series"]).collect())
