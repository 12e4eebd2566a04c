"""Incrementally summarize text reports that are still being written.

Lines can arrive out of order. A late heading changes how the following lines are parsed, and a
repeated trial overrides earlier values, so a batch cannot simply be added to the summary. Fully
reprocessing the affected reports is too costly, since one report may hold a third of all lines.

Each stage is therefore persisted as a table, and a batch recomputes only the affected rows:

    lines -> sections (one per run heading) -> buckets (of about 1,000 trials) -> summary

Recomputation is idempotent, so every filter here may safely return a superset of those rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from trialworks.functions.sql import alias_columns, is_in
from trialworks.operators.report_parsing import (
    IS_RUN_HEADING,
    run_sections,
    starts_with_key,
)
from trialworks.operators.results import combine_summaries, summarize
from trialworks.sources.catalog import REPORT_LINES
from trialworks.streaming import tables
from trialworks.streaming.experiments import make_pruned_reader
from trialworks.streaming.runner import Stream
from trialworks.vocabulary import QUALITY_METRICS, RUN_KEY, SERIES_KEY

# Once this many lines precede the new ones, parsing resumes mid-report instead of restarting.
LONG_REPORT_LINES = 10_000
# Each resumed report adds a scan predicate, so only the longest are resumed. The rest are reread.
MAX_RESUMED_REPORTS = 100

# Consecutive trials share a bucket (the "stretch" column). Bucket IDs wrap around, which bounds
# the number of buckets per experiment.
_TRIAL_BUCKET_EXPR = "shiftright(trial, 10) & 16383"


def track_report_summaries(stream: Stream) -> DataFrame:
    """Maintain ``summary``: each model's metrics aggregated over trials, as report lines arrive."""
    lines = stream.table(tables.LINES)
    sections = stream.table(tables.SECTIONS)
    bucket_summaries = stream.table(tables.BUCKET_SUMMARIES)
    summary = stream.table(tables.SUMMARY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        read_affected = make_pruned_reader(batch_df, batch_id)
        start_lines = (
            _find_resume_headings(read_affected(lines), batch_df) if batch_id else {}
        )
        lines.apply(batch_df, batch_id)

        lines_to_parse = _filter_from_offsets(
            start_lines, "line_no", read_affected(lines)
        )
        parsed_df = run_sections(lines_to_parse, QUALITY_METRICS)
        sections.apply(
            parsed_df.selectExpr("*", f"{_TRIAL_BUCKET_EXPR} AS stretch"), batch_id
        )

        start_buckets = _find_first_changed_buckets(sections.last_change(), start_lines)
        affected_sections = _filter_from_offsets(
            start_buckets, "stretch", read_affected(sections)
        )
        bucket_summaries.apply(_summarize_buckets(affected_sections), batch_id)
        summary.apply(combine_summaries(read_affected(bucket_summaries)), batch_id)

    relevant_lines = stream.rows(REPORT_LINES).filter(
        f"{IS_RUN_HEADING} OR {starts_with_key(QUALITY_METRICS)}"
    )
    stream.for_each_batch(relevant_lines, process_batch)
    return summary.read()


def _find_resume_headings(
    stored_lines: DataFrame, new_lines: DataFrame
) -> dict[int, int]:
    """Map each long report to the line number of the last run heading before its new lines.

    Reports with no heading in the preceding ``LONG_REPORT_LINES`` lines are omitted.
    """
    longest_reports = (
        new_lines.groupBy("experiment_id")
        .agg(*alias_columns(first_new="min(line_no)"))
        .filter(f"first_new > {LONG_REPORT_LINES}")
        .orderBy(desc("first_new"))
        .take(MAX_RESUMED_REPORTS)
    )
    if not longest_reports:
        return {}
    lookback_predicate = " OR ".join(
        f"(experiment_id = {report_id} AND line_no BETWEEN {line_no - LONG_REPORT_LINES} AND {line_no - 1})"
        for report_id, line_no in longest_reports
    )
    headings = stored_lines.filter(lookback_predicate).filter(IS_RUN_HEADING)
    return dict(headings.groupBy("experiment_id").agg(F.max("line_no")).collect())


def _find_first_changed_buckets(
    changes: DataFrame, resumed_ids: Collection[int]
) -> dict[int, int]:
    """Map each resumed report to the lowest bucket ID that contains a changed section."""
    if not resumed_ids:
        return {}
    resumed_changes = changes.filter(is_in("experiment_id", resumed_ids))
    return dict(
        resumed_changes.groupBy("experiment_id").agg(F.min("stretch")).collect()
    )


def _filter_from_offsets(
    offsets: Mapping[int, int], position: str, df: DataFrame
) -> DataFrame:
    """Drop rows before each given report's start offset, using a pushdown-friendly predicate."""
    predicates = [
        f"(experiment_id != {report_id} OR {position} >= {offset})"
        for report_id, offset in offsets.items()
    ]
    return df.filter(" AND ".join(predicates)) if predicates else df


def _summarize_buckets(sections: DataFrame) -> DataFrame:
    """Summarize each run's latest non-null metric values by trial bucket.

    Metrics with no values still get a row, to overwrite statistics invalidated by a late heading.
    """
    latest_exprs = {
        name: f"max_by({name}, nvl2({name}, heading_no, NULL))"
        for name in QUALITY_METRICS
    }
    metric_values = (
        sections.groupBy(*RUN_KEY, "stretch")
        .agg(*alias_columns(**latest_exprs))
        .unpivot(
            ["experiment_id", "model", "stretch"],
            list(QUALITY_METRICS),
            "metric",
            "value",
        )
    )
    return summarize(metric_values, [*SERIES_KEY, "stretch"])
