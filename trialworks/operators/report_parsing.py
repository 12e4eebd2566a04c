"""Parse text reports (``experiment_id, line_no, line``) into tables.

A report consists of sections: a heading, ``<name>: <value>`` lines and a blank line. Headings
are forward-filled in chunks, so a very long report does not overload a single task.
Names are sensitive to case and leading spaces. Values are finite decimals, and any text after a
second colon is ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from trialworks.functions.numbers import parse_decimal
from trialworks.functions.sql import (
    array,
    alias_columns,
    is_in,
    value_at_index,
    index_of,
)
from trialworks.operators.joins import merge_join, salted_left_join
from trialworks.operators.ordered import forward_fill
from trialworks.operators.results import (
    SUMMARY_COLUMNS,
    get_latest_results,
    get_latest_runs,
    filter_metrics,
    summarize,
)
from trialworks.sources.tables import materialize
from trialworks.vocabulary import (
    BASELINE,
    LOGISTIC,
    MODELS,
    RESULT_KEY,
    RUN_KEY,
    RUN_METRICS,
    SERIES_KEY,
    SUMMARY_CAPTIONS,
    SUMMARY_HEADINGS,
    SUMMARY_STATS,
    TREE,
    VARIANTS,
)

LINE_KEY = ("experiment_id", "line_no")

# Metrics of a fixed train/test job, mapped to the aliases used in its reports.
VARIANT_METRIC_ALIASES = {
    "test_accuracy": ("test_acc", "test_accuracy"),
    "test_auc": ("test_roc", "test_roc_auc"),
    "runtime_sec": ("runtime", "runtime_sec"),
}

IS_RUN_HEADING = "(startswith(line, 'SEED ') AND line RLIKE '^SEED [0-9]')"
# Fields parsed from a run heading; null on all other lines.
RUN_HEADING_EXPRS = {
    "trial": f"if({IS_RUN_HEADING}, try_cast(regexp_extract(line, '([0-9]+)') AS long), NULL)",
    "is_logistic": f"if({IS_RUN_HEADING}, contains(line, 'LOGISTIC'), NULL)",
}

_MODEL_EXPR = f"CASE is_logistic WHEN true THEN '{LOGISTIC}' WHEN false THEN '{TREE}' END AS model"
_NAME_EXPR = "substring_index(line, ':', 1)"
_VALUE_EXPR = parse_decimal("substring_index(substring_index(line, ':', 2), ':', -1)")


def starts_with_key(names: Sequence[str]) -> str:
    """Build a SQL predicate matching lines that start with one of ``names`` and a colon."""
    return f"(contains(line, ':') AND {is_in(_NAME_EXPR, names)})"


def forward_fill_headings(
    lines: DataFrame,
    heading_exprs: Mapping[str, str],
    predicate: str,
    **column_exprs: str,
) -> DataFrame:
    """Return the lines matching ``predicate``, with each heading column forward-filled.

    Lines are projected to their key, heading fields and ``column_exprs`` before the shuffle.
    """
    prefilter = " OR ".join(
        [predicate, *[f"{expr} IS NOT NULL" for expr in heading_exprs.values()]]
    )
    projected = lines.filter(prefilter).select(
        *LINE_KEY, *alias_columns(**heading_exprs, **column_exprs, wanted=predicate)
    )
    filled = forward_fill(projected, ["experiment_id"], "line_no", list(heading_exprs))
    return filled.filter("wanted").drop("wanted")


def parse_metric_lines(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Parse all valid lines for ``metrics``. Trial and model are null before any run heading."""
    return (
        forward_fill_headings(
            lines,
            RUN_HEADING_EXPRS,
            starts_with_key(metrics),
            metric=_NAME_EXPR,
            value=_VALUE_EXPR,
        )
        .filter("value IS NOT NULL")
        .selectExpr(*LINE_KEY, "trial", _MODEL_EXPR, "metric", "value")
    )


def parse_results_log(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Parse metric lines that belong to a run into a results log sequenced by ``line_no``."""
    return parse_metric_lines(lines, metrics).filter("trial IS NOT NULL")


def parse_results(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Parse reports into a results table, keeping the last occurrence of each result."""
    return get_latest_results(parse_results_log(lines, metrics), "line_no")


def parse_runs(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Parse reports like ``parse_results``, with one row per run and one column per metric."""
    return get_latest_runs(parse_results_log(lines, metrics), metrics, "line_no")


def run_sections(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each run heading's line number (``heading_no``) and last value per metric, or null."""
    heading_exprs = RUN_HEADING_EXPRS | {
        "heading_no": f"if({IS_RUN_HEADING}, line_no, NULL)"
    }
    predicate = f"({IS_RUN_HEADING} OR {starts_with_key(metrics)})"
    last_values = {
        metric: f"max_by(value, line_no) FILTER (WHERE metric_no = {i} AND value IS NOT NULL)"
        for i, metric in enumerate(metrics)
    }
    return (
        forward_fill_headings(
            lines,
            heading_exprs,
            predicate,
            metric_no=index_of(metrics, _NAME_EXPR),
            value=_VALUE_EXPR,
        )
        .filter("trial IS NOT NULL")
        .selectExpr("*", _MODEL_EXPR)
        .groupBy(*RUN_KEY, "heading_no")
        .agg(*alias_columns(**last_values))
    )


def find_faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the lines the parser discards, with a reason: bad_heading, bad_value or superseded."""
    reason_expr = f"""CASE
        WHEN startswith(line, 'SEED') AND NOT {IS_RUN_HEADING} THEN 'bad_heading'
        WHEN {starts_with_key(RUN_METRICS)} AND {_VALUE_EXPR} IS NULL THEN 'bad_value' END"""
    malformed_lines = lines.selectExpr(
        *LINE_KEY, f"{reason_expr} AS reason", "line"
    ).filter("reason IS NOT NULL")

    metric_lines = forward_fill_headings(
        lines,
        RUN_HEADING_EXPRS,
        starts_with_key(RUN_METRICS),
        metric=_NAME_EXPR,
        value=_VALUE_EXPR,
        line="line",
    )
    valid_lines = metric_lines.filter(
        "trial IS NOT NULL AND value IS NOT NULL"
    ).selectExpr("*", _MODEL_EXPR)
    latest_lines = valid_lines.groupBy(*RESULT_KEY).agg(
        *alias_columns(line_no="max(line_no)")
    )
    superseded_lines = merge_join(
        valid_lines, latest_lines.select(*LINE_KEY), LINE_KEY, "left_anti"
    )
    return malformed_lines.union(
        superseded_lines.selectExpr(*LINE_KEY, "'superseded'", "line")
    )


def audit_summaries(lines: DataFrame) -> DataFrame:
    """Compare each summary line with the statistic recomputed from its report's run sections."""
    heading_exprs = RUN_HEADING_EXPRS | {
        "summary_no": index_of(list(SUMMARY_HEADINGS.values()), "line")
    }
    predicate = starts_with_key([*RUN_METRICS, *SUMMARY_CAPTIONS])
    parsed = forward_fill_headings(
        lines, heading_exprs, predicate, name=_NAME_EXPR, value=_VALUE_EXPR
    )
    parsed = materialize(parsed.filter("value IS NOT NULL"))

    log = parsed.filter("trial IS NOT NULL").selectExpr(
        "*", _MODEL_EXPR, "name AS metric"
    )
    recomputed_stats = summarize(
        get_latest_results(filter_metrics(log, RUN_METRICS), "line_no")
    )
    summary_lines = parsed.filter(
        f"summary_no IS NOT NULL AND {is_in('name', SUMMARY_CAPTIONS)}"
    )
    reported_stats = summary_lines.selectExpr(
        *LINE_KEY,
        f"{value_at_index(MODELS, 'summary_no')} AS model",
        "substring_index(name, ' - ', 1) AS metric",
        "substring_index(name, ' - ', -1) AS stat",
        "value AS stated",
    )
    recomputed_expr = f"{array(SUMMARY_COLUMNS)}[{index_of(SUMMARY_STATS, 'stat')}]"
    return (
        salted_left_join(
            reported_stats, recomputed_stats, SERIES_KEY, "shiftright(line_no, 12)"
        )
        .selectExpr(*reported_stats.columns, f"{recomputed_expr} AS recomputed")
        .selectExpr("*", "stated - recomputed AS deviation")
    )


def compare_variants(lines: DataFrame) -> DataFrame:
    """Return each variant's test metrics and its accuracy gain over the experiment's baseline."""
    # Treat a blank line as an extra heading, so the lines after it belong to no variant.
    heading_exprs = {"variant_no": index_of([*VARIANTS, ""], "line")}
    all_aliases = [
        alias for aliases in VARIANT_METRIC_ALIASES.values() for alias in aliases
    ]
    predicate = f"({starts_with_key(all_aliases)} OR {is_in('line', VARIANTS)})"
    last_values = {
        metric: f"max_by(value, if({is_in('name', aliases)} AND value IS NOT NULL, line_no, NULL))"
        for metric, aliases in VARIANT_METRIC_ALIASES.items()
    }
    experiment_window = "OVER (PARTITION BY experiment_id)"
    baseline_accuracy = (
        f"max(if(variant = '{BASELINE}', test_accuracy, NULL)) {experiment_window}"
    )
    return (
        forward_fill_headings(
            lines, heading_exprs, predicate, name=_NAME_EXPR, value=_VALUE_EXPR
        )
        .filter(f"variant_no < {len(VARIANTS)}")
        .groupBy(
            "experiment_id",
            *alias_columns(variant=value_at_index(VARIANTS, "variant_no")),
        )
        .agg(*alias_columns(**last_values))
        .selectExpr(
            "*",
            f"test_accuracy - {baseline_accuracy} AS gain",
            f"nvl(test_accuracy = max(test_accuracy) {experiment_window}, false) AS is_best",
        )
    )
