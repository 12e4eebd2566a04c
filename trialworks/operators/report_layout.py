"""Format experiment results and significance tests as text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialworks.functions.sql import (
    array,
    literal_array,
    literal,
    lookup,
    alias_columns,
    is_in,
    value_at_index,
    index_of,
)
from trialworks.operators.ordered import with_running_totals, with_value_blocks
from trialworks.operators.results import summary_agg_exprs
from trialworks.sources.tables import materialize
from trialworks.vocabulary import (
    MODEL_TITLES,
    MODELS,
    QUALITY_METRICS,
    RUN_KEY,
    RUN_METRICS,
    SUMMARY_CAPTIONS,
    SUMMARY_HEADINGS,
)

_SUMMARY_SORT_KEY = 2**63 - 1

_SIGNIFICANCE_TEMPLATE = """\
%s (experiment %s, %s pairs)
  DT mean: %s, std: %s
  LR mean: %s, std: %s
  t-statistic: %s, p-value: %s
  Wilcoxon p-value: %s
  Significant: %s
"""


def build_report_sections(runs: DataFrame) -> DataFrame:
    """Materialize one row per report section: one per run, then one summary per model.

    A section has a heading, one line per non-null value in its bounded ``figures`` array, and a
    blank line. ``last_line`` is that blank line's number, the running total of section lengths.
    """
    valid_runs = runs.filter(is_in("model", MODELS)).dropna(
        how="all", subset=RUN_METRICS
    )
    sections = materialize(
        _build_run_sections(valid_runs)
        .unionByName(_build_summary_sections(valid_runs))
        .selectExpr("*", "size(array_compact(figures)) + 2 AS n_lines")
    )
    numbered_sections = with_running_totals(
        with_value_blocks(sections, ["experiment_id"], "trial"),
        ["experiment_id"],
        f"is_summary, trial, {index_of(MODELS, 'model')}",
        ["n_lines"],
    )
    return materialize(
        numbered_sections.selectExpr(*sections.columns, "n_lines_so_far AS last_line")
    )


def build_report_rows(sections: DataFrame) -> DataFrame:
    """Explode report sections into one ``experiment_id, line_no, caption, value`` row per line."""
    # Indexes of the non-null values. A SQL lambda would disable Spark's codegen for this step.
    value_indexes = array(
        f"nvl2(get(figures, {i}), {i}, -1)" for i in range(len(SUMMARY_CAPTIONS))
    )
    summary_caption, run_caption = (
        value_at_index(names, "place") for names in (SUMMARY_CAPTIONS, RUN_METRICS)
    )
    return (
        sections.selectExpr(
            "*",
            f"{_heading_expr()} AS heading",
            f"array_remove({value_indexes}, -1) AS shown",
        )
        .selectExpr("*", "explode(sequence(1, n_lines)) AS line")
        .selectExpr("*", "get(shown, line - 2) AS place")
        .selectExpr(
            "experiment_id",
            "last_line - n_lines + line AS line_no",
            f"if(line = 1, heading, nvl(if(is_summary, {summary_caption}, {run_caption}), '')) AS caption",
            "get(figures, place) AS value",
        )
    )


def format_report_text(sections: DataFrame) -> DataFrame:
    """Format report sections as ``experiment_id, line_no, line``. Values round-trip exactly.

    Each section is one multiline row, numbered by its last line, so it sorts as a unit.
    """
    captions = f"if(is_summary, {literal_array(SUMMARY_CAPTIONS)}, {literal_array(RUN_METRICS)})"
    lines = f"zip_with({captions}, figures, (name, value) -> concat(name, ': ', string(value)))"
    text = f"concat_ws({literal('\n')}, nvl({_heading_expr()}, ''), {lines}, '')"
    return sections.selectExpr(
        "experiment_id", "last_line AS line_no", f"{text} AS line"
    )


def format_significance_text(comparisons: DataFrame) -> DataFrame:
    """Format each ``compare_models`` row as a paragraph, sorted by experiment and metric."""
    format_args = [
        lookup({metric: metric.upper() for metric in QUALITY_METRICS}, "metric"),
        "experiment_id",
        "n_pairs",
        *[
            _format_decimal(name, 4)
            for name in ("dt_mean", "dt_std", "lr_mean", "lr_std", "t_stat")
        ],
        _format_decimal("t_p", 6),
        _format_decimal("wilcoxon_p", 4),
        "significant",
    ]
    paragraph = (
        f"format_string({literal(_SIGNIFICANCE_TEMPLATE)}, {', '.join(format_args)})"
    )
    return comparisons.orderBy("experiment_id", "metric").selectExpr(
        f"{paragraph} AS paragraph"
    )


def pivot_mean_z_scores(means: DataFrame) -> DataFrame:
    """Pivot mean z-scores to one column per model, rounded to four decimals."""
    agg_exprs = {
        model: f"round(max(mean_z) FILTER (WHERE model = '{model}'), 4)"
        for model in MODELS
    }
    return means.groupBy("experiment_id", "metric").agg(*alias_columns(**agg_exprs))


def _build_run_sections(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        *RUN_KEY, f"{array(RUN_METRICS)} AS figures", "false AS is_summary"
    )


def _build_summary_sections(runs: DataFrame) -> DataFrame:
    stats_expr = array(
        stat for metric in RUN_METRICS for stat in summary_agg_exprs(metric).values()
    )
    agg_exprs = alias_columns(
        figures=stats_expr, is_summary="true", trial=f"{_SUMMARY_SORT_KEY}L"
    )
    return runs.groupBy("experiment_id", "model").agg(*agg_exprs)


def _heading_expr() -> str:
    run_heading = f"concat('SEED ', trial, ' - ', {lookup(MODEL_TITLES, 'model')})"
    return f"if(is_summary, {lookup(SUMMARY_HEADINGS, 'model')}, {run_heading})"


def _format_decimal(value_expr: str, decimals: int) -> str:
    return f"nvl2({value_expr}, format_string('%.{decimals}f', {value_expr}), 'n/a')"
