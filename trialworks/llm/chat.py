r"""Format conversations as training windows within a token budget, using only Spark SQL.

A turn is rendered as ``<turn>role\ntext</turn>\n``. Within a text, ``<turn>`` and ``</turn>`` are
escaped with a backslash after the bracket, as are already escaped forms of those tags, and roles
are URL-encoded. This prevents turn injection and makes the format reversible.

Windows are filled greedily with whole turns. Each subsequent window starts with the opening system
turn, repeats the latest turns as history, and continues with new turns. Only new turns contribute
to the loss, so every assistant text is trained on exactly once. Turns are never truncated: one
that doesn't fit alongside the system turn gets its own window, marked ``over_budget``.

Spans are chosen from prefix sums of tokens, which are computed in blocks. Very long conversations
are split into *segments*, each a multiple of the token budget, that can be planned in separate
tasks. Windows end at segment boundaries.

Turns need ``conv_id``, ``turn``, ``role`` and ``text``. Null roles and texts are treated as empty,
and null ids form one conversation. Null turn numbers sort last. Rows with duplicate turn numbers
are all kept, ordered by role and text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
)

from trialworks.functions.sql import literal, alias_columns, is_in
from trialworks.operators.joins import lookup_join
from trialworks.operators.ordered import (
    BLOCK,
    POSITIONS_PER_BLOCK,
    with_range_blocks,
    with_running_totals,
)
from trialworks.sources.tables import materialize

TURN_START, TURN_END = "<turn>", "</turn>\n"

# Per-turn overhead: the two tags, the role and the newline after it.
TEMPLATE_TOKENS = 4

# Without a tokenizer, estimate a token as up to four letters, up to three digits or one symbol.
TOKEN_PATTERN = r"\p{L}{1,4}|\p{N}{1,3}|\S"

_MAX_LONG = 2**63 - 1
_SORT_COLUMNS = ("turn", "role", "text", "tokens")


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits in tokens, including template overhead.

    ``segment_budgets`` limits the segment that one task plans at once, and ``block_turns`` limits
    the block over which it computes running totals.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    target_roles: tuple[str, ...] = ("assistant",)
    segment_budgets: int = 64
    block_turns: int = POSITIONS_PER_BLOCK

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.max_tokens:
            raise ValueError("the history has to be shorter than a window")


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """Return one row per window, with its ``text`` and end-exclusive ``loss_spans`` in code points.

    A window has ``n_context_turns`` repeated turns followed by ``n_new_turns`` new ones.
    ``first_turn`` is the zero-based position of the first new turn in its conversation. Pass
    ``text_tokens`` to supply each text's exact token count; otherwise it is estimated.
    """
    if text_tokens is None:
        text_tokens = regexp_count("text", lit(TOKEN_PATTERN))
    segments = _build_segments(
        _with_running_totals(turns, text_tokens, budget.block_turns), budget
    )
    # Number of conversation characters omitted before the window's history and new turns.
    skipped_chars = (
        "if(turns[0].is_system, nvl(get(turns, 1).at - turns[0].chars, 0), turns[0].at)"
    )
    loss_span = (
        "struct(t.at + t.header_chars - skipped AS start,"
        f" t.at + t.chars - {len(TURN_END)} - skipped AS end)"
    )
    return (
        _build_windows(segments, budget)
        .selectExpr(
            "*",
            f"{skipped_chars} AS skipped",
            "filter(turns, t -> t.start >= first) AS new",
            "aggregate(turns, 0L, (total, t) -> total + t.stop - t.start) AS n_tokens",
        )
        .select(
            "conversation.conv_id",
            *alias_columns(
                first_turn="new[0].position",
                n_context_turns="size(turns) - size(new)",
                n_new_turns="size(new)",
                n_tokens="n_tokens",
                over_budget=f"n_tokens > {budget.max_tokens}",
                text="array_join(turns.rendered, '')",
                loss_spans=f"transform(filter(new, t -> t.is_target), t -> {loss_span})",
            ),
        )
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding ``new_turns`` and the ``loss_text`` its loss spans cover."""
    header = r"substring_index(turn, '\n', 1)"
    role = f"url_decode(substr({header}, {len(TURN_START) + 1}))"
    content = _unescape_turn_tags(f"substr(turn, length({header}) + 2)")
    rendered = f"split(text, {literal(TURN_END)})"
    new_rendered = (
        f"filter({rendered}, (turn, at) -> at >= n_context_turns AND turn != '')"
    )
    span_text = _unescape_turn_tags(
        "substr(text, span.start + 1, span.end - span.start)"
    )
    new_turns = expr(
        f"transform({new_rendered}, turn -> struct({role} AS role, {content} AS text))"
    )
    loss_text = expr(f"array_join(transform(loss_spans, span -> {span_text}), '')")
    return windows.withColumns({"new_turns": new_turns, "loss_text": loss_text})


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the parsed windows for auditing.

    Digests cannot be partially aggregated, so unlike formatting, this requires each conversation
    to fit in a single task.
    """
    transcript = (
        r"array_join(transform(new_turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            *alias_columns(
                n_turns="sum(size(new_turns))",
                parts=f"sort_array(collect_list(struct(first_turn, {transcript} AS said, loss_text)))",
                formatted_chars="sum(length(text))",
                n_windows="count(*)",
                n_over_budget="count_if(over_budget)",
            )
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(array_join(parts.said, ''), 256) AS turns_sha256",
            "bigint(length(array_join(parts.loss_text, ''))) AS loss_chars",
            "sha2(array_join(parts.loss_text, ''), 256) AS loss_sha256",
            "formatted_chars",
            "n_windows",
            "n_over_budget",
        )
    )


def _escape_turn_tags(text: str) -> str:
    return _regexp_replace(text, r"<(\\*+/?turn>)", r"<\\$1")


def _unescape_turn_tags(text: str) -> str:
    return _regexp_replace(text, r"<\\(\\*+/?turn>)", "<$1")


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def _with_running_totals(
    turns: DataFrame, text_tokens: Column, block_turns: int
) -> DataFrame:
    """Add per-conversation running totals of turns, tokens and characters to each turn."""
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        *alias_columns(role="nvl(role, '')", text="nvl(text, '')"),
        (greatest(text_tokens.cast("long"), lit(0)) + TEMPLATE_TOKENS).alias("tokens"),
    )
    header = rf"concat({literal(TURN_START)}, url_encode(role), '\n')"
    n_chars = f"length(header) + length({_escape_turn_tags('text')}) + {len(TURN_END)}"
    blocked = (
        _assign_blocks(normalized, block_turns)
        .selectExpr("*", f"{header} AS header")
        .selectExpr("*", "1 AS turns", f"{n_chars} AS chars")
    )
    sum_cols = ["turns", "tokens", "chars"]
    return with_running_totals(
        blocked, ["conversation"], ", ".join(_SORT_COLUMNS), sum_cols
    )


def _assign_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Bucket turns by number, range-partitioning blocks skewed by duplicate or null numbers."""
    keys = ["conversation", "stretch"]
    bucketed = turns.selectExpr(
        "*", f"nvl(turn div {block_turns}, {_MAX_LONG}) AS stretch"
    )
    skewed_keys = (
        bucketed.groupBy(keys)
        .agg(*alias_columns(n_rows="count(*)"))
        .filter(f"n_rows > {block_turns}")
    )
    if skewed_keys.isEmpty():
        return bucketed.withColumnRenamed("stretch", BLOCK)
    joined = lookup_join(bucketed, skewed_keys, keys, ", ".join(_SORT_COLUMNS))
    # The id is only a tiebreaker, so that duplicate rows can fall into different ranges.
    row_no = monotonically_increasing_id()
    skewed = materialize(
        joined.filter("n_rows IS NOT NULL").withColumn("row_no", row_no)
    )
    ranges = with_range_blocks(skewed, *keys, *_SORT_COLUMNS, "row_no").drop("row_no")
    unskewed = joined.filter("n_rows IS NULL").withColumn(BLOCK, lit(0))
    return unskewed.unionByName(ranges).select(
        *turns.columns, struct("stretch", BLOCK).alias(BLOCK)
    )


def _build_segments(turn_totals: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect each segment's turns, preceded by the system turn and any candidate history."""
    segment_tokens = budget.segment_budgets * budget.max_tokens
    fields = alias_columns(
        start="tokens_so_far - tokens",
        stop="tokens_so_far",
        position="turns_so_far - 1",
        is_system="turns_so_far = 1 AND role = 'system'",
        is_target=is_in("role", budget.target_roles),
        at="chars_so_far - chars",
        chars="chars",
        header_chars="length(header)",
        rendered=f"concat(header, {_escape_turn_tags('text')}, {literal(TURN_END)})",
    )
    context_end = (
        f"if(turn.is_system, tokens_total - 1, turn.start + {budget.history_tokens})"
    )
    segment_ids = (
        f"sequence(turn.start div {segment_tokens}, {context_end} div {segment_tokens})"
    )
    return (
        turn_totals.select(
            "conversation", "tokens_total", struct(*fields).alias("turn")
        )
        .selectExpr("*", f"explode({segment_ids}) AS segment")
        .groupBy("conversation", expr(f"segment * {segment_tokens} AS segment_start"))
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )


def _build_windows(segments: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return each window's ``turns`` and the token offset of its ``first`` new turn."""
    capacity = f"({budget.max_tokens} - system_tokens)"
    current_begin = "try_element_at(spans, -1).begin"
    fits = f"t.stop - {current_begin} <= {capacity} OR t.start = {current_begin}"
    min_begin = f"least(t.start, greatest(t.start - {budget.history_tokens}, t.stop - {capacity}))"
    begin = f"greatest(system_tokens, array_min(filter(turns.start, at -> at >= {min_begin})))"
    spans = f"""aggregate(
        filter(turns, t -> t.start >= segment_start),
        CAST(array() AS array<struct<begin: long, first: long>>),
        (spans, t) -> if(
            {fits}, spans, array_append(spans, struct({begin} AS begin, t.start AS first))))"""
    window_end = f"nvl(get(spans, at + 1).first, {_MAX_LONG})"
    in_window = f"t.is_system OR t.start >= span.begin AND t.start < {window_end}"
    window = f"struct(span.first AS first, filter(turns, t -> {in_window}) AS turns)"
    return (
        segments.selectExpr(
            "*", "if(turns[0].is_system, turns[0].stop, 0) AS system_tokens"
        )
        .selectExpr("*", f"{spans} AS spans")
        .selectExpr("conversation", f"inline(transform(spans, (span, at) -> {window}))")
    )
