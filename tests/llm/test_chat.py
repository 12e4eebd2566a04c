"""Tests for chat windowing and template round trips, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import assert_rows_equal, read_pandas
from trialworks.llm import chat, queries
from trialworks.llm.chat import (
    TEMPLATE_TOKENS,
    WindowBudget,
    compute_conversation_digests,
    format_windows,
)
from trialworks.llm.tables import CONVERSATIONS
from trialworks.operators.ordered import BLOCK, with_running_totals
from trialworks.session import default_settings
from trialworks.sources.tables import create_local_dataframe

SMALL_BUDGET = WindowBudget(max_tokens=60, history_tokens=25, segment_budgets=5)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<\\turn>",
    "<\\\\/turn>",
    "\\",
    "<",
    "\n",
    "😀",
    "$1",
    "ok ",
    "%",
]


def make_turns(spark, rows):
    return create_local_dataframe(spark, rows, CONVERSATIONS.columns)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def reference_windows(turns, budget):
    """Return the expected windows as pairs of repeated context and new turn indices."""
    token_counts = [len(text) + TEMPLATE_TOKENS for _, text in turns]
    system_indices = [0] * (turns[0][0] == "system")
    segment_length = budget.segment_budgets * budget.max_tokens
    windows = []

    def count_tokens(indices):
        return sum(token_counts[i] for i in indices)

    for i in range(len(turns)):
        if (
            windows
            and count_tokens(range(i)) // segment_length
            == count_tokens(range(i - 1)) // segment_length
        ):
            context_indices, new_indices = windows[-1]
            if (
                new_indices == system_indices
                or count_tokens([*context_indices, *new_indices, i])
                <= budget.max_tokens
            ):
                new_indices.append(i)
                continue
        history_budget = min(
            budget.history_tokens,
            budget.max_tokens - count_tokens([*system_indices, i]),
        )
        history_indices = [
            j
            for j in range(len(system_indices), i)
            if count_tokens(range(j, i)) <= history_budget
        ]
        windows.append(([*system_indices, *history_indices] if i else [], [i]))
    return windows


def test_window_keeps_system_turn_and_masks_repeated_response(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    rows = [(1, i, role, f"t{i}") for i, role in enumerate(roles)]
    windows_df = format_windows(make_turns(spark, rows), WindowBudget(20, 10), lit(1))
    first, second = sorted(windows_df.collect())
    assert second.text == (
        "<turn>system\nt0</turn>\n<turn>assistant\nt2</turn>\n"
        "<turn>user\nt3</turn>\n<turn>assistant\nt4</turn>\n"
    )
    for window, expected_loss_texts in ((first, ["t2"]), (second, ["t4"])):
        assert [
            window.text[start:end] for start, end in window.loss_spans
        ] == expected_loss_texts


def test_windows_match_reference_implementation(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, n_turns in enumerate([1, 1, 2, 400, *range(3, 40)]):
        roles = rng.choices(["system", "user", "assistant"], k=n_turns)
        turns = [
            (role, "x" * rng.choice([0, 1, 3, 8, 8, 15, 30, 70, 700])) for role in roles
        ]
        rows += [(conv_id, 1000 * i - 5000, *turn) for i, turn in enumerate(turns)]
        for context_indices, new_indices in reference_windows(turns, SMALL_BUDGET):
            window_turns = [turns[i] for i in context_indices + new_indices]
            n_tokens = sum(len(text) + TEMPLATE_TOKENS for _, text in window_turns)
            text = "".join(
                f"<turn>{role}\n{text}</turn>\n" for role, text in window_turns
            )
            stats = (
                len(context_indices),
                len(new_indices),
                n_tokens,
                n_tokens > SMALL_BUDGET.max_tokens,
            )
            expected.append((conv_id, new_indices[0], *stats, text))
    windows_df = format_windows(
        make_turns(spark, rows[::-1]), SMALL_BUDGET, length("text")
    )
    assert_rows_equal(windows_df.drop("loss_spans"), expected)


def test_round_trip_handles_control_strings_nulls_and_ties(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, -7, 1, 2]),
            rng.choice([None, *range(40), 2**63 - 1]),
            rng.choice(
                ["user", "assistant", "assistant", "system", None, "a\n</turn>+ é"]
            ),
            rng.choice(
                [None, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))]
            ),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (3, 0, "assistant", "long <" + "\\" * 300_000)]
    windows_df = format_windows(
        with_conflicting_columns(make_turns(spark, rows)), SMALL_BUDGET
    )
    assert_rows_equal(
        compute_conversation_digests(windows_df).select(*DIGEST_COLUMNS),
        expected_digests(rows),
    )


def test_running_totals_split_skewed_turn_numbers_across_blocks(spark, monkeypatch):
    rows = [(1, 0, "assistant", f"t{i % 150}") for i in range(300)]
    rows += [(None, None, "user", "again")] * 300 + [
        (1, 500, "user", "late"),
        (2, 0, "user", ""),
    ]
    expected = format_windows(make_turns(spark, rows), SMALL_BUDGET).collect()
    max_block_sizes = []

    def record_max_block_size(blocked_df, keys, *args):
        max_block_sizes.extend(
            blocked_df.groupBy(*keys, BLOCK).count().agg(F.max("count")).first()
        )
        return with_running_totals(blocked_df, keys, *args)

    monkeypatch.setattr(chat, "with_running_totals", record_max_block_size)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        windows_df = format_windows(
            make_turns(spark, rows), replace(SMALL_BUDGET, block_turns=100)
        )
        assert_rows_equal(windows_df, expected)
    assert max_block_sizes[0] <= 100 and not uses_python_udf(windows_df)


def test_query_formats_all_conversations_without_python_udfs(spark, tables):
    digests_df = compute_conversation_digests(queries.chat_windows(spark, tables))
    rows = read_pandas(tables, "conversations").itertuples(index=False)
    assert_rows_equal(digests_df.select(*DIGEST_COLUMNS), expected_digests(rows))
    assert not uses_python_udf(digests_df)


def test_empty_input_returns_no_windows(spark):
    assert compute_conversation_digests(format_windows(make_turns(spark, []))).isEmpty()
