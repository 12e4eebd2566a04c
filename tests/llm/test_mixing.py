"""Tests for source mixing targets and systematic sampling guarantees."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, read_pandas
from trialworks.llm import queries
from trialworks.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from trialworks.session import default_settings

# One source has most of the rows, and the two smallest cannot meet their weighted share.
SKEWED_ROWS = [
    (i, "w " * (1 + i * i % 37), "en", source)
    for i, source in enumerate(
        ["a"] * 400 + ["b"] * 60 + ["c"] * 3 + ["d"] * 150 + [None] * 20
    )
]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_plan(plan, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    assert_rows_equal(
        [row[:2] for row in plan], [(row[0], len(split_words(row[1]))) for row in rows]
    )
    for row in plan:
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / (
            sizes[source] or 1
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.copies in (math.floor(sampling_rate), math.ceil(sampling_rate))
            assert row.taken == row.copies * row.size <= 3 * row.size
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_query_meets_all_source_targets(spark, tables):
    rows = list(read_pandas(tables, "documents").itertuples(index=False))
    assert_valid_plan(queries.source_mix(spark, tables).collect(), rows)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents(spark, SKEWED_ROWS)
    weights = cyclic_weights([1, 2, 3])
    plan = plan_mix(docs_df, weights).collect()
    assert_valid_plan(plan, SKEWED_ROWS)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            plan_mix(make_documents(spark, SKEWED_ROWS[::-1]).repartition(5), weights),
            plan,
        )
    assert sorted(plan_mix(docs_df, weights, MixSettings(seed=1)).collect()) != sorted(
        plan
    )


def test_plan_handles_many_skewed_sources_across_blocks(spark):
    rows = [
        (i, "w " * int(1.03 ** (i * 7 % 300)), "en", f"site{i}") for i in range(300)
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(
            make_documents(spark, rows), cyclic_weights([1, 2, 3])
        ).collect()
    assert_valid_plan(plan, rows)


def test_mix_outputs_edge_case_rows_unchanged_with_planned_counts(spark):
    rows = [*EDGE_CASE_ROWS, (9, None, "en", "without words")]
    edge_case_df = with_conflicting_columns(make_documents(spark, rows))
    weights = cyclic_weights([1, 2, 3])
    plan = plan_mix(edge_case_df, weights).collect()
    mixed_rows = mix_sources(edge_case_df, weights).collect()
    assert_valid_plan(plan, rows)
    assert set(mixed_rows) <= set(edge_case_df.collect())
    expected = [(row.doc_id, row.size) for row in plan for _ in range(row.copies)]
    assert_rows_equal(
        [(row.doc_id, len(split_words(row.text))) for row in mixed_rows], expected
    )


def test_excludes_zero_weight_sources_even_when_others_are_exhausted(spark):
    plan_df = plan_mix(
        make_documents(spark, SKEWED_ROWS),
        named_weights({"c": 1.0}),
        MixSettings(max_copies=2),
    )
    assert_rows_equal(
        plan_df.where("copies > 0").select("source", "copies"), [("c", 2)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents(spark, []), cyclic_weights([1])).isEmpty()
