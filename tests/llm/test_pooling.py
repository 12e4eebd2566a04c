"""Test that block-wise count aggregation is independent of partitioning and uses little disk."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_documents, generate_text, split_words
from tests.support import assert_rows_equal
from trialworks.llm import byte_planes, pooling, shorthand
from trialworks.llm.kneser_ney import NgramSettings, fit_kneser_ney
from trialworks.llm.quality import assess_quality
from trialworks.llm.reprints import build_corpus_input
from trialworks.llm.shards import fetch_values
from trialworks.llm.words import Words
from trialworks.sources.tables import materialize_bucketed


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for root in disk_manager.localDirsString()
        for path in Path(root).glob("*/shuffle*.data")
    }


def test_keys_differing_only_in_low_bits_remain_distinct():
    keys = np.array([2**63 + 1, 3, 2**63, 1, 3, 2**63 + 1, 3], np.uint64)
    _, *expected = np.unique(keys, return_index=True, return_inverse=True)
    assert all(map(np.array_equal, pooling.factorize_keys(keys), expected))
    assert pooling.argmin_by_key(keys, np.array([4, 9, 1, 1, 2, 4, 2]))[0].tolist() == [
        3,
        4,
        2,
        0,
    ]


def test_verdicts_do_not_depend_on_block_shard_or_wave_size(spark, monkeypatch):
    footer = generate_text(1000, 30)
    rows = [
        (n, f"{generate_text(n % 40)}\n{footer}", ("en", "de")[n % 2])
        for n in range(60)
    ]
    corpus = make_documents(
        spark, [*rows, *rows[:5], (60, None), *[(61, "two words")] * 3]
    )
    expected = assess_quality(corpus.coalesce(1))[1].collect()
    monkeypatch.setattr(pooling, "BLOCK_BYTES", 6_000)
    monkeypatch.setattr(pooling, "WORDS_PER_SHARD", 3_000)
    monkeypatch.setattr(pooling, "MIN_WORDS_PER_WAVE", 6_000)
    assert_rows_equal(assess_quality(corpus)[1], expected)


def test_block_keys_are_computed_once_when_language_fits_in_one_wave(
    spark, monkeypatch
):
    n_calls = spark.sparkContext.accumulator(0)

    def count_words(block):
        n_calls.add(1)
        return block.vocabulary, [np.bincount(block.word_ids)]

    monkeypatch.setattr(pooling, "MIN_WORDS_PER_WAVE", 1)
    docs = make_documents(spark, [(n, "one two two") for n in range(3)])
    corpus = pooling.Corpus.of(build_corpus_input(docs, col("doc_id").cast("int")))
    aggregated = corpus.with_sums(
        "counts", count_words, pooling.WORD_TOPICS, corpus.n_entries, 3
    )
    assert len(aggregated.topics["counts"]) == n_calls.value == 3


@pytest.mark.parametrize("order", [1, 2, 3])
def test_word_counts_require_no_extra_shuffle(spark, monkeypatch, order):
    aggregated_topics = []
    with_sums = pooling.Corpus.with_sums

    def with_sums_spy(corpus, topic, *args):
        aggregated_topics.append(topic)
        return with_sums(corpus, topic, *args)

    monkeypatch.setattr(pooling.Corpus, "with_sums", with_sums_spy)
    rows = [
        *((n, generate_text(n)) for n in range(20)),
        (None, "w0 alone"),
        (20, None),
        (20, ""),
    ]
    model = fit_kneser_ney(
        make_documents(spark, [*rows, *rows[:2]]), NgramSettings(order=order)
    )
    counts = Counter(word for _, text in rows for word in split_words(text))
    keys = model.scorer.keys(Words.of([" ".join(counts).encode()]), np.array([0]))
    assert fetch_values(model.table, keys[-len(counts) - 1 : -1])[0].tolist() == [
        *counts.values()
    ]
    assert len(aggregated_topics) == 2 * order


def test_skewed_language_is_split_across_waves_in_key_order():
    n_keys = np.array([5, 0, 80, 14, 1]) * pooling.WORDS_PER_SHARD
    waves = pooling._plan_waves(n_keys, 4)
    for wave in waves:
        sizes = [
            n_keys[i] * len(split.shards) / split.n_shards for i, split in wave.items()
        ]
        assert sum(sizes) <= n_keys.sum() / 4
    for language in np.flatnonzero(n_keys):
        splits = sorted(
            (w[language] for w in waves if language in w), key=lambda s: s.first
        )
        assert [shard for split in splits for shard in split.shards] == [
            *range(splits[0].n_shards)
        ]


def test_leftover_shuffle_files_are_smaller_than_input_text(spark):
    texts = [generate_text(seed, 2_000, n_kinds=5_000) for seed in range(100)]
    files_before = list_shuffle_files(spark)
    model = fit_kneser_ney(make_documents(spark, enumerate(texts)))
    leftover_bytes = sum(
        path.stat().st_size for path in list_shuffle_files(spark) - files_before
    )
    assert leftover_bytes < sum(map(len, texts))
    assert "Exchange" not in model.table._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_compression_reduces_size_without_changing_verdicts(
    spark, monkeypatch
):
    corpus = make_documents(
        spark, [(seed, generate_text(seed, 1_000, n_kinds=5_000)) for seed in range(40)]
    )

    def assess_and_measure_vocabulary():
        fitted, verdicts = assess_quality(corpus.coalesce(2))
        (vocabulary_df,) = fitted.model.corpus.topics[pooling.VOCABULARY]
        return verdicts, vocabulary_df.selectExpr("sum(length(data))").first()[0]

    expected, full_size = assess_and_measure_vocabulary()
    monkeypatch.setattr(shorthand, "LEARNING_BYTES", 80_000)
    verdicts, compressed_size = assess_and_measure_vocabulary()
    assert compressed_size < 0.6 * full_size
    assert sorted(verdicts.collect()) == sorted(expected.collect())


def test_unpacking_concatenates_parts_of_any_width_and_sign():
    parts = [[0, 0], [], [-128, 127], [-1, 128], [70_000], [2**62 + 1], [-(2**62) - 1]]
    encoded = [byte_planes.packed([np.array(part, np.int64)]) for part in parts]
    assert byte_planes.unpacked(*encoded)[0].tolist() == [
        n for part in parts for n in part
    ]


def test_outliers_do_not_increase_encoded_width_of_small_sums():
    rng = np.random.default_rng(0)
    rows = np.zeros((3, 10_000), np.int64)
    flags = rng.integers(2, size=10_000, dtype=np.uint8)
    rows[0] = rng.integers(4, size=10_000)
    rows[:, :5] = [
        [126, 127, -1, 2**40, 0],
        [0, 0, 0, -(2**40), 0],
        [0, 0, 0, 2**33, 1],
    ]
    encoded = byte_planes.packed_flagged([*rows, flags])
    assert all(
        map(np.array_equal, byte_planes.unpack_with_flags(encoded), (rows, flags))
    )
    assert len(encoded) < 5_000


def test_materialized_blocks_use_small_row_groups(spark):
    blocks = spark.range(24, numPartitions=1).selectExpr(
        "id", "binary(rpad(id, 1000000)) AS data"
    )
    (path,) = materialize_bucketed(blocks, "id", 1).inputFiles()
    metadata = pq.read_metadata(path)
    assert (
        max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)) <= 5
    )
