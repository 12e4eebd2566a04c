"""Test duplicate passage detection against a brute-force reference and check its shuffle cost."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_rows_equal, measure_shuffle_bytes
from trialworks.llm import pooling
from trialworks.llm.reprints import (
    ANCHOR_WORDS,
    ORIGINALS,
    build_corpus_input,
    with_original_flags,
)


def reference_originals(rows):
    """Yield (language, mark, position) for words in no n-gram shared with a lower-mark text."""
    min_marks = {}
    for language, mark, text in sorted(
        {(row.language, row.mark, row.text) for row in rows}
    ):
        words = text.split()
        positions = set(range(len(words)))
        for i in range(len(words) - ANCHOR_WORDS + 1):
            if (
                min_marks.setdefault((language, *words[i : i + ANCHOR_WORDS]), mark)
                != mark
            ):
                positions -= set(range(i, i + ANCHOR_WORDS))
        yield from ((language, mark, position) for position in positions)


def compute_originals(corpus):
    def extract_originals(block):
        positions = [position for length in block.lengths for position in range(length)]
        columns = [
            [block.language] * len(positions),
            block.marks[block.words.text_of],
            positions,
        ]
        batch = pa.record_batch(
            [pa.array(column, pa.int64()) for column in columns], column_names
        )
        return batch.filter(block.note(ORIGINALS)[0] > 0)

    column_names = ["language", "mark", "place"]
    topics = [*pooling.WORD_TOPICS, ORIGINALS]
    return with_original_flags(corpus).map(
        extract_originals, "language long, mark long, place long", topics
    )


@pytest.mark.parametrize("n_different", [3, 20, 60])
def test_shared_ngram_is_original_only_in_text_with_lowest_mark(
    spark, monkeypatch, n_different
):
    monkeypatch.setattr(pooling, "WORDS_PER_SHARD", 1_000)
    monkeypatch.setattr(pooling, "MIN_WORDS_PER_WAVE", 1_000)
    rows = [
        (n, f"{generate_text(n % n_different)}\n{generate_text(1000, 30)}")
        for n in range(60)
    ]
    rows += [
        *rows[:5],
        (60, f"{generate_text(7, 20)} " * 3),
        (61, "too short", "fr"),
        *EDGE_CASE_ROWS,
    ]
    language = expr("CASE lang WHEN 'en' THEN 0 WHEN 'fr' THEN 1 ELSE 2 END")
    texts = build_corpus_input(make_documents(spark, rows), language)
    expected = reference_originals(texts.collect())
    assert_rows_equal(compute_originals(pooling.Corpus.of(texts)), expected)


def test_unique_ngrams_are_not_shuffled_in_full(spark):
    n_texts, n_words = 2_000, 100
    docs = make_documents(
        spark, [(n, generate_text(n, n_words, n_kinds=500)) for n in range(n_texts)]
    )
    corpus = pooling.Corpus.of(build_corpus_input(docs.coalesce(2), lit(0)))
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: with_original_flags(corpus))
        < 4 * n_texts * n_words
    )
