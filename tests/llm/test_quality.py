"""Test the Kneser-Ney model against a reference implementation, and its use in quality filters."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, read_pandas
from trialworks.llm import queries
from trialworks.llm.kneser_ney import FALLBACK_DISCOUNTS, NgramSettings, fit_kneser_ney
from trialworks.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality
from trialworks.llm.words import Words


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, gram in enumerate(ngrams) if counts[gram] > 1 for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def trigrams(text):
    padded = ["<s>", "<s>", *split_words(text)]
    return [tuple(padded[i : i + 3]) for i in range(len(padded) - 2)]


def reference_ngram_counts(texts, held_out=()):
    counts = {
        3: Counter(gram for text in texts for gram in trigrams(text))
        - Counter(held_out)
    }
    for order in (2, 1):
        counts[order] = Counter()
        for gram, n in counts[order + 1].items():
            counts[order][gram[1:]] += n if gram[1] == "<s>" else 1
    return counts


def reference_kneser_ney(texts, held_out=()):
    full_counts = reference_ngram_counts(texts)
    counts = reference_ngram_counts(texts, held_out)

    def probability(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        table = counts[len(gram)]
        count_freqs = Counter(full_counts[len(gram)].values())
        base = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        discounts = [
            n - (n + 1) * base * count_freqs[n + 1] / count_freqs[n] for n in (1, 2, 3)
        ]
        if not all(0 < discount < n for n, discount in enumerate(discounts, start=1)):
            discounts = FALLBACK_DISCOUNTS
        successor_counts = [n for other, n in table.items() if other[:-1] == gram[:-1]]
        if not successor_counts:
            return probability(gram[1:])
        discounted_count = (
            table[gram] - discounts[min(table[gram], 3) - 1] if gram in table else 0
        )
        backoff_mass = sum(discounts[min(n, 3) - 1] for n in successor_counts)
        return (discounted_count + backoff_mass * probability(gram[1:])) / sum(
            successor_counts
        )

    return probability


def log_probabilities(model, texts, lang):
    languages = np.full(len(texts), model.languages.index(lang))
    return model.log_probabilities(
        Words.of([text.encode() for text in texts]), languages
    )


def test_per_language_models_match_reference_kneser_ney(spark):
    texts = {
        "en": [generate_text(n) for n in range(20)],
        "de": [generate_text(n, 90) for n in range(50, 65)],
    }
    rows = [(i, text, lang) for lang in texts for i, text in enumerate(texts[lang])]
    model = fit_kneser_ney(make_documents(spark, rows))
    for lang, corpus in texts.items():
        probability, text = (
            reference_kneser_ney(corpus),
            f"{corpus[0][:60]} unseen {generate_text(99, 40)}",
        )
        expected = [math.log(probability(gram)) for gram in trigrams(text)]
        assert log_probabilities(model, [text], lang) == pytest.approx(
            expected, rel=1e-5
        )


def test_higher_order_model_probabilities_sum_to_one(spark):
    texts = [generate_text(seed) for seed in range(20)]
    model = fit_kneser_ney(
        make_documents(spark, enumerate(texts)), NgramSettings(order=4)
    )
    vocabulary = {"unseen", *(word for text in texts for word in split_words(text))}
    for context in ("w0 w0 w1", "w399 unseen w5"):
        log_probs = log_probabilities(
            model, [f"{context} {word}" for word in vocabulary], "en"
        )[3::4]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_rare_word_probabilities_match_smoothed_frequencies(spark):
    frequencies = {"common": 900, "usual": 400, "seldom": 40, "once": 1}
    texts = [word for word, n in frequencies.items() for _ in range(n)]
    model = fit_kneser_ney(make_documents(spark, enumerate(texts)))
    actual = np.exp(log_probabilities(model, [*frequencies, "unseen"], "en"))
    # Fallback discounts reserve 5 counts at each higher order and half of the 4 unigram counts.
    discounted = np.array([898.5, 398.5, 38.5, 0.5, 0]) / 1341
    unigrams = np.array([0.5, 0.5, 0.5, 0.5, 0]) / 4 + 0.5 / 5
    assert actual == pytest.approx(
        discounted + 5 / 1341 * (discounted + 5 / 1341 * unigrams)
    )


def test_singleton_counts_are_not_pruned_in_large_vocabulary(spark):
    texts = [" ".join(f"w{i}_{n}" for n in range(5_100)) for i in range(100)]
    model = fit_kneser_ney(make_documents(spark, enumerate(texts)))
    log_probs = log_probabilities(model, ["w7_77", "unseen"], "en")
    assert log_probs[0] > log_probs[1] + 0.5


def test_rare_word_order_affects_likelihood(spark):
    items = [f"item{n}" for n in range(7)]
    common = [f"w{n}" for n in range(1500)]
    texts = [" ".join(random.Random(seed).sample(common, 1500)) for seed in range(5)]
    model = fit_kneser_ney(
        make_documents(spark, enumerate([*texts, *[" ".join(items)] * 3]))
    )
    shuffled = [items[i] for i in (0, 6, 4, 2, 5, 3, 1)]
    log_probs = log_probabilities(model, [" ".join(items), " ".join(shuffled)], "en")
    assert log_probs[:7].mean() > log_probs[7:].mean() + 3


def test_perplexity_uses_leave_one_out_ngram_counts(spark):
    texts = [*(generate_text(n) for n in range(20)), "w0 w0 alone w1"]
    _, verdicts = assess_quality(make_documents(spark, enumerate(texts)))
    for row in verdicts.where("doc_id >= 19").collect():
        probs = [
            reference_kneser_ney(texts, [gram])(gram)
            for gram in trigrams(texts[row.doc_id])
        ]
        assert row.perplexity == pytest.approx(np.exp(-np.log(probs).mean()))
        # The vocabulary is small enough that every word maps to its own pattern token.
        assert row.pattern_perplexity == pytest.approx(row.perplexity)


def test_per_language_perplexity_band_drops_junk_and_keeps_duplicated_prose(spark):
    large_vocab = [(n, generate_text(n, 200, n_kinds=3000), "en") for n in range(150)]
    small_vocab = [
        (200 + n, generate_text(n, 200, "v", n_kinds=60), "de") for n in range(150)
    ]
    duplicates = [(400 + n, f"{large_vocab[0][1]} w{n % 50}", "en") for n in range(150)]
    # Synthetic junk: words that occur nowhere else, and menus with a fixed item order.
    garbled = (900, " ".join(f"zq{n}" for n in range(200)), "en")
    items = [f"item{n}" for n in range(99)] * 2
    menus = [(1000 + n, " ".join(items[n : n + 60]), "en") for n in range(0, 99, 3)]
    filtered_df = filter_by_quality(
        make_documents(
            spark, [*large_vocab, *small_vocab, *duplicates, garbled, *menus]
        )
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang"),
        [*large_vocab, *small_vocab, *duplicates],
    )


def test_model_does_not_memorize_shared_passage(spark):
    passage = generate_text(1000, 150, n_kinds=3000)
    rows = [(n, f"{generate_text(n, 100, n_kinds=3000)}\n{passage}") for n in range(60)]
    model = fit_kneser_ney(make_documents(spark, rows))
    assert math.exp(-log_probabilities(model, [passage], "en").mean()) > 10


def test_heavy_duplication_does_not_inflate_counts(spark):
    texts = [" ".join(f"w{i}_{n}" for n in range(100)) for i in range(3_000)]
    rows = [*enumerate(texts * 2), *enumerate(texts[:100])]
    model = fit_kneser_ney(make_documents(spark, rows), NgramSettings(order=1))
    assert model.scorer.words.unigrams[0].sum() == 300_000


def test_quality_query_keeps_good_documents_and_rejects_most_bad_ones(spark, tables):
    verdicts = queries.quality_verdicts(spark, tables)
    docs = read_pandas(tables, "documents").itertuples()
    expected = [(row.doc_id, *base_counts(row.text)) for row in docs]
    assert_rows_equal(
        verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    labelled = verdicts.toPandas().merge(read_pandas(tables, "labels"))
    assert not labelled[labelled.base_failed].kept.any()
    retention_rate = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert retention_rate[1] > 0.98 and retention_rate[0] < 0.5


def test_assesses_all_edge_case_rows(spark):
    edge_case_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    fitted, verdicts = assess_quality(edge_case_df)
    expected = [(doc_id, *base_counts(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_rows_equal(
        verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert verdicts.where(
        "kept IS NULL OR (perplexity IS NULL) != (n_words = 0)"
    ).isEmpty()
    assert_rows_equal(
        fitted.judge(edge_case_df).select(verdicts.columns), verdicts.collect()
    )


def test_empty_input_returns_empty_output_with_same_columns(spark):
    empty_df = with_conflicting_columns(make_documents(spark, []))
    filtered_df = filter_by_quality(empty_df)
    assert filtered_df.isEmpty() and filtered_df.columns == empty_df.columns
