"""Test window network probabilities and gradients, and distributed masked-model training."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    with_conflicting_columns,
    split_words,
)
from trialworks.llm.pseudo_likelihood import (
    MaskedModelSettings,
    fit_masked_model,
    with_pseudo_likelihood,
)
from trialworks.llm.window_network import WindowNetwork
from trialworks.llm.words import Words

NETWORK = WindowNetwork(
    np.arange(40.0, 0, -1), reach=2, embedding_size=3, hidden_size=4
)
TOKENS = np.array([40, 40, 3, 0, 39, 3, 17, 40, 40])


def paired_text(seed):
    """Generate synthetic text from independently sampled ``a<n> b<n>`` pairs."""
    return " ".join(f"a{n} b{n}" for n in random.Random(seed).choices(range(8), k=50))


def test_token_probabilities_at_a_position_sum_to_one():
    weights, total = NETWORK.initial_weights(1) * 5, 0
    for token in range(40):
        tokens = np.where(np.arange(len(TOKENS)) == 4, token, TOKENS)
        total += math.exp(NETWORK.log_probabilities(weights, tokens, np.array([4]))[0])
    assert total == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    weights = NETWORK.initial_weights(2).astype(np.float64) * 3
    masked = np.arange(2, 7)
    gradient = np.zeros_like(weights)
    baseline = NETWORK.log_probabilities(weights, TOKENS, masked, gradient).sum()
    numerical_gradient = [
        (
            NETWORK.log_probabilities(weights + 1e-6 * step, TOKENS, masked).sum()
            - baseline
        )
        / 1e-6
        for step in np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_predicts_held_out_words_from_bidirectional_context(spark):
    settings = MaskedModelSettings(batch_size=64, passes_per_epoch=2)
    model = fit_masked_model(
        make_documents(spark, enumerate(map(paired_text, range(600)))), settings
    )
    held_out = paired_text(-1000)
    tokens, positions, _ = model.encode(Words.of([held_out.encode()]))
    log_probabilities = model.network.log_probabilities(
        model.weights, tokens, positions
    )
    # Predicting "a" needs the right context and "b" the left context. The random baseline is 1/8.
    assert np.exp(log_probabilities).reshape(-1, 2).mean(axis=0).min() > 0.8

    shuffled = " ".join(random.Random(0).sample(held_out.split(), 100))
    scored = with_pseudo_likelihood(
        make_documents(spark, [(1, held_out), (2, shuffled)]), model
    )
    original_row, shuffled_row = sorted(scored.collect())
    assert original_row.pseudo_log_likelihood == pytest.approx(
        log_probabilities.sum(), rel=1e-4
    )
    assert original_row.pseudo_perplexity < 1.5 and shuffled_row.pseudo_perplexity > 16


def test_out_of_vocabulary_likelihood_is_proportional_to_smoothed_frequency(spark):
    frequencies = {"common": 900, "usual": 99, "seldom": 9, "once": 1}
    texts = [word for word, n in frequencies.items() for _ in range(n)]
    corpus = make_documents(spark, enumerate(texts)).select("text")
    model = fit_masked_model(corpus, MaskedModelSettings(vocabulary_size=1))
    oov_df = make_documents(spark, enumerate(["usual", "seldom", "once", "unseen"]))
    scored = with_pseudo_likelihood(oov_df, model).collect()
    assert all(row.n_rare_words == 1 for row in scored)
    likelihoods = np.exp([row.pseudo_log_likelihood for row in scored])
    assert likelihoods / likelihoods.sum() == pytest.approx(
        np.array([100, 10, 2, 1]) / 113
    )
    assert model.rare_totals.max() == 113


def test_vocabulary_includes_low_resource_language_words(spark):
    rows = [
        *((n, paired_text(n), "en") for n in range(50)),
        (50, "ja ja ja so so so na", "de"),
    ]
    corpus = make_documents(spark, rows)
    model = fit_masked_model(corpus, MaskedModelSettings(vocabulary_size=16))
    assert (
        with_pseudo_likelihood(corpus.filter("lang = 'de'"), model).first().n_rare_words
        == 1
    )


def test_scores_all_edge_case_rows_without_truncation(spark):
    edge_case_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    scored = with_pseudo_likelihood(
        edge_case_df, fit_masked_model(edge_case_df)
    ).collect()
    assert [tuple(row)[:4] for row in scored] == EDGE_CASE_ROWS
    for row in scored:
        assert row.n_words == len(split_words(row.text)) and row["a.b `c`"] == "extra"
        if row.n_words:
            assert -20 * row.n_words < row.pseudo_log_likelihood < 0
        else:
            assert (row.pseudo_log_likelihood, row.pseudo_perplexity) == (0, None)


def test_model_fitted_on_empty_corpus_can_score(spark):
    model = fit_masked_model(make_documents(spark, []))
    assert with_pseudo_likelihood(make_documents(spark, []), model).isEmpty()
    assert (
        with_pseudo_likelihood(make_documents(spark, [(1, "a b")]), model)
        .first()
        .n_rare_words
        == 2
    )
