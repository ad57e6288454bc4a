"""Test the log-bilinear model and document scores against reference calculations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rxshelf.llm.log_bilinear import LogBilinear
from rxshelf.llm.scoring import score_documents, train_language_model
from rxshelf.llm.vocabulary import N_SUFFIX_BUCKETS, Shortlist, encode_tokens, tokenise
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose, words_of
from tests.support import assert_same_rows, values


def make_random_network(rng):
    network = LogBilinear(rng.dirichlet(np.ones(7)), context=2, width=3)
    return network.with_state(rng.normal(0, 0.5, network.state.shape))


def expected_unigram_scores(rows, train_texts):
    counts = Counter(token for text in train_texts for token in [*words_of(text), ""])
    smoothed_total = counts.total() + len(counts) + 1
    doc_token_counts = [
        (row[0], [counts[token] for token in [*words_of(row[1]), ""]]) for row in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / smoothed_total) for n in freqs),
        )
        for doc_id, freqs in doc_token_counts
    ]


def test_probabilities_sum_to_one_and_texts_are_independent():
    network = make_random_network(np.random.default_rng(1))
    texts = np.array([[4, 2, last_token] for last_token in range(7)])
    log_probs = network.log_probabilities(texts.ravel(), np.arange(0, 22, 3)).reshape(
        7, 3
    )
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(log_probs[:, :2], log_probs[0, :2])


def test_gradient_matches_finite_differences_of_contrastive_objective():
    rng = np.random.default_rng(2)
    network = make_random_network(rng)
    histories, targets, noise = (
        rng.integers(0, 7, shape) for shape in ((2, 5), 5, (2, 4))
    )
    targets, noise = network._with_classes(targets), network._with_classes(noise)

    def compute_objective(flat_params):
        inputs, position_weights, outputs, biases = network._parts(flat_params)
        predictions = sum(
            inputs[history] @ weights
            for history, weights in zip(histories, position_weights)
        )
        log_odds = predictions @ outputs.T + biases - math.log(4)
        return -sum(
            np.logaddexp(0, -row[target])
            + np.logaddexp(0, row[level_noise[i // 3]]).sum()
            for level_targets, level_noise in zip(targets, noise)
            for i, (row, target) in enumerate(zip(log_odds, level_targets))
        )

    params = network.state[0].astype(np.float64)
    steps = 1e-5 * np.eye(len(params))
    numerical_grad = [
        (compute_objective(params + step) - compute_objective(params - step)) / 2e-5
        for step in steps
    ]
    analytic_grad = np.zeros_like(params)
    sparse_grads = network.gradient(histories, targets, noise)
    for grad_view, (indices, grad_values) in zip(
        network._parts(analytic_grad), sparse_grads
    ):
        grad_view[indices] = grad_values
    assert list(analytic_grad) == pytest.approx(numerical_grad, abs=1e-4)


def test_large_shortlist_indexes_every_token():
    tokens = pa.array([f"w{i}" for i in range(30_000)], pa.large_binary())
    assert list(Shortlist(tokens[:20_000]).places(tokens)) == [
        *range(20_000),
        *[-1] * 10_000,
    ]


def test_word_order_affects_score_when_many_frequent_words_share_a_suffix(spark):
    rng = random.Random(4)
    pairs = [(f"a{i:03d}ing", f"b{i:03d}ing") for i in range(500)]
    texts = [
        " ".join(" ".join(pair) for pair in rng.sample(pairs, 500)) for _ in range(600)
    ]
    model = train_language_model(make_documents_df(spark, enumerate(texts)))
    eval_texts = [
        " ".join(order) for pair in pairs[400:] for order in (pair, pair[::-1])
    ]
    scored_df = score_documents(
        make_documents_df(spark, enumerate(eval_texts)), model
    ).orderBy("doc_id")
    original_scores, swapped_scores = np.reshape(values(scored_df, "score"), (-1, 2)).T
    assert (original_scores > swapped_scores + 0.1).all()
    assert len(model.shortlist) == 1001


@pytest.fixture(scope="module")
def corpus():
    """Generate texts of sequential step tokens, with about 10% replaced by rare words."""
    rng = random.Random(3)
    return [
        " ".join(
            prose(rng, 1) if rng.random() < 0.1 else f"Step{step % 20}"
            for step in range(rng.randrange(20), 150)
        )
        for _ in range(900)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    train_df = make_documents_df(spark, enumerate(corpus[:800]))
    return train_language_model(train_df, shortlist=15, common_tokens=200)


def test_held_out_texts_score_above_unigram_baseline_and_reversed_texts_below(
    spark, corpus, model
):
    reversed_texts = [" ".join(text.split()[::-1]) for text in corpus[800:]]
    rows = list(enumerate(corpus[800:] + reversed_texts))
    scored_df = score_documents(make_documents_df(spark, rows), model)
    assert_same_rows(
        scored_df.drop("score"), expected_unigram_scores(rows, corpus[:800])
    )
    scored_pdf = scored_df.orderBy("doc_id").toPandas()
    gain = (
        (scored_pdf.score - scored_pdf.unigram_score) / scored_pdf.n_tokens
    ).to_numpy()
    assert gain[:100].min() > 0.5 and gain[100:].max() < 0


def test_score_combines_symbol_and_conditional_token_probabilities(
    spark, corpus, model
):
    counts = Counter(tokenise(pa.array(corpus[:800]))[0].to_pylist())
    symbols = encode_tokens(pa.array(counts, pa.large_binary()), model.shortlist)
    shortlist_size = len(model.shortlist)
    symbol_counts = np.bincount(
        symbols, [n + 1 for n in counts.values()], shortlist_size + N_SUFFIX_BUCKETS
    )
    symbol_counts[shortlist_size:] += 1
    tokens, offsets = tokenise(pa.array(corpus[-1:]))
    symbols = encode_tokens(tokens, model.shortlist)
    conditional_probs = (
        np.array([counts[token] + 1 for token in tokens.to_pylist()])
        / symbol_counts[symbols]
    )
    expected = np.log10(
        np.exp(model.network.log_probabilities(symbols, offsets)) * conditional_probs
    ).sum()
    scored_df = score_documents(make_documents_df(spark, [(1, corpus[-1])]), model)
    assert values(scored_df, "score") == [pytest.approx(expected)]


def test_handles_edge_case_rows(odd_documents):
    scored_df = score_documents(
        odd_documents, train_language_model(odd_documents, common_tokens=500)
    )
    assert_same_rows(
        scored_df.drop("score"),
        expected_unigram_scores(EDGE_CASE_ROWS, [row[1] for row in EDGE_CASE_ROWS]),
    )
    assert all(-math.inf < score < 0 for score in values(scored_df, "score"))


def test_handles_empty_input(spark, no_documents):
    untrained_model = train_language_model(no_documents)
    assert score_documents(no_documents, untrained_model).isEmpty()
    scored_df = score_documents(
        make_documents_df(spark, [(1, "word")]), untrained_model
    )
    assert values(scored_df) == [
        (1, 2, 0, 0, pytest.approx(-2 * math.log10(N_SUFFIX_BUCKETS)))
    ]
