"""Test the masked language model's probability normalization, gradients and held-out scores."""

from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from assaylake.llm import likelihood, window_network
from assaylake.llm.likelihood import ModelSettings, score_documents, train_masked_model
from assaylake.llm.window_network import WindowNetwork
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sorted_rows,
    with_clashing_columns,
    words,
)

VOCABULARY = words(40, "vocabulary")


def random_walk_text(seed, length=300):
    """Generate tokens from a Markov chain with three successors per word, occasionally substituting a rare word."""
    rng, state, tokens = Random(seed), 0, []
    for _ in range(length):
        state = (state * 7 + rng.randrange(3)) % len(VOCABULARY)
        tokens.append(
            VOCABULARY[state] if rng.random() < 0.99 else f"rare{rng.randrange(300)}"
        )
    return tokens


@pytest.fixture(scope="module")
def corpus():
    return [" ".join(random_walk_text(seed)) for seed in range(400)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_masked_model(
        documents(spark, corpus).coalesce(2), ModelSettings(min_count=20, mask_rate=0.5)
    )


@pytest.fixture
def network():
    untrained = WindowNetwork.untrained(
        np.array([50, 1, 7, 7, 20, 3]), radius=2, embedding=3, hidden=4, seed=0
    )
    return replace(
        untrained, weights=np.random.default_rng(0).normal(size=len(untrained.weights))
    )


def test_window_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(np.arange(6), np.tile([1, 6, 0, 3], (6, 1)))
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_windows_exclude_target_token_and_respect_document_boundaries(network):
    windows = network.windows(np.array([0, 1, 2, 3]), np.array([0, 3, 3, 4]))
    assert windows.tolist() == [[6, 6, 1, 2], [6, 0, 2, 6], [0, 1, 6, 6], [6, 6, 6, 6]]


def test_gradients_match_finite_differences(network):
    tokens = np.array([0, 4, 1, 4, 5, 0, 2])
    windows = network.windows(tokens, np.array([0, 7]))
    layer_grads = [np.zeros(shape) for shape in network.shapes]
    for layer_grad, (rows, gradient) in zip(
        layer_grads, network.gradients(tokens, windows)
    ):
        layer_grad[rows] = gradient

    def log_likelihood(step):
        return (
            replace(network, weights=network.weights + step)
            .log_probabilities(tokens, windows)
            .sum()
        )

    numerical_grads = [
        (log_likelihood(step) - log_likelihood(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert np.concatenate(
        [layer_grad.ravel() for layer_grad in layer_grads]
    ) == pytest.approx(numerical_grads, abs=1e-5)


def test_deep_tree_gradients_are_correct_without_materializing_rows_near_root(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    counts = 10_000 // np.arange(1, 301)
    untrained = WindowNetwork.untrained(counts, radius=2, embedding=3, hidden=4, seed=0)
    network = replace(untrained, weights=rng.normal(size=len(untrained.weights)))
    tokens = rng.choice(len(counts), 200, p=counts / counts.sum())
    windows = network.windows(tokens, np.array([0, 200]))
    row_counts_by_width = {}
    original_sum_rows = window_network._sum_rows

    def spy_sum_rows(indices, rows):
        row_counts_by_width[rows.shape[1]] = len(rows)
        return original_sum_rows(indices, rows)

    def log_likelihood(step):
        return (
            replace(network, weights=network.weights + step)
            .log_probabilities(tokens, windows)
            .sum()
        )

    monkeypatch.setattr(window_network, "_sum_rows", spy_sum_rows)
    layer_grads = [np.zeros(shape) for shape in network.shapes]
    for layer_grad, (rows, gradient) in zip(
        layer_grads, network.gradients(tokens, windows)
    ):
        layer_grad[rows] = gradient
    numerical_grads = [
        (log_likelihood(step) - log_likelihood(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert np.concatenate(
        [layer_grad.ravel() for layer_grad in layer_grads]
    ) == pytest.approx(numerical_grads, abs=1e-5)
    assert 0 < row_counts_by_width[4] < np.diff(network.path_bounds)[tokens].sum() / 2


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    held_out = [random_walk_text(1000 + seed) for seed in range(10)]
    shuffled = [Random(0).sample(tokens, len(tokens)) for tokens in held_out]
    texts = [" ".join(tokens) for tokens in held_out + shuffled]
    perplexities = [
        row.perplexity
        for row in sorted(score_documents(documents(spark, texts), model).collect())
    ]
    assert max(perplexities[:10]) < 8 and min(perplexities[10:]) > 30


def test_score_is_sum_of_token_log_probabilities(spark, corpus, model):
    text = corpus[0] + " rare7 rare8 unseen"
    counts = Counter(word for line in corpus for word in line.split())
    _, token_ids = model.vocabulary.encode(pa.array([text]))
    padding = [model.network.shapes[0][0] - 1] * 2
    n_frequent = len(model.vocabulary.frequent)
    expected = 0.0
    padded = [*padding, *token_ids, *padding]
    for pos, (word, token_id) in enumerate(zip(text.split(), token_ids)):
        window = padded[pos : pos + 2] + padded[pos + 3 : pos + 5]
        expected += model.network.log_probabilities(
            np.array([token_id]), np.array([window])
        )[0]
        if token_id >= n_frequent:
            expected += np.log(
                max(counts[word], 1) / model.class_sizes[token_id - n_frequent]
            )
    assert model.class_sizes.sum() - len(model.class_sizes) == sum(
        n for n in counts.values() if n < 20
    )
    assert score_documents(documents(spark, [text]), model).first()[1:3] == (
        303,
        pytest.approx(expected, rel=1e-5),
    )


def test_every_token_is_a_training_target(spark, corpus, monkeypatch):
    example_counts = []
    original_mean_change = likelihood._mean_change

    def spy_mean_change(deltas_df, size):
        example_counts.extend(
            row.examples for row in deltas_df.filter("slot = 0").collect()
        )
        return original_mean_change(deltas_df, size)

    monkeypatch.setattr(likelihood, "_mean_change", spy_mean_change)
    train_masked_model(documents(spark, corpus[:20]))
    assert sum(example_counts) == 20 * 300


def test_trains_on_and_scores_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    actual = score_documents(docs_df, train_masked_model(docs_df)).collect()
    assert sorted_rows(row[:1] for row in actual) == sorted_rows(
        row[:1] for row in edge_case_rows()
    )
    assert {row[1:] for row in actual if row.doc_id in (1, 2, 3)} == {(0, 0.0, None)}
    assert all(
        row.log_likelihood < 0 and row.perplexity > 1 for row in actual if row.n_tokens
    )
    assert [row.n_tokens for row in actual if row.doc_id == 4] == [60_000 + 6_667]


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert score_documents(empty_df, train_masked_model(empty_df)).collect() == []
