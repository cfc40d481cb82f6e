"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for binary sequence labelling.

An item's emission score is the sum of its feature weights for label 1, and zero for label 0. Transitions between
adjacent items are scored by their label pair, with a separate transition matrix for each edge type.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from assaylake.arrays import sizes_to_offsets, parent_indices

STEPS = 60
LEARNING_RATE = 0.7
REGULARIZATION_STRENGTH = 0.1


class Chain(NamedTuple):
    """A labelled sequence with the feature names, incoming edge type and label of each item."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: weights by feature name, and ``transitions[edge type][previous label][current label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def viterbi(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[bool]:
        """Decode the highest-scoring label sequence, breaking ties in favor of 0."""
        scores = (0.0, 0.0)
        backpointers = []
        get_weight = self.weights.get
        for names, edge in zip(features, edges):
            (trans_00, trans_01), (trans_10, trans_11) = (
                self.transitions[edge] if backpointers else ((0, 0), (0, 0))
            )
            to_zero = (scores[0] + trans_00, scores[1] + trans_10)
            to_one = (scores[0] + trans_01, scores[1] + trans_11)
            backpointers.append((to_zero[1] > to_zero[0], to_one[1] > to_one[0]))
            scores = max(to_zero), max(to_one) + sum(
                [get_weight(name, 0.0) for name in names]
            )
        labels = [scores[1] > scores[0]]
        for prev_if_zero, prev_if_one in reversed(backpointers):
            labels.append(prev_if_one if labels[-1] else prev_if_zero)
        return labels[-2::-1]


def fit_chain_model(chains: Sequence[Chain], num_edge_types: int) -> ChainModel:
    """Fit a CRF to the labelled ``chains`` by maximizing the L2-regularized conditional likelihood with AdaGrad."""
    item_features = [names for chain in chains for names in chain.features]
    vocab = {
        name: idx
        for idx, name in enumerate(
            sorted({name for names in item_features for name in names})
        )
    }
    feature_ids = np.array(
        [vocab[name] for names in item_features for name in sorted(names)], np.int64
    )
    item_ids = parent_indices(
        np.array([len(names) for names in item_features], np.int64)
    )
    lengths = np.array(
        [len(chain.labels) for chain in chains if chain.labels], np.int64
    )
    edges = np.array([edge for chain in chains for edge in chain.edges], np.int64)
    labels = np.array([label for chain in chains for label in chain.labels], np.int64)

    dst_idx = np.setdiff1d(np.arange(len(labels)), sizes_to_offsets(lengths))
    observed_counts = np.bincount(
        4 * edges[dst_idx] + 2 * labels[dst_idx - 1] + labels[dst_idx],
        minlength=4 * num_edge_types,
    )
    parameters = np.zeros(len(vocab) + 4 * num_edge_types)
    weights = parameters[: len(vocab)]
    transitions = parameters[len(vocab) :].reshape(num_edge_types, 2, 2)
    squared_gradient_sum = np.ones_like(parameters)
    for _ in range(STEPS):
        marginals, expected_counts = expectations(
            np.bincount(item_ids, weights[feature_ids], len(item_features)),
            transitions,
            edges,
            lengths,
        )
        feature_gradient = np.bincount(
            feature_ids, (labels - marginals)[item_ids], len(vocab)
        )
        gradient = (
            np.concatenate(
                [feature_gradient, observed_counts - expected_counts.ravel()]
            )
            - REGULARIZATION_STRENGTH * parameters
        )
        squared_gradient_sum += gradient**2
        parameters += LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return ChainModel(dict(zip(vocab, weights.tolist())), transitions.tolist())


def expectations(
    scores: np.ndarray, transitions: np.ndarray, edges: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on concatenated non-empty chains. Return per-item P(y=1) and expected transition counts."""
    offsets = sizes_to_offsets(lengths)
    emissions = np.column_stack([np.zeros(len(scores)), scores])
    log_potentials = transitions[edges] + emissions[:, None, :]
    forward, backward = emissions.copy(), np.zeros_like(emissions)
    for position in range(1, lengths.max(initial=0)):
        fwd_idx, bwd_idx = (
            offsets[:-1][lengths > position] + position,
            offsets[1:][lengths > position] - position,
        )
        forward[fwd_idx] = np.logaddexp(
            *(
                forward[fwd_idx - 1, label, None] + log_potentials[fwd_idx, label]
                for label in (0, 1)
            )
        )
        backward_terms = (
            backward[bwd_idx, label, None] + log_potentials[bwd_idx, :, label]
            for label in (0, 1)
        )
        backward[bwd_idx - 1] = np.logaddexp(*backward_terms)

    backward -= np.repeat(np.logaddexp(*forward[offsets[1:] - 1].T), lengths)[:, None]
    pair_log_probs = (
        np.roll(forward, 1, axis=0)[:, :, None] + log_potentials + backward[:, None, :]
    )
    pair_log_probs[offsets[:-1]] = -np.inf
    expected_counts = [
        np.bincount(edges, probs, len(transitions))
        for probs in np.exp(pair_log_probs).reshape(-1, 4).T
    ]
    return np.exp(forward[:, 1] + backward[:, 1]), np.column_stack(
        expected_counts
    ).reshape(transitions.shape)
