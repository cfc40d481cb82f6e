"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) that finds typed spans in text.

A labelling segments a text into bounded-length entities and single non-entity tokens. An entity's score is the sum of
its span-level feature weights, plus a transition weight if it directly follows another; non-entity tokens score zero.
Dynamic programming over segment end positions decodes all boundaries and types jointly.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa

from assaylake.llm.pii_patterns import Span
from assaylake.llm.span_features import Segments

EXAMPLES_PER_STEP = 200
EPOCHS = 6
LEARNING_RATE = 0.5
MIN_FEATURE_COUNT = 3

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanModel:
    """Feature weights per entity type and transition weights per pair of types.

    The last row of ``weights`` is all zeros and is used for unknown features.
    """

    kinds: tuple[str, ...]
    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Return the row index in ``weights`` for each feature hash."""
        return self.features.get_indexer(features.ravel()).reshape(
            features.shape
        ) % len(self.weights)

    def scores(self, weight_rows: np.ndarray) -> np.ndarray:
        """Return each segment's score for each entity type."""
        return sum(self.weights.take(row, axis=0) for row in weight_rows)

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the entities in each text's highest-scoring labelling, with code point offsets."""
        segments, candidates = Segments(texts), []
        # Prune entities without a positive score even with the best transitions: they cannot beat non-entity tokens.
        max_transition_gain = self.transitions.max(
            axis=0, initial=0
        ) + self.transitions.max(axis=1, initial=0)
        for first, end in segments.candidates():
            scores = self.scores(self.rows_of(segments.features(first, end)))
            segment, kind = np.nonzero(scores + max_transition_gain > 0)
            candidates += zip(
                *(
                    column.tolist()
                    for column in (
                        end[segment],
                        first[segment],
                        kind,
                        scores[segment, kind],
                    )
                )
            )

        tokens = segments.tokens
        text_indices = segments.tokens.owners
        spans = [[] for _ in texts]
        for first, end, kind in best_segmentation(
            candidates, self.transitions.tolist()
        ):
            text_offset = segments.characters.bounds[text_indices[first]]
            char_range = int(tokens.starts[first] - text_offset), int(
                tokens.ends[end - 1] - text_offset
            )
            spans[text_indices[first]].append((*char_range, self.kinds[kind]))
        return spans


def best_segmentation(
    candidates: list[tuple[int, int, int, float]], transitions: list[list[float]]
) -> list[tuple[int, int, int]]:
    """Select the top-scoring set of disjoint ``(end, first, kind, score)`` candidates with semi-Markov Viterbi."""
    candidates_by_start = defaultdict(list)
    for end, first, kind, score in candidates:
        candidates_by_start[first].append((end, kind, score))
    # Paths are stored as (score, linked list of entities). ``paths_by_end`` keys them by where their last entity ends.
    paths_by_end = defaultdict(dict)
    best_outside = (0.0, None)
    for position in sorted(
        {*candidates_by_start, *(candidate[0] for candidate in candidates)}
    ):
        incoming_paths = paths_by_end.pop(position, {})
        for end, kind, score in candidates_by_start[position]:
            total, path = best_outside
            for prev_kind, (prev_total, prev_path) in incoming_paths.items():
                if prev_total + transitions[prev_kind][kind] > total:
                    total, path = prev_total + transitions[prev_kind][kind], prev_path
            if (
                kind not in paths_by_end[end]
                or total + score > paths_by_end[end][kind][0]
            ):
                paths_by_end[end][kind] = total + score, ((position, end, kind), path)
        best_outside = max(
            [best_outside, *incoming_paths.values()], key=lambda path: path[0]
        )

    entities, path = [], best_outside[1]
    while path:
        entity, path = path
        entities.append(entity)
    return entities[::-1]


def fit_span_model(examples: Sequence[Example], kinds: Sequence[str]) -> SpanModel:
    """Fit a model to short labelled texts by maximizing the conditional likelihood with AdaGrad.

    A labelled span that is not a candidate segment, or that overlaps an earlier one, is treated as unlabelled.
    """
    batches = [
        TrainingBatch(chunk, kinds) for chunk in batched(examples, EXAMPLES_PER_STEP)
    ]
    batch_counts = [
        pd.Series(np.bincount(batch.features.ravel()), batch.names) for batch in batches
    ]
    counts = (
        pd.concat([pd.Series([], np.empty(0, np.uint64), int), *batch_counts])
        .groupby(level=0)
        .sum()
    )
    features = counts.index[counts >= MIN_FEATURE_COUNT]
    weights = np.zeros((len(features) + 1, len(kinds)), np.float32)
    transitions = np.zeros((len(kinds), len(kinds)))
    model = SpanModel(tuple(kinds), features, weights, transitions)

    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for _ in range(EPOCHS):
        for batch in batches:
            weight_rows, feature_ids = model.rows_of(batch.names), batch.features
            segment_grad, transition_grad = batch.gradients(
                model.scores(weight_rows[feature_ids]), transitions
            )
            weight_grad = np.column_stack(
                [
                    np.bincount(
                        feature_ids.ravel(),
                        np.tile(column, len(feature_ids)),
                        len(weight_rows),
                    )
                    for column in segment_grad.T
                ]
            )
            weight_accumulator[weight_rows] += weight_grad**2
            weights[weight_rows] += (
                LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator[weight_rows])
            )
            weights[-1] = 0
            transition_accumulator += transition_grad**2
            transitions += (
                LEARNING_RATE * transition_grad / np.sqrt(transition_accumulator)
            )
    return model


class TrainingBatch:
    """The candidate segments of a mini-batch of labelled texts, prepared for the forward-backward algorithm."""

    def __init__(self, examples: Sequence[Example], kinds: Sequence[str]) -> None:
        segments = Segments(pa.array([text for text, _ in examples], pa.string()))
        empty = np.empty(0, np.int64)
        first, end = map(np.concatenate, zip((empty, empty), *segments.candidates()))
        tokens = segments.tokens
        self.names, feature_ids = np.unique(
            segments.features(first, end), return_inverse=True
        )
        self.features = feature_ids.astype(np.int32)
        self.text = tokens.owners[first]
        self.first, self.end = (
            first - tokens.bounds[self.text],
            end - tokens.bounds[self.text],
        )
        self._shape = (tokens.counts.max() + 1, len(examples), len(kinds))

        text_offsets = segments.characters.bounds[self.text]
        char_starts = tokens.starts[first] - text_offsets
        char_ends = tokens.ends[end - 1] - text_offsets
        span_keys = zip(self.text.tolist(), char_starts.tolist(), char_ends.tolist())
        self._labels = np.zeros((len(first), len(kinds)))
        self._label_transitions = np.zeros((len(kinds), len(kinds)))
        prev_end, prev_kind = -1, None
        for segment, kind in _iter_labelled_segments(
            examples, kinds, {key: index for index, key in enumerate(span_keys)}
        ):
            if first[segment] >= prev_end:
                self._labels[segment, kind] = 1
                if first[segment] == prev_end:
                    self._label_transitions[prev_kind, kind] += 1
                prev_end, prev_kind = end[segment], kind

    def gradients(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the segment scores and transition weights."""
        marginals, expected_transitions = self.expectations(scores, transitions)
        return self._labels - marginals, self._label_transitions - expected_transitions

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of each segment and entity type, and the expected transition counts."""
        n_positions, n_texts, _ = self._shape
        potentials = np.exp(scores, dtype=np.longdouble)
        transition_potentials = np.exp(transitions)

        # Forward pass: sum over prefix labellings that end in a non-entity token, end in a type, or precede a type.
        alpha_outside, alpha_end, alpha_start = np.ones(
            (n_positions, n_texts), potentials.dtype
        ), *np.zeros((2, *self._shape), potentials.dtype)
        alpha_start[0] = 1
        for position in range(1, n_positions):
            active = np.flatnonzero(self.end == position)
            np.add.at(
                alpha_end[position],
                self.text[active],
                alpha_start[self.first[active], self.text[active]] * potentials[active],
            )
            alpha_outside[position] = alpha_outside[position - 1] + alpha_end[
                position - 1
            ].sum(axis=1)
            alpha_start[position] = (
                alpha_outside[position][:, None]
                + alpha_end[position] @ transition_potentials
            )

        # Backward pass: sum over suffix labellings that follow a non-entity token, start with a type, or follow a type.
        beta_outside, beta_start, beta_end = np.ones(
            n_texts, potentials.dtype
        ), *np.zeros((2, *self._shape), potentials.dtype)
        beta_end[-1] = 1
        for position in reversed(range(n_positions - 1)):
            active = np.flatnonzero(self.first == position)
            np.add.at(
                beta_start[position],
                self.text[active],
                beta_end[self.end[active], self.text[active]] * potentials[active],
            )
            beta_end[position] = (
                beta_outside[:, None] + beta_start[position] @ transition_potentials.T
            )
            beta_outside = beta_outside + beta_start[position].sum(axis=1)

        marginals = (
            alpha_start[self.first, self.text]
            * potentials
            * beta_end[self.end, self.text]
            / beta_outside[self.text, None]
        )
        expected_transitions = (
            np.einsum("pta,ptb->ab", alpha_end / beta_outside[:, None], beta_start)
            * transition_potentials
        )
        return marginals.astype(float), expected_transitions.astype(float)


def _iter_labelled_segments(
    examples: Sequence[Example], kinds: Sequence[str], segment_lookup: dict
) -> Iterator[tuple[int, int]]:
    for text_index, (_, spans) in enumerate(examples):
        for start, end, kind in sorted(spans):
            if (text_index, start, end) in segment_lookup:
                yield segment_lookup[text_index, start, end], kinds.index(kind)
