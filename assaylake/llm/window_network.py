"""A small neural network that predicts a masked token from its left and right context.

The context window's embeddings are concatenated and passed through one hidden layer. The output is a hierarchical
softmax (Morin and Bengio, 2005) over a Huffman tree, so a token's exact probability takes about a dozen dot products
regardless of vocabulary size. An untrained network predicts the unigram distribution.
"""

import heapq
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from assaylake.arrays import (
    sizes_to_offsets,
    count_true,
    is_first,
    parent_indices,
    concat_ranges,
)

_SCORING_BATCH_SIZE = 2048
_TRAINING_BATCH_SIZE = 512
_ADAGRAD_INITIAL_ACCUMULATOR = 1.0
_TOP_SUBTREE_NODES = 64


@dataclass(frozen=True)
class _TopSubtree:
    """The top of the Huffman tree. It covers about half of all path steps, so it is trained with dense matrix products.

    ``exits`` maps each token to one of the few edges leaving the subtree. For each exit, ``depths`` holds the path
    length and ``turns`` the branch directions, with 0 for ``nodes`` not on the path. ``priors`` holds each node's
    prior log-odds of the +1 branch.
    """

    nodes: np.ndarray
    priors: np.ndarray
    exits: np.ndarray
    depths: np.ndarray
    turns: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """A flat array of network weights, plus each token's Huffman path: nodes, branch directions and prior log-odds."""

    radius: int
    shapes: tuple[tuple[int, int], ...]
    weights: np.ndarray
    path_bounds: np.ndarray
    path_nodes: np.ndarray
    path_turns: np.ndarray
    path_priors: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, radius: int, embedding: int, hidden: int, seed: int
    ) -> "WindowNetwork":
        """Initialize a network from token ``counts``. Requires at least two tokens, all with positive counts."""
        input_dim = 2 * radius * embedding
        rng = np.random.default_rng(seed)
        shapes = (
            (len(counts) + 1, embedding),
            (input_dim, hidden),
            (1, hidden),
            (len(counts) - 1, hidden),
        )
        layers = [
            rng.normal(0, stddev, shape).ravel()
            for shape, stddev in zip(shapes, (0.1, input_dim**-0.5, 0, 0))
        ]
        return cls(
            radius,
            shapes,
            np.concatenate(layers, dtype=np.float32),
            *_build_huffman_paths(counts),
        )

    def windows(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's context window, excluding the token itself and padded at text boundaries."""
        positions = np.arange(len(tokens)) + self.radius * (
            parent_indices(np.diff(offsets)) + 1
        )
        padded = np.full(
            len(tokens) + self.radius * len(offsets), self.shapes[0][0] - 1
        )
        padded[positions] = tokens
        return padded[positions[:, None] + np.r_[-self.radius : 0, 1 : self.radius + 1]]

    def log_probabilities(self, tokens: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token given its context window.

        Tokens are batched by tree depth and sorted by id, so their paths form rectangular, cache-friendly arrays.
        """
        node_weights = self._layers[-1]
        log_probs = np.empty(len(tokens))
        depths = np.diff(self.path_bounds)[tokens]
        order = np.argsort(depths << 32 | tokens)
        splits = np.union1d(
            np.flatnonzero(is_first(depths[order])),
            np.arange(0, len(order), _SCORING_BATCH_SIZE),
        )
        for batch in np.split(order, splits)[1:]:
            steps = (
                self.path_bounds[tokens[batch]] + np.arange(depths[batch[0]])[:, None]
            )
            hidden = self._encode(windows.take(batch, axis=0))[1]
            margins = self._margins(
                steps, node_weights.take(self.path_nodes.take(steps), axis=0), hidden
            )
            log_probs[batch] = (
                np.minimum(margins, 0) - np.log(1 + np.exp(-np.abs(margins)))
            ).sum(axis=0)
        return log_probs

    def gradients(
        self, tokens: np.ndarray, windows: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's sparse log-likelihood gradient as unique row indices and values. Other rows are 0."""
        embeddings, hidden_weights, _, _ = self._layers
        exits, starts = self._crown.exits.take(tokens), self.path_bounds.take(tokens)
        depths = (
            self.path_bounds.take(tokens + 1) - starts - self._crown.depths.take(exits)
        )
        deepest_first = np.argsort(-depths)
        exits, starts, depths, windows = (
            arr.take(deepest_first, axis=0) for arr in (exits, starts, depths, windows)
        )

        inputs, hidden = self._encode(windows)
        hidden_grad = np.zeros_like(hidden)
        node_grads = self._in_crown(exits, hidden, hidden_grad), self._below_crown(
            starts, depths, hidden, hidden_grad
        )
        hidden_grad *= 1 - hidden**2
        return [
            _sum_rows(
                windows.ravel(),
                (hidden_grad @ hidden_weights.T).reshape(-1, embeddings.shape[1]),
            ),
            (np.arange(len(hidden_weights)), inputs.T @ hidden_grad),
            (np.arange(1), np.einsum("ij->j", hidden_grad)[None]),
            tuple(map(np.concatenate, zip(*node_grads))),
        ]

    def _in_crown(
        self, exits: np.ndarray, hidden: np.ndarray, hidden_grad: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top subtree's node ids and gradients, and add their contribution to ``hidden_grad`` in place."""
        subtree = self._crown
        node_weights = self._layers[-1].take(subtree.nodes, axis=0)
        directions = subtree.turns.take(exits, axis=0)
        errors = hidden @ np.ascontiguousarray(node_weights.T / 2)
        errors += subtree.priors / 2
        np.tanh(errors, out=errors)
        np.subtract(directions, errors, out=errors)
        errors *= np.abs(directions, out=directions)
        hidden_grad += errors @ (node_weights / 2)
        return subtree.nodes, errors.T @ hidden / 2

    def _below_crown(
        self,
        starts: np.ndarray,
        depths: np.ndarray,
        hidden: np.ndarray,
        hidden_grad: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return node ids and gradients below the top subtree, and add their contribution to ``hidden_grad`` in place.

        The paths span ``depths`` steps from ``starts`` and must be sorted longest first.
        """
        # Steps are laid out level by level, so each level covers a prefix of the examples.
        level_sizes = np.cumsum(np.bincount(depths)[:0:-1])[::-1]
        example_indices = concat_ranges(np.zeros_like(level_sizes), level_sizes)
        steps = starts.take(example_indices) + parent_indices(level_sizes)
        node_ids = self.path_nodes.take(steps)
        node_weights = self._layers[-1].take(node_ids, axis=0)
        step_hidden = hidden.take(example_indices, axis=0)
        errors = (
            self.path_turns.take(steps)
            * (1 - np.tanh(self._margins(steps, node_weights, step_hidden) / 2))
            / 2
        )
        errors = errors.repeat(hidden.shape[1]).reshape(node_weights.shape)
        node_weights *= errors
        step_hidden *= errors
        for start, size in zip(
            sizes_to_offsets(level_sizes).tolist(), level_sizes.tolist()
        ):
            hidden_grad[:size] += node_weights[start : start + size]
        return _sum_rows(node_ids, step_hidden)

    @cached_property
    def _crown(self) -> _TopSubtree:
        # Nodes are numbered from least frequent to the root, so the top nodes form a contiguous suffix of every path.
        nodes = np.arange(self.shapes[-1][0])[-_TOP_SUBTREE_NODES:]
        in_subtree = self.path_nodes >= nodes[0]
        depths = count_true(in_subtree, self.path_bounds)
        exit_steps = self.path_bounds[1:] - depths
        exit_keys = 2 * self.path_nodes[exit_steps] + (self.path_turns[exit_steps] > 0)
        _, exit_tokens, exits = np.unique(
            exit_keys, return_index=True, return_inverse=True
        )
        steps = concat_ranges(exit_steps[exit_tokens], depths[exit_tokens])
        directions = np.zeros((len(exit_tokens), len(nodes)), np.float32)
        priors = np.zeros(len(nodes), np.float32)
        directions[
            parent_indices(depths[exit_tokens]), self.path_nodes[steps] - nodes[0]
        ] = self.path_turns[steps]
        priors[self.path_nodes[steps] - nodes[0]] = (
            self.path_turns[steps] * self.path_priors[steps]
        )
        return _TopSubtree(nodes, priors, exits, depths[exit_tokens], directions)

    @cached_property
    def _layers(self) -> list[np.ndarray]:
        spans = pairwise(
            accumulate((rows * columns for rows, columns in self.shapes), initial=0)
        )
        return [
            self.weights[start:end].reshape(shape)
            for (start, end), shape in zip(spans, self.shapes)
        ]

    def _encode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings, hidden_weights, bias, _ = self._layers
        inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        return inputs, np.tanh(inputs @ hidden_weights + bias)

    def _margins(
        self, steps: np.ndarray, weights: np.ndarray, hidden: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds of taking the correct branch at each path step."""
        return self.path_turns.take(steps) * np.einsum(
            "...ij,ij->...i", weights, hidden
        ) + self.path_priors.take(steps)


class AdaGradTrainer:
    """Trains a copy of a network with row-wise AdaGrad (one step size per row of weights)."""

    def __init__(self, network: WindowNetwork, learning_rate: float) -> None:
        self.network = replace(network, weights=network.weights.copy())
        self.examples = 0
        self._rate = learning_rate
        self._sums = [
            np.full(rows, _ADAGRAD_INITIAL_ACCUMULATOR, np.float32)
            for rows, _ in network.shapes
        ]

    def learn(self, tokens: np.ndarray, windows: np.ndarray) -> None:
        """Run one training pass over the examples, without shuffling."""
        layers = self.network._layers
        for start in range(0, len(tokens), _TRAINING_BATCH_SIZE):
            batch = slice(start, start + _TRAINING_BATCH_SIZE)
            gradients = self.network.gradients(tokens[batch], windows[batch])
            for layer, accumulator, (rows, gradient) in zip(
                layers, self._sums, gradients
            ):
                accumulator[rows] = sum_squares = accumulator.take(rows) + np.einsum(
                    "ij,ij->i", gradient, gradient
                )
                updated = np.einsum(
                    "ij,i->ij", gradient, self._rate / np.sqrt(sum_squares)
                )
                updated += layer.take(rows, axis=0)
                _as_row_view(layer).put(rows, _as_row_view(updated))
        self.examples += len(tokens)


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with each row as a single element, which NumPy copies several times faster."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")


def _sum_rows(numbers: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group ``rows`` by the keys in ``numbers`` and return the unique keys and their row sums."""
    packed = np.sort(numbers << 32 | np.arange(len(numbers)))
    sorted_keys = packed >> 32
    order = packed & 0xFFFFFFFF
    dtype = rows.dtype
    if rows.shape[1] % 2 == 0:
        # View the values as complex numbers to add two elements at a time.
        rows = rows.view(np.result_type(dtype, np.complex64))
    is_group_start = is_first(sorted_keys)
    width = rows.shape[1]
    group_starts = np.flatnonzero(is_group_start)
    duplicate_indices = np.flatnonzero(~is_group_start)
    sums = rows.take(order.take(group_starts), axis=0)
    flat_indices = (
        np.arange(width)[:, None]
        + (duplicate_indices - np.arange(1, len(duplicate_indices) + 1)) * width
    )
    np.add.at(
        sums.ravel(),
        flat_indices.ravel(),
        rows.take(order.take(duplicate_indices), axis=0).T.ravel(),
    )
    return sorted_keys.take(group_starts), sums.view(dtype)


def _build_huffman_paths(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    num_leaves = len(counts)
    root = 2 * num_leaves - 2
    parent = np.full(root + 1, root)
    direction = np.zeros(root + 1, np.float32)
    prior = np.zeros(root + 1, np.float32)
    heap = sorted(zip(counts.tolist(), range(num_leaves)))
    for node in range(num_leaves, root + 1):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parent[[left, right]], direction[[left, right]] = node, (-1, 1)
        prior[[left, right]] = np.log(
            [left_count / right_count, right_count / left_count]
        )
        heapq.heappush(heap, (left_count + right_count, node))

    levels = [np.arange(num_leaves)]
    while (levels[-1] != root).any():
        levels.append(parent[levels[-1]])
    below_root = np.column_stack(levels) != root
    steps = np.column_stack(levels)[below_root]
    return (
        sizes_to_offsets(below_root.sum(axis=1)),
        parent[steps] - num_leaves,
        direction[steps],
        prior[steps],
    )
