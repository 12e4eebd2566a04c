"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and fed through one tanh layer. The output is a two-level
hierarchical softmax (Goodman, 2001): first the token's class, then the token within its class.
Probabilities are exactly normalised, at a per-token cost of O(sqrt(vocabulary size)).

Activations have one column per example, so the softmax operates on contiguous rows.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Layers:
    """Per-layer views into a flat vector. ``output`` has token rows followed by class rows."""

    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class WindowNetwork:
    """The network architecture. Weights are passed in separately as a flat vector.

    Token IDs are ordered by descending frequency. An extra ID, ``padding``, marks positions
    outside a text.
    """

    def __init__(
        self, counts: np.ndarray, reach: int, embedding_size: int, hidden_size: int
    ):
        self.reach, self.padding = reach, len(counts)
        self._counts = counts + 1.0
        # Balancing classes by sqrt frequency minimises the expected cost of the second softmax.
        sqrt_counts = np.sqrt(self._counts)
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            / sqrt_counts.sum()
            * math.isqrt(len(counts) // 4)
        )
        _, class_starts, self._class_of = np.unique(bins.astype(int), True, True)
        self._borders = np.append(class_starts, len(counts))
        n_outputs = len(counts) + len(class_starts)
        self._shapes = [
            (len(counts) + 1, embedding_size),
            (hidden_size, 2 * reach * embedding_size),
            (hidden_size, 1),
            (n_outputs, hidden_size),
            (n_outputs, 1),
        ]
        self._ends = np.cumsum([math.prod(shape) for shape in self._shapes])

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, with output biases set to the unigram distribution."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._ends[-1])
            .astype(np.float32)
        )
        layers = self._layers(weights)
        class_counts = np.bincount(self._class_of, self._counts)
        priors = [
            self._counts / class_counts[self._class_of],
            class_counts / class_counts.sum(),
        ]
        layers.hidden_bias[:] = 0
        layers.output_bias[:, 0] = np.log(np.concatenate(priors))
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        masked_positions: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each masked token's log probability given its context in the padded sequence.

        If a zero-filled ``gradient`` is passed, the gradient of their sum is written to it.
        """
        layers = self._layers(weights)
        order = np.argsort(tokens[masked_positions], kind="stable")
        positions = masked_positions[order]
        targets = tokens[positions].astype(np.intp)
        offsets = np.delete(np.arange(-self.reach, self.reach + 1), self.reach)
        context = tokens[positions[:, None] + offsets].astype(np.intp)
        inputs = layers.embedding.take(context, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(layers.hidden @ inputs.T + layers.hidden_bias)

        grads = None if gradient is None else self._layers(gradient)
        hidden_grad = np.zeros_like(hidden) if grads else None
        log_probabilities = np.zeros(len(positions))
        for outputs, examples, labels in self._choices(targets):
            scores = layers.output[outputs] @ hidden[:, examples]
            scores += layers.output_bias[outputs]
            scores -= scores.max(axis=0)
            label_indices = (labels, np.arange(len(labels)))
            log_probabilities[examples] += scores[label_indices]
            totals = np.exp(scores, out=scores).sum(axis=0)
            log_probabilities[examples] -= np.log(totals)
            if grads:
                scores *= -1 / totals
                scores[label_indices] += 1
                grads.output[outputs] = scores @ hidden[:, examples].T
                grads.output_bias[outputs, 0] = scores.sum(axis=1)
                hidden_grad[:, examples] += np.dot(layers.output[outputs].T, scores)

        if grads:
            hidden_grad *= 1 - hidden * hidden
            grads.hidden[:] = hidden_grad @ inputs
            grads.hidden_bias[:, 0] = hidden_grad.sum(axis=1)
            _accumulate_embedding_gradients(
                grads.embedding, context, layers.hidden.T @ hidden_grad
            )
        in_input_order = np.empty(len(positions))
        in_input_order[order] = log_probabilities
        return in_input_order

    def _choices(self, targets: np.ndarray) -> list[tuple[slice, slice, np.ndarray]]:
        """Return (output slice, example slice, labels) for each softmax the sorted targets use."""
        softmaxes = [(slice(self.padding, None), slice(None), self._class_of[targets])]
        class_ranges = itertools.pairwise(self._borders.tolist())
        example_ranges = itertools.pairwise(
            np.searchsorted(targets, self._borders).tolist()
        )
        for (low, high), (start, end) in zip(class_ranges, example_ranges, strict=True):
            if start < end and high - low > 1:
                softmaxes.append(
                    (slice(low, high), slice(start, end), targets[start:end] - low)
                )
        return softmaxes

    def _layers(self, vector: np.ndarray) -> Layers:
        return Layers(*map(np.reshape, np.split(vector, self._ends[:-1]), self._shapes))


def _accumulate_embedding_gradients(
    embedding_grad: np.ndarray, context: np.ndarray, input_grad: np.ndarray
) -> None:
    n_tokens, embedding_size = embedding_grad.shape
    tokens = context.T.ravel()
    for dim in range(embedding_size):
        embedding_grad[:, dim] += np.bincount(
            tokens, input_grad[dim::embedding_size].ravel(), n_tokens
        )
