"""A batched linear-chain conditional random field (Lafferty et al., 2001)."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from glossmill.llm.words import bounds_to_group_ids

_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.05


class SequenceBatch(NamedTuple):
    """A batch of word sequences. Sequence i has the word IDs `index[bounds[i]:bounds[i + 1]]`.

    There are `n_words` distinct words, and word `feature_words[j]` has feature `features[j]`.
    """

    index: np.ndarray
    bounds: np.ndarray
    n_words: int
    feature_words: np.ndarray
    features: np.ndarray


def _time_major_order(bounds: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each token's index in time-major order and the boundaries of the time steps.

    Longer sequences come first within a step. The sequences that continue to the next step thus
    form a contiguous prefix, so one matrix product advances them all.
    """
    lengths = np.diff(bounds)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    sequence_ids = bounds_to_group_ids(bounds)
    position = np.arange(bounds[-1]) - bounds[sequence_ids]
    step_bounds = np.append(0, np.cumsum(np.bincount(position)))
    return step_bounds[position] + rank[sequence_ids], step_bounds.tolist()


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's marginal label probabilities and the expected transition counts.

    `scores` has a row per token and a column per label, and `bounds` splits it into sequences.
    """
    packed_index, step_bounds = _time_major_order(bounds)
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1))
    emissions = np.empty(scores.shape)
    emissions[packed_index] = np.exp(scores - scores.max(axis=1, keepdims=True))
    steps = [
        (slice(prev_begin, prev_begin + end - begin), slice(begin, end))
        for prev_begin, (begin, end) in zip(step_bounds, pairwise(step_bounds[1:]))
    ]
    forward = emissions.copy()
    for previous, current in steps:
        unnormalized = (forward[previous] @ exp_transitions) * emissions[current]
        forward[current] = unnormalized / (unnormalized @ ones)
    backward = np.ones(scores.shape)
    pair_weights = np.zeros(exp_transitions.shape)
    for previous, current in reversed(steps):
        weighted_backward = emissions[current] * backward[current]
        message = weighted_backward @ exp_transitions.T
        normalizer = (forward[previous] * message) @ ones
        backward[previous] = message / normalizer
        pair_weights += forward[previous].T @ (weighted_backward / normalizer)
    forward *= backward
    forward /= forward @ ones
    return forward[packed_index], pair_weights * exp_transitions


class Crf(NamedTuple):
    """CRF parameters: `weights` (labels x features) and `transitions` (from label x to label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def expectations(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Score the batch and return its label marginals and expected transition counts."""
        word_scores = [
            np.bincount(
                batch.feature_words, label_weights[batch.features], batch.n_words
            )
            for label_weights in self.weights
        ]
        scores = np.stack(word_scores, axis=1)[batch.index]
        return forward_backward(scores, batch.bounds, self.transitions)

    def gradient(self, batch: SequenceBatch, labels: np.ndarray) -> "Crf":
        """Compute the log-likelihood gradient: observed minus expected counts."""
        probabilities, expected_transitions = self.expectations(batch)
        weight_grad = np.empty_like(self.weights)
        for label, probability in enumerate(probabilities.T):
            word_grad = np.bincount(
                batch.index, (labels == label) - probability, batch.n_words
            )
            weight_grad[label] = np.bincount(
                batch.features, word_grad[batch.feature_words], weight_grad.shape[1]
            )
        has_next = np.diff(bounds_to_group_ids(batch.bounds)) == 0
        transition_grad = -expected_transitions
        np.add.at(transition_grad, (labels[:-1][has_next], labels[1:][has_next]), 1)
        return Crf(weight_grad, transition_grad)


def fit(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]],
    n_labels: int,
    n_features: int,
    epochs: int,
) -> Crf:
    """Fit a CRF to labelled batches by maximising the L2-regularised likelihood with AdaGrad."""
    model = Crf(
        np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
    )
    accumulators = [np.ones_like(param) for param in model]
    # A word has dozens of features but only one transition, so transitions need a higher rate.
    learning_rates = (_LEARNING_RATE, 10 * _LEARNING_RATE)
    for batch, labels in list(batches) * epochs:
        grads = model.gradient(batch, labels)
        for param, grad, accumulator, lr in zip(
            model, grads, accumulators, learning_rates
        ):
            grad -= _WEIGHT_DECAY * param
            accumulator += grad**2
            param += lr * grad / np.sqrt(accumulator)
    return model
