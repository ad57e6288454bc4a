"""A log-bilinear language model trained with noise-contrastive estimation (Mnih and Teh, 2012).

The predicted embedding is the sum of the context embeddings, each multiplied by a position-specific
matrix. A symbol's logit is the dot product of its output embedding and that prediction, plus a bias
and its log frequency. Training only discriminates the target from a few noise samples drawn by
frequency, and does the same for its class, which also has an embedding. Scoring uses a two-level
softmax, over classes and then within one class, so its cost grows with the square root of the
vocabulary size.
"""

import math
from collections.abc import Iterator

import numpy as np

from rxshelf.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
)

_NOISE_SAMPLES = 12
_TOKENS_PER_NOISE_DRAW = 64
_TRAINING_BATCH_SIZE = 2048
_LEARNING_RATE = 0.1

# Sized so that all logits for a batch of tokens stay in the CPU cache until they are summed.
_TOKENS_PER_MATMUL = 96


class LogBilinear:
    """A model whose `state` holds parameters in row 0 and AdaGrad's squared gradients in row 1."""

    def __init__(
        self,
        frequencies: np.ndarray,
        context: int,
        width: int,
        state: np.ndarray | None = None,
    ):
        self.frequencies = frequencies
        self.context = context
        self.width = width
        vocab_size = len(frequencies)
        self._class_offsets = _class_offsets(frequencies)
        self._classes = lengths_to_row_indices(np.diff(self._class_offsets))
        self._class_frequencies = np.bincount(self._classes, frequencies)
        self._noise_bounds = np.cumsum(frequencies)[:-1]
        # The extra input row is start-of-text padding. Class outputs follow the symbol outputs.
        n_outputs = vocab_size + len(self._class_frequencies)
        self._shapes = [
            (vocab_size + 1, width),
            (context, width, width),
            (n_outputs, width),
            (n_outputs,),
        ]
        self.state = self._initial_state() if state is None else state

    def with_state(self, state: np.ndarray) -> "LogBilinear":
        """Return a model with the same configuration and a copy of the given state."""
        state = np.array(state, np.float32).reshape(2, -1)
        return LogBilinear(self.frequencies, self.context, self.width, state)

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability, given the preceding symbols in its text."""
        input_embeddings, context_weights, output_embeddings, biases = self._parts(
            self.state[0]
        )
        histories = self._histories(symbols, offsets)
        classes = self._classes[symbols]
        # The last column is a constant 1 for the bias term.
        predictions = np.ones((len(symbols), self.width + 1), np.float32)
        context_embeddings = (
            input_embeddings.take(history, axis=0) for history in histories
        )
        predictions[:, :-1] = sum(map(np.matmul, context_embeddings, context_weights))

        def build_output_weights(rows: slice, frequencies: np.ndarray) -> np.ndarray:
            intercepts = (biases[rows] + np.log(frequencies)).astype(np.float32)
            return np.column_stack([output_embeddings[rows], intercepts])

        class_weights = build_output_weights(
            slice(len(self.frequencies), None), self._class_frequencies
        )
        log_probs = _log_probabilities(predictions, class_weights, classes)
        order = np.argsort(classes)
        for token_indices in np.split(
            order, np.flatnonzero(run_start_mask(classes[order]))
        )[1:]:
            start, end = self._class_offsets[classes[token_indices[0]] :][:2]
            symbol_weights = build_output_weights(
                slice(start, end), self.frequencies[start:end]
            )
            class_predictions = predictions.take(token_indices, axis=0)
            log_probs[token_indices] += _log_probabilities(
                class_predictions, symbol_weights, symbols[token_indices] - start
            )
        return log_probs

    def train(
        self, symbols: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch with AdaGrad."""
        histories = self._histories(symbols, offsets)
        param_groups = list(zip(*map(self._parts, self.state)))
        for batch in _interleaved_batches(len(symbols)):
            n_draws = math.ceil(len(symbols[batch]) / _TOKENS_PER_NOISE_DRAW)
            noise_symbols = np.searchsorted(
                self._noise_bounds, rng.random((n_draws, _NOISE_SAMPLES))
            )
            targets = self._with_classes(symbols[batch])
            noise = self._with_classes(noise_symbols)
            gradient = self.gradient(histories[:, batch], targets, noise)
            for (params, squared_grads), (rows, grads) in zip(param_groups, gradient):
                squared_grads[rows] = accumulated = (
                    squared_grads.take(rows, axis=0) + grads * grads
                )
                params[rows] = params.take(
                    rows, axis=0
                ) + _LEARNING_RATE * grads / np.sqrt(accumulated)

    def gradient(
        self, histories: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Compute the gradient of the noise-contrastive log likelihood.

        Return (row indices, gradients) for each parameter array. `targets` and `noise` have one
        entry per softmax level. Each row of a level's noise is shared by an equal-sized block of
        targets, so the computation can use matrix products.
        """
        input_embeddings, context_weights, output_embeddings, biases = self._parts(
            self.state[0]
        )
        (n_levels, n_draws, n_samples), n_tokens, width = (
            noise.shape,
            targets.shape[1],
            self.width,
        )
        context_embeddings = input_embeddings.take(histories, axis=0)
        predictions = (context_embeddings @ context_weights).sum(axis=0)
        target_embeddings = output_embeddings.take(targets, axis=0)
        noise_embeddings = output_embeddings.take(noise, axis=0)
        # The log frequency in each logit cancels the log probability under the noise distribution.
        target_biases, noise_biases = (
            biases[indices] - math.log(n_samples) for indices in (targets, noise)
        )
        target_errors = _sigmoid(
            -np.einsum("ij,lij->li", predictions, target_embeddings) - target_biases
        )[..., None]

        prediction_blocks = np.pad(
            predictions, ((0, -n_tokens % n_draws), (0, 0))
        ).reshape(n_draws, -1, width)
        noise_errors = _sigmoid(
            prediction_blocks @ noise_embeddings.swapaxes(2, 3)
            + noise_biases[:, :, None]
        )
        noise_errors.reshape(n_levels, -1, n_samples)[:, n_tokens:] = 0
        noise_term = (noise_errors @ noise_embeddings).reshape(n_levels, -1, width)[
            :, :n_tokens
        ]
        prediction_grads = (target_errors * target_embeddings - noise_term).sum(axis=0)
        target_grads = np.concatenate(
            [target_errors * predictions, target_errors], axis=2
        )
        errors_by_sample = noise_errors.swapaxes(2, 3)
        noise_grads = np.concatenate(
            [
                errors_by_sample @ prediction_blocks,
                errors_by_sample.sum(axis=3, keepdims=True),
            ],
            axis=3,
        )
        output_rows, output_grads = _sum_by_key(
            np.append(targets, noise), np.append(target_grads, -noise_grads)
        )
        return [
            _sum_by_key(
                histories.ravel(), prediction_grads @ context_weights.swapaxes(1, 2)
            ),
            (
                np.arange(self.context),
                context_embeddings.swapaxes(1, 2) @ prediction_grads,
            ),
            (output_rows, output_grads[:, :-1]),
            (output_rows, output_grads[:, -1]),
        ]

    def _initial_state(self) -> np.ndarray:
        """Initialise with zero output embeddings and biases, which gives a unigram model."""
        state = np.zeros((2, sum(map(math.prod, self._shapes))), np.float32)
        input_embeddings, context_weights, *_ = self._parts(state[0])
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        context_weights[:] = np.eye(self.width) / self.context
        state[1] = 1
        return state

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([math.prod(shape) for shape in self._shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, ends), self._shapes)
        ]

    def _with_classes(self, symbols: np.ndarray) -> np.ndarray:
        """Return the output row indices for both softmax levels: symbols, then their classes."""
        return np.stack([symbols, len(self.frequencies) + self._classes[symbols]])

    def _histories(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the context matrix, where row i holds the symbols lagged by i + 1 positions."""
        histories = np.empty((self.context, len(symbols)), symbols.dtype)
        for lag, history in enumerate(histories, 1):
            history[lag:] = symbols[:-lag]
            padding_indices = concat_ranges(
                offsets[:-1], np.minimum(np.diff(offsets), lag)
            )
            history[padding_indices] = len(self.frequencies)
        return histories


def _class_offsets(frequencies: np.ndarray) -> np.ndarray:
    """Split n symbols into about sqrt(n) contiguous classes, smaller for frequent symbols."""
    weights = np.sqrt(frequencies)
    cumulative_shares = (np.cumsum(weights) - weights) / weights.sum()
    classes = np.floor(cumulative_shares * math.sqrt(len(frequencies)))
    return lengths_to_offsets(np.unique(classes, return_counts=True)[1])


def _log_probabilities(
    predictions: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each prediction's log-softmax value for its target row of `weights`."""
    target_logits = np.einsum("ij,ij->i", predictions, weights.take(targets, axis=0))
    return target_logits - np.log(
        _softmax_normalisers(predictions, weights), dtype=np.float64
    )


def _softmax_normalisers(predictions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum exp(logit) for each prediction. Contrastive training keeps the sums far from overflow."""
    base2_weights = np.ascontiguousarray(weights.T / math.log(2))
    ones = np.ones(len(weights), weights.dtype)
    sums = np.empty(len(predictions), weights.dtype)
    for start in range(0, len(predictions), _TOKENS_PER_MATMUL):
        batch = slice(start, start + _TOKENS_PER_MATMUL)
        logits = predictions[batch] @ base2_weights
        sums[batch] = np.exp2(logits, out=logits) @ ones
    return sums


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the rows for each key."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    columns = np.ascontiguousarray(rows.reshape(len(keys), -1).T, np.float64)
    sums = np.array([np.bincount(group_ids, column) for column in columns])
    return unique_keys, np.ascontiguousarray(sums.T, rows.dtype)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _interleaved_batches(n_tokens: int) -> Iterator[slice]:
    """Return strided slices, so each batch samples the whole input rather than a single text."""
    n_batches = math.ceil(n_tokens / _TRAINING_BATCH_SIZE)
    return (slice(start, None, n_batches) for start in range(n_batches))
