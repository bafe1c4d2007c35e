"""A log-bilinear language model (Mnih and Hinton, 2007) over zero-based token IDs ("units").

The embeddings of the context tokens are multiplied by position-specific matrices and summed into
a predicted embedding. A token's logit is the dot product of its embedding with that prediction.
The softmax is factored into a class and a token within the class, so exact normalisation takes
two small matrix products per token. Both factors are trained by noise-contrastive estimation
(NCE; Mnih and Teh, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tableferry.llm.support.arrays import RaggedArray, run_offsets, run_starts

MAX_LOGIT = 30.0
SCORING_BATCH_SIZE = 2**16
LOGITS_PER_BATCH = 2**16


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters. ``dimensions`` includes the bias and must be even."""

    context: int = 3
    dimensions: int = 16
    classes: int = 64
    noise_samples: int = 16
    batch_size: int = 2**14
    learning_rate: float = 0.3
    seed: int = 0


class LogBilinear:
    """A log-bilinear model, initialised to the unigram distribution given by ``freqs``.

    Classes are contiguous ranges of token IDs, so tokens should be sorted by descending frequency.
    ``state`` holds all trainable state: one row per weight vector, with its Adagrad accumulator
    in the last column.
    """

    def __init__(self, freqs: np.ndarray, shape: ModelConfig = ModelConfig()):
        self.shape, self._units = shape, len(freqs)
        sqrt_freqs = np.sqrt(freqs)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs) * shape.classes / sqrt_freqs.sum()
        ).astype(int)
        self._class_of = (np.cumsum(run_starts(bins)) - 1).astype(np.int16)
        self._bounds = run_offsets(bins)
        self._cumulative = np.concatenate([[0], np.cumsum(freqs)]) / freqs.sum()
        class_freqs = np.add.reduceat(freqs, self._bounds[:-1])
        self._class_prior = (class_freqs / freqs.sum()).astype(np.float32)
        self._unit_prior = (freqs / class_freqs[self._class_of]).astype(np.float32)

        # Row layout: token output embeddings, class output embeddings, input embeddings
        # (including the start token), context matrices.
        self._first_input = self._units + len(class_freqs)
        self._first_matrix = self._first_input + self._units + 1
        dim = shape.dimensions
        self._weights = np.zeros(
            (self._first_matrix + shape.context * dim, dim), np.float32
        )
        input_embeddings = np.random.default_rng(shape.seed).normal(
            0, 0.1, (self._units + 1, dim)
        )
        self._weights[self._first_input : self._first_matrix] = input_embeddings
        self._weights[self._first_matrix :] = (
            np.tile(np.eye(dim), (shape.context, 1)) / 2
        )

        # Rows that are used more often per batch need smaller initial steps to stay stable.
        row_freqs = [
            freqs,
            class_freqs,
            freqs,
            [0],
            np.full(shape.context * dim, freqs.sum() / dim),
        ]
        batch_uses = np.concatenate(row_freqs) * shape.batch_size / freqs.sum()
        self._squares = (1 + np.square(shape.learning_rate * (batch_uses + 8))).astype(
            np.float32
        )

    @property
    def state(self) -> np.ndarray:
        return np.column_stack([self._weights, self._squares])

    @state.setter
    def state(self, state: np.ndarray) -> None:
        self._weights = np.array(state[:, :-1], np.float32, order="C")
        self._squares = np.array(state[:, -1], np.float32)

    def learn(self, texts: RaggedArray, rng: np.random.Generator) -> None:
        """Train for one epoch over all tokens in ``texts``, using shuffled mini-batches."""
        contexts = self._contexts(texts)
        order = rng.permutation(len(texts.values))
        for start in range(0, len(order), self.shape.batch_size):
            batch = self._by_class(
                order[start : start + self.shape.batch_size], texts.values
            )
            gradient = self._gradient(
                contexts.take(batch, axis=0), texts.values[batch], rng
            )
            self._squares += (
                np.einsum("ij,ij->i", gradient, gradient) / self.shape.dimensions
            )
            gradient *= (self.shape.learning_rate / np.sqrt(self._squares))[:, None]
            gradient[self._first_matrix :] /= self.shape.dimensions
            self._weights -= gradient

    def log_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log of each token's normalised probability given its context."""
        contexts = self._contexts(texts)
        result = np.empty(len(texts.values))
        class_embeddings = self._weights[self._units : self._first_input]
        for start in range(0, len(result), SCORING_BATCH_SIZE):
            batch = np.arange(start, min(start + SCORING_BATCH_SIZE, len(result)))
            batch = self._by_class(batch, texts.values)
            tokens, (_, predicted) = texts.values[batch], self._predict(
                contexts.take(batch, axis=0)
            )
            classes = self._class_of[tokens]
            log_probs = _log_softmax(
                predicted, class_embeddings, self._class_prior, classes
            )
            for class_id, span in _iter_class_slices(classes):
                vocab_slice = slice(*self._bounds[class_id : class_id + 2])
                embeddings = self._weights[vocab_slice]
                prior = self._unit_prior[vocab_slice]
                local_ids = tokens[span] - vocab_slice.start
                log_probs[span] += _log_softmax(
                    predicted[span], embeddings, prior, local_ids
                )
            result[batch] = log_probs
        return result

    def _contexts(self, texts: RaggedArray) -> np.ndarray:
        """Return each token's context as input embedding rows, padded with the start token."""
        positions = np.arange(len(texts.values)) - np.repeat(
            texts.offsets[:-1], texts.lengths
        )
        contexts = np.empty((len(positions), self.shape.context), np.int32)
        for lag in range(1, self.shape.context + 1):
            lagged_tokens = np.roll(texts.values, lag)
            contexts[:, lag - 1] = np.where(positions < lag, self._units, lagged_tokens)
        return contexts + self._first_input

    def _by_class(self, batch: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return batch[np.argsort(self._class_of[tokens[batch]], kind="stable")]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_embeddings = self._weights.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predicted = context_embeddings @ self._weights[self._first_matrix :]
        predicted[:, -1] = 1
        return context_embeddings, predicted

    def _gradient(
        self, contexts: np.ndarray, tokens: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the NCE loss gradient for a batch's classes and tokens against unigram noise.

        The model is the noise distribution times ``exp(logit)``, so the odds that a sample comes
        from the data are ``exp(logit) / noise_samples``.
        """
        context_embeddings, predicted = self._predict(contexts)
        classes = self._class_of[tokens].astype(np.intp)
        n_noise = self.shape.noise_samples
        gradient = np.zeros_like(self._weights)
        predicted_grad = np.zeros_like(predicted)
        for rows in (tokens, self._units + classes):
            embeddings = self._weights.take(rows, axis=0)
            error = (
                _nce_probability(np.einsum("ij,ij->i", predicted, embeddings), n_noise)[
                    :, None
                ]
                - 1
            )
            predicted_grad += error * embeddings
            _scatter_add_rows(gradient, rows, error * predicted)

        # Tokens in a class share noise samples, so the noise gradient is a matrix product.
        class_ids, spans = zip(*_iter_class_slices(classes), strict=True)
        noise = self._noise(np.array(class_ids), rng)
        noise_grads = np.empty((*noise.shape, self.shape.dimensions), np.float32)
        for span, embeddings, noise_grad in zip(
            spans, self._weights[noise], noise_grads, strict=True
        ):
            error = _nce_probability(predicted[span] @ embeddings.T, n_noise)
            predicted_grad[span] += error @ embeddings
            np.matmul(error.T, predicted[span], out=noise_grad)
        _scatter_add_rows(gradient, noise, noise_grads)

        predicted_grad[:, -1] = 0
        gradient[self._first_matrix :] = context_embeddings.T @ predicted_grad
        _scatter_add_rows(
            gradient, contexts, predicted_grad @ self._weights[self._first_matrix :].T
        )
        return gradient

    def _noise(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample unigram noise for each class: output rows of its own tokens and of any class."""
        n_noise = self.shape.noise_samples
        strata = (np.arange(n_noise) + rng.random((2, len(classes), n_noise))) / n_noise
        low, high = self._cumulative[self._bounds[[classes, classes + 1]]][:, :, None]
        strata[0] = low + strata[0] * (high - low)
        class_tokens, vocab_tokens = np.searchsorted(
            self._cumulative[1:-1], strata, side="right"
        )
        return np.hstack(
            [class_tokens, self._units + self._class_of[vocab_tokens].astype(np.intp)]
        )


def _iter_class_slices(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    bounds = run_offsets(classes).tolist()
    return zip(
        classes[bounds[:-1]].tolist(), map(slice, bounds, bounds[1:]), strict=True
    )


def _nce_probability(logits: np.ndarray, noise_samples: int) -> np.ndarray:
    odds = np.exp(np.minimum(logits, MAX_LOGIT, out=logits), out=logits)
    return np.divide(odds, odds + noise_samples, out=odds)


def _scatter_add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``target[rows] += values``, accumulating over duplicate row indices.

    Pairs of floats are viewed as complex numbers to add two columns at a time.
    """
    pairs = target.view(np.complex64)
    rows = rows.ravel().astype(np.intp)
    for target_col, value_col in zip(
        pairs.T, values.view(np.complex64).reshape(len(rows), -1).T
    ):
        np.add.at(target_col, rows, value_col)


def _log_softmax(
    predicted: np.ndarray,
    embeddings: np.ndarray,
    prior: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Normalise ``prior * exp(predicted @ embeddings.T)`` and return target log probabilities."""
    ratios = np.empty(len(targets))
    batch_size = max(1, LOGITS_PER_BATCH // len(embeddings))
    for start in range(0, len(targets), batch_size):
        batch = slice(start, start + batch_size)
        odds = predicted[batch] @ embeddings.T
        np.exp(np.clip(odds, -MAX_LOGIT, MAX_LOGIT, out=odds), out=odds)
        ratios[batch] = odds[np.arange(len(odds)), targets[batch]] / (odds @ prior)
    return np.minimum(np.log(ratios * prior[targets]), 0)
