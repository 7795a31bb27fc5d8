"""A numpy neural network that predicts a token from its left and right context.

The context embeddings are concatenated and fed through one hidden layer. The output is factorised
over the digits of the token id: each digit has a small softmax, biased by that digit's corpus
frequency given the preceding digits. This gives a normalised distribution over the vocabulary with
only a few dozen outputs, and an untrained network is equivalent to the unigram model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pagetide.llm.arrays import counts_to_offsets

_BASE = 8
_BATCH_TOKENS = 2048
_LOGIT_LIMIT = 30
# Learning rates for the embeddings (SGD) and the dense layers (RMSprop), and the RMSprop decay.
_EMBEDDING_STEP = 0.2
_LAYER_STEP = 0.004
_DECAY = 0.98


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``reach`` context tokens per side and a vocabulary of ``8 ** digits``."""

    reach: int = 2
    embedding: int = 12
    hidden: int = 24
    digits: int = 5

    @property
    def tokens(self) -> int:
        return _BASE**self.digits

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings (plus padding token), hidden weights, bias and output weights."""
        return [
            (self.tokens + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden,),
            (self.hidden, self.digits * _BASE),
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return the initial weights of all layers as one flat vector."""
        rng = np.random.default_rng(seed)
        stddevs = (0.1, math.sqrt(1 / (self.reach * self.embedding)), 0, 0)
        layer_weights = map(
            rng.normal, [0] * len(stddevs), stddevs, map(math.prod, self.layers)
        )
        return np.concatenate(list(layer_weights)).astype(np.float32)


class WindowNetwork:
    """Token predictor that copies ``weights``. ``frequencies`` holds a positive count per token."""

    def __init__(
        self, shape: NetworkShape, frequencies: np.ndarray, weights: np.ndarray
    ):
        self.shape = shape
        self.weights = weights.astype(np.float32)
        layer_weights = np.split(
            self.weights, counts_to_offsets(list(map(math.prod, shape.layers)))[1:-1]
        )
        self.embeddings, *self.layers = map(np.reshape, layer_weights, shape.layers)
        self.neighbours = [
            offset for offset in range(2 * shape.reach + 1) if offset != shape.reach
        ]
        self.digits, self.priors = _encode_token_digits(frequencies, shape.digits)
        self.digit_sums = np.eye(shape.digits, dtype=np.float32).repeat(_BASE, axis=0)
        self.squares = [np.zeros_like(layer) for layer in self.layers]
        self.steps = 0

    def log_probabilities(
        self, tokens: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token given its context within the same text."""
        stream, slots = self._lay_out(tokens, text_indices)
        results = [np.empty(0, np.float32)]
        for batch in self._batches(stream):
            *_, scores, normalisers, target_indices = self._forward(batch)
            results.append(
                np.log(scores.take(target_indices) / normalisers).sum(axis=1)
            )
        return np.concatenate(results)[slots]

    def train(self, tokens: np.ndarray, text_indices: np.ndarray) -> None:
        """Run one epoch of mini-batch gradient descent on the negative log-likelihood."""
        for batch in self._batches(self._lay_out(tokens, text_indices)[0]):
            embedding_grads, *layer_grads = self.gradients(batch)
            # Scale by token count, or a token that dominates the batch would overshoot.
            step_sizes = -_EMBEDDING_STEP / np.sqrt(
                np.bincount(batch)[batch], dtype=np.float32
            )
            weight_indices = batch[:, None] * self.shape.embedding + np.arange(
                self.shape.embedding
            )
            np.add.at(
                self.weights,
                weight_indices.ravel(),
                (embedding_grads * step_sizes[:, None]).ravel(),
            )
            self.steps += 1
            ema_weight = (1 - _DECAY) / (1 - _DECAY**self.steps)
            for layer, mean_square, grad in zip(
                self.layers, self.squares, layer_grads, strict=True
            ):
                mean_square += ema_weight * (grad * grad - mean_square)
                layer -= _LAYER_STEP * grad / (np.sqrt(mean_square) + 1e-3)

    def gradients(self, batch: np.ndarray) -> list[np.ndarray]:
        """Return the loss gradients for the embedding at each position, then for each layer."""
        inputs, hidden, output_grads, normalisers, target_indices = self._forward(batch)
        hidden_weights, _, output_weights = self.layers
        output_grads *= (1 / normalisers) @ self.digit_sums.T
        output_grads.ravel()[target_indices] -= 1
        hidden_grads = output_grads @ output_weights.T
        hidden_grads *= hidden > 0
        embedding_grads = np.zeros((len(batch), self.shape.embedding), np.float32)
        weights_by_offset = np.split(hidden_weights, len(self.neighbours))
        for offset, weights in zip(self.neighbours, weights_by_offset, strict=True):
            embedding_grads[offset : offset + len(inputs)] += hidden_grads @ weights.T
        return [
            embedding_grads,
            inputs.T @ hidden_grads,
            hidden_grads.sum(axis=0),
            hidden.T @ output_grads,
        ]

    def _forward(self, batch: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return inputs, hidden activations, digit scores, normalisers and flat target indices."""
        hidden_weights, bias, output_weights = self.layers
        targets = batch[self.shape.reach : -self.shape.reach]
        context = np.stack(
            [batch[offset : offset + len(targets)] for offset in self.neighbours],
            axis=1,
        )
        inputs = self.embeddings.take(context, axis=0).reshape(len(targets), -1)
        hidden = inputs @ hidden_weights
        hidden += bias
        hidden.clip(0, np.inf, out=hidden)
        scores = hidden @ output_weights
        np.exp(scores.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=scores), out=scores)
        scores *= self.priors.take(targets, axis=0)
        target_indices = self.digits.take(targets, axis=0)
        target_indices += np.arange(0, scores.size, _BASE).reshape(target_indices.shape)
        return inputs, hidden, scores, scores @ self.digit_sums, target_indices

    def _lay_out(
        self, tokens: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens padded around each text, and each token's index among the targets."""
        context_size = self.shape.reach
        slots = np.arange(len(tokens)) + text_indices * context_size
        stream = np.full(
            slots.max(initial=-1) + 1 + 2 * context_size, self.shape.tokens
        )
        stream[slots + context_size] = tokens
        return stream, slots

    def _batches(self, stream: np.ndarray) -> Iterator[np.ndarray]:
        overlap = 2 * self.shape.reach
        for start in range(0, len(stream) - overlap, _BATCH_TOKENS):
            yield stream[start : start + _BATCH_TOKENS + overlap]


def _encode_token_digits(
    frequencies: np.ndarray, num_digits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's digits, least significant first, and conditional priors per position.

    The padding token comes last. Its digits have probability 1, so it adds no score or gradient.
    """
    tokens = np.arange(len(frequencies) + 1)
    priors = np.zeros((len(tokens), num_digits, _BASE), np.float32)
    for position in range(num_digits):
        counts = frequencies.reshape(-1, _BASE, _BASE**position).sum(axis=0)
        priors[:-1, position] = (counts / counts.sum(axis=0)).T[
            tokens[:-1] % _BASE**position
        ]
    priors[-1, :, 0] = 1
    return tokens[:, None] // _BASE ** np.arange(num_digits) % _BASE, priors.reshape(
        len(tokens), -1
    )
