"""A byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A convolution with global max pooling and one hidden layer
produce a logit per chunk, and the mean logit over all chunks gives the probability for the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelflens.llm.words import lengths_to_offsets, positions_within_runs

CHUNK_BYTES = 128
FILTER_BYTES = 4

_STRIDE = CHUNK_BYTES - 2 * FILTER_BYTES
_FILTERS, _HIDDEN_UNITS = 32, 16
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
# Sized so that a batch's feature maps fit in the CPU cache.
_CHUNKS_PER_BATCH = 16
_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT = 16, 4
_LEARNING_RATES = (0.003, 0.01, 0.01, 0.01, 0.01)
_WEIGHT_DECAY = 0.1


def chunk_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks, returning a matrix with one chunk per row and the chunk count per text.

    The last chunk of each text is aligned to the end of the text.
    """
    texts = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    last_starts = lengths - CHUNK_BYTES
    counts = -(-last_starts // _STRIDE) + 1
    starts = np.minimum(
        positions_within_runs(counts) * _STRIDE, last_starts.repeat(counts)
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(b"".join(texts), np.uint8), CHUNK_BYTES
    )
    return windows[lengths_to_offsets(lengths)[:-1].repeat(counts) + starts], counts


class ByteNetwork(NamedTuple):
    """Network parameters. ``filters[k, b, f]`` is the weight of filter ``f`` for byte ``b`` at kernel offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network with random weights and a zero output layer, so every text scores 0.5."""
        return cls(
            filters=rng.normal(0, 0.25, (FILTER_BYTES, 256, _FILTERS)).astype(
                np.float32
            ),
            hidden=rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS)),
            hidden_bias=np.zeros(_HIDDEN_UNITS),
            output=np.zeros(_HIDDEN_UNITS),
            output_bias=np.zeros(1),
        )

    def center_on(self, chunks: np.ndarray) -> None:
        """Shift the filters in place so that their max-pooled outputs have zero mean on ``chunks``."""
        self.filters[0] -= self._responses(chunks).max(axis=0).mean(axis=0)

    def shifted(self, log_odds: float) -> ByteNetwork:
        return self._replace(output_bias=self.output_bias + log_odds)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        chunks, counts = chunk_texts(texts)
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        chunk_logits = self._activations(pooled) @ self.output * _chunk_weights(chunks)
        return _sigmoid(
            np.add.reduceat(chunk_logits, lengths_to_offsets(counts)[:-1]) / counts
            + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradients of the mean cross-entropy loss for a batch of shape (texts, chunks, bytes)."""
        num_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        feature_maps = self._responses(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations = self._activations(pooled)
        chunk_weights = _chunk_weights(chunks)
        chunk_logits = (activations @ self.output * chunk_weights).reshape(
            num_texts, chunks_per_text
        )
        errors = (
            _sigmoid(chunk_logits.mean(axis=1) + self.output_bias) - labels
        ) / num_texts

        grad_logits = errors.repeat(chunks_per_text) * chunk_weights / chunks_per_text
        grad_preactivations = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = (grad_preactivations @ self.hidden.T).ravel()
        grad_filters = np.empty_like(self.filters)
        for offset in range(FILTER_BYTES):
            flat_indices = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ).astype(int) * _FILTERS + np.arange(_FILTERS)
            grad_filters[offset] = np.bincount(
                flat_indices.ravel(), grad_pooled, 256 * _FILTERS
            ).reshape(256, _FILTERS)
        grad_hidden = pooled.T @ grad_preactivations
        grad_output = grad_logits @ activations
        return ByteNetwork(
            grad_filters,
            grad_hidden,
            grad_preactivations.sum(axis=0),
            grad_output,
            errors.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute feature maps of shape (positions, chunks, filters).

        On one-hot bytes, a convolution reduces to a sum of embedding lookups.
        """
        byte_ids = chunks.T.astype(np.intp, order="C")
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        feature_maps = self.filters[0].take(byte_ids[:num_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                byte_ids[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def train(
    negatives: np.ndarray, positives: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train on class-balanced mini-batches. Each class is an array of shape (texts, chunks, bytes).

    Uses Adam with one step size per layer, so the weights of rare bytes get small updates and do not
    overfit to individual texts.
    """
    rng = np.random.default_rng(seed)

    def sample_batch(texts: np.ndarray) -> np.ndarray:
        text_indices = rng.integers(len(texts), size=(_TEXTS_PER_CLASS, 1))
        return texts[
            text_indices,
            rng.integers(texts.shape[1], size=(_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT)),
        ]

    network = ByteNetwork.untrained(rng)
    network.center_on(sample_batch(positives).reshape(-1, CHUNK_BYTES))
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = np.zeros((len(network), 1))
    labels = np.repeat([0.0, 1.0], _TEXTS_PER_CLASS)
    for step in range(1, steps + 1):
        gradients = network.gradients(
            np.concatenate([sample_batch(negatives), sample_batch(positives)]), labels
        )
        lr_scale = min(1.0, 2 * (1 - step / steps))
        for weights, gradient, m, v, lr in zip(
            network, gradients, first_moments, second_moments, _LEARNING_RATES
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (np.mean(gradient**2) - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= lr_scale * lr * (update + _WEIGHT_DECAY * weights)
    return network


def _chunk_weights(chunks: np.ndarray) -> np.ndarray:
    """Return the weight of each chunk's logit, down-weighting padded chunks.

    A text shorter than one chunk has few distinct patterns, which must not be mistaken for repetition.
    """
    return np.mean(chunks != ord(_PADDING), axis=1) ** 2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
