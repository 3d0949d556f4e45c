"""A small convolutional network over bytes: embeddings, filters of several widths, max pooling and a softmax."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

_EMBEDDING_SIZE = 8
_WINDOWS_PER_BATCH = 32
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """Network parameters. All filters are zero-padded to the width of the widest one."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of ``windows``, in batches small enough to fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_biases)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            self._responses(self._spans(windows[batch])).max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax span."""
        spans = self._spans(windows)
        rows = np.arange(len(windows))
        responses = self._responses(spans)
        features, d_logits = self._classify(responses.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.weights.T) * (features > 0)
        argmax_spans = spans[responses.argmax(axis=0), rows[:, None]]
        d_embeddings = np.zeros_like(self.embeddings)
        np.add.at(
            d_embeddings,
            argmax_spans,
            np.einsum("bf,kef->bfke", d_pooled, self.filters),
        )
        d_filters = np.einsum("bf,bfke->kef", d_pooled, self.embeddings[argmax_spans])
        return ByteNetwork(
            d_embeddings,
            d_filters,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _spans(self, windows: np.ndarray) -> np.ndarray:
        """Return the bytes in each receptive field, indexed by position and window."""
        return sliding_window_view(windows.T, len(self.filters), axis=0)

    def _responses(self, spans: np.ndarray) -> np.ndarray:
        kernel = self.filters.reshape(-1, self.filters.shape[-1])
        return (
            self.embeddings.take(spans, axis=0).reshape(-1, len(kernel)) @ kernel
        ).reshape(*spans.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = features @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def to_byte_windows(texts: Sequence[bytes]) -> np.ndarray:
    """Split ``texts`` into rows of ``WINDOW_BYTES`` bytes. Each text starts a new row, and its last row is padded."""
    padded = b"".join(text + _PADDING * (-len(text) % WINDOW_BYTES) for text in texts)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


def train_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    widths: Sequence[int],
    filters_per_width: int,
    steps: int,
) -> ByteNetwork:
    """Train a network with Adam on random crops of the non-empty ``texts``. Short crops help it handle short texts."""
    rng = np.random.default_rng(0)
    filter_mask = (
        np.arange(max(widths))[:, None] < np.repeat(widths, filters_per_width)
    )[:, None, :]
    n_filters = filter_mask.shape[-1]
    n_classes = labels.max() + 1
    initial_params = (
        rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 0.2, (max(widths), _EMBEDDING_SIZE, n_filters)) * filter_mask,
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, n_classes)),
        np.zeros(n_classes),
    )
    network = ByteNetwork(*[param.astype(np.float32) for param in initial_params])
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )

    def random_crop(text: bytes) -> bytes:
        length = min(len(text), WINDOW_BYTES, rng.integers(4, 2 * WINDOW_BYTES))
        return text[rng.integers(len(text) - length + 1) :][:length]

    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=2 * _WINDOWS_PER_BATCH)
        gradients = network.gradients(
            to_byte_windows([random_crop(texts[index]) for index in batch]),
            labels[batch],
        )
        gradients = gradients._replace(filters=gradients.filters * filter_mask)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
