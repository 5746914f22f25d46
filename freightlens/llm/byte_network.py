"""A small convolutional network (Kim, 2014) that classifies windows of bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
WIDEST = max(FILTER_WIDTHS)

_BATCH_WINDOWS = 64
# All filters share one weight matrix; rows beyond a filter's width are masked to zero.
_FILTER_MASK = np.arange(WIDEST).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


class ByteNetwork(NamedTuple):
    """CNN with byte embeddings, filters of several widths, max pooling and a softmax layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window (a row of ``WINDOW_BYTES`` bytes)."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._responses(_extract_patches(windows[batch])).max(
                axis=0
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches = _extract_patches(windows)
        rows = np.arange(len(windows))
        feature_maps = self._responses(patches)
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.classes.T * (features > 0)

        # Max pooling backpropagates only to the patch with the highest activation for each filter.
        max_patches = patches[feature_maps.argmax(axis=0), rows[:, None]]
        inputs = self.embeddings[max_patches].reshape(*grad_pooled.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return ByteNetwork(
            np.column_stack(
                [np.bincount(max_patches.ravel(), col, 256) for col in grad_inputs.T]
            ),
            np.einsum("wfi,wf->if", inputs, grad_pooled) * _FILTER_MASK,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.classes + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam, sampling every class with equal probability. Labels are zero-based."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    n_features = _FILTER_MASK.shape[1]
    initial_params = (
        rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
        np.zeros(n_features),
        rng.normal(0, 0.1, (n_features, len(class_counts))),
        np.zeros(len(class_counts)),
    )
    network = ByteNetwork(*(param.astype(np.float32) for param in initial_params))
    # Zero the embeddings of bytes unseen in training so they do not favour any class.
    network.embeddings[np.bincount(windows.ravel(), minlength=256) == 0] = 0
    moments1, moments2 = ([np.zeros_like(param) for param in network] for _ in range(2))

    sample_probs = 1 / (class_counts[labels] * np.count_nonzero(class_counts))
    batches = rng.choice(len(labels), (steps, _BATCH_WINDOWS), p=sample_probs)
    for step, batch in enumerate(batches, start=1):
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for param, grad, m, v in zip(
            network, gradients, moments1, moments2, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return sliding patches of ``WIDEST`` bytes, indexed by position and then by window."""
    return sliding_window_view(windows, WIDEST, axis=1).transpose(1, 0, 2)
