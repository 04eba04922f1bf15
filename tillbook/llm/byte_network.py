"""A small convolutional neural network over byte windows, implemented in NumPy.

Filters of several widths are convolved over the one-hot encoded bytes of a window, followed by global max
pooling, a ReLU and a softmax layer that outputs class probabilities. Windows are padded with byte 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_TRAINING_BATCH_SIZE = 128
_LEARNING_RATE = 0.03
_LABEL_SMOOTHING = 0.02
# Sized so that a batch's activations at one position fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. ``filters[tap, byte, filter]`` is 0 beyond a filter's width; the number of taps is even."""

    filters: np.ndarray
    filter_bias: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        num_classes: int,
        widths: Sequence[int],
        steps: int,
        seed: int = 0,
    ) -> ByteNetwork:
        """Train a network with one filter per entry of ``widths``, using Adam and class-balanced sampling."""
        rng = np.random.default_rng(seed)
        num_taps = max(widths) + max(widths) % 2
        width_mask = (np.arange(num_taps)[:, None, None] < np.array(widths)).astype(
            np.float32
        )
        network = cls(
            0.1
            * rng.standard_normal((num_taps, 256, len(widths)), np.float32)
            * width_mask,
            np.zeros(len(widths), np.float32),
            0.1 * rng.standard_normal((len(widths), num_classes), np.float32),
            np.zeros(num_classes, np.float32),
        )
        weights = (
            network.filters,
            network.filter_bias,
            network.class_weights,
            network.class_bias,
        )
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (steps, _TRAINING_BATCH_SIZE),
            p=sample_weights / sample_weights.sum(),
        )
        for step, batch in enumerate(batches, 1):
            # Randomly truncate about half of the windows to simulate the partial window at the end of a text.
            lengths = rng.integers(num_taps, 2 * windows.shape[1], (len(batch), 1))
            gradients = network.gradients(
                windows[batch] * (np.arange(windows.shape[1]) < lengths), labels[batch]
            )
            gradients[0] *= width_mask
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            pooled[start : start + _INFERENCE_BATCH_SIZE] = self._pool(
                windows[start : start + _INFERENCE_BATCH_SIZE]
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of the four weight arrays."""
        num_taps, _, num_filters = self.filters.shape
        padded = np.pad(windows, ((0, 0), (0, num_taps)))
        activations = sum(
            self.filters[tap][padded[:, tap : tap + windows.shape[1]]]
            for tap in range(num_taps)
        )
        features, d_logits = self._classify(activations.max(axis=1))
        d_logits -= _LABEL_SMOOTHING / d_logits.shape[1]
        d_logits[np.arange(len(labels)), labels] -= 1 - _LABEL_SMOOTHING
        d_logits /= len(labels)
        d_pooled = d_logits @ self.class_weights.T * (features > 0)
        # Max pooling backpropagates only to the bytes each filter covers at its argmax position.
        d_filters = np.zeros_like(self.filters)
        argmax = activations.argmax(axis=1)
        for tap in range(num_taps):
            np.add.at(
                d_filters[tap],
                (
                    np.take_along_axis(padded, argmax + tap, axis=1),
                    np.arange(num_filters),
                ),
                d_pooled,
            )
        return [
            d_filters,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    @cached_property
    def _pair_tables(self) -> np.ndarray:
        """Precomputed activations of each pair of adjacent taps for every byte pair, which halves the lookups."""
        tables = self.filters[0::2, :, None, :] + self.filters[1::2, None, :, :]
        return tables.reshape(len(tables), 256 * 256, -1)

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        bytes_by_position = np.pad(windows, ((0, 0), (0, len(self.filters)))).T.astype(
            np.intp, order="C"
        )
        byte_pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
        first_table, *remaining_tables = self._pair_tables
        pooled = np.full((len(windows), len(self.filter_bias)), -np.inf, np.float32)
        for position in range(windows.shape[1]):
            activations = first_table.take(byte_pairs[position], axis=0)
            for index, table in enumerate(remaining_tables, 1):
                activations += table.take(byte_pairs[position + 2 * index], axis=0)
            np.maximum(pooled, activations, out=pooled)
        return pooled

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.class_weights + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
