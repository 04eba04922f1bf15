"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Register ``i`` of a set is ``floor(1 - log_b(x))``, where ``x`` is the minimum of its elements' ``i``-th
exponentially distributed hash values. Register values therefore represent exponentially spaced minima, truncated
to 16 bits, and the sketch of a union is the element-wise maximum.
"""

from __future__ import annotations

from functools import reduce

import numpy as np

REGISTER = np.dtype("<u2")
# With a base this close to 1, the register collision probability for disjoint sets is at most 1 in 4,000.
BASE, RATE = 1.001, 20.0
# A log-likelihood ratio of 14 is 5.3 standard deviations: about one in 10^7 pairs at the threshold is rejected.
_REJECTION_LOG_RATIO = 14.0
_ELEMENT_BATCH_SIZE = 1024
_SEARCH_STEPS = 24


class SetSketcher:
    """Builds sketches from sets of well-mixed 64-bit hashes."""

    def __init__(self, registers: int, seed: int = 0):
        self._multipliers = (
            np.random.default_rng(seed).integers(0, 2**32, (registers, 1), np.uint32)
            | 1
        )

    def sketch(self, elements: np.ndarray) -> np.ndarray:
        """Return the set's registers, which are all 0 for an empty set."""
        starts = range(0, len(elements), _ELEMENT_BATCH_SIZE)
        partial_sketches = (
            self._sketch_part(elements[start : start + _ELEMENT_BATCH_SIZE])
            for start in starts
        )
        return reduce(
            merge, partial_sketches, np.zeros(len(self._multipliers), REGISTER)
        )

    def _sketch_part(self, elements: np.ndarray) -> np.ndarray:
        hashes = self._multipliers * elements.astype(np.uint32)
        hashes += (elements >> 32).astype(np.uint32)
        # The uniform-to-exponential transform preserves order, so it only needs to be applied to the minima.
        minima = -np.log1p((hashes.min(axis=1) + 0.5) / -(2.0**32)) / RATE
        return (
            (1 - np.log(minima) / np.log(BASE))
            .clip(0, np.iinfo(REGISTER).max)
            .astype(REGISTER)
        )


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


class JointEstimate:
    """A likelihood model of Jaccard similarity for pairs of sketches (one per row) with known set sizes.

    It depends on how many registers of the first sketch are greater than, less than and equal to the second's.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._counts = np.stack(
            [(first > second).sum(1), (first < second).sum(1), (first == second).sum(1)]
        )
        self._shares = np.stack([first_sizes, second_sizes]) / (
            first_sizes + second_sizes
        )
        self._ceiling = np.minimum(first_sizes, second_sizes) / np.maximum(
            first_sizes, second_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive = np.maximum(self._shares - self._shares[::-1] * similarity, 0)
        p_greater, p_less = -np.log1p(-exclusive * (BASE - 1) / BASE) / np.log(BASE)
        probabilities = np.stack([p_greater, p_less, 1 - p_greater - p_less])
        return (
            self._counts * np.log(np.maximum(probabilities, np.finfo(float).tiny))
        ).sum(axis=0)

    def most_likely(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search, as the log-likelihood is concave."""
        low = np.zeros_like(self._ceiling)
        high = self._ceiling
        for _ in range(_SEARCH_STEPS):
            third = (high - low) / 3
            is_increasing = self.log_likelihood(low + third) < self.log_likelihood(
                high - third
            )
            low = np.where(is_increasing, low + third, low)
            high = np.where(is_increasing, high, high - third)
        return (low + high) / 2

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False only for pairs whose sizes or sketches rule out a similarity of at least ``threshold``."""
        estimate = self.most_likely()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.maximum(estimate, threshold)
        )
        return (self._ceiling >= threshold) & (log_ratio < _REJECTION_LOG_RATIO)
