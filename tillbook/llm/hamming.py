"""Encode vectors as binary codes and search them with multi-index hashing (Norouzi et al., 2012).

A code is split into ``m`` substrings, each with its own hash table. Two codes within Hamming distance
``m * q + a`` differ by at most ``q`` in one of the first ``a + 1`` substrings or by at most ``q - 1`` in one of the
others, by the pigeonhole principle. Probing each table to that radius finds every code within the distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import RaggedArray

SUBSTRING = np.dtype("<u2")

_ROTATION_STEPS = 20


@dataclass(frozen=True)
class BinaryCoder:
    """Binary encoder for unit vectors. Each bit records the vector's side of a hyperplane through ``centre``."""

    centre: np.ndarray
    rotation: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        num_substrings: int,
        substring_bits: int,
        seed: int = 0,
    ) -> BinaryCoder:
        """Fit by iterative quantisation (Gong and Lazebnik, 2011), rotating the sample towards hypercube vertices."""
        if not 1 <= substring_bits <= 8 * SUBSTRING.itemsize:
            raise ValueError("a substring has from 1 to 16 bits")
        centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        centred = unit_vectors - centre
        shape = (len(centre), num_substrings * substring_bits)
        rotation = _nearest_rotation(np.random.default_rng(seed).normal(size=shape))
        # A sample that does not span the space would leave most of the rotation undetermined.
        for _ in range(_ROTATION_STEPS if len(unit_vectors) > len(centre) else 0):
            rotation = _nearest_rotation(
                centred.T @ np.sign(centred @ rotation) + rotation
            )
        return cls(centre, rotation, substring_bits)

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    @property
    def substrings(self) -> int:
        return self.bits // self.substring_bits

    def centred(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors[:, : len(self.centre)] - self.centre

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one row of substrings."""
        signs = (self.centred(unit_vectors) @ self.rotation > 0).reshape(
            -1, self.substrings, self.substring_bits
        )
        return (signs @ (1 << np.arange(self.substring_bits))).astype(SUBSTRING)


class SubstringTables:
    """One hash table per substring position, mapping each substring value to the rows that have it."""

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self._codes = codes
        num_buckets = 2**substring_bits
        self._tables = [
            RaggedArray.of_lengths(
                np.argsort(column, kind="stable"),
                np.bincount(column, minlength=num_buckets),
            )
            for column in codes.T
        ]
        bit_counts = np.bitwise_count(np.arange(num_buckets))
        hamming_balls = [
            np.flatnonzero(bit_counts < limit) for limit in range(substring_bits + 2)
        ]
        # Row ``r + 1`` holds every mask that flips at most ``r`` bits.
        self._masks = RaggedArray.of_lengths(
            np.concatenate(hamming_balls), [len(ball) for ball in hamming_balls]
        )

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and distance of every stored code within each query's Hamming radius."""
        is_candidate = np.zeros(len(queries) * len(self._codes), bool)
        for position, table in enumerate(self._tables):
            masks = self._masks.take(
                ((radii - position) // len(self._tables) + 1).clip(
                    0, len(self._masks) - 1
                )
            )
            hits = table.take(
                np.repeat(queries[:, position], masks.lengths) ^ masks.values
            )
            hits_per_query = np.diff(hits.offsets[masks.offsets])
            is_candidate[
                np.repeat(np.arange(len(queries)) * len(self._codes), hits_per_query)
                + hits.values
            ] = True
        query_indices, row_indices = np.nonzero(
            is_candidate.reshape(len(queries), len(self._codes))
        )
        differing_bits = queries.take(query_indices, axis=0) ^ self._codes.take(
            row_indices, axis=0
        )
        distances = sum(
            np.bitwise_count(differing_bits).T, np.zeros(len(row_indices), np.int16)
        )
        within_radius = distances <= radii[query_indices]
        return (
            query_indices[within_radius],
            row_indices[within_radius],
            distances[within_radius],
        )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
