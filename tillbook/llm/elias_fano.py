"""Elias-Fano encoding: stores ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of the values are bit-packed. The high bits are unary-coded in a bit vector whose ``i``-th set
bit is at position ``high(i) + i``. A rank directory counts the set bits before each block, so *select* can
find the ``i``-th set bit by reading a single block. This allows random access without decoding other values.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, low bits per value, block count of the unary bit vector.
_HEADER = struct.Struct("<IBI")
_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    ones_before: np.ndarray
    blocks: np.ndarray
    low_bits: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2^32 unsigned 64-bit integers."""
        values, count = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must be in ascending order")
        low_width = max(int(values.max(initial=0)) // max(count, 1), 1).bit_length() - 1
        set_positions = (values >> low_width).astype(np.int64) + np.arange(count)
        unary = np.zeros(
            (set_positions.max(initial=0) // _BLOCK_BITS + 1, _BLOCK_BITS), bool
        )
        unary.flat[set_positions] = True
        ones_before = np.searchsorted(
            set_positions, np.arange(len(unary)) * _BLOCK_BITS
        ).astype("<u4")
        low = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8), 1, bitorder="little"
        )[:, :low_width]
        blocks = np.packbits(unary, axis=1, bitorder="little")
        low_bits = np.packbits(low, bitorder="little")
        return cls(count, low_width, ones_before, blocks, low_bits)

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_width, num_blocks = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        directory, unary, low_bits = np.split(
            body, [4 * num_blocks, (4 + _BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count,
            low_width,
            directory.view("<u4"),
            unary.reshape(num_blocks, _BLOCK_BYTES),
            low_bits,
        )

    def to_bytes(self) -> bytes:
        parts = (self.ones_before, self.blocks, self.low_bits)
        return _HEADER.pack(self.count, self.low_width, len(self.blocks)) + b"".join(
            part.tobytes() for part in parts
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        high = (self._select(indices) - indices).astype(np.uint64)
        bit = indices[:, None] * self.low_width + np.arange(self.low_width)
        low = (self.low_bits[bit >> 3] >> (bit & 7) & 1).astype(np.uint64) << np.arange(
            self.low_width, dtype=np.uint64
        )
        return high << self.low_width | low.sum(axis=1, dtype=np.uint64)

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the ``i``-th set bit in the unary bit vector for each ``i`` in ``indices``."""
        block = np.searchsorted(self.ones_before, indices, side="right") - 1
        cumulative_ones = np.unpackbits(
            self.blocks[block], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        rank_in_block = (indices - self.ones_before[block]).astype(np.int16)
        return block * _BLOCK_BITS + (cumulative_ones > rank_in_block[:, None]).argmax(
            axis=1
        )
