"""Variable-length rows stored as flat NumPy arrays for vectorised batch processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target slice size. Limits memory use, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(
        cls, array: pa.Array, dtype: np.dtype = np.dtype(np.uint8)
    ) -> RaggedArray:
        """Read the bytes of an Arrow string or binary array as ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, array.offset * 8
        )
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        return cls(data.view(dtype), (offsets - offsets[0]) // dtype.itemsize)

    @classmethod
    def stack(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        value_indices = np.repeat(starts - offsets[:-1], lengths)
        value_indices += np.arange(offsets[-1])
        return RaggedArray(self.values[value_indices], offsets)

    def filter(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(
            self.values[mask.repeat(self.lengths)], self.lengths[mask]
        )

    def append_to_rows(self, value: int) -> RaggedArray:
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row, without copying the data."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each smaller than ``target_size`` excluding its last row."""
    bins = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(bins, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group texts into contiguous slices of roughly ``target_bytes``, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal keys."""
    positions = np.arange(len(keys))
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return positions - np.maximum.accumulate(positions * is_run_start)
