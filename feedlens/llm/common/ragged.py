"""Ragged arrays: variable-length rows stored in one flat array for vectorized numpy operations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa

_Sliceable = TypeVar("_Sliceable", np.ndarray, pa.RecordBatch)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(n)` for each n in `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def iter_chunks(rows: _Sliceable, size: int) -> Iterator[_Sliceable]:
    """Yield consecutive views of up to `size` rows. A `size` below 1 is treated as 1."""
    size = max(size, 1)
    return (rows[start : start + size] for start in range(0, len(rows), size))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start of each run of equal rows in equal-length columns, then the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """Row i is `values[offsets[i]:offsets[i + 1]]`. The offsets are 64-bit and span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> Self:
        values = np.concatenate(
            [np.empty(0, dtype), *(np.asarray(row, dtype) for row in rows)]
        )
        return cls(values, lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def of_pairs(cls, row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> Self:
        """Group values by row index, sorted and deduplicated. Values must be in [0, 2**31)."""
        pairs = np.sort(row_indices.astype(np.int64) << 32 | values)
        pairs = pairs[run_offsets(pairs)[:-1]]
        return cls(
            pairs.astype(np.int32), np.searchsorted(pairs, np.arange(n_rows + 1) << 32)
        )

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: type | np.dtype = np.uint8) -> Self:
        """Create a zero-copy `dtype` view of a string or binary array that has no nulls."""
        if not len(array):
            return cls.of_rows([], dtype)
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array) -> Self:
        """Convert an Arrow array of numeric lists, treating null lists as empty."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return Ragged.of_binary(self.to_binary().take(row_indices), self.values.dtype)

    def replace_rows(self, row_indices: np.ndarray, replacements: "Ragged") -> "Ragged":
        """Return a copy with the rows at `row_indices` set to `replacements`."""
        source_indices = np.arange(len(self))
        source_indices[row_indices] = len(self) + np.arange(len(replacements))
        combined = pa.concat_arrays([self.to_binary(), replacements.to_binary()])
        return Ragged.of_binary(combined.take(source_indices), self.values.dtype)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value v with the values of `lookup[v]`, flattened within each row."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def to_strings(self) -> pa.Array:
        """Decode rows of UTF-8 bytes to strings. Invalid UTF-8 raises `pyarrow.ArrowInvalid`."""
        return self.to_binary().cast(pa.string())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
