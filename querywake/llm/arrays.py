"""Ragged arrays backed by flat NumPy arrays, for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """Build from a string or binary column, interpreting its bytes as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a numeric list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def from_rows(cls, rows: Iterable[Iterable[int]], dtype: DTypeLike) -> RaggedArray:
        values, bounds = [], [0]
        for row in rows:
            values += row
            bounds.append(len(values))
        return cls(np.array(values, dtype), np.array(bounds))

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def head(self, count: int) -> RaggedArray:
        return RaggedArray(self.values[: self.bounds[count]], self.bounds[: count + 1])

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        return RaggedArray(
            np.append(self.values, other.values),
            np.append(self.bounds, len(self.values) + other.bounds[1:]),
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.from_binary(
            self.to_binary().take(indices), self.values.dtype
        )

    def spell(self, indices: RaggedArray) -> RaggedArray:
        """For each row of ``indices``, look up the rows it references in this array and concatenate them."""
        gathered = self.take(indices.values)
        return RaggedArray(gathered.values, gathered.bounds[indices.bounds])

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which holds one integer per value."""
        return np.diff(lengths_to_offsets(weights)[self.bounds])

    def as_sets(self) -> RaggedArray:
        """Return a copy with each row deduplicated and sorted in ascending order."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.bounds[:-1][self.lengths > 0]] = True
        return sorted_rows.keep(is_first)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, from 0 to their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_arange(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return a ragged array whose row ``i`` is ``arange(starts[i], starts[i] + lengths[i])``."""
    bounds = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths), bounds
    )


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Return one row per slice of ``values``. Slices may overlap."""
    slices = [
        values[start:stop]
        for start, stop in zip(
            starts.tolist(), (starts + lengths).tolist(), strict=True
        )
    ]
    return RaggedArray(
        np.concatenate([values[:0], *slices]), lengths_to_offsets(lengths)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``sizes`` into consecutive slices that each sum to less than ``limit``, excluding their last element."""
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*batch_starts, len(sizes)]))


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index, and the dictionary of distinct values in order of first appearance."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_python_list(column: pa.Array) -> list:
    """Convert a string or binary column to a list. Several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, using the constants of the SplitMix64 generator."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
