"""Ragged arrays stored as flat values and offsets, for vectorized NumPy operations on a batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.core.arrays import flat, list_lengths


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from an Arrow list array. Nulls become empty rows."""
        return cls.of_sizes(flat(list_array), list_lengths(list_array))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray | pa.Array) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def at(self, positions: np.ndarray) -> RaggedArray:
        """Select values by ascending flat index. Rows that become empty are preserved."""
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask. Rows that become empty are preserved."""
        return self.at(np.flatnonzero(mask))

    def take(self, rows: np.ndarray | slice) -> RaggedArray:
        """Select rows in the given order."""
        sizes = self.sizes[rows]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.starts[rows], sizes)], sizes
        )

    def reduce(self, ufunc: np.ufunc = np.add, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with ``ufunc``. Empty rows reduce to 0."""
        is_nonempty = self.sizes > 0
        reduced = ufunc.reduceat(self.values, self.starts[is_nonempty], dtype=dtype)
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def sorted(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        offsets = self.offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        return self.holding(values)

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        sorted_rows = self.sorted()
        is_run_start = run_start_mask(sorted_rows.values)
        is_run_start[self.starts[self.sizes > 0]] = True
        positions = np.flatnonzero(is_run_start)
        return sorted_rows.at(positions), np.diff(positions, append=len(is_run_start))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def group_runs(values: np.ndarray) -> RaggedArray:
    """Group each run of consecutive equal values into one row."""
    return RaggedArray(
        values, np.append(np.flatnonzero(run_start_mask(values)), len(values))
    )


def batch_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most ``budget``; an oversized element gets its own."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
