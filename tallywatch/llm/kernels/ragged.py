"""Ragged arrays (variable-length rows in one flat array) and related indexing utilities."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype=np.uint8) -> "Ragged":
        """View a string or binary array as rows of ``dtype``. The input must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), as_signed(self.values)
        )

    def to_bytes(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets * (values.nbytes // max(len(values), 1))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.reshape(-1))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.arange(len(self)).repeat(self.sizes)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return concat_ranges(0, self.sizes)

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum each row. If given, ``values`` is summed instead and must have the same layout."""
        is_nonempty = self.sizes > 0
        sums = np.add.reduceat(
            self.values if values is None else values, self.offsets[:-1][is_nonempty]
        )
        totals = np.zeros(len(self), sums.dtype)
        totals[is_nonempty] = sums
        return totals

    def part(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> "Ragged":
        sizes = self.sizes[rows]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[rows], sizes)], sizes
        )

    def heads(self, sizes: np.ndarray) -> "Ragged":
        """Return the first ``sizes[i]`` values of each row ``i``."""
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[:-1], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_run_start = changes(sorted_rows.values)
        is_run_start[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_run_start)


def as_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret uint64 hashes as int64 (Spark's ``bigint``); return other arrays unchanged."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    sizes.cumsum(out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = (starts - offsets[:-1]).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def batches_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``; oversized items are yielded alone."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge connected components along edges ``a``-``b``; each root is its component's minimum node."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
