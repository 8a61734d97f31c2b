"""Vectorized array operations for processing a batch of documents within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Offset between documents, giving each a disjoint range in a shared position space.
LANE_STRIDE = 1 << 32


class Ragged(NamedTuple):
    """A flattened ragged array, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> "Ragged":
        """Unpack a binary or string column into rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Build a ragged array from the rows of a 2D array."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def to_binary(self) -> pa.Array:
        """Pack each row into one Arrow binary value."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Extract slices of the flat values as the rows of a new ragged array."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index."""
        return self.cut(self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows])

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        """Return the selected rows as a 2D array. They must have equal lengths."""
        return self.take(rows).values.reshape(len(rows), -1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat positions to row indices and offsets within those rows."""
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        return rows, positions - self.offsets[rows]

    def sums(self) -> np.ndarray:
        """Sum the integers in each row. Unsigned sums wrap on overflow."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        unique_indices = np.flatnonzero(run_starts(self.owners, values))
        return Ragged(
            values[unique_indices], np.searchsorted(unique_indices, self.offsets)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return prefix sums starting at 0: each row's start offset, then the total length."""
    totals = np.cumsum(lengths)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code per row, shared by equal rows, and a representative index per code."""
    order = np.lexsort(columns[::-1])
    starts = run_starts(*(column[order] for column in columns))
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(starts) - 1
    return codes, order[starts]


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers for the universal multiply-shift hash family."""
    return np.random.PCG64(seed).random_raw(count) | np.uint64(1)


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range. A padding value must follow the last range.

    Ranges are mostly ascending, so reversing them avoids reducing over the gaps between them.
    """
    bounds = np.column_stack([starts, ends])[::-1].ravel()
    return np.minimum.reduceat(values, bounds)[-2::-2]


def covered_intervals(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | int = 1, depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges where the weights of half-open intervals sum to at least ``depth``.

    The defaults compute the union. Give an interval a large negative weight to subtract it.
    """
    weights = np.broadcast_to(weights, starts.shape)
    points = np.concatenate([starts, ends])
    order = np.argsort(points)
    points = points[order]
    coverage = np.cumsum(np.concatenate([weights, -weights])[order])
    is_run_end = np.roll(run_starts(points), -1)
    bounds = points[is_run_end][np.diff(coverage[is_run_end] >= depth, prepend=False)]
    return bounds[::2], bounds[1::2]


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum node ID in its connected component.

    Node IDs range from 0 to ``num_nodes - 1``.
    """
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
