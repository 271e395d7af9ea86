"""NumPy and Arrow helpers for vectorised processing of document batches.

A ragged array is stored as flat values plus *offsets*: segment `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of uniformly distributed unsigned integers.

    NumPy's `sort` is much faster than `argsort`, so the index is packed into the low bits of each
    hash. A cheap second sort then orders the few hashes whose high bits are equal.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    left_aligned = hashes.astype(np.uint64, copy=False) << (64 - 8 * hashes.itemsize)
    packed = (left_aligned & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


class HashGroups:
    """Group an array of hashes by value. `hashes` holds the distinct values in ascending order."""

    def __init__(self, hashes: np.ndarray):
        self._order = argsort_hashes(hashes)
        sorted_hashes = hashes[self._order]
        self._bounds = run_offsets(sorted_hashes)
        self.hashes = sorted_hashes[self._bounds[:-1]]

    @property
    def firsts(self) -> np.ndarray:
        """The index of each group's first element in the input array."""
        return self._order[self._bounds[:-1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self._bounds)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate `values` by group along the last axis."""
        return ufunc.reduceat(
            values.take(self._order, axis=-1), self._bounds[:-1], axis=-1
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its elements, in input order."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.sizes)
        return result


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_weight`. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment as binary, which Spark transfers much faster than a numeric array."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into flat values and offsets."""
    column = combine_chunks(column).cast(pa.binary())
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_objects(column: pa.Array) -> list:
    """Convert a string or binary column to a list, several times faster than `to_pylist`."""
    return column.to_numpy(zero_copy_only=False).tolist()
