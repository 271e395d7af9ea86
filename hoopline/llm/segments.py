"""Memoizes an expensive function per distinct word instead of running it on whole texts.

A tokenizer processes the spans between certain boundaries independently. Texts are split at those
boundaries into *segments*, usually a word with its leading space, and most segments are cache hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopline.llm import arrays
from hoopline.llm.words import hash_spans

# A worker clears its cache when it exceeds this size, which fits over a million words.
CAPACITY_BYTES = 48 << 20
_SLOT_BITS = 22

# Cache misses are computed in batches of this size because the results are large objects.
_PORTION = 256


class SegmentCache:
    """Maps each text to the concatenated results of `compute` over its segments.

    The cache is direct-mapped: a segment hashes to one slot, which points to the last segment
    stored there. Keys are compared in full, so a collision costs time but never affects results.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]]):
        self._compute = compute
        self._forget()

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.Array:
        """Return the concatenated segment results for each text.

        `offsets` delimits the texts in `data`; `split_mask[i]` allows a split after byte `i`.
        """
        results, indices, offsets = self.distinct(data, offsets, split_mask)
        result_data, result_offsets = arrays.from_binary(
            results.take(indices), np.uint8
        )
        return arrays.to_binary(result_data, result_offsets[offsets])

    def distinct(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return one result per distinct segment, each segment's result index, and text offsets."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = arrays.to_binary(data, boundaries).dictionary_encode()
        results = self._look_up(segments.dictionary)
        return (
            results,
            segments.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        if self._segments.nbytes + self._results.nbytes > CAPACITY_BYTES:
            self._forget()
        data, offsets = arrays.from_binary(segments, np.uint8)
        slots = (hash_spans(data, offsets[:-1], offsets[1:]) >> 64 - _SLOT_BITS).view(
            np.int64
        )
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._segments.take(entries), segments))

        uncached = segments.take(misses)
        batches = map(
            list, batched(arrays.to_objects(uncached.view(pa.string())), _PORTION)
        )
        results = pa.array(
            list(chain.from_iterable(map(self._compute, batches))), pa.binary()
        )
        self._segments.extend(uncached)
        entries[misses] = self._slots[slots[misses]] = self._results.extend(results)
        return self._results.take(entries)

    def _forget(self) -> None:
        """Clear the cache. Unused slots point to entry 0, which is empty and so never matches."""
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._segments, self._results = _ByteStringBuffer(), _ByteStringBuffer()


class _ByteStringBuffer:
    """An append-only list of byte strings in Arrow's layout, initialized with one empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, strings: pa.Array) -> np.ndarray:
        """Append `strings` and return their indices."""
        data, offsets = arrays.from_binary(strings, np.uint8)
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        self._data += data.tobytes()
        return np.arange(len(self) - len(strings), len(self))

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)
