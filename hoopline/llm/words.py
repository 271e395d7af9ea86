"""Split batches of text into words and compute 64-bit word and n-gram hashes."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hoopline.llm import arrays

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

# Hashing is vectorized for words up to this many bytes. Longer words are hashed individually.
_SHORT_WORD_BYTES = 64


def generate_hash_key() -> str:
    """Generate a random hash key for `Words`."""
    return secrets.token_urlsafe(12)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, LF, vertical tab, form feed and CR."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x04)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a fast 64-bit hash of each `data[start:end]`.

    Spans must be non-empty. The hash is not resistant to crafted collisions.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts

    def read_chunks(spans: np.ndarray | slice, offset: int) -> np.ndarray:
        mask = _LOW_BYTE_MASKS.take(lengths[spans] - offset, mode="clip")
        return uint64_view[starts[spans] + offset] & mask

    seeds = lengths.view(np.uint64) * np.uint64(_GOLDEN_RATIO)
    hashes = arrays.mix64(seeds ^ read_chunks(slice(None), 0))
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[remaining] = arrays.mix64(
            hashes[remaining] ^ read_chunks(remaining, offset)
        )
        remaining = remaining[lengths[remaining] > offset + 8]
    for span in remaining:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class Words:
    """A batch of texts split into words on delimiter bytes (ASCII whitespace by default).

    `data` holds the texts, each followed by a space, and `byte_bounds` holds their byte offsets.
    Word `i` is `data[starts[i]:ends[i]]`, and `bounds` holds the word offsets of each text.

    If `secret` is given, words are hashed with SipHash under that key to prevent crafted
    collisions. Operators that require exact results pass one.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space,
        secret: str | None = None,
    ):
        self._secret = secret
        padded_texts = pc.binary_join_element_wise(texts, "", " ")
        self.data, self.byte_bounds = arrays.from_binary(padded_texts, np.uint8)
        self._gaps = is_delimiter(self.data)
        boundaries = np.flatnonzero(np.diff(self._gaps, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return arrays.owners(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        if self._secret is None:
            return hash_spans(self.data, self.starts, self.ends)
        indices, dictionary = self.numbered()
        unique_words = dictionary.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(
            unique_words, hash_key=self._secret, categorize=False
        )[indices]

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words by exact match and return the indices and the dictionary."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        encoded = arrays.to_binary(self.data[~self._gaps], offsets).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it."""
        keep_mask = ~self._gaps
        offsets = arrays.lengths_to_offsets(self.ends - self.starts + 1)
        keep_mask[self.ends] = True
        normalized = self.data[keep_mask]
        normalized[offsets[1:] - 1] = ord(" ")
        return normalized.tobytes(), offsets

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return arrays.ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def run_hashes(
        self, starts: np.ndarray, widths: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Compute rolling polynomial hashes of the n-grams of `widths` words at `starts`.

        The cost per n-gram is independent of its width. Each `seed` gives an unrelated hash.
        """
        base = _GOLDEN_RATIO * (8 * seed + 1) % 2**64
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(base), out=prefix_sums[1:])
        inverse_powers = self._powers(pow(base, -1, 2**64))
        return arrays.mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every shingle of `width` words.

        A text with fewer words forms a single shingle, unless it has no words.
        """
        if width == 1:
            return self.hashes, self.owners
        widths = np.minimum(self.counts, width)
        starts = arrays.ranges(self.bounds[:-1], self.counts - widths + (widths > 0))
        text_indices = self.owners[starts]
        return self.run_hashes(starts, widths[text_indices]), text_indices

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any window of `width` words at `starts`."""
        deltas = np.zeros(len(self) + 1, np.int32)
        deltas[starts] = 1
        deltas[starts + width] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self), base, np.uint64))
