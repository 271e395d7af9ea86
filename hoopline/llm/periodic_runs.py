"""Detects periodic repetition in text using seed-and-extend self-alignment.

A *run* is a maximal span of words with a smallest *period*: words one period apart are equal, and
the pattern cannot be extended in either direction. A run therefore matches itself along the
diagonal whose lag equals its period, over its length minus one period.

1. Seed. Periods are processed in bands. A document's k-grams are indexed, where k is the minimum
   self-overlap guaranteed for a run in the band. Two occurrences of a k-gram form a seed.
2. Extend. Seeds are processed left to right and extended to the first mismatch. The furthest
   position covered at each lag is tracked to skip seeds that an earlier extension has passed.

A band ends at period k, so a k-gram in a run contains a full period and cannot recur any sooner.
Only consecutive occurrences need to be paired, so a text of one repeated word costs no more than
any other. Bands triple in size, and only k-grams that still recur are kept for the next band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hoopline.llm import arrays
from hoopline.llm.corpus import Corpus, exclude_columns, get_texts
from hoopline.llm.words import Words

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN_FIELDS = ["start", "length", "period"]
_RESULT = (
    "doc_id long, text string, n_words long, n_removed long,"
    " runs array<struct<start: long, length: long, period: long>>"
)


def collapse_runs(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Collapse runs of at least `min_words` words and `min_repeats` periods to their first period.

    Returns each document's remaining `text`, original `n_words`, `n_removed`, and all `runs` sorted
    by start, then period. Runs may overlap or nest. A word is removed, along with its preceding
    whitespace, if it falls after the first period of any run containing it.

    The `carry` columns are passed through to avoid joining them back later. Any whose name collides
    with an output column is omitted.

    Word comparison is exact and case-sensitive. Null or empty text produces an empty string with no
    runs. See `corpus` for other edge cases.
    """
    if min_repeats < 3:
        raise ValueError("A run needs at least three periods")
    result_schema = StructType.fromDDL(_RESULT)
    corpus = Corpus.of(documents, *exclude_columns(carry, taken=result_schema.names))
    passthrough_fields = corpus.rows.schema.fields[2:]

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        collapsed = _collapse_batch(batch, min_words, min_repeats)
        for field in passthrough_fields:
            collapsed = collapsed.append_column(field.name, batch[field.name])
        return collapsed

    return corpus.map_batches(
        process_batch, StructType([*result_schema, *passthrough_fields]).toNullable()
    )


def find_runs(
    symbols: np.ndarray, bounds: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return a (position, length, period) row per run in the sequences delimited by `bounds`."""

    def min_run_length(period: int) -> int:
        return max(min_words, min_repeats * period)

    kgrams, runs, min_period = _RecurringGrams(symbols, bounds), [], 1
    while len(kgrams.positions) and min_run_length(min_period) <= np.diff(bounds).max():
        overlap = min(
            min_run_length(q) - q
            for q in range(min_period, max(min_period, min_words) + 1)
        )
        kgrams.widen(overlap)
        positions, lags = kgrams.seeds(min_period, overlap)
        sequence_ends = bounds[np.searchsorted(bounds, positions, "right")]
        candidates = _extend_seeds(symbols, positions, lags, sequence_ends)
        runs += [run for run in candidates if run[1] >= min_run_length(run[2])]
        min_period = overlap + 1
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64).reshape(
        -1, 3
    )


class _RecurringGrams:
    """Index of the start `positions` of k-grams that occur more than once in the same sequence."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        self._width, self._size = 1, len(symbols)
        self._index(np.arange(self._size), arrays.owners(bounds) * self._size + symbols)

    def widen(self, width: int) -> None:
        """Grow k to `width`, keying each k-gram by the ids of two shorter ones that cover it."""
        while self._width < width:
            step = min(self._width, width - self._width)
            starts = self.positions[self._numbers[self.positions + step] >= 0]
            self._index(
                starts,
                self._numbers[starts] * self._size + self._numbers[starts + step],
            )
            self._width += step

    def seeds(self, min_lag: int, max_lag: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions and lags of k-grams that next occur within the lag range."""
        positions = self._by_gram[:-1]
        next_positions = self._by_gram[1:]
        lags = next_positions - positions
        is_same_kgram = self._numbers[positions] == self._numbers[next_positions]
        seed_indices = np.flatnonzero(
            is_same_kgram & (lags >= min_lag) & (lags <= max_lag)
        )
        seed_indices = seed_indices[np.argsort(positions[seed_indices])]
        return positions[seed_indices], lags[seed_indices]

    def _index(self, positions: np.ndarray, keys: np.ndarray) -> None:
        # Mixing is bijective and is only needed to use the faster hash sort.
        sort_order = arrays.argsort_hashes(arrays.mix64(keys.view(np.uint64)))
        group_bounds = arrays.run_offsets(keys[sort_order])
        kgram_ids = arrays.owners(group_bounds)
        is_repeated = (np.diff(group_bounds) > 1)[kgram_ids]
        self._by_gram = positions[sort_order[is_repeated]]
        self._numbers = np.full(self._size + 1, -1)
        self._numbers[self._by_gram] = kgram_ids[is_repeated]
        self.positions = np.flatnonzero(self._numbers >= 0)


def _extend_seeds(
    symbols: np.ndarray,
    positions: np.ndarray,
    lags: np.ndarray,
    sequence_ends: np.ndarray,
) -> Iterator[tuple[int, int, int]]:
    """Yield the extended span of each seed that is not already covered. The first word of a span
    is itself a seed, so extending to the right is sufficient."""
    match_end_by_lag: dict[int, int] = {}
    for position, lag, end in zip(positions.data, lags.data, sequence_ends.data):
        if position >= match_end_by_lag.get(lag, 0):
            suffix = symbols[position:end]
            match_length = _common_length(suffix[:-lag], suffix[lag:])
            match_end_by_lag[lag] = position + match_length
            yield position, match_length + lag, lag


def _common_length(one: np.ndarray, other: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, in time linear in the result."""
    offset = 0
    while offset < len(one):
        chunk = slice(offset, 2 * offset + 64)
        mismatches = np.flatnonzero(one[chunk] != other[chunk])
        if len(mismatches):
            return offset + int(mismatches[0])
        offset = chunk.stop
    return len(one)


def _collapse_batch(
    batch: pa.RecordBatch, min_words: int, min_repeats: int
) -> pa.RecordBatch:
    words = Words(get_texts(batch))
    symbols, _ = words.numbered()
    run_starts, lengths, periods = find_runs(
        symbols, words.bounds, min_words, min_repeats
    ).T
    run_bounds = np.searchsorted(run_starts, words.bounds)
    relative_starts = run_starts - words.bounds[arrays.owners(run_bounds)]
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)

    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(coverage_deltas, run_starts + periods, 1)
    np.add.at(coverage_deltas, run_starts + lengths, -1)
    removed_indices = np.flatnonzero(np.cumsum(coverage_deltas))
    removed_bounds = np.searchsorted(removed_indices, words.bounds)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": _texts_without(words, removed_indices, removed_bounds),
            "n_words": words.counts,
            "n_removed": np.diff(removed_bounds),
            "runs": arrays.to_list_array(runs, run_bounds),
        }
    )


def _texts_without(
    words: Words, removed_indices: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Rebuild the texts without the words at `removed_indices`.

    A text's first word is never removed, so each deletion starts at the end of the previous word.
    """
    removed_sizes = words.ends[removed_indices] - words.ends[removed_indices - 1]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.ranges(words.ends[removed_indices - 1], removed_sizes)] = False
    keep_mask[words.byte_bounds[1:] - 1] = False
    lengths = np.diff(words.byte_bounds) - 1 - arrays.sums(removed_sizes, bounds)
    return arrays.to_binary(
        words.data[keep_mask], arrays.lengths_to_offsets(lengths)
    ).view(pa.string())
