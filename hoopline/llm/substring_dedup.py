"""Remove passages that already occur in an earlier document, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half a window, so any duplicated window
contains at least one complete block of the earlier document.

1. Probe. The blocks form the index, and every block-sized n-gram of every document is looked up in
   it. When an n-gram matches a block other than itself, both count as a *hit*.
2. Extend. Each hit is extended to every full window that contains it and compared with the windows
   around the hit blocks. A match continues word by word as long as the next window first occurs at
   the next word of the same source document, which yields a maximal exact repeat of that source.

A passage shared by n documents has O(n^2) hit-block pairs. These are never materialized: identical
windows are aggregated to their first occurrence, which is all that later occurrences need.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hoopline.llm import arrays
from hoopline.llm.corpus import Corpus, exclude_columns, get_texts
from hoopline.llm.tally import BundledCorpus, NgramRequest, Aggregator
from hoopline.llm.words import Words, generate_hash_key

WINDOW_WORDS = 13

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " repeats array<struct<start: long, length: long, first_doc_id: long, first_start: long>>"
)
_NO_DOCUMENT = np.iinfo(np.int64).max

# A block has weight _BLOCK_WEIGHT and any other n-gram has weight 1, so a higher total means either
# a block plus another occurrence, or very many non-block n-grams. The latter is a false positive
# that, like a collision of these 32-bit keys, only costs an unnecessary extension.
_BLOCK_WEIGHT = 254
_PROBE_AGGREGATOR = Aggregator("probes", np.add, np.uint32, np.uint8)
_OCCURRENCE_DTYPE = np.dtype([("doc_id", np.int64), ("word", np.uint32)])


class _FirstOccurrenceAggregator(Aggregator):
    def combine(self, groups: arrays.HashGroups, values: np.ndarray) -> np.ndarray:
        earliest = np.empty(len(groups.hashes), _OCCURRENCE_DTYPE)
        earliest["doc_id"] = groups.reduce(self.operation, values["doc_id"])
        is_first_doc = values["doc_id"] == groups.spread(earliest["doc_id"])
        positions = np.where(is_first_doc, values["word"], np.iinfo(np.uint32).max)
        earliest["word"] = groups.reduce(self.operation, positions)
        return earliest


_EXTENSION_AGGREGATOR = _FirstOccurrenceAggregator(
    "extensions", np.minimum, np.uint64, _OCCURRENCE_DTYPE
)


def remove_duplicate_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a lower `doc_id`.

    Returns one row per document with the remaining `text`, the original `n_words`, `n_removed`,
    `repeats` and the passthrough columns in `carry`. Each repeat spans `length` words from word
    offset `start` and matches document `first_doc_id` at word offset `first_start`. Repeats from
    different sources may overlap. Windows are compared by case-sensitive keyed hashes, always
    against the original input. A word is removed with its trailing whitespace; all other text is
    unchanged.

    Repeats within a single document are kept. Null or empty text yields an empty string with zero
    words, and text shorter than the window is never modified. Result columns take precedence over
    passthrough columns of the same name. See `corpus` for other edge cases.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    carry = exclude_columns(carry, result_schema.names)
    corpus = Corpus.of(documents, *carry)
    bundles = BundledCorpus(corpus)
    make_deduplicator = partial(
        _BundleDeduplicator, window=window, secret=generate_hash_key()
    )
    hits_df = bundles.ask(
        _PROBE_AGGREGATOR, lambda bundle: make_deduplicator(bundle).probes()
    )
    matches_df = bundles.ask(
        _EXTENSION_AGGREGATOR,
        lambda bundle, responses: make_deduplicator(bundle).extensions(responses)[1],
        hits_df,
    )

    def deduplicate_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            make_deduplicator(bundle).cut(responses)
            | {name: bundle[name] for name in carry}
        )

    schema = StructType([*result_schema, *(corpus.rows.schema[name] for name in carry)])
    return bundles.apply(deduplicate_bundle, schema.toNullable(), hits_df, matches_df)


class _BundleDeduplicator:
    """Runs the probe, extension and removal steps for one bundle of documents."""

    def __init__(self, documents: pa.Table, window: int, secret: str):
        self.ids = documents["doc_id"].to_numpy()
        self.words = words = Words(get_texts(documents), secret=secret)
        self.window = window
        self.block = (window + 1) // 2
        self.starts = words.window_starts(self.block)
        self.is_block = (
            self.starts - words.bounds[words.owners[self.starts]]
        ) % self.block == 0

    def probes(self) -> NgramRequest:
        hashes = self.words.run_hashes(self.starts, self.block)
        return NgramRequest(hashes, hashes, np.where(self.is_block, _BLOCK_WEIGHT, 1))

    def extensions(self, responses: pa.Table) -> tuple[np.ndarray, NgramRequest]:
        """Return the start offsets of windows containing a hit, and the request for those windows.

        Only windows containing a hit block are candidates for the first occurrence.
        """
        words = self.words
        is_hit = _PROBE_AGGREGATOR.totals(self.probes(), responses) > _BLOCK_WEIGHT
        starts = words.window_starts(self.window)
        starts = starts[self._contain(starts, self.starts[is_hit])]
        has_block = self._contain(starts, self.starts[is_hit & self.is_block])
        occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
        doc_indices = words.owners[starts]
        occurrences["doc_id"] = np.where(has_block, self.ids[doc_indices], _NO_DOCUMENT)
        occurrences["word"] = (starts - words.bounds[doc_indices]) * has_block
        shard_hashes, keys = (
            words.run_hashes(starts, self.window, seed) for seed in (1, 2)
        )
        return starts, NgramRequest(shard_hashes, keys, occurrences)

    def cut(self, responses: pa.Table) -> dict[str, pa.Array | np.ndarray]:
        words = self.words
        starts, request = self.extensions(responses)
        earliest = _EXTENSION_AGGREGATOR.totals(request, responses)
        is_duplicate = earliest["doc_id"] < self.ids[words.owners[starts]]
        starts, sources = starts[is_duplicate], earliest[is_duplicate]
        deltas = np.diff(starts)
        source_starts = sources["word"].astype(np.int64)

        def merge_windows(
            breaks: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Merge the windows between `breaks` into spans.

            Returns a mask of each span's first window, and the spans' start and end word offsets.
            """
            is_span_start = np.append(True, breaks)[: len(starts)]
            return (
                is_span_start,
                starts[is_span_start],
                starts[np.roll(is_span_start, -1)] + self.window,
            )

        source_changed = sources["doc_id"][1:] != sources["doc_id"][:-1]
        is_span_start, span_starts, span_ends = merge_windows(
            (deltas != 1) | (np.diff(source_starts) != 1) | source_changed
        )
        relative_starts = span_starts - words.bounds[words.owners[span_starts]]
        repeats = pa.StructArray.from_arrays(
            [
                relative_starts,
                span_ends - span_starts,
                sources["doc_id"][is_span_start],
                source_starts[is_span_start],
            ],
            ["start", "length", "first_doc_id", "first_start"],
        )
        repeats = arrays.to_list_array(
            repeats, np.searchsorted(span_starts, words.bounds)
        )

        _, span_starts, span_ends = merge_windows(
            (deltas > self.window) | (np.diff(words.owners[starts]) > 0)
        )
        return {
            "doc_id": self.ids,
            "text": self._texts_without(
                span_starts, span_ends, words.owners[span_starts]
            ),
            "n_words": words.counts,
            "n_removed": arrays.sums(
                span_ends - span_starts, np.searchsorted(span_starts, words.bounds)
            ),
            "repeats": repeats,
        }

    def _contain(
        self, window_starts: np.ndarray, block_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that fully contain any of the n-grams at `block_starts`."""
        is_block_start = np.zeros(len(self.words), bool)
        is_block_start[block_starts] = True
        prefix_counts = arrays.lengths_to_offsets(is_block_start)
        return (
            prefix_counts[window_starts + self.window - self.block + 1]
            > prefix_counts[window_starts]
        )

    def _texts_without(
        self, span_starts: np.ndarray, span_ends: np.ndarray, doc_indices: np.ndarray
    ) -> pa.Array:
        words = self.words
        text_ends = words.byte_bounds[1:] - 1
        byte_starts = words.starts[span_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[span_ends], text_ends[doc_indices]
        )
        deltas = np.zeros(len(words.data), np.int8)
        deltas[byte_starts] = 1
        deltas[byte_ends] = -1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        keep_mask[text_ends] = False
        removed_bytes = np.bincount(
            doc_indices, byte_ends - byte_starts, len(self.ids)
        ).astype(np.int64)
        offsets = arrays.lengths_to_offsets(
            np.diff(words.byte_bounds) - 1 - removed_bytes
        )
        return arrays.to_binary(words.data[keep_mask], offsets).view(pa.string())
