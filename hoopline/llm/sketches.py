"""Search index segments and per-task top-k ranking; see `lexical_search`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopline.llm import arrays

SEGMENT_SCHEMA = (
    "doc_ids binary, lengths binary, dampings binary, vocabulary binary, holders binary,"
    " entries binary, counts binary, sketches binary"
)

# Sketch width, as a multiple of the segment's average number of distinct terms per document.
CELLS_PER_TERM = 6

# Impacts are at most 1,000,000 and are rounded up to the next multiple of this to fit in one byte.
QUANTIZATION_STEP = -(-1_000_000 // 255)

# Number of query terms to look up per batch.
_LOOKUPS = 1024

# Safety factor that keeps an upper bound above the exact score despite floating-point error.
_MARGIN = 1 + 1e-12


def compute_impacts(counts: np.ndarray, dampings: np.ndarray) -> np.ndarray:
    """Compute BM25 impacts from term frequencies (`counts`) and length norms (`dampings`)."""
    counts = counts.astype(np.int64, copy=False)
    return 1_000_000_000 * counts // np.maximum(1000 * counts + dampings, 1)


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries, where query `ids[owners[i]]` contains the term `vocabulary[terms[i]]`.

    `weights` has one entry per vocabulary term. `dampings` maps document lengths to length
    normalization factors for the corpus being searched.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    weights: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    dampings: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Segment:
    """Documents stored as sparse term-frequency vectors, with sketches built using `dampings`.

    `vocabulary` is a single value holding all `n_terms` terms, separated by spaces. `entries` holds
    the keys `row * n_terms + term` in ascending order, aligned with `counts`. `sketches` has one
    column per document.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    dampings: np.ndarray
    vocabulary: pa.Array
    n_terms: int
    entries: np.ndarray
    counts: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(
        cls,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        dampings: np.ndarray,
        terms: pa.Array,
        entries: np.ndarray,
        counts: np.ndarray,
    ) -> Segment:
        rows, term_ids = np.divmod(entries, len(terms))
        width = CELLS_PER_TERM * len(entries) // len(doc_ids)
        sketches = np.zeros((len(doc_ids), width), np.uint8)
        quantized = (
            compute_impacts(counts, dampings[rows]) // QUANTIZATION_STEP + 1
        ).astype(np.uint8)
        for cells in _hash_to_cells(np.arange(len(terms)), width):
            np.maximum.at(sketches.ravel(), rows * width + cells[term_ids], quantized)
        vocabulary = pc.binary_join(
            arrays.to_list_array(terms, np.array([0, len(terms)])), b" "
        )
        entries = entries.astype(np.uint32)
        counts = counts.astype(np.uint32)
        return cls(
            doc_ids,
            lengths,
            dampings,
            vocabulary,
            len(terms),
            entries,
            counts,
            sketches.T,
        )

    def to_row(self) -> pa.RecordBatch:
        doc_frequencies = np.bincount(self.entries % self.n_terms).astype(np.uint16)
        return pa.record_batch(
            {
                "doc_ids": [self.doc_ids.tobytes()],
                "lengths": [self.lengths.tobytes()],
                "dampings": [self.dampings.tobytes()],
                "vocabulary": self.vocabulary,
                "holders": [doc_frequencies.tobytes()],
                "entries": [self.entries.tobytes()],
                "counts": [self.counts.tobytes()],
                "sketches": [self.sketches.tobytes()],
            }
        )

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> Segment:
        def read_field(name: str, dtype: type) -> np.ndarray:
            return arrays.from_binary(row[name], dtype)[0]

        doc_ids = read_field("doc_ids", np.int64)
        return cls(
            doc_ids,
            read_field("lengths", np.int64),
            read_field("dampings", np.int64),
            row["vocabulary"],
            np.count_nonzero(read_field("vocabulary", np.uint8) == ord(" ")) + 1,
            read_field("entries", np.uint32),
            read_field("counts", np.uint32),
            read_field("sketches", np.uint8).reshape(-1, len(doc_ids)),
        )

    @staticmethod
    def locate(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
        """Return the id of each term in a segment's `vocabulary`, or -1 if it is absent."""
        segment_terms = pc.split_pattern(vocabulary.cast(pa.binary()), " ").flatten()
        matches = pc.index_in(segment_terms, terms).fill_null(-1).to_numpy()
        term_ids = np.full(len(terms), -1)
        matched_ids = np.flatnonzero(matches >= 0)
        term_ids[matches[matched_ids]] = matched_ids
        return term_ids

    def upper_bounds(
        self, terms: np.ndarray, weights: np.ndarray, dampings: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each document's score for one query, using only the sketches."""
        total = np.zeros(len(self.doc_ids), np.int64)
        for start in range(0, len(terms), _LOOKUPS):
            cells_a, cells_b = _hash_to_cells(
                terms[start : start + _LOOKUPS], len(self.sketches)
            )
            quantized = np.minimum(self.sketches[cells_a], self.sketches[cells_b])
            total += np.einsum("t,td->d", weights[start : start + _LOOKUPS], quantized)
        # If damping has decreased since indexing, impacts grow by at most the ratio for tf = 1.
        return (
            total
            * (QUANTIZATION_STEP * _MARGIN)
            * np.maximum((1000 + self.dampings) / (1000 + dampings), 1)
        )

    def counts_at(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        keys = (rows * self.n_terms + terms).astype(np.uint32)
        indices = np.minimum(self.entries.searchsorted(keys), len(self.entries) - 1)
        return self.counts[indices] * (self.entries[indices] == keys)


class TopKCollector:
    """Tracks each query's top `k` documents across visited segments, by descending score."""

    def __init__(self, block: QueryBlock, k: int):
        self._block, self._k = block, k
        self._scores, self._doc_ids = np.zeros((2, len(block.ids), k), np.int64)
        self.rescored = 0

    def visit(self, segment: Segment) -> None:
        block = self._block
        dampings = self._block.dampings(segment.lengths)
        terms = Segment.locate(block.vocabulary, segment.vocabulary)[block.terms]
        in_segment = terms >= 0
        terms = terms[in_segment]
        weights = block.weights[block.terms[in_segment]]
        offsets = np.searchsorted(
            block.owners[in_segment], np.arange(len(block.ids) + 1)
        )
        upper_bounds = np.zeros((len(block.ids), len(segment.doc_ids)))
        for query, span in enumerate(map(slice, offsets, offsets[1:])):
            upper_bounds[query] = segment.upper_bounds(
                terms[span], weights[span], dampings
            )

        ranked_rows = np.argsort(-upper_bounds, axis=1)
        for start in range(0, len(segment.doc_ids), self._k):
            rows = ranked_rows[:, start : start + self._k]
            # Don't prune bounds equal to the threshold: a smaller doc id could still win the tie.
            thresholds = np.maximum(self._scores[:, -1:], 1)
            queries, candidates = np.nonzero(
                np.take_along_axis(upper_bounds, rows, 1) >= thresholds
            )
            if not len(queries):
                break
            sizes = np.diff(offsets)[queries]
            term_indices = arrays.ranges(offsets[queries], sizes)
            doc_rows = rows[queries, candidates].repeat(sizes)
            impacts = compute_impacts(
                segment.counts_at(doc_rows, terms[term_indices]), dampings[doc_rows]
            )
            term_scores = weights[term_indices] * impacts
            scores = np.zeros(rows.shape, np.int64)
            scores[queries, candidates] = arrays.sums(
                term_scores, arrays.lengths_to_offsets(sizes)
            )
            self._admit(scores, segment.doc_ids[rows])
            self.rescored += len(queries)

    def to_rows(self) -> pa.RecordBatch:
        hits = np.nonzero(self._scores)
        return pa.record_batch(
            {
                "query_id": self._block.ids[hits[0]],
                "doc_id": self._doc_ids[hits],
                "score": self._scores[hits],
            }
        )

    def _admit(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        to_update = np.flatnonzero(
            scores.max(axis=1) >= np.maximum(self._scores[:, -1], 1)
        )
        scores = np.hstack([self._scores[to_update], scores[to_update]])
        doc_ids = np.hstack([self._doc_ids[to_update], doc_ids[to_update]])
        top_k = np.lexsort((doc_ids, -scores))[:, : self._k]
        self._scores[to_update] = np.take_along_axis(scores, top_k, 1)
        self._doc_ids[to_update] = np.take_along_axis(doc_ids, top_k, 1)


def _hash_to_cells(terms: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each term id to two sketch cells using the high and low 32 bits of its hash."""
    hashes = arrays.mix64(terms.astype(np.uint64) + np.uint64(1))
    return tuple(
        (half * width >> 32).view(np.int64)
        for half in (hashes >> 32, hashes << 32 >> 32)
    )
