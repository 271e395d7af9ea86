"""Exact top-k BM25 search, pruned by hashed max-sketches (after Bruch et al., 2023).

A term's *impact* is its contribution to a document's score per unit of IDF weight. A document's
*sketch* is a short vector: every term hashes to two buckets, and each bucket stores the maximum
impact hashed to it. The minimum of a term's buckets is an upper bound on its impact, so a few
lookups bound a query's score for many documents at once. Documents are then scored exactly in
descending order of upper bound, until the next bound falls below the current k-th best score.

The index is a table of *segments*, each a few megabytes of documents with its own vocabulary, so
no term becomes a hot key and terms are compared exactly. Queries are broadcast to all segments in
blocks of bounded size, and only each task's top-k matches are shuffled. Scoring uses integer
arithmetic.

An impact depends on the term frequency and the document's length normalization factor (*damping*),
which is derived from its length, the average document length and the BM25 parameters. A segment
stores term frequencies and lengths, and its upper bounds are relaxed where the factor has decreased
since indexing. Each crawl is therefore indexed once, and any set of crawls can be searched exactly
as one corpus, with any parameters.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.corpus import Corpus, get_texts
from hoopline.llm.sketches import SEGMENT_SCHEMA, TopKCollector, QueryBlock, Segment
from hoopline.llm.words import Words
from hoopline.operators.joins import union_all
from hoopline.operators.ranking import top_n_per_key
from hoopline.sources.scratch import write_down

TOP_K = 50

# Maximum text size and document count per segment. An oversized document gets its own segment.
SEGMENT_BYTES = 4 << 20
SEGMENT_DOCUMENTS = 2048

# Approximate size of the query text in each broadcast.
QUERY_BLOCK_BYTES = 256 << 10

# Each segment is a large row, so Parquet must check the row group size after every row.
_ROW_GROUPS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

# Number of tasks whose top-k matches are combined in each partial merge, before the final merge.
_MERGED_TASKS = 1000


@dataclass(frozen=True)
class Bm25:
    """Integer BM25 scoring, with k1 given in tenths and b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "BM25 needs a k1 of at least 0, and a b from 0 to 100 percent"
            )

    def dampings(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, 1,000 * k1 at the average length.

        Intermediate products can exceed 64 bits.
        """
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def weight(holders: int, n_documents: int) -> int:
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))


@dataclass(frozen=True)
class SketchIndex:
    """A BM25 search index stored as segments with max-sketches.

    A term is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Null text has no terms. Documents without terms are excluded from both statistics and results.
    See `corpus` for other edge cases.
    """

    segments: DataFrame
    scoring: Bm25 = Bm25()

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str, scoring: Bm25 = Bm25()
    ) -> SketchIndex:
        """Index `documents` into a new `folder` without shuffling the text."""
        corpus = Corpus.of(documents)
        batch_counts = corpus.map_batches(_count_terms, "documents long, terms long")
        n_documents, n_terms = batch_counts.agg(
            F.sum("documents"), F.sum("terms")
        ).first()
        build_segments = partial(
            _segments, scoring=scoring, n_documents=n_documents, n_terms=n_terms
        )
        corpus.rows.mapInArrow(build_segments, SEGMENT_SCHEMA).write.options(
            **_ROW_GROUPS
        ).parquet(folder)
        return cls.load(corpus.spark, folder, scoring=scoring)

    @classmethod
    def load(
        cls, spark: SparkSession, *folders: str, scoring: Bm25 = Bm25()
    ) -> SketchIndex:
        """Load `folders` as one index that ranks by `scoring`, regardless of build parameters.

        A `doc_id` present in several indexes is counted, and may be returned, once per index.
        """
        return cls(spark.read.schema(SEGMENT_SCHEMA).parquet(*folders), scoring)

    def search(self, queries: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return the top `k` matches (`rank`, `doc_id`, `score`) for each `query_id` and `text`.

        Query terms are deduplicated. Only positive scores are returned, so a null or empty query
        has no matches. Ties are broken by ascending `doc_id`. Other edge cases in queries are
        handled as `corpus` handles them for documents.
        """
        if k < 1:
            raise ValueError("At least one document per query must be asked for")
        query_corpus = Corpus.of(
            queries.select(F.col("query_id").alias("doc_id"), "text")
        )
        n_blocks = max(1, math.ceil(query_corpus.n_bytes / QUERY_BLOCK_BYTES))
        block_id_col = F.pmod(F.xxhash64("doc_id"), n_blocks)
        return union_all(
            self._search_block(
                query_corpus.rows.filter(block_id_col == block_id).toArrow(), k
            )
            for block_id in range(n_blocks)
        )

    def _search_block(self, queries: pa.Table, k: int) -> DataFrame:
        terms = _extract_terms(get_texts(queries))
        term_ids, vocabulary = terms.numbered()
        query_indices, term_ids = np.divmod(
            np.unique(terms.owners << 32 | term_ids), 1 << 32
        )
        *doc_freqs, n_documents, n_terms = self._totals(vocabulary)
        weights = np.array(
            [Bm25.weight(freq, n_documents) for freq in doc_freqs], np.int64
        )
        length_norm_fn = partial(
            self.scoring.dampings, n_documents=n_documents, n_terms=n_terms
        )
        query_ids = queries["doc_id"].to_numpy()
        block = QueryBlock(
            query_ids, vocabulary, weights, query_indices, term_ids, length_norm_fn
        )
        broadcast_block = self.segments.sparkSession.sparkContext.broadcast(block)
        candidates = self.segments.drop("holders").mapInArrow(
            partial(_find_top_k_matches, block=broadcast_block, k=k),
            "query_id long, doc_id long, score long",
        )
        order_by = ["score DESC", "doc_id"]
        candidates = candidates.selectExpr(
            "*", f"spark_partition_id() div {_MERGED_TASKS} AS tasks"
        )
        partial_top_k = top_n_per_key(
            candidates, ["query_id", "tasks"], order_by, k
        ).drop("rank")
        ranked = top_n_per_key(partial_top_k, ["query_id"], order_by, k)
        matches = write_down(
            ranked.select("query_id", "rank", "doc_id", "score"), "matches"
        )
        broadcast_block.unpersist()
        return matches

    def _totals(self, vocabulary: pa.Array) -> list[int]:
        """Sum `_count_document_frequencies` over the whole index without reading its entries."""
        counts = self.segments.select("lengths", "vocabulary", "holders").mapInArrow(
            partial(_count_document_frequencies, vocabulary=vocabulary),
            "term long, holders long",
        )
        totals = dict(counts.groupBy("term").sum("holders").collect())
        return [totals.get(position, 0) for position in range(len(vocabulary) + 2)]


def _extract_terms(texts: pa.Array) -> Words:
    def is_delimiter(data: np.ndarray) -> np.ndarray:
        return (
            (data < 0x80)
            & (data - np.uint8(ord("a")) > 25)
            & (data - np.uint8(ord("0")) > 9)
        )

    return Words(pc.ascii_lower(texts), is_delimiter)


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms = _extract_terms(get_texts(batch))
    return pa.record_batch(
        {"documents": [np.count_nonzero(terms.counts)], "terms": [len(terms)]}
    )


def _segments(
    batches: Iterable[pa.RecordBatch], scoring: Bm25, n_documents: int, n_terms: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        texts = get_texts(batch)
        sizes = np.maximum(
            pc.binary_length(texts).to_numpy(), SEGMENT_BYTES // SEGMENT_DOCUMENTS
        )
        for chunk in arrays.slice_by_weight(sizes, SEGMENT_BYTES):
            terms = _extract_terms(texts[chunk])
            if not len(terms):
                continue
            has_terms = terms.counts > 0
            term_ids, vocabulary = terms.numbered()
            doc_indices = (np.cumsum(has_terms) - 1)[terms.owners]
            entries, term_freqs = np.unique(
                doc_indices * len(vocabulary) + term_ids, return_counts=True
            )
            doc_ids = ids[chunk][has_terms]
            lengths = terms.counts[has_terms]
            length_norms = scoring.dampings(lengths, n_documents, n_terms)
            yield Segment.of(
                doc_ids, lengths, length_norms, vocabulary, entries, term_freqs
            ).to_row()


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each term. Two extra slots hold document and term totals."""
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for row in _rows(batches):
        segment_term_ids = Segment.locate(vocabulary, row["vocabulary"])
        matched = np.flatnonzero(segment_term_ids >= 0)
        totals[matched] += arrays.from_binary(row["holders"], np.uint16)[0][
            segment_term_ids[matched]
        ]
        lengths = arrays.from_binary(row["lengths"], np.int64)[0]
        totals[-2:] += len(lengths), lengths.sum()
    yield pa.record_batch(
        {"term": np.flatnonzero(totals), "holders": totals[totals > 0]}
    )


def _find_top_k_matches(
    batches: Iterable[pa.RecordBatch], block: Broadcast[QueryBlock], k: int
) -> Iterator[pa.RecordBatch]:
    collector = TopKCollector(block.value, k)
    for row in _rows(batches):
        collector.visit(Segment.from_row(row))
    yield collector.to_rows()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))
