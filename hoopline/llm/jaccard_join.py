"""An exact Jaccard self-join of documents on their sets of word n-grams, based on PPJoin+.

N-grams are ordered globally by ascending frequency. Two similar sets must then share an n-gram in
their *prefixes*, so only prefixes are joined. The length, positional and suffix filters (Xiao et
al., 2008) prune pairs that cannot overlap enough, and each remaining candidate is verified once.
Identical sets are deduplicated to one representative, the one with the smallest `doc_id`.

Pages built from the same template share common n-grams even in their prefixes. Each prefix n-gram
therefore carries a small bitmap of its whole set (Sandes et al., 2020), which prunes such pairs
during candidate generation.

N-grams are compared by 56 bits of a keyed hash, and only ever within one pair of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.components import connected_components, with_component_root
from hoopline.llm.corpus import Corpus, get_texts
from hoopline.llm.tally import BundledCorpus, NgramRequest, Aggregator
from hoopline.llm.words import Words, generate_hash_key
from hoopline.operators.joins import skew_join
from hoopline.sources.scratch import write_down

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Number of aligned segments that the suffix filter splits two suffixes into.
SUFFIX_PARTS = 32

# One column per 64-bit word of a set's bitmap, which is selective up to about a thousand n-grams.
_BITMAP_COLUMNS = [f"bitmap{word}" for word in range(8)]

# Collisions of these short keys inflate a frequency equally for all documents, so no pair is lost.
_FREQUENCY_AGGREGATOR = Aggregator("frequencies", np.add, np.uint32, np.uint32)


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join that *links* documents whose Jaccard similarity is at least `threshold`.

    A document's set holds its distinct shingles of `shingle_words` words, with A-Z lower-cased. A
    shorter text is one shingle. A null text or one without words has an empty set and matches
    nothing, not even other empty sets. See `corpus` for other input edge cases.
    """

    members: DataFrame
    sets: DataFrame
    postings: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
    ) -> JaccardJoin:
        """Index `documents`. `members` has their `doc_id`, `n_shingles` and `representative`."""
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "Need a threshold in (0, 1] and at least one word per shingle"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        bundled_corpus = BundledCorpus(Corpus.of(documents))
        build_request = partial(
            _build_shingle_request, width=shingle_words, secret=generate_hash_key()
        )
        frequencies = bundled_corpus.ask(
            _FREQUENCY_AGGREGATOR, lambda table: build_request(table)[0]
        )
        ordered_sets = bundled_corpus.apply(
            partial(
                _build_ordered_sets, shingles=build_request, threshold=exact_threshold
            ),
            "doc_id long, size long, digest binary, tokens binary",
            frequencies,
        )
        ordered_sets = write_down(ordered_sets, "shingle-sets")

        eligible_sets = ordered_sets.filter(F.col("digest").isNotNull())
        representatives = eligible_sets.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        singletons = ordered_sets.filter(F.col("digest").isNull()).select(
            "doc_id", "size", "doc_id"
        )
        members = skew_join(eligible_sets, representatives, ["digest"])
        members = members.select(
            "doc_id", F.col("size").alias("n_shingles"), "representative"
        )

        sets = eligible_sets.select("doc_id", "size", "tokens")
        sets = sets.join(
            representatives, F.col("doc_id") == F.col("representative"), "left_semi"
        )
        sets = write_down(sets, "distinct-sets")
        postings = sets.mapInArrow(
            partial(_prefix_postings, threshold=exact_threshold),
            "token long, doc_id long, size long, reach long, position long, slack double, "
            + ", ".join(f"{column} long" for column in _BITMAP_COLUMNS),
        )
        return cls(
            members.union(singletons),
            sets,
            write_down(postings, "prefixes"),
            exact_threshold,
        )

    def links(self) -> DataFrame:
        """Return all links between representatives as `doc_id` < `other_id` and `similarity`.

        A cluster of n near-duplicates may have O(n^2) links. `components` does not need them all.
        """
        labelled_postings = self.postings.withColumn("label", F.col("doc_id"))
        return self._verified(self._pairs_across(labelled_postings))

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of documents each is linked to.

        This is as expensive as `links`. Identical sets count as linked without being paired.
        """
        duplicate_counts = self.members.groupBy("representative").agg(
            F.count("*").alias("copies")
        )
        bidirectional_expr = (
            "stack(2, doc_id, other_id, other_id, doc_id) AS (own, representative)"
        )
        neighbours = skew_join(
            self.links().selectExpr(bidirectional_expr),
            duplicate_counts,
            ["representative"],
        )
        totals = (
            duplicate_counts.withColumn("copies", F.col("copies") - 1)
            .union(neighbours.select("own", "copies"))
            .groupBy("representative")
            .agg(F.sum("copies").alias("n_links"))
        )
        members_with_counts = skew_join(self.members, totals, ["representative"])
        return members_with_counts.select(*self.members.columns, "n_links")

    def components(self) -> DataFrame:
        """Return each document's `n_shingles`, `component_id` (the smallest ID in its connected
        component) and `representative`.

        Each set is first compared with the pivots of its prefix n-grams, which connects most of a
        near-duplicate cluster in linear time. The full join then runs only between clusters, since
        an edge within a cluster cannot change the components.
        """
        pivot_pairs = write_down(self._pairs_with_pivots(), "pivot-pairs")
        clusters = connected_components(self._verified(pivot_pairs).drop("similarity"))
        cross_pairs = self._pairs_across(
            with_component_root(self.postings, clusters, "doc_id", "label")
        )
        cross_edges = self._verified(
            cross_pairs.join(pivot_pairs, pivot_pairs.columns, "left_anti")
        ).drop("similarity")
        for id_column in cross_edges.columns:
            cross_edges = with_component_root(
                cross_edges, clusters, id_column, id_column
            )
        assignments = with_component_root(
            self.members, clusters, "representative", "component_id"
        )
        assignments = with_component_root(
            assignments,
            connected_components(cross_edges),
            "component_id",
            "component_id",
        )
        return assignments.select(
            "doc_id", "n_shingles", "component_id", "representative"
        )

    def _pairs_with_pivots(self) -> DataFrame:
        """Pair postings with their token's two pivots: the set where the token comes earliest, which
        has the least unique content, and a random set in case the first is an outlier.
        """
        sort_keys = (F.col("position") / F.col("size"), F.xxhash64("doc_id"))
        pivot_exprs = (
            F.min_by(_posting_struct(), F.struct(key, "doc_id")) for key in sort_keys
        )
        pivots = self.postings.groupBy("token").agg(
            F.array(*pivot_exprs).alias("pivots")
        )
        pivots = pivots.select(
            "token", F.explode(F.array_distinct("pivots")).alias("b")
        )
        pairs = skew_join(
            self.postings.select("token", _posting_struct().alias("a")),
            pivots,
            ["token"],
        )
        return _get_candidate_pairs(
            pairs.filter(F.col("a.doc_id") != F.col("b.doc_id"))
        )

    def _pairs_across(self, labelled_postings: DataFrame) -> DataFrame:
        """Return candidates that share a token across labels, without forming same-label pairs.

        Only the smaller set of a pair is indexed, which allows a shorter prefix: the postings that
        could still match a set of their own size.
        """
        probes = labelled_postings.select(
            "token", F.col("label").alias("own"), _posting_struct().alias("a")
        )
        index = labelled_postings.filter("reach >= size")
        loosest_bounds = F.struct(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        )
        label_bounds = index.groupBy("token", "label").agg(
            loosest_bounds.alias("easiest")
        )
        matched_probes = skew_join(probes, label_bounds, ["token"]).filter(
            (F.col("own") != F.col("label"))
            & (F.col("easiest.size") <= F.col("a.size"))
            & _passes_length_and_position_filters("a", "easiest")
        )
        index = index.select("token", "label", _posting_struct().alias("b"))
        pairs = skew_join(matched_probes, index, ["token", "label"])
        return _get_candidate_pairs(pairs.filter(F.col("b") < F.col("a")))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        other_sets = self.sets.toDF("other_id", "other_size", "other_tokens")
        pairs_with_sets = skew_join(
            skew_join(pairs, self.sets, ["doc_id"]), other_sets, ["other_id"]
        )
        return pairs_with_sets.mapInArrow(
            partial(_verify_candidates, threshold=self.threshold),
            "doc_id long, other_id long, similarity double",
        )


def _posting_struct() -> Column:
    return F.struct("size", "doc_id", "reach", "slack", *_BITMAP_COLUMNS)


def _get_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct document pairs whose postings `a` and `b` pass the filters."""
    id_columns = ("a.doc_id", "b.doc_id")
    ordered_ids = (
        F.least(*id_columns).alias("doc_id"),
        F.greatest(*id_columns).alias("other_id"),
    )
    hamming_distance = " + ".join(
        f"bit_count(a.{column} ^ b.{column})" for column in _BITMAP_COLUMNS
    )
    passes_bitmap_filter = F.expr(f"{hamming_distance} <= ceil(a.slack + b.slack)")
    return (
        pairs.filter(
            _passes_length_and_position_filters("a", "b") & passes_bitmap_filter
        )
        .select(*ordered_ids)
        .distinct()
    )


def _passes_length_and_position_filters(one: str, other: str) -> Column:
    """Build the predicate for the length and positional filters; see `_prefix_postings`."""
    return F.expr(f"{one}.size <= {other}.reach AND {other}.size <= {one}.reach")


def _build_shingle_request(
    documents: pa.Table, width: int, secret: str
) -> tuple[NgramRequest, np.ndarray]:
    """Return a request counting each shingle once per document, and each entry's document index."""
    words = Words(pc.ascii_lower(get_texts(documents)), secret=secret)
    hashes, doc_indices = words.shingles(width)
    order = arrays.argsort_hashes(hashes)
    hashes = hashes[order]
    doc_indices = doc_indices[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    hashes = hashes[is_first]
    return (
        NgramRequest(hashes, hashes, np.ones(len(hashes), np.int64)),
        doc_indices[is_first],
    )


def _build_ordered_sets(
    documents: pa.Table, answers: pa.Table, shingles: Callable, threshold: Fraction
) -> pa.Table:
    """Encode each set as ascending tokens, each a frequency class followed by 56 hash bits.

    Shingles unique to one document sort first and match nothing, so they are only counted in
    `size`. A set with too many of them to meet the threshold gets neither tokens nor a digest.
    """
    request, doc_indices = shingles(documents)
    frequencies = _FREQUENCY_AGGREGATOR.totals(request, answers)
    is_shared = frequencies > 1
    sizes = np.bincount(doc_indices, minlength=len(documents))
    n_shared = np.bincount(doc_indices[is_shared], minlength=len(documents))
    n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0

    keep_mask = is_shared & (n_shared > 0)[doc_indices]
    frequency_classes = np.minimum(4 * np.log2(frequencies[keep_mask]), 127).astype(
        np.int64
    )
    tokens = frequency_classes << 56 | (request.keys[keep_mask] >> 8).view(np.int64)
    tokens = tokens[np.lexsort((tokens, doc_indices[keep_mask]))]
    tokens = arrays.to_binary(tokens, arrays.lengths_to_offsets(n_shared))
    doc_ids = documents["doc_id"].to_numpy()
    digests = [None] * len(documents)
    for row in np.flatnonzero(n_shared):
        # A set with a unique shingle cannot have duplicates, so hash its document ID instead.
        dedup_key = (
            tokens[row].as_buffer()
            if n_shared[row] == sizes[row]
            else doc_ids[row].tobytes()
        )
        digests[row] = xxhash.xxh3_128_digest(dedup_key)
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": tokens,
        }
    )


def _prefix_postings(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Emit one posting for each shared token in a set's prefix.

    If this token is the first that two sets share, their overlap is at most the number of tokens
    remaining in either. `reach` is the size of the largest set for which that overlap is enough. It
    acts as the length filter at the first position and as the positional filter after that.

    Every token flips one bit of its set's bitmap, so the Hamming distance of two bitmaps is at most
    the size of the sets' symmetric difference. For linked sets, that is at most their total `slack`.
    """
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        tokens, offsets = arrays.from_binary(batch["tokens"], np.int64)
        doc_ids = batch["doc_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        min_overlap = -(-sizes * numerator // denominator)
        prefix_lengths = np.diff(offsets) - min_overlap + 1
        slack = sizes * (denominator - numerator) / (denominator + numerator) - (
            sizes - np.diff(offsets)
        )
        bitmaps = np.zeros((len(_BITMAP_COLUMNS), len(batch)), np.int64)
        bitmap_indices = ((tokens >> 6) % len(_BITMAP_COLUMNS), arrays.owners(offsets))
        np.bitwise_xor.at(bitmaps, bitmap_indices, 1 << (tokens & 63))
        for span in arrays.slice_by_weight(prefix_lengths, 1 << 16):
            token_indices = arrays.ranges(offsets[:-1][span], prefix_lengths[span])
            doc_indices = np.repeat(
                np.arange(span.start, span.stop), prefix_lengths[span]
            )
            n_remaining = offsets[doc_indices + 1] - token_indices
            yield pa.record_batch(
                {
                    "token": tokens[token_indices],
                    "doc_id": doc_ids[doc_indices],
                    "size": sizes[doc_indices],
                    "reach": n_remaining * (numerator + denominator) // numerator
                    - sizes[doc_indices],
                    "position": sizes[doc_indices] - n_remaining,
                    "slack": slack[doc_indices],
                    **dict(zip(_BITMAP_COLUMNS, bitmaps[:, doc_indices])),
                }
            )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        decoded_columns = [
            arrays.from_binary(batch[name], np.int64)
            for name in ("tokens", "other_tokens")
        ]
        sets = [np.split(tokens, offsets[1:-1]) for tokens, offsets in decoded_columns]
        total_sizes = batch["size"].to_numpy() + batch["other_size"].to_numpy()
        min_overlap = -(-total_sizes * numerator // (numerator + denominator))
        overlaps = np.fromiter(
            map(_count_overlap, *sets, min_overlap), np.int64, len(batch)
        )
        pairs = batch.select(["doc_id", "other_id"])
        pairs = pairs.append_column(
            "similarity", pa.array(overlaps / (total_sizes - overlaps))
        )
        yield pairs.filter(pa.array(overlaps >= min_overlap))


def _count_overlap(one: np.ndarray, other: np.ndarray, min_overlap: int) -> int:
    """Count common tokens, or return 0 if the suffix filter rules out reaching `min_overlap`."""
    if suffix_bound(one, other) < min_overlap:
        return 0
    return np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)


def suffix_bound(one: np.ndarray, other: np.ndarray) -> int:
    """Return an upper bound on the overlap of two ascending arrays, using a few binary searches.

    Evenly spaced tokens of `one` split both arrays into aligned segments. The overlap of two
    segments is at most the length of the shorter one.
    """
    splits = np.arange(0, len(one), -(-len(one) // SUFFIX_PARTS))
    other_splits = other.searchsorted(one[splits])
    inner_bound = np.minimum(
        splits[1:] - splits[:-1], other_splits[1:] - other_splits[:-1]
    ).sum()
    return inner_bound + min(len(one) - splits[-1], len(other) - other_splits[-1])
