"""SimHash fingerprinting (Charikar, 2002) and near-duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.sql import aliased_columns
from hoopline.llm import arrays, covering
from hoopline.llm.components import connected_components, with_component_root
from hoopline.llm.corpus import Corpus, map_batches, get_texts
from hoopline.llm.words import Words
from hoopline.operators.joins import skew_join, union_all
from hoopline.sources.scratch import write_down

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id` and `fingerprint`, a long holding the bitwise majority of the shingle hashes.

    A shingle is `shingle_words` consecutive words, space-joined and ASCII-lowercased. Each is
    hashed with XXH64 and weighted by its frequency; a tied bit is 0. A shorter text forms a single
    shingle. Null text, or text without words, has fingerprint 0. See `corpus` for other edge cases.
    """
    return _compute_fingerprints(Corpus.of(documents), shingle_words)


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `fingerprints` with `component_id`, the smallest `doc_id` in the connected component.

    Two documents are connected if their fingerprints are within Hamming distance `radius`, with no
    false negatives. Texts without words are not special-cased, so they all match each other.
    Fingerprints are deduplicated before the search.
    """
    fingerprint_df = write_down(fingerprints(documents, shingle_words), "fingerprints")
    distinct = fingerprint_df.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    distinct = write_down(distinct, "distinct-fingerprints")
    roots = connected_components(covering.find_connecting_edges(distinct, radius))
    components = with_component_root(distinct, roots, "id", "component_id")
    return skew_join(fingerprint_df, components, ["fingerprint"]).select(
        *fingerprint_df.columns, "component_id"
    )


def deduplicate(
    documents: DataFrame,
    seen: DataFrame | None = None,
    carry: Sequence[str] = (),
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return `doc_id`, `text` and the `carry` columns of the first document per duplicate group.

    Groups are defined as in `near_duplicates`. `seen` holds the stored `fingerprints` of earlier
    crawls, whose texts are not reread. A group connected to any of them is dropped entirely, as if
    the crawls were one corpus. Ids in `seen` are unused and may collide with the new ones, and null
    fingerprints are ignored.
    """
    corpus = Corpus.of(documents, *carry)
    inputs = [
        _compute_fingerprints(corpus, shingle_words).withColumn("seen", F.lit(False))
    ]
    if seen is not None:
        inputs.append(seen.selectExpr("fingerprint", "true AS seen").dropna())
    agg_exprs = aliased_columns(doc_id="min(doc_id)", seen="bool_or(seen)")
    distinct = write_down(
        union_all(inputs).groupBy("fingerprint").agg(*agg_exprs), "fingerprints"
    )
    edges = covering.find_connecting_edges(
        distinct.withColumn("id", F.col("fingerprint")), radius
    )
    groups = with_component_root(
        distinct, connected_components(edges), "fingerprint", "root"
    ).groupBy("root")
    representatives = groups.agg(*agg_exprs).filter("NOT seen").select("doc_id")
    return corpus.rows.join(representatives, "doc_id", "left_semi")


def _compute_fingerprints(corpus: Corpus, shingle_words: int) -> DataFrame:
    batch_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_batches(
        corpus.rows.select("doc_id", "text"), batch_fn, "doc_id long, fingerprint long"
    )


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    hashes, doc_indices = _shingle_hashes(
        Words(pc.ascii_lower(get_texts(batch))), shingle_words
    )
    n_shingles = np.bincount(doc_indices, minlength=len(batch))[:, None]
    fingerprint_bytes = []
    # A per-document histogram of each hash byte gives the counts for eight bits at once.
    for values in hashes.view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(
            doc_indices * 256 + values, minlength=256 * len(batch)
        ).reshape(-1, 256)
        fingerprint_bytes.append(
            np.packbits(2 * (counts @ _BITS_OF_BYTE) > n_shingles, axis=1)
        )
    doc_fingerprints = np.hstack(fingerprint_bytes).view(np.int64).ravel()
    return pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": doc_fingerprints})


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of every shingle."""
    normalized, offsets = words.single_spaced()
    widths = np.minimum(words.counts, shingle_words)
    starts = arrays.ranges(words.bounds[:-1], words.counts - widths + (widths > 0))
    doc_indices = words.owners[starts]
    spans = map(
        slice, offsets[starts].data, (offsets[starts + widths[doc_indices]] - 1).data
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(normalized.__getitem__, spans), repeat(SEED)
    )
    return np.fromiter(hashes, np.uint64, len(starts)), doc_indices
