"""Weighted MinHash fingerprints using improved consistent weighted sampling (Ioffe, 2010).

A document is a bag of terms weighted by term frequency. Each sample selects a term and a quantised
weight, such that the collision probability of two documents equals their weighted Jaccard
similarity: the sum of per-term minimum weights divided by the sum of per-term maximum weights.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.corpus import slice_texts_by_size
from hoopline.llm.words import Words
from hoopline.llm.workers import prepare_workers

# Samples are stored as 16 bits, so different samples collide with probability 1 / 65,536.
_SAMPLE_DIGITS = 4

# Index width of the random variate lookup tables. Each table uses different bits of the term hash.
_TABLE_BITS = 11

# Batch sizes for text bytes, weighted terms and distinct (term, weight) pairs.
_TEXT_BYTES = 1 << 20
_TERMS = 1 << 17
_DRAWS = 512


@dataclass(frozen=True)
class WeightedMinHasher:
    """Compute weighted MinHash signatures over shingles of `term_words` words, lowercasing A-Z.

    The standard error of a similarity estimate is at most 0.5 / sqrt(`samples`). Fingerprints are
    comparable only if they were computed with the same parameters.
    """

    samples: int = 128
    term_words: int = 1
    seed: int = 0

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.string()).fill_null("").dictionary_encode()
        chunks = slice_texts_by_size(encoded.dictionary, _TEXT_BYTES)
        batches = (encoded.dictionary[chunk] for chunk in chunks)
        hex_signatures = [
            row.tobytes().hex() for batch in batches for row in self.signatures(batch)
        ]
        return pa.array(hex_signatures, pa.string()).take(encoded.indices)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        terms, doc_indices = Words(pc.ascii_lower(texts)).shingles(self.term_words)
        term_groups = arrays.HashGroups(
            arrays.mix64(terms + doc_indices.view(np.uint64))
        )
        weights = np.zeros(len(terms))
        weights[term_groups.firsts] = term_groups.sizes
        first_indices = np.flatnonzero(weights)
        return self.sample(
            terms[first_indices],
            weights[first_indices],
            doc_indices[first_indices],
            len(texts),
        )

    def sample(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        doc_indices: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Return one signature row per document.

        Term hashes must be grouped by document and have positive weights.
        """
        min_keys = np.full((n_documents, self.samples), np.inf, np.float32)
        min_indices = np.zeros(min_keys.shape, np.int64)
        columns = np.arange(self.samples)
        for start in range(0, len(terms), _TERMS):
            chunk = slice(start, start + _TERMS)
            # Compute keys once per distinct (term, weight) pair and reuse them across documents.
            term_groups = arrays.HashGroups(
                arrays.mix64(terms[chunk] + weights[chunk].view(np.uint64))
            )
            keys = self._keys(
                terms[chunk][term_groups.firsts], weights[chunk][term_groups.firsts]
            )
            key_rows = term_groups.spread(np.arange(len(keys)))
            offsets = arrays.run_offsets(doc_indices[chunk])
            for doc_index, low, high in zip(
                doc_indices[chunk][offsets[:-1]], offsets, offsets[1:]
            ):
                doc_keys = keys.take(key_rows[low:high], axis=0)
                chunk_argmin = doc_keys.argmin(axis=0)
                chunk_min = doc_keys[chunk_argmin, columns]
                np.copyto(
                    min_indices[doc_index],
                    chunk_argmin + (start + low),
                    where=chunk_min < min_keys[doc_index],
                )
                np.minimum(min_keys[doc_index], chunk_min, out=min_keys[doc_index])

        signatures = np.zeros(min_keys.shape, ">u2")
        has_terms = np.isfinite(min_keys[:, 0])
        terms = terms[min_indices[has_terms]]
        weights = weights[min_indices[has_terms]]
        rates, shifts, _, _ = _tables(self.samples, self.seed)
        levels = _quantize_weights(
            weights, rates[_rows(terms, 0), columns], shifts[_rows(terms, 1), columns]
        )
        salts = (levels.astype(np.int64) * self.samples + columns).view(np.uint64)
        signatures[has_terms] = arrays.mix64(terms + salts) >> 48
        return signatures

    def _keys(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute Ioffe's ln a = ln c - r (t - beta + 1) for each term and sample.

        Each sample selects the term with the minimum key.
        """
        tables = _tables(self.samples, self.seed)
        keys = np.empty((len(terms), self.samples), np.float32)
        for start in range(0, len(terms), _DRAWS):
            chunk = slice(start, start + _DRAWS)
            rate, shift, exponential_1, exponential_2 = (
                table.take(_rows(terms[chunk], index), axis=0)
                for index, table in enumerate(tables)
            )
            level = _quantize_weights(weights[chunk, None], rate, shift)
            keys[chunk] = np.log(exponential_1 + exponential_2) - rate * (
                level - shift + 1
            )
        return keys


def with_fingerprints(
    rows: DataFrame,
    columns: Mapping[str, str] | None = None,
    hasher: WeightedMinHasher = WeightedMinHasher(),
) -> DataFrame:
    """Add a hex-encoded `fingerprint` of `text`, or one per `output: source` entry in `columns`.

    All rows are kept, including duplicates, and an existing output column is replaced. Identical
    texts have identical fingerprints. Null text or text without words gets an all-zero
    fingerprint. Text is never truncated.
    """
    prepare_workers(rows.sparkSession)

    # Texts in the same row are often near-duplicates, so hashing them together reuses most work.
    @F.arrow_udf("array<string>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        offsets = arrays.lengths_to_offsets(texts.value_lengths().to_numpy())
        return arrays.to_list_array(hasher.fingerprints(texts.flatten()), offsets)

    source_columns = columns or {"fingerprint": "text"}
    fingerprints = fingerprint(F.array(*source_columns.values()))
    return rows.withColumns(
        {name: fingerprints[index] for index, name in enumerate(source_columns)}
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching fingerprint samples."""
    left_samples, right_samples = (
        F.regexp_extract_all(column, F.lit("." * _SAMPLE_DIGITS), 0)
        for column in (left, right)
    )
    matches = F.filter(
        F.zip_with(left_samples, right_samples, lambda x, y: x == y),
        lambda is_match: is_match,
    )
    return F.try_divide(F.array_size(matches) * _SAMPLE_DIGITS, F.octet_length(left))


def _quantize_weights(
    weights: np.ndarray, rate: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Compute Ioffe's t = floor(ln weight / r + beta)."""
    return np.floor(np.log(weights).astype(np.float32) / rate + shift)


def _rows(terms: np.ndarray, table_index: int) -> np.ndarray:
    return (terms >> table_index * _TABLE_BITS & (1 << _TABLE_BITS) - 1).view(np.int64)


@lru_cache(maxsize=4)
def _tables(samples: int, seed: int) -> tuple[np.ndarray, ...]:
    """Build lookup tables for r ~ Gamma(2, 1), uniform beta, and two exponentials that sum to c.

    Values are derived from a hash because NumPy's random generators may change between versions.
    """
    counters = np.arange((5 << _TABLE_BITS) * samples, dtype=np.uint64)
    bits = arrays.mix64(arrays.mix64(counters + 1) + np.uint64(seed)) >> 12
    uniform = ((bits + 0.5) / 2**52).reshape(5, 1 << _TABLE_BITS, samples)
    exponential = -np.log(uniform[1:])
    tables = (
        exponential[0] + exponential[1],
        uniform[0],
        exponential[2],
        exponential[3],
    )
    return tuple(table.astype(np.float32) for table in tables)
