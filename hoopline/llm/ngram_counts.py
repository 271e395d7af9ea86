"""Counts a corpus's n-grams in Spark, highest order first, into sorted hash arrays.

A *record* is a matrix column holding an n-gram's word ids followed by its counts. Records are
pre-aggregated in each task, shuffled as compressed payloads by the hash of the whole n-gram, and
aggregated again. This keeps frequent words and frequent contexts from becoming hot keys.

Below the highest order, an n-gram has five counts. The first is its continuation count (distinct
preceding words), which Kneser-Ney uses instead of the raw frequency. The rest describe it as a
context: the total count of the n-grams that extend it, and how many of those have a count of 1, 2,
and 3 or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.corpus import Corpus, get_texts
from hoopline.llm.hash_arrays import ShardedHashTable, hash_columns, get_shard_ids
from hoopline.llm.shuffles import repartition_evenly
from hoopline.llm.words import Words
from hoopline.llm.workers import ARROW_BATCH_BYTES, clear_worker_cache
from hoopline.sources.folders import qualify_path
from hoopline.sources.scratch import eager_shuffle_cleanup, temporary_folder

# Out-of-vocabulary words map to id 0. Id 1 pads the start of a text.
_BEGIN_ID = 1
_FIRST_WORD_ID = 2
_END_HASH = 0xE7D07E87E7D07E87

# Bytes of text a task pre-aggregates before emitting output, typically one whole Arrow batch.
_AGGREGATION_BUFFER_BYTES = ARROW_BATCH_BYTES * 5 // 4

_SHARD_PAYLOAD_SCHEMA = "shard long, parcel binary"


@dataclass(frozen=True)
class Tokens:
    """A batch of texts encoded as word `ids`: start padding, words and an end token per text."""

    ids: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray
    occurrences: np.ndarray

    def ngrams(self, n: int, ends: np.ndarray) -> np.ndarray:
        return np.stack(
            [self.ids.take(ends - lag, mode="clip") for lag in range(n - 1, -1, -1)]
        )


@dataclass(frozen=True)
class NgramTables:
    """The vocabulary and one table per n-gram order, in files whose names start with `prefix`."""

    prefix: str
    order: int
    shard_bits: int
    secret: str

    @property
    def vocabulary(self) -> ShardedHashTable:
        """The table mapping each word hash to its frequency and id."""
        return ShardedHashTable(
            f"{self.prefix}-words", self.shard_bits, width=2, key_bytes=8
        )

    def ngrams(self, n: int) -> ShardedHashTable:
        return ShardedHashTable(
            f"{self.prefix}-{n}-grams", self.shard_bits, 1 if n == self.order else 5
        )

    def tokens(self, texts: pa.Array) -> Tokens:
        hashes, bounds = self._token_hashes(texts)
        occurrences, word_ids = self.vocabulary.lookup(hashes)
        padding = self.order - 1
        positions = np.arange(len(hashes)) + padding * (arrays.owners(bounds) + 1)
        ids = np.full(len(hashes) + padding * len(texts), _BEGIN_ID)
        ids[positions] = word_ids
        return Tokens(ids, positions, bounds, occurrences)

    def count(self, corpus: Corpus) -> None:
        """Count words and n-grams and write all tables. Writes are idempotent on task retry."""
        spark = corpus.spark
        with temporary_folder(spark, "shards") as folder:
            staging_dir = qualify_path(spark, folder)
            word_payloads = corpus.map_batches(
                self._count_words, _SHARD_PAYLOAD_SCHEMA, _AGGREGATION_BUFFER_BYTES
            )
            _force_evaluation(
                self._by_shard(word_payloads, partial(self._store_words, staging_dir))
            )
            _assemble_table_files(spark, [self.vocabulary], staging_dir)
            payloads = corpus.map_batches(
                self._count_ngrams, _SHARD_PAYLOAD_SCHEMA, _AGGREGATION_BUFFER_BYTES
            )
            for n in range(self.order, 0, -1):
                payloads = self._by_shard(
                    payloads, partial(self._store_ngrams, staging_dir, n)
                )
            _force_evaluation(payloads)
            _assemble_table_files(
                spark, [self.ngrams(n + 1) for n in range(self.order)], staging_dir
            )

    def summaries(self, corpus: Corpus) -> list[list[int]]:
        """Return statistics for the vocabulary and then each n-gram order: the total count, the
        number of entries with a count of 1, 2, 3 and 4, and the number with a nonzero count.
        """
        tables = [self.vocabulary, *map(self.ngrams, range(1, self.order + 1))]

        def compute_shard_stats(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stats = np.zeros((len(tables), 6), np.int64)
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                for row, table in zip(stats, tables):
                    (count, *_), n_entries = table.histogram(shard)
                    low_count_masks = (count == value for value in (1, 2, 3, 4))
                    row += np.stack([count, *low_count_masks, count > 0]) @ n_entries
            yield pa.record_batch(
                {"figure": np.arange(stats.size), "value": stats.ravel()}
            )

        partial_stats = corpus.spark.range(1 << self.shard_bits).mapInArrow(
            compute_shard_stats, "figure long, value long"
        )
        totals = sorted(partial_stats.groupBy("figure").sum("value").collect())
        return np.reshape([total for _, total in totals], (len(tables), 6)).tolist()

    def _token_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        clear_worker_cache()
        words = Words(pc.ascii_lower(texts), secret=self.secret)
        hashes = np.insert(words.hashes, words.bounds[1:], _END_HASH)
        return hashes, arrays.lengths_to_offsets(words.counts + 1)

    def _by_shard(
        self,
        payloads: DataFrame,
        shard_fn: Callable[[int, list[bytes]], list[pa.RecordBatch]],
    ) -> DataFrame:
        """Apply `shard_fn` to the payloads of every shard, including empty shards."""

        def process_shard(rows: pa.Table) -> pa.Table:
            shard_payloads = arrays.to_objects(
                arrays.combine_chunks(rows["parcel"]).drop_null()
            )
            schema = pa.schema({"shard": pa.int64(), "parcel": pa.binary()})
            return pa.Table.from_batches(
                shard_fn(rows["shard"][0].as_py(), shard_payloads), schema
            )

        placeholders = payloads.sparkSession.range(1 << self.shard_bits).select(
            "id", F.lit(None)
        )
        partitioned = repartition_evenly(
            payloads.union(placeholders), "shard", 1 << self.shard_bits
        )
        return partitioned.groupBy("shard").applyInArrow(
            process_shard, _SHARD_PAYLOAD_SCHEMA
        )

    def _count_words(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        word_groups = arrays.HashGroups(self._token_hashes(get_texts(batch))[0])
        records = np.stack([word_groups.hashes.view(np.int64), word_groups.sizes])
        return _build_shard_payloads(
            get_shard_ids(word_groups.hashes, self.shard_bits), records
        )

    def _store_words(
        self, staging_dir: str, shard: int, payloads: list[bytes]
    ) -> list[pa.RecordBatch]:
        """Write a vocabulary shard. Frequent words get small ids so that n-grams compress well."""
        hashes, occurrences = _decode_payloads(payloads, 2)
        word_groups = arrays.HashGroups(hashes.view(np.uint64))
        occurrences = word_groups.reduce(np.add, occurrences)
        ranks = np.argsort(np.argsort(-occurrences, kind="stable"))
        ids = _FIRST_WORD_ID + (ranks << self.shard_bits | shard)
        self.vocabulary.write(
            staging_dir, shard, word_groups.hashes, np.stack([occurrences, ids])
        )
        return []

    def _count_ngrams(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = self.tokens(get_texts(batch))
        ngrams = tokens.ngrams(self.order, tokens.positions)
        return self._send(ngrams, np.ones((1, ngrams.shape[1]), np.int64))

    def _store_ngrams(
        self, staging_dir: str, n: int, shard: int, payloads: list[bytes]
    ) -> list[pa.RecordBatch]:
        """Write a shard of order `n` and emit its suffix and context counts for order `n - 1`."""
        table = self.ngrams(n)
        hashes, ngrams, counts = _sum_ngram_counts(
            *np.split(_decode_payloads(payloads, n + table.width), [n])
        )
        table.write(staging_dir, shard, hashes, counts)
        if n == 1:
            return []
        ngrams = ngrams[:, counts[0] > 0]
        count = counts[0, counts[0] > 0]
        context_counts = np.stack(
            [np.zeros_like(count), count, count == 1, count == 2, count > 2]
        )
        suffix_counts = np.ones_like(count)[None]
        return [
            self._send(ngrams[1:], suffix_counts),
            self._send(ngrams[:-1], context_counts),
        ]

    def _send(self, ngrams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        hashes, ngrams, counts = _sum_ngram_counts(ngrams, counts)
        shard_ids = get_shard_ids(hashes, self.shard_bits)
        sort_order = np.argsort(shard_ids * (ngrams[0].max(initial=0) + 1) + ngrams[0])
        return _build_shard_payloads(
            shard_ids, np.concatenate([ngrams, counts]).take(sort_order, axis=1)
        )


def _build_shard_payloads(
    sorted_shard_ids: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    bounds = arrays.run_offsets(sorted_shard_ids)
    payloads = pa.array(_encode_payloads(records, bounds), pa.binary())
    return pa.record_batch({"shard": sorted_shard_ids[bounds[:-1]], "parcel": payloads})


def _force_evaluation(df: DataFrame) -> None:
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.format("noop").mode("append").save()


def _assemble_table_files(
    spark: SparkSession, tables: list[ShardedHashTable], staging_dir: str
) -> None:
    def assemble_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, file_index in product(tables, batch["id"].to_pylist()):
                table.bind(staging_dir, file_index)
            yield batch

    _force_evaluation(
        spark.range(tables[0].volumes).mapInArrow(assemble_files, "id long")
    )


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    groups = arrays.HashGroups(hash_columns(ngrams))
    return (
        groups.hashes,
        ngrams.take(groups.firsts, axis=1),
        groups.reduce(np.add, counts),
    )


def _encode_payloads(records: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
    """Yield one payload per slice of records, delta-encoding its sorted first row.

    A payload holds the byte width of each row, followed by the byte planes (bytes of equal
    significance). Each plane is a separate Zstandard block, so it gets its own entropy coding.
    """
    deltas = np.diff(records[0], prepend=0)
    deltas[bounds[:-1]] = records[0, bounds[:-1]]
    records = [deltas, *records[1:]]
    widths = [
        (int(row.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        for row in records
    ]
    planes = [
        np.ascontiguousarray(row.view(np.uint8)[byte::8])
        for row, width in zip(records, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in zip(bounds, bounds[1:]):
        stream = compressor.compressobj(size=int(end - start) * len(planes))
        parts = [bytes([len(widths), *widths])]
        for plane in planes:
            parts.append(stream.compress(plane[start:end]))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        yield b"".join([*parts, stream.flush()])


def _decode_payloads(payloads: list[bytes], n_rows: int) -> np.ndarray:
    """Decode all payloads into one record matrix, zero-filling any missing trailing rows."""
    decompressor = zstandard.ZstdDecompressor()
    decompressed = []
    for payload in payloads:
        widths, content = payload[1 : 1 + payload[0]], payload[1 + payload[0] :]
        planes = np.frombuffer(decompressor.decompress(content), np.uint8).reshape(
            sum(widths), -1
        )
        decompressed.append((widths, planes))
    bounds = arrays.lengths_to_offsets(
        np.array([planes.shape[1] for _, planes in decompressed], np.int64)
    )
    records = np.zeros((n_rows, bounds[-1]), np.int64)
    for (widths, planes), start, end in zip(decompressed, bounds, bounds[1:]):
        plane_positions = (
            (row, byte) for row, width in enumerate(widths) for byte in range(width)
        )
        for (row, byte), plane in zip(plane_positions, planes):
            records[row, start:end].view(np.uint8)[byte::8] = plane
        records[0, start:end] = records[0, start:end].cumsum()
    return records
