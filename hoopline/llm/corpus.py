"""Input normalisation and batching for corpus operators.

All operators handle edge cases the same way:

- Rows with a null `doc_id` are dropped.
- Rows are deduplicated by `doc_id`, keeping the one whose text sorts last.
- Null text is treated as an empty string. Invalid UTF-8 is replaced with U+FFFD.
- Text is never truncated, regardless of length.
- Columns that were not requested are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.workers import prepare_workers
from hoopline.operators.joins import MAX_BROADCAST_IDS
from hoopline.sources.scratch import materialize

# Bytes of text per batch: large enough to amortise Python overhead, yet cache-friendly.
BATCH_BYTES = 2 << 20

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class Corpus:
    """Documents with unique ids, plus the size statistics that operators use for partitioning."""

    rows: DataFrame
    n_documents: int

    @classmethod
    def of(cls, documents: DataFrame, *extra_columns: str) -> Corpus:
        """Build a corpus from `doc_id`, `text` and `extra_columns`, applying the rules above."""
        prepare_workers(documents.sparkSession)
        valid_rows = documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
            *exclude_columns(extra_columns),
        ).filter(F.col("doc_id").isNotNull())
        n_rows, n_documents = valid_rows.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        n_duplicates = n_rows - n_documents
        return cls(
            (
                _deduplicate_by_id(valid_rows, n_duplicates)
                if n_duplicates
                else valid_rows
            ),
            n_documents,
        )

    @cached_property
    def n_bytes(self) -> int:
        """Estimated size in bytes, computed lazily because it requires a full scan of the text."""
        (text_bytes,) = self.rows.agg(F.sum(F.octet_length("text"))).first()
        return (text_bytes or 0) + ROW_BYTES * self.n_documents

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def parts(self, partition_bytes: int) -> int:
        """Return the partition count for a target size, no lower than the default parallelism."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return max(parallelism, math.ceil(self.n_bytes / partition_bytes))

    def map_batches(
        self, transform: BatchTransform, schema: str, max_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        return map_batches(self.rows, transform, schema, max_bytes)


def exclude_columns(
    names: Iterable[str], taken: Iterable[str] = ("doc_id", "text")
) -> list[str]:
    """Deduplicate `names` and drop any that match `taken` case-insensitively, as Spark would."""
    taken = {name.lower() for name in taken}
    return [name for name in dict.fromkeys(names) if name.lower() not in taken]


def map_batches(
    rows: DataFrame,
    transform: BatchTransform,
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `transform` to `rows` in Arrow batches of about `max_bytes` of `text`."""
    return rows.mapInArrow(
        lambda batches: map(transform, split_text_batches(batches, max_bytes)), schema
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts_by_size(batch["text"], max_bytes):
            yield batch[chunk]


def slice_texts_by_size(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    return arrays.slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def get_texts(batch: pa.RecordBatch | pa.Table) -> pa.Array:
    return arrays.combine_chunks(batch["text"]).cast(pa.string()).fill_null("")


def _deduplicate_by_id(rows: DataFrame, n_duplicates: int) -> DataFrame:
    """Keep one row per `doc_id`.

    `n_duplicates` is an upper bound on the number of duplicated ids. If that many ids can be
    broadcast, only their rows are shuffled, and only once, however often the corpus is read.
    """
    if n_duplicates > MAX_BROADCAST_IDS:
        return _get_max_row_per_id(rows)
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    duplicate_rows = rows.join(F.broadcast(duplicate_ids), "doc_id", "left_semi")
    deduplicated = materialize(_get_max_row_per_id(duplicate_rows), "repeated-ids")
    return rows.join(
        F.broadcast(deduplicated.select("doc_id")), "doc_id", "left_anti"
    ).union(deduplicated)


def _get_max_row_per_id(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy("row.doc_id").orderBy(F.desc("row"))
    ranked = rows.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter(F.col("rank") == 1).select("row.*")
