"""ORC storage for token ids, supporting parallel training reads and document lookups.

Each row is one document: `doc_id`, `n_tokens` and `ids`. ORC stores all three with integer
run-length encoding. Rows are sorted by `doc_id` within and across files, so file, stripe and row
group statistics prune id ranges, and a Bloom filter per row group rules out ids within a range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hoopline.llm import arrays
from hoopline.llm.corpus import Corpus, map_batches, get_texts
from hoopline.llm.ordering import with_exclusive_prefix_sum
from hoopline.llm.tokenizing import load_tokenizer

SCHEMA = "doc_id long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """ORC layout settings. Parallel reads split by stripe, and lookups decode whole row groups."""

    text_bytes_per_file: int = 32 << 20
    stripe_bytes: int = 8 << 20
    rows_per_group: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"


def write_tokens(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each document, append `end_id`, and write the result to a new `output_dir`.

    Null or empty text is stored as just `end_id`. See `corpus` for other edge cases. Rows are
    sorted before encoding because the text is smaller than its token ids.
    """
    corpus = Corpus.of(documents)
    partitioned_df = corpus.rows.repartitionByRange(
        corpus.parts(layout.text_bytes_per_file), "doc_id"
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = load_tokenizer(tokenizer_path).encode(
            get_texts(batch), end_id
        )
        token_lists = arrays.to_list_array(token_ids.view(np.int32), offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": token_lists,
        }
        return pa.record_batch(columns)

    options = {
        "compression": layout.compression,
        "orc.stripe.size": layout.stripe_bytes,
        "orc.rows.between.memory.checks": 1,
        "orc.create.index": True,
        "orc.row.index.stride": layout.rows_per_group,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": layout.bloom_false_positives,
    }
    encoded_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id"), encode_batch, SCHEMA
    )
    encoded_df.write.options(**options).orc(output_dir)


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read tokenized documents. Files are split by stripe, and `doc_id` filters are pushed down."""
    return spark.read.schema(SCHEMA).orc(input_dir)


def with_start_offsets(tokens_df: DataFrame) -> DataFrame:
    """Add `start`, each document's offset in the global token stream. Drop `ids` before calling."""
    return with_exclusive_prefix_sum(tokens_df, "doc_id", "n_tokens", "start")
