"""Count tokens per document without materializing token ids.

A tokenizer splits text into pre-tokens, then splits each pre-token into subword pieces. A
document's token count is therefore the sum of occurrences times pieces over its distinct
pre-tokens, and the expensive model runs only once per distinct pre-token in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.corpus import Corpus, get_texts
from hoopline.llm.tokenizing import load_tokenizer
from hoopline.sources.scratch import materialize

# The most frequent pre-tokens use a broadcast join. These limits cap the broadcast at 6 MB.
BROADCAST_PRE_TOKENS = 1 << 17
_MAX_BROADCAST_PRE_TOKEN_BYTES = 32


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    broadcast_limit: int = BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each document, without adding special tokens.

    The join is split to avoid skew. The `broadcast_limit` most frequent pre-tokens, which would be
    hot keys, are joined map-side; the rest use a shuffle join. Null or empty text has 0 bytes and
    0 tokens. See `corpus` for other edge cases.
    """
    corpus = Corpus.of(documents)
    vocabulary_df = materialize(piece_counts(corpus, tokenizer_path), "pre-tokens")
    (total_occurrences,) = vocabulary_df.agg(F.sum("occurrences")).first()
    # Only a limited number of pre-tokens can reach this share of occurrences, bounding the sort.
    candidates_df = vocabulary_df.filter(
        F.col("occurrences") * (512.0 * broadcast_limit) >= (total_occurrences or 1)
    )
    eligible_df = candidates_df.filter(
        F.length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    hot_pre_tokens = eligible_df.orderBy(F.desc("occurrences"), "pre_token").limit(
        broadcast_limit
    )
    hot_pre_tokens = corpus.spark.sparkContext.broadcast(
        hot_pre_tokens.drop("occurrences").toArrow()
    )

    partial_counts_df = corpus.map_batches(
        lambda batch: _count_pre_tokens(batch, tokenizer_path, hot_pre_tokens.value),
        "doc_id long, n_bytes long, counted long, pre_token binary, frequency long",
    )
    token_count = F.col("counted") + F.col("frequency") * F.coalesce("pieces", F.lit(0))
    return (
        partial_counts_df.join(vocabulary_df, "pre_token", "left")
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(token_count).alias("n_tokens"))
    )


def piece_counts(corpus: Corpus, tokenizer_path: str) -> DataFrame:
    """Return each distinct `pre_token` in the corpus with its `occurrences` and `pieces` counts."""

    def count_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens, _ = load_tokenizer(tokenizer_path).pre_tokenize(get_texts(batch))
        occurrences = np.bincount(pre_tokens.indices.to_numpy())
        return pa.record_batch(
            {"pre_token": pre_tokens.dictionary, "occurrences": occurrences}
        )

    def add_piece_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = load_tokenizer(tokenizer_path).count_pieces(batch["pre_token"])
            yield batch.append_column("pieces", pa.array(pieces))

    return (
        corpus.map_batches(count_occurrences, "pre_token binary, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(add_piece_counts, "pre_token binary, occurrences long, pieces long")
    )


def _count_pre_tokens(
    batch: pa.RecordBatch, tokenizer_path: str, hot_pre_tokens: pa.Table
) -> pa.RecordBatch:
    """Return a summary row per document, plus a row for each of its distinct rare pre-tokens.

    The summary's `counted` column holds the token count of the pre-tokens in `hot_pre_tokens`.
    """
    texts = get_texts(batch)
    doc_ids = batch["doc_id"].to_numpy()
    pre_tokens, offsets = load_tokenizer(tokenizer_path).pre_tokenize(texts)
    dictionary = pre_tokens.dictionary
    indices = pre_tokens.indices.to_numpy()
    hot_piece_counts = arrays.combine_chunks(
        hot_pre_tokens["pieces"].take(
            pc.index_in(dictionary, hot_pre_tokens["pre_token"])
        )
    )
    summary_columns = {
        "doc_id": doc_ids,
        "n_bytes": pc.binary_length(texts).cast(pa.int64()),
        "counted": arrays.sums(
            hot_piece_counts.fill_null(0).to_numpy()[indices], offsets
        ),
        # Any join key works when the frequency is 0, so use the document id to avoid skew.
        "pre_token": arrays.to_binary(doc_ids, np.arange(len(doc_ids) + 1)),
        "frequency": np.zeros(len(doc_ids), np.int64),
    }
    rare_positions = np.flatnonzero(
        hot_piece_counts.is_null().to_numpy(zero_copy_only=False)[indices]
    )
    doc_indices = np.searchsorted(offsets, rare_positions, "right") - 1
    packed_pairs, frequency = np.unique(
        doc_indices << 32 | indices[rare_positions], return_counts=True
    )
    doc_indices, indices = np.divmod(packed_pairs, 1 << 32)
    zeros = np.zeros(len(packed_pairs), np.int64)
    rare_columns = [
        doc_ids[doc_indices],
        zeros,
        zeros,
        dictionary.take(indices),
        frequency,
    ]
    return pa.concat_batches(
        [
            pa.record_batch(summary_columns),
            pa.record_batch(rare_columns, list(summary_columns)),
        ]
    )
