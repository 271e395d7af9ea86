"""Ready-made queries over `<folder>/documents.parquet`, each called as `query(spark, folder)`.

Where an operator's output is as large as the corpus, the query reports a checksum of it, by which
two runs can be compared. Tokenizer files are looked up in $TOKENIZER_DIR.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import packing, quality, sentencepiece_codec, simhash, token_store
from hoopline.llm.corpus import Corpus
from hoopline.llm.jaccard_join import JaccardJoin
from hoopline.llm.kneser_ney import KneserNeyModel
from hoopline.llm.language_id import LanguageModel
from hoopline.llm.lexical_search import SketchIndex
from hoopline.llm.periodic_runs import collapse_runs
from hoopline.llm.substring_dedup import remove_duplicate_substrings
from hoopline.llm.token_counts import count_tokens
from hoopline.llm.tokenizing import tokenizer_path
from hoopline.sources.scratch import materialize, scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"

CONTEXT_TOKENS = 1024


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all token ids through ORC and return each document's offset and checksum."""
    orc_path = f"{scratch_folder(spark, 'tokens')}/orc"
    documents = read_documents(spark, folder)
    token_store.write_tokens(
        documents, orc_path, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID
    )
    checksums = token_store.read_tokens(spark, orc_path).mapInArrow(
        _compute_id_checksums, "doc_id long, n_tokens long, ids_crc32 long"
    )
    with_offsets = token_store.with_start_offsets(materialize(checksums, "checksums"))
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on 5-word shingles."""
    return JaccardJoin.of(read_documents(spark, folder)).components()


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a trigram model and a unigram baseline trained on 80% of them."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(1, folds=5)
    model = KneserNeyModel.train(
        documents.filter(~held_out), scratch_folder(spark, "ngrams")
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, holding out 25% of them from training."""
    documents = Corpus.of(read_documents(spark, folder), "lang").rows
    held_out = _in_fold(2, folds=4)
    predictions = LanguageModel.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(read_documents(spark, folder), tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    return remove_duplicate_substrings(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece with a checksum."""
    documents = read_documents(spark, folder)
    pieces = packing.pack(documents, tokenizer_path(WORD_TOKENIZER), WORD_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a SentencePiece model, checking parity and round-trip decoding."""
    return sentencepiece_codec.encode(
        read_documents(spark, folder), tokenizer_path(PIECE_MODEL)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics, detect per-source boilerplate, and flag the documents to keep."""
    assessments = quality.assess_quality(read_documents(spark, folder))
    with_counts = assessments.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )
    return with_counts.drop("removed_lines")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by SimHash fingerprints within a Hamming distance of 4."""
    groups = simhash.near_duplicates(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 contamination candidates for each item in `<folder>/benchmark.parquet`."""
    index_path = f"{scratch_folder(spark, 'search')}/index"
    index = SketchIndex.build(read_documents(spark, folder), index_path)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    matches = index.search(items.select(F.col("item_id").alias("query_id"), "text"))
    return matches.withColumnRenamed("query_id", "item_id")


def loop_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and run and collapsed-text digests.

    Ties for the longest run are broken by earliest start, then by shortest period.
    """
    longest = "array_min(transform(runs, r -> struct(-r.length AS rank, r.start, r.period, r))).r"
    run_lines = (
        r"transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"
    )
    return (
        collapse_runs(documents)
        .withColumn("longest", F.expr(longest))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.expr(run_lines), ""), 256).alias("runs_sha256"),
            _words_digest().alias("collapsed_sha256"),
        )
    )


def _words_digest() -> Column:
    """Return the SHA-256 digest of `text` with whitespace collapsed and trimmed."""
    return F.sha2(F.trim(F.regexp_replace("text", r"\s+", " ")), 256)


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _compute_id_checksums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets).astype(np.int64),
                "ids_crc32": pa.array(checksums, pa.int64()),
            }
        )
