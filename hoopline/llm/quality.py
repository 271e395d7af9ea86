"""Removes per-host boilerplate lines and filters out low-quality documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.corpus import Corpus, map_batches, exclude_columns, get_texts
from hoopline.llm.words import Words, generate_hash_key
from hoopline.llm.workers import clear_worker_cache
from hoopline.operators.joins import skew_join
from hoopline.sources.scratch import materialize

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = "#*$%&|<>"

REPEAT_WORDS = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    Lines are compared after lowercasing and normalizing numbers and whitespace. A line is
    *boilerplate* for a host if it appears in more than `line_share` of the host's documents. It is
    never boilerplate in `rare_line` documents or fewer, and always is in more than `common_line`.
    Exact duplicates count as one document, so a widely copied page is not mistaken for boilerplate.

    A document is flagged `depleted` if more than `removed_percent` of its words are boilerplate. It
    fails the base checks with fewer than `min_words` words or over `repeat_percent` repeated words.
    """

    host: str = "source"
    line_share: float = 0.005
    rare_line: int = 4
    common_line: int = 1000
    removed_percent: int = 50
    min_words: int = 50
    repeat_percent: int = 50


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and filter flags.

    The metrics are `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in a trigram that
    repeats within the text). `removed_lines` lists the zero-based indices of boilerplate lines, and
    `n_removed_words` counts their words. A document is `kept` unless `base_failed` or `depleted`.

    Null or empty text scores 0 on every metric and fails the length check. Documents with a null
    host are grouped as one host. Blank lines are never boilerplate. See `corpus` for other edge
    cases.
    """
    return _assess_corpus(Corpus.of(documents, rules.host), rules)


def clean_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with boilerplate removed.

    The output has `doc_id`, `text` and the `carry` columns. Column names are deduplicated, so
    `carry` may list every input column.
    """
    carry = exclude_columns(carry)
    corpus = Corpus.of(documents, rules.host, *carry)
    passing_docs = (
        _assess_corpus(corpus, rules).filter("kept").select("doc_id", "removed_lines")
    )
    df = corpus.rows.select("doc_id", F.struct("*").alias("row")).join(
        passing_docs, "doc_id"
    )
    df = df.withColumn("lines", F.split("row.text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return df.select(
        "doc_id", text.alias("text"), *(F.col("row")[c].alias(c) for c in carry)
    )


def _assess_corpus(corpus: Corpus, rules: QualityRules) -> DataFrame:
    lines = materialize(_explode_line_hashes(corpus.rows, rules.host), "lines")
    boilerplate = (
        skew_join(lines, _find_boilerplate(lines, rules), ["host", "line"], "left_semi")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("number")).alias("lines"),
            F.sum("words").alias("words"),
        )
    )
    metrics = map_batches(
        corpus.rows.select("doc_id", "text"), _compute_metrics, _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    n_removed_words = F.coalesce("words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.repeat_percent * n_words
    fails_base_checks = (n_words < rules.min_words) | is_repetitive
    exceeds_boilerplate_limit = 100 * n_removed_words > rules.removed_percent * n_words
    return metrics.join(boilerplate, "doc_id", "left").select(
        *metrics.columns,
        fails_base_checks.alias("base_failed"),
        (~fails_base_checks & ~exceeds_boilerplate_limit).alias("kept"),
        exceeds_boilerplate_limit.alias("depleted"),
        n_removed_words.alias("n_removed_words"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def _explode_line_hashes(df: DataFrame, host_col: str) -> DataFrame:
    """Return one narrow row per non-blank line, with hashes of the host, document and line."""
    lines = df.select("doc_id", "text", F.xxhash64(host_col).alias("host"))
    lines = lines.withColumn("content", F.xxhash64("text"))
    lines = lines.select(
        "*", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "line", _normalise_line(F.col("line"))
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    return lines.select(
        "doc_id",
        "host",
        "content",
        "number",
        F.xxhash64("line").alias("line"),
        (n_spaces + 1).alias("words"),
    )


def _normalise_line(line: Column) -> Column:
    single_spaced = F.trim(F.regexp_replace(line, r"\s+", " "))
    return F.regexp_replace(F.lower(single_spaced), "[0-9]+", "0")


def _find_boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the (host, line) pairs that qualify as boilerplate.

    Distinct counts shuffle by document first, so a large host or frequent line does not cause skew.
    """
    n_documents = F.count_distinct("content")
    host_counts = lines.groupBy("host").agg(n_documents.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(n_documents.alias("documents"))
    line_counts = skew_join(
        line_counts.filter(F.col("documents") > rules.rare_line), host_counts, ["host"]
    )
    threshold = F.least(
        F.col("host_documents") * rules.line_share, F.lit(rules.common_line)
    )
    return line_counts.filter(F.col("documents") > threshold).select("host", "line")


def _compute_metrics(batch: pa.RecordBatch) -> pa.RecordBatch:
    clear_worker_cache()
    texts = get_texts(batch)
    words = Words(texts, secret=generate_hash_key())
    starts = words.window_starts(REPEAT_WORDS)
    ngram_hashes = words.run_hashes(starts, REPEAT_WORDS) + words.owners[starts].view(
        np.uint64
    )
    ngram_groups = arrays.HashGroups(arrays.mix64(ngram_hashes))
    is_repeated = words.covered(
        starts[ngram_groups.spread(ngram_groups.sizes > 1)], REPEAT_WORDS
    )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))

    word_bytes = arrays.sums(words.ends - words.starts, words.bounds)
    contents = arrays.to_objects(texts.view(pa.binary()))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "word_chars": word_bytes - count_bytes(words.data & 0xC0 == 0x80),
            "n_symbols": count_bytes(_IS_SYMBOL[words.data]),
            "n_dup_lines": np.fromiter(
                map(_count_duplicate_lines, contents), np.int64, len(contents)
            ),
            "n_repeat_words": arrays.sums(is_repeated, words.bounds),
        }
    )


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
