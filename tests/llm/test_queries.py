"""Test the built-in queries against Python reference implementations on the smallest dataset."""

import hashlib
import math
import re
import zlib
from collections import Counter
from functools import partial
from itertools import accumulate
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from hoopline.llm import queries
from hoopline.llm.tokenizing import tokenizer_path
from tests.compare import run_checks_concurrently
from tests.llm import (
    test_jaccard_join,
    test_kneser_ney,
    test_quality,
    test_substring_dedup,
)
from tests.llm.samples import words_of

# Expected leading columns of each query's output schema.
EXPECTED_SCHEMAS = {
    queries.stored_token_ids: "doc_id long, start long, n_tokens long, ids_crc32 long",
    queries.near_duplicate_groups: "doc_id long, n_shingles long, component_id long",
    queries.language_model_scores: (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double"
    ),
    queries.predicted_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    queries.repeated_passages: "doc_id long, n_words long, n_removed long, kept_sha256 string",
    queries.packed_pieces: (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
        " sequence_id long, offset long"
    ),
    queries.sentencepiece_ids: "doc_id long, n_tokens long, ids array, parity boolean",
    queries.quality_verdicts: (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean"
    ),
}


@pytest.fixture(scope="module")
def documents(data_root):
    rows = (
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def texts(documents):
    return {doc_id: row["text"] for doc_id, row in documents.items()}


@pytest.fixture(scope="module")
def result(spark, data_root, documents):
    def run_query(query):
        df = query(spark, f"{data_root}/sf0.001")
        actual_schema = ", ".join(
            f"{field.name} {field.dataType.typeName()}" for field in df.schema
        )
        rows = sorted(df.collect())
        assert actual_schema.startswith(EXPECTED_SCHEMAS[query])
        assert {row.doc_id for row in rows} == documents.keys()
        return rows

    futures = run_checks_concurrently(
        {query: partial(run_query, query) for query in EXPECTED_SCHEMAS}
    )
    return lambda query: futures[query].result()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_stored_token_ids(result, texts, byte_tokenizer, library_ids):
    ids = [library_ids(byte_tokenizer, text) + [0] for text in texts.values()]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(texts, starts, map(len, ids), map(crc32, ids))
    assert result(queries.stored_token_ids) == list(expected)


def test_near_duplicate_groups(result, texts):
    shingle_sets, edges, components = test_jaccard_join.brute_force_jaccard_join(
        texts, 0.8, 5
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts
    ]
    assert (
        edges and [row[:3] for row in result(queries.near_duplicate_groups)] == expected
    )


def test_language_model_outperforms_baseline_on_held_out_documents(result):
    rows = result(queries.language_model_scores)
    held_out = [row for row in rows if zlib.crc32(b"%d" % row.doc_id) % 5 == 1]
    assert held_out == [row for row in rows if row.held_out]
    assert rows[0].train_tokens == sum(row.n_known for row in rows if not row.held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_language_model_scores_match_reference_model(result, texts):
    rows = result(queries.language_model_scores)
    reference = test_kneser_ney.ReferenceKneserNeyModel(
        [texts[row.doc_id] for row in rows if not row.held_out], 3
    )
    for row in rows:
        probabilities = map(reference.probability, reference.ngrams(texts[row.doc_id]))
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)), rel=1e-9)


def test_predicts_language_of_held_out_documents(result, documents):
    rows = result(queries.predicted_languages)
    held_out = [row for row in rows if zlib.crc32(b"%d" % row.doc_id) % 4 == 2]
    assert held_out == [row for row in rows if row.held_out]
    assert (
        fmean(row.lang_pred == documents[row.doc_id]["lang"] for row in held_out) > 0.95
    )


def test_token_counts(result, texts, byte_tokenizer, library_ids):
    for row in result(queries.token_counts):
        n_tokens = len(library_ids(byte_tokenizer, texts[row.doc_id]))
        assert row[1:] == (len(texts[row.doc_id].encode()), n_tokens, n_tokens > 1024)


def test_repeated_passages(result, texts):
    retained_words = test_substring_dedup.brute_force_substring_dedup(texts, 13)
    for row in result(queries.repeated_passages):
        assert row.n_words - row.n_removed == len(retained_words[row.doc_id])
        assert (
            row.kept_sha256
            == hashlib.sha256(" ".join(retained_words[row.doc_id]).encode()).hexdigest()
        )


def test_packed_pieces_have_low_padding_overhead(
    result, texts, word_tokenizer, library_ids
):
    pieces = result(queries.packed_pieces)
    for piece in pieces:
        ids = library_ids(word_tokenizer, texts[piece.doc_id]) + [2]
        assert piece.ids_crc32 == crc32(ids[piece.start : piece.start + piece.length])
    n_windows = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * (n_windows - 1)


def test_sentencepiece_ids(result, texts):
    reference = SentencePieceProcessor(tokenizer_path(queries.PIECE_MODEL))
    for row in result(queries.sentencepiece_ids):
        assert (
            row.parity
            and row.round_trip
            and row.ids == reference.encode(texts[row.doc_id])
        )


def test_quality_verdicts(result, texts):
    expected = [
        (doc_id, *test_quality.compute_reference_metrics(text))
        for doc_id, text in texts.items()
    ]
    assert [row[:7] for row in result(queries.quality_verdicts)] == expected


def test_boilerplate_filter_matches_reference_per_host_line_counts(
    result, documents, texts
):
    def get_normalized_lines(doc_id):
        tokenized_lines = filter(None, map(words_of, texts[doc_id].split("\n")))
        return [
            (re.sub("[0-9]+", "0", " ".join(line).lower()), len(line))
            for line in tokenized_lines
        ]

    distinct_docs = {
        (row["source"], row["text"]): doc_id
        for doc_id, row in documents.items()
        if get_normalized_lines(doc_id)
    }
    host_doc_counts = Counter(host for host, _ in distinct_docs)
    line_doc_freqs = Counter(
        (host, line)
        for (host, _), doc_id in distinct_docs.items()
        for line in dict(get_normalized_lines(doc_id))
    )
    for row in result(queries.quality_verdicts):
        host = documents[row.doc_id]["source"]
        threshold = max(4, min(1000, 0.005 * host_doc_counts[host]))
        removed_word_counts = [
            n_words
            for line, n_words in get_normalized_lines(row.doc_id)
            if line_doc_freqs[host, line] > threshold
        ]
        assert (row.n_removed_lines, row.n_removed_words) == (
            len(removed_word_counts),
            sum(removed_word_counts),
        )
        assert row.kept == (
            not row.base_failed and 2 * sum(removed_word_counts) <= row.n_words
        )
