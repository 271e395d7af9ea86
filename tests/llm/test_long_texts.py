"""Test that texts exceeding the batch, bundle and segment sizes are processed without truncation."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from hoopline.llm import queries
from hoopline.llm.tally import BUNDLE_BYTES
from tests.compare import run_checks_concurrently
from tests.llm.samples import make_documents_df, generate_random_text

QUERIES = (
    queries.stored_token_ids,
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.token_counts,
    queries.repeated_passages,
    queries.sentencepiece_ids,
    queries.quality_verdicts,
)
WORDS = BUNDLE_BYTES // 4


@pytest.fixture(scope="module")
def texts():
    """Return a long text, a near-duplicate of it, and a short text with the same 20-word suffix."""
    rng = random.Random(0)
    long_text = generate_random_text(rng, WORDS)
    return {
        1: long_text,
        2: f"{long_text} more",
        3: f"{generate_random_text(rng, 80)} own {' '.join(long_text.split()[-20:])}",
    }


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory, texts):
    data_dir = tmp_path_factory.mktemp("long")
    documents_df = make_documents_df(
        spark, [(doc_id, text, "en", "a") for doc_id, text in texts.items()]
    )
    pq.write_table(documents_df.toArrow(), data_dir / "documents.parquet")

    def run_query(query):
        return sorted(query(spark, str(data_dir)).drop("ids").collect())

    futures = run_checks_concurrently(
        {query: partial(run_query, query) for query in QUERIES}
    )
    return lambda query: futures[query].result()


def test_all_tokens_are_counted_stored_and_decoded(
    result, texts, byte_tokenizer, library_ids
):
    n_tokens = len(library_ids(byte_tokenizer, texts[1]))
    assert (
        len(texts[1]) > BUNDLE_BYTES
        and result(queries.token_counts)[0].n_tokens == n_tokens
    )
    assert result(queries.stored_token_ids)[1].start == n_tokens + 1
    assert all(
        row.parity and row.round_trip for row in result(queries.sentencepiece_ids)
    )


def test_scoring_and_deduplication_process_all_words(result):
    assert result(queries.quality_verdicts)[0].n_words == WORDS
    assert result(queries.language_model_scores)[0].n_known == WORDS + 1
    assert [row.component_id for row in result(queries.near_duplicate_groups)] == [
        1,
        1,
        3,
    ]
    assert [row.n_removed for row in result(queries.repeated_passages)] == [
        0,
        WORDS,
        20,
    ]
