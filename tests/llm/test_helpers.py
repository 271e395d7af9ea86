import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopline.llm import arrays
from hoopline.llm.components import connected_components
from hoopline.llm.corpus import Corpus
from hoopline.llm.ordering import with_exclusive_prefix_sum
from hoopline.llm.tally import NgramRequest, Aggregator
from hoopline.llm.words import Words
from tests.llm.samples import EDGE_CASE_TEXTS, make_dirty_documents_df, words_of

TEXTS = st.lists(st.text("ab \n\t\x00é\xa0", max_size=90), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_word_ngrams_are_equal(texts):
    texts = texts + [text or "" for text in EDGE_CASE_TEXTS]
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    for width in (1, 3):
        ngrams = [
            tuple(w[i : i + width]) for w in expected for i in range(len(w) - width + 1)
        ]
        hashes = words.run_hashes(words.window_starts(width), width).tolist()
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_is_stable_even_for_close_values(values):
    hashes = np.array(values, np.uint64)
    assert (
        arrays.argsort_hashes(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )


def test_sums_and_slices_allow_empty_and_oversized_items():
    offsets = np.array([0, 0, 2, 2, 3, 3])
    assert arrays.sums(np.array([1, 2, 3]), offsets).tolist() == [0, 3, 0, 3, 0]
    slices = arrays.slice_by_weight(np.array([2, 2, 9, 1]), 4)
    assert [(part.start, part.stop) for part in slices] == [(0, 2), (2, 3), (3, 4)]


def test_aggregator_sends_hot_key_once_per_batch_and_returns_global_total():
    aggregator = Aggregator("test", np.add, np.uint64, np.uint32)
    rng = np.random.default_rng(0)
    batches = [arrays.mix64(rng.zipf(1.5, 3000).astype(np.uint64)) for _ in range(3)]
    ngram_requests = [
        NgramRequest(keys, keys, np.ones(len(keys), int)) for keys in batches
    ]
    requests = pa.concat_tables(
        aggregator.requests(request, n, shards=5)
        for n, request in enumerate(ngram_requests)
    )
    sent_keys, _ = arrays.from_binary(requests["keys"], np.uint64)
    assert len(sent_keys) == sum(len(set(keys)) for keys in batches)

    responses = aggregator.answer(requests).append_column(
        "tally", pa.repeat("test", len(requests))
    )
    totals = aggregator.totals(
        ngram_requests[1], responses.filter(responses["sender"].to_numpy() == 1)
    )
    counts = Counter(np.concatenate(batches))
    assert totals.tolist() == [counts[key] for key in batches[1]]


def test_corpus_deduplicates_ids_and_replaces_invalid_utf8(spark):
    corpus = Corpus.of(
        make_dirty_documents_df(
            spark, [(1, "a", "en"), (1, "b", "de"), (2, None, None)]
        ),
        "lang",
    )
    assert sorted(map(tuple, corpus.rows.collect())) == [
        (1, "b", "de"),
        (2, None, None),
    ]
    assert corpus.n_documents == 2
    # Synthetic input with deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert Corpus.of(invalid_utf8_df).rows.first().text == "a\ufffdb"


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(5, 40)),
        (1, 1),
        (99, 5),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(101, 130), 100) | dict.fromkeys(
        [*range(6, 40), 99], 5
    )


def test_prefix_sum_accumulates_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("499 - id AS key", "499 - id AS value")
    prefix_sums = with_exclusive_prefix_sum(df, "key", "value", "before").collect()
    assert sorted(prefix_sums) == [
        (key, key, key * (key - 1) // 2) for key in range(500)
    ]
