import math
import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from hoopline.llm import lexical_search
from hoopline.llm.lexical_search import Bm25, SketchIndex
from hoopline.llm.sketches import TopKCollector, QueryBlock, Segment
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_mixed_texts,
    generate_random_text,
    make_dirty_documents_df,
)


def extract_terms(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def run_reference_search(texts, queries, k, k1_tenths=20, b=50):
    term_freqs = {
        doc_id: Counter(terms)
        for doc_id, text in texts.items()
        if (terms := extract_terms(text))
    }
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for counts in term_freqs.values())
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    length_norms = {
        doc_id: 100 - b + b * counts.total() * n_docs // n_terms
        for doc_id, counts in term_freqs.items()
    }

    def score_term(doc_id, term):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        tf = term_freqs[doc_id][term]
        return (
            idf * (10**9 * tf // (1000 * tf + k1_tenths * length_norms[doc_id]))
            if tf
            else 0
        )

    rows = []
    for query_id, text in queries.items():
        scores = {
            doc_id: sum(score_term(doc_id, term) for term in set(extract_terms(text)))
            for doc_id in term_freqs
        }
        top_k = sorted(
            (-score, doc_id) for doc_id, score in scores.items() if score > 0
        )[:k]
        rows += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        ]
    return sorted(rows)


def search(index, queries, k):
    queries_df = make_dirty_documents_df(index.segments.sparkSession, queries.items())
    return sorted(
        index.search(queries_df.withColumnRenamed("doc_id", "query_id"), k).collect()
    )


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case texts plus enough exact duplicates to cause ties at the top-k cutoff."""
    rng = random.Random(4)
    return generate_mixed_texts() | dict.fromkeys(
        rng.sample(range(1000, 9000), 70), generate_random_text(rng, 30)
    )


@pytest.fixture(scope="module")
def questions(corpus):
    rng = random.Random(5)
    random_queries = [generate_random_text(rng, n) for n in (1, 3, 10, 40, 3000)]
    return dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_queries, list(corpus.values())[-1], "unheard"],
            -3,
        )
    )


@pytest.mark.parametrize("k", [1, 7, 500])
def test_search_matches_reference_on_edge_cases_and_ties(
    spark, tmp_path, corpus, questions, k
):
    SketchIndex.build(
        make_dirty_documents_df(spark, corpus.items()), str(tmp_path / "index")
    )
    reloaded = SketchIndex.load(spark, str(tmp_path / "index"))
    assert search(reloaded, questions, k) == run_reference_search(corpus, questions, k)


def test_search_with_multiple_query_blocks_and_custom_bm25_parameters(
    spark, tmp_path, corpus, questions, monkeypatch
):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 8000)
    index = SketchIndex.build(
        make_documents_df(spark, corpus.items()), str(tmp_path / "index"), Bm25(12, 75)
    )
    assert search(index, questions, 5) == run_reference_search(
        corpus, questions, 5, 12, 75
    )


def test_finds_last_term_of_text_larger_than_segment(spark, tmp_path):
    texts = {
        1: "filler " * (lexical_search.SEGMENT_BYTES // 6) + "needle",
        2: "other",
        3: "filler",
    }
    index = SketchIndex.build(
        make_documents_df(spark, texts.items()), str(tmp_path / "index")
    )
    assert (
        search(index, {0: "Needle!"}, 5)
        == run_reference_search(texts, {0: "needle"}, 5)
        != []
    )


@pytest.mark.parametrize(
    "texts, queries",
    [({}, {1: "word"}), ({1: None, 2: "?!"}, {1: "word"}), ({1: "word"}, {})],
)
def test_empty_index_or_query_set_returns_no_rows(spark, tmp_path, texts, queries):
    index = SketchIndex.build(
        make_documents_df(spark, texts.items()), str(tmp_path / "index")
    )
    assert search(index, queries, 5) == []


def test_searches_separate_indexes_as_one_corpus_across_bm25_parameters(
    spark, tmp_path, corpus, questions
):
    short_texts = {
        doc_id: text for doc_id, text in corpus.items() if len(text or "") < 200
    }
    crawls = {
        "short": short_texts.items(),
        "long": corpus.items() - short_texts.items(),
        "empty": [],
    }
    for name, rows in crawls.items():
        SketchIndex.build(make_documents_df(spark, rows), str(tmp_path / name))
    index_dirs = [str(tmp_path / name) for name in crawls]
    for parameters in ((20, 50), (3, 100), (0, 0)):
        index = SketchIndex.load(spark, *index_dirs, scoring=Bm25(*parameters))
        assert search(index, questions, 2) == run_reference_search(
            corpus, questions, 2, *parameters
        )
    with pytest.raises(ValueError):
        Bm25(b_percent=101)


def check_top_ten_rescoring(rng, counts, index_damping_fn, query_damping_fn):
    """Check one query's score upper bounds and top 10 results, and return the rescored count.

    The damping functions map document lengths to BM25 length normalization terms at index
    time and query time, respectively.
    """
    vocabulary = pa.array([b"t%d" % n for n in range(5000)])
    lengths = counts.sum(axis=1)
    entries = (np.flatnonzero(counts), counts[counts > 0])
    segment = Segment.of(
        np.arange(2000), lengths, index_damping_fn(lengths), vocabulary, *entries
    )
    terms = np.arange(0, 5000, 250)
    weights = rng.integers(1, 9000, 5000)
    term_freqs = counts[:, terms]
    dampings = query_damping_fn(lengths)
    scores = (
        10**9 * term_freqs // (1000 * term_freqs + dampings[:, None]) @ weights[terms]
    )
    assert (segment.upper_bounds(terms, weights[terms], dampings) >= scores).all()

    block = QueryBlock(
        np.array([9]), vocabulary, weights, 0 * terms, terms, query_damping_fn
    )
    collector = TopKCollector(block, k=10)
    collector.visit(Segment.from_row(segment.to_row()))
    assert (
        collector.to_rows()["doc_id"].to_pylist() == np.argsort(-scores)[:10].tolist()
    )
    return collector.rescored


def test_sketch_upper_bounds_hold_and_prune_most_candidates():
    rng = np.random.default_rng(0)
    damping_fn = partial(np.full_like, fill_value=10**6)
    impacts = rng.integers(1, 1_000_001, (2000, 5000)) * (
        rng.random((2000, 5000)) < 0.02
    )
    # Minimum term frequencies needed to reach these impact scores.
    counts = -(-1000 * impacts // np.maximum(10**6 - impacts, 1))
    assert check_top_ten_rescoring(rng, counts, damping_fn, damping_fn) < 200


@pytest.mark.parametrize("average", [50, 400, 600, 5000])
def test_upper_bounds_hold_and_prune_after_average_length_changes(average):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 10, (2000, 5000)) * (rng.random((2000, 5000)) < 0.02)
    index_damping_fn, query_damping_fn = (
        partial(Bm25().dampings, n_documents=1, n_terms=n) for n in (500, average)
    )
    assert (
        check_top_ten_rescoring(rng, counts, index_damping_fn, query_damping_fn)
        < len(counts) / 2
    )
