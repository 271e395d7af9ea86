import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopline.llm.jaccard_join import JaccardJoin, suffix_bound
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    split_lowercase_words,
    generate_random_text,
    make_dirty_documents_df,
)


def shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, threshold, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = {}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        similarity = Fraction(
            overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )
        if similarity >= Fraction(str(threshold)):
            edges[left, right] = float(similarity)
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return (
        shingle_sets,
        edges,
        {doc_id: min(members) for doc_id, members in components.items()},
    )


def generate_near_duplicates(seed):
    """Generate texts by repeatedly editing copies, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    footer = generate_random_text(rng, 15)
    for length in (3, 6, 12, 30, 45, 60, 90, 150, 20_000):
        variants = [
            generate_random_text(rng, length, vocabulary=40).split()
            + footer.split() * (length > 40)
        ]
        for _ in range(25 if length < 1000 else 1):
            words = list(rng.choice(variants))
            position = rng.randrange(length)
            words[position : position + rng.randrange(3)] = generate_random_text(
                rng, rng.randrange(3), vocabulary=40
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-100, 10_000), len(texts)), texts))


@pytest.mark.parametrize("threshold, width", [(0.8, 5), (0.5, 2), (1.0, 1)])
def test_edges_and_components_match_brute_force(spark, threshold, width):
    texts = generate_near_duplicates(seed=width)
    shingle_sets, edges, components = brute_force_jaccard_join(texts, threshold, width)
    join = JaccardJoin.of(
        make_dirty_documents_df(spark, texts.items()), threshold, width
    )

    canonical_ids = {
        doc_id: min(k for k in shingle_sets if shingle_sets[k] == s) if s else doc_id
        for doc_id, s in shingle_sets.items()
    }
    assert {doc_id: row[1:] for doc_id, row in by_id(join.components()).items()} == {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id], canonical_ids[doc_id])
        for doc_id in texts
    }
    canonical_edges = [
        (*pair, s)
        for pair, s in edges.items()
        if all(canonical_ids[k] == k for k in pair)
    ]
    assert sorted(join.links().collect()) == sorted(canonical_edges)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    assert {
        doc_id: row.n_links for doc_id, row in by_id(join.link_counts()).items()
    } == {doc_id: degrees[doc_id] for doc_id in texts}


def test_threshold_is_inclusive_and_empty_sets_do_not_match(spark):
    texts = ["a b c d e f g h i", "A B C D E F G H", "a b c d e f g", "", "", None]
    rows_by_id = by_id(
        JaccardJoin.of(make_documents_df(spark, enumerate(texts))).components()
    )
    assert [rows_by_id[doc_id].n_shingles for doc_id in range(6)] == [5, 4, 3, 0, 0, 0]
    assert [rows_by_id[doc_id].component_id for doc_id in range(6)] == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]


@pytest.fixture
def verified(monkeypatch):
    """Record the candidate pairs that reach verification."""
    recorded_pairs = []
    original_verify = JaccardJoin._verified

    def record_and_verify(self, pairs_df):
        recorded_pairs.extend(pairs_df.collect())
        return original_verify(self, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", record_and_verify)
    return recorded_pairs


def test_templated_documents_avoid_pairwise_verification(spark, verified):
    rng, texts = random.Random(0), []
    words = generate_random_text(rng, 300).split()
    for _ in range(500):
        words[5::10] = [f"value{rng.randrange(10)}" for _ in range(30)]
        texts.append(" ".join(words))
    components_df = JaccardJoin.of(
        make_documents_df(spark, enumerate([*texts, f"{texts[7]} end"]))
    ).components()
    assert components_df.filter("doc_id <> component_id").collect() == [
        (500, 297, 7, 500)
    ]
    assert len(verified) < 100


def test_large_near_duplicate_cluster_needs_few_verifications(spark, verified):
    rng = random.Random(0)
    base_words = generate_random_text(rng, 200).split()
    texts = [
        " ".join([*base_words[: n % 200], f"own{n}", *base_words[n % 200 :]])
        for n in range(1500)
    ]
    # Add a misleading pivot: it has no unique shingles but is too long to match any near-duplicate.
    boilerplate = generate_random_text(rng, 90)
    texts += [
        f"{' '.join(base_words)} {boilerplate}",
        *[f"{' '.join(base_words[-4:])} {boilerplate}"] * 2500,
    ]
    components_df = JaccardJoin.of(
        make_documents_df(spark, enumerate(texts))
    ).components()
    assert dict(components_df.groupBy("component_id").count().collect()) == {
        0: 1500,
        1500: 1,
        1501: 2500,
    }
    assert len(set(verified)) == len(verified) < 20 * 1500


def test_handles_empty_input(no_documents):
    assert JaccardJoin.of(no_documents).components().collect() == []


@settings(deadline=None, database=None)
@given(*[st.sets(st.integers(0, 300), min_size=1, max_size=200)] * 2)
def test_suffix_bound_is_between_overlap_and_smaller_set_size(left, right):
    bound = suffix_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert len(left & right) <= bound <= min(len(left), len(right))
