import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from hoopline.llm import arrays, covering, queries, simhash
from hoopline.llm.corpus import BATCH_BYTES
from tests.llm.samples import (
    by_id,
    make_documents_df,
    split_lowercase_words,
    generate_mixed_texts,
    generate_random_text,
    make_dirty_documents_df,
)


def compute_reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]


def hamming_distance(left, right):
    return (left ^ right).bit_count()


def label_connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def assert_equals_brute_force(result_df, texts):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = label_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    assert by_id(result_df) == {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in texts
    }
    return len(set(fingerprints.values())) - len(set(components.values()))


def generate_nearby_fingerprints(seed, count, num_bits, sample_flip_count):
    """Generate distinct fingerprints by flipping some of an earlier one's lowest `num_bits` bits."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(set(fingerprints)) < count:
        parent = rng.choice(fingerprints)
        fingerprints.append(
            parent
            ^ sum(
                1 << bit for bit in rng.sample(range(num_bits), sample_flip_count(rng))
            )
        )
    return dict(enumerate(set(fingerprints)))


def test_groups_match_brute_force_on_dirty_rows_and_near_duplicates(spark, tmp_path):
    rng = random.Random(1)
    texts = generate_mixed_texts()
    words = generate_random_text(rng, 900).split()
    for doc_id in range(1000, 1060):
        words[rng.randrange(len(words))] = f"Edit{doc_id}"
        texts[doc_id] = " ".join(words)
    make_dirty_documents_df(spark, texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        assert_equals_brute_force(queries.simhash_groups(spark, str(tmp_path)), texts)
        > 20
    )


def test_groups_match_brute_force_on_sample_corpus(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    assert (
        assert_equals_brute_force(queries.simhash_groups(spark, sample_tables), texts)
        > 0
    )


def test_fingerprint_zeroes_tied_bits_and_handles_text_larger_than_batch(spark):
    texts = {
        1: "A b c d e",
        2: "a b c d " * (BATCH_BYTES // 8) + "w x y z " * (BATCH_BYTES // 7),
    }
    result = by_id(simhash.fingerprints(make_documents_df(spark, texts.items())))
    first_hash, second_hash = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c d", b"b c d e")
    )
    assert result[1].fingerprint % 2**64 == first_hash & second_hash
    assert result[2].fingerprint % 2**64 == compute_reference_fingerprint(texts[2])


def test_deduplicates_new_crawl_against_previous_crawl(spark):
    rng = random.Random(2)
    texts = generate_mixed_texts()
    for start_id in range(1000, 1100, 20):
        words = generate_random_text(rng, 900).split()
        for doc_id in range(start_id, start_id + 20):
            words[rng.randrange(len(words))] = f"Edit{doc_id}"
            texts[doc_id] = " ".join(words)
    previous_texts = {
        1090: f"{texts[1010]} tail",
        1091: texts[1030],
        1092: None,
        1093: generate_random_text(rng, 50),
    }
    seen_df = simhash.fingerprints(make_documents_df(spark, previous_texts.items()))
    seen_df = seen_df.union(seen_df.selectExpr("doc_id", "NULL")).union(seen_df)
    documents_df = make_dirty_documents_df(spark, texts.items())

    def brute_force_dedup(*crawls):
        fingerprints = {
            (i, doc_id): compute_reference_fingerprint(text)
            for i, crawl in enumerate(crawls)
            for doc_id, text in crawl.items()
        }
        roots = label_connected_components(
            fingerprints, find_pairs_within_radius(fingerprints, 4)
        ).values()
        return {
            doc_id: (doc_id, texts[doc_id], "x")
            for crawl_index, doc_id in roots
            if crawl_index == len(crawls) - 1
        }

    assert by_id(
        simhash.deduplicate(documents_df, carry=["size"])
    ) == brute_force_dedup(texts)
    assert by_id(
        simhash.deduplicate(documents_df, seen_df, ["size"])
    ) == brute_force_dedup(previous_texts, texts)
    assert (
        len(brute_force_dedup(previous_texts, texts))
        == len(brute_force_dedup(texts)) - 3
    )


def test_empty_input_returns_no_rows(no_documents):
    result_df = simhash.near_duplicates(no_documents)
    assert (
        result_df.columns == ["doc_id", "fingerprint", "component_id"]
        and not result_df.collect()
    )
    assert not simhash.deduplicate(no_documents, result_df).collect()


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = np.array(covering.covering_masks(radius, seed=radius)).view(np.uint64)
    flips = [
        sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)
    ]
    assert ((np.array(flips, np.uint64)[:, None] & masks) == 0).any(axis=1).all()
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 32


def test_bucket_edges_form_spanning_forest():
    buckets = [
        generate_nearby_fingerprints(n, n, 64, lambda rng: rng.randint(1, 6))
        for n in (1, 2, 40, 150)
    ]
    fingerprints = np.array(
        [value for bucket in buckets for value in bucket.values()], np.uint64
    )
    offsets = arrays.lengths_to_offsets([len(bucket) for bucket in buckets])
    pairs = [
        (offset + a, offset + b)
        for offset, bucket in zip(offsets, buckets)
        for a, b in find_pairs_within_radius(bucket, 4)
    ]
    edges = list(zip(*covering.find_spanning_edges(fingerprints, offsets, 4)))
    expected = label_connected_components(range(len(fingerprints)), pairs)
    assert label_connected_components(range(len(fingerprints)), edges) == expected
    assert len(edges) == len(fingerprints) - len(set(expected.values()))


def test_splitting_oversized_buckets_preserves_connectivity(spark, monkeypatch):
    fingerprints = generate_nearby_fingerprints(
        3, 700, 22, lambda rng: rng.randint(2, 4)
    )
    values = np.array(list(fingerprints.values()), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"id": list(fingerprints), "fingerprint": values})
    )
    max_bucket_sizes = []
    original_search = covering._search

    def search_spy(entries_df, *args):
        max_bucket_sizes.append(
            entries_df.groupBy("mask", "shared")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return original_search(entries_df, *args)

    monkeypatch.setattr(covering, "_search", search_spy)
    edges = covering.find_connecting_edges(
        fingerprints_df, radius=2, bucket_size=4
    ).collect()
    assert len(max_bucket_sizes) > 1 and max(filter(None, max_bucket_sizes)) <= 4
    assert all(
        hamming_distance(fingerprints[a], fingerprints[b]) <= 2 for a, b in edges
    )
    assert label_connected_components(
        fingerprints, edges
    ) == label_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
