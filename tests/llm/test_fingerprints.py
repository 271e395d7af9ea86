import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoopline.llm import arrays, fingerprints
from hoopline.llm.fingerprints import (
    WeightedMinHasher,
    estimate_similarity,
    with_fingerprints,
)
from hoopline.llm.words import Words
from tests.llm.samples import (
    split_lowercase_words,
    generate_mixed_texts,
    generate_random_text,
    make_dirty_documents_df,
)


@pytest.mark.parametrize(
    "length, vocabulary", [(6, 3), (200, 20), (300, 5000), (40_000, 10**6)]
)
def test_collision_rate_approximates_weighted_jaccard_similarity(length, vocabulary):
    rng = random.Random(length)
    prefix = generate_random_text(rng, length, vocabulary)
    texts = [
        f"{prefix} {generate_random_text(rng, suffix_length, vocabulary)}"
        for suffix_length in (length // 2, length)
    ]
    left_counts, right_counts = (Counter(text.split()) for text in texts)
    signatures = np.hstack(
        [WeightedMinHasher(seed=seed).signatures(pa.array(texts)) for seed in range(16)]
    )
    expected = (left_counts & right_counts).total() / (
        left_counts | right_counts
    ).total()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.035)


def compute_reference_samples(text, n_samples):
    """Run the published algorithm term by term in double precision, using the hasher's variates."""
    tables = fingerprints._tables(n_samples, 0)
    minima = [(math.inf, None)] * n_samples
    for word, weight in Counter(split_lowercase_words(text)).items():
        word_hash = int(Words(pa.array([word])).hashes[0])
        variates = (
            table[(word_hash >> 11 * n) % 2048].tolist()
            for n, table in enumerate(tables)
        )
        for k, (r, beta, *gamma_parts) in enumerate(zip(*variates)):
            t = math.floor(math.log(weight) / r + beta)
            y = math.exp(r * (t - beta))
            minima[k] = min(
                minima[k], (sum(gamma_parts) / (y * math.exp(r)), (word, t))
            )
    return [sample for _, sample in minima]


def test_sample_collisions_match_reference_implementation():
    rng = random.Random(5)
    texts = [
        "",
        *(
            generate_random_text(rng, rng.randrange(1, 150), vocabulary=25)
            for _ in range(40)
        ),
    ]
    signatures = WeightedMinHasher(samples=32).signatures(pa.array(texts))
    reference_samples = [compute_reference_samples(text, 32) for text in texts]
    for actual, expected in zip(signatures.T.tolist(), zip(*reference_samples)):
        assert (
            1
            < len(set(actual))
            == len(set(expected))
            == len(set(zip(actual, expected)))
            < len(texts)
        )


def test_variates_follow_gamma_and_uniform_distributions():
    rates, shifts, *gamma_parts = fingerprints._tables(128, 0)
    for x in (0.1, 0.5, 1, 2, 4):
        gamma_cdf = pytest.approx(1 - (1 + x) * math.exp(-x), abs=0.005)
        assert (
            np.mean(rates < x) == gamma_cdf
            and np.mean(sum(gamma_parts) < x) == gamma_cdf
        )
        assert np.mean(shifts < x) == pytest.approx(min(x, 1), abs=0.005)


def test_fractional_weights_contribute_proportionally():
    terms = np.tile(arrays.mix64(np.arange(1, 4, dtype=np.uint64)), 2)
    weights = np.array([0.2, 1.5, 0.3, 0.8, 0.5, 0.3])
    left, right = WeightedMinHasher(samples=2048).sample(
        terms, weights, np.repeat([0, 1], 3), 2
    )
    assert np.mean(left == right) == pytest.approx(1.0 / 2.6, abs=0.035)


def test_fingerprints_are_independent_of_term_batching(monkeypatch):
    texts = pa.array(generate_mixed_texts().values())
    expected = [
        WeightedMinHasher().fingerprints(texts[n : n + 1])[0] for n in range(len(texts))
    ]
    monkeypatch.setattr(fingerprints, "_TERMS", 77)
    assert list(WeightedMinHasher().fingerprints(texts)) == expected


def test_ngram_terms_are_sensitive_to_word_order():
    texts = pa.array(["a b c d", "d c b a"])
    assert len(WeightedMinHasher().fingerprints(texts).unique()) == 1
    assert len(WeightedMinHasher(term_words=2).fingerprints(texts).unique()) == 2


def test_fingerprints_every_row_by_bag_of_words(spark):
    documents_df = make_dirty_documents_df(
        spark, generate_mixed_texts().items()
    ).withColumn("fingerprint", F.lit(1))
    result = with_fingerprints(documents_df).collect()
    pairs = {
        (tuple(sorted(split_lowercase_words(row.text))), row.fingerprint)
        for row in result
    }
    assert len(result) == documents_df.count()
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert dict(pairs)[()] == "0" * 512


def test_similarity_is_fraction_of_matching_samples(spark):
    rows = [("aaaabbbbccccdddd", "aaaabbb0ccccaaaa"), ("aaaa", "aaaa"), ("aaaa", None)]
    pairs_df = spark.createDataFrame(rows, "a string, b string")
    similarity_df = pairs_df.select(estimate_similarity(F.col("a"), F.col("b")))
    assert [similarity for (similarity,) in similarity_df.collect()] == [0.5, 1.0, None]


def test_handles_empty_input(no_documents):
    assert with_fingerprints(no_documents).collect() == []
