import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from hoopline.llm import arrays, hash_arrays
from hoopline.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel
from tests.llm.samples import (
    CRAFTED_TEXTS,
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    split_lowercase_words,
    generate_mixed_texts,
    make_dirty_documents_df,
)

BEGIN, END = " begin", " end"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = [0, *self.estimate(Counter(counts.values()))]
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(followers.values()),
                sum(self.discount(context, c) for c in followers.values()),
            )
            for context, followers in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if not all(n[c] for c in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def ngrams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_lowercase_words(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.masses:
            return lower_order_prob
        (total, discount_mass), count = self.masses[context], self.followers[
            context
        ].get(ngram[-1], 0)
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total


def generate_markov_texts(seed, count):
    """Generate texts from a first-order Markov chain, so context is predictive of the next word."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [0]
        for _ in range(rng.randrange(120)):
            words.append(int(rng.paretovariate(0.7)) + words[-1] % 5 * 7)
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_texts = CRAFTED_TEXTS + generate_markov_texts(0, 300) + EDGE_CASE_TEXTS
    texts = generate_mixed_texts() | dict(
        enumerate(train_texts[:20] + generate_markov_texts(1, 20), start=1000)
    )
    KneserNeyModel.train(
        make_dirty_documents_df(spark, enumerate(train_texts)), str(tmp_path), order
    )
    model = KneserNeyModel.load(str(tmp_path))
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert model.discounts(order) != FALLBACK_DISCOUNTS
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.words.total(),
        len(reference.words),
    )

    scores = by_id(model.score(make_dirty_documents_df(spark, texts.items())))
    assert scores.keys() == texts.keys()
    for doc_id, row in scores.items():
        ngrams = reference.ngrams(texts[doc_id])
        counts = np.array([reference.words[ngram[-1]] for ngram in ngrams])
        unigram_score = np.log10(
            (counts + 0.5)
            / (reference.words.total() + 0.5 * (len(reference.words) + 1))
        ).sum()
        score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        expected = (
            len(ngrams),
            sum(counts > 0),
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def test_probabilities_sum_to_one_and_held_out_score_improves_on_unigram(
    spark, tmp_path
):
    train_texts = generate_markov_texts(0, 200)
    model = KneserNeyModel.train(
        make_documents_df(spark, enumerate(train_texts)), str(tmp_path)
    )
    next_words = [
        *{word for text in train_texts for word in text.split()},
        "unknown",
        "",
    ]
    for context in ("W0 W1", "W1 unknown", "unknown W1"):
        tokens = model.tables.tokens(
            pa.array([f"{context} {next_word}" for next_word in next_words])
        )
        assert model.probabilities(tokens)[
            tokens.bounds[:-1] + 2
        ].sum() == pytest.approx(1)

    held_out_df = model.score(
        make_documents_df(spark, enumerate(generate_markov_texts(1, 50)))
    )
    score, unigram_score = held_out_df.groupBy().sum("score", "unigram_score").first()
    assert score > 0.9 * unigram_score


def test_empty_input(spark, tmp_path, no_documents):
    model = KneserNeyModel.train(no_documents, str(tmp_path))
    assert model.score(no_documents).collect() == []
    assert model.score(make_documents_df(spark, [(1, "a b")])).first() == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
    with pytest.raises(FileExistsError):
        KneserNeyModel.train(no_documents, str(tmp_path))


def test_remote_arrays_are_downloaded_and_memory_mapped(spark, tmp_path, monkeypatch):
    original_resolve = hash_arrays._resolve
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays,
        "_resolve",
        lambda uri: (
            (remote_fs, uri[6:]) if uri.startswith("far://") else original_resolve(uri)
        ),
    )
    hashes = np.sort(arrays.mix64(np.arange(1, 101, dtype=np.uint64)))
    table = hash_arrays.ShardedHashTable("far://counts", shard_bits=0, width=1)
    (tmp_path / "drafts").mkdir()
    table.write("far://drafts", 0, hashes[::2], np.arange(1, 51)[None])
    table.bind("far://drafts", 0)
    assert table.lookup(hashes[:6]).tolist() == [[1, 0, 2, 0, 3, 0]]


@pytest.mark.parametrize("shard_bits", [0, 7, 13])
def test_lookup_file_accesses_are_bounded_regardless_of_shard_count(
    tmp_path, shard_bits
):
    hashes = np.sort(arrays.mix64(np.arange(1, 140_001, dtype=np.uint64)))
    counts = np.stack([np.arange(140_000), np.arange(140_000) % 7 + 1]) * (
        np.arange(140_000) % 2
    )
    stored_hashes = hashes[1::2]
    table = hash_arrays.ShardedHashTable(f"{tmp_path}/counts", shard_bits, width=2)
    offsets = np.searchsorted(
        hash_arrays.get_shard_ids(stored_hashes, shard_bits), range(2**shard_bits + 1)
    )
    staging_dir = tmp_path / "drafts"
    staging_dir.mkdir()
    for shard, shard_slice in enumerate(map(slice, offsets, offsets[1:])):
        table.write(
            str(staging_dir),
            shard,
            stored_hashes[shard_slice],
            counts[:, 1::2][:, shard_slice],
        )
    for volume in range(table.volumes):
        table.bind(str(staging_dir), volume)

    hash_arrays._memory_map_file.cache_clear()
    assert np.array_equal(table.lookup(hashes[::-1]), counts[:, ::-1])
    assert sum(hash_arrays._memory_map_file.cache_info()[:2]) <= 16
