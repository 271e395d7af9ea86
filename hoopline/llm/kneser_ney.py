"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

A text's tokens are its words, with A-Z lower-cased, and one end token. Nothing is pruned: the model
holds every n-gram of its training texts at about six bytes each. Workers memory-map it, so scoring
needs no shuffle and is fast as long as the model fits in the page cache.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopline.llm import arrays
from hoopline.llm.corpus import Corpus, get_texts
from hoopline.llm.hash_arrays import hash_columns, read_file, write_file_atomically
from hoopline.llm.ngram_counts import NgramTables, Tokens
from hoopline.llm.words import generate_hash_key
from hoopline.sources.folders import exists, resolve_hadoop_path

ORDER = 3

# Bytes of training text per shard. A task aggregates one shard's n-grams in memory.
SHARD_BYTES = 6 << 20

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MANIFEST_FILE = "model.json"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double,"
    " perplexity double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    tables: NgramTables
    summaries: list[list[int]]

    @classmethod
    def train(
        cls, documents: DataFrame, model_dir: str, order: int = ORDER
    ) -> KneserNeyModel:
        """Train on `documents` and save to `model_dir`, which all executors must reach via pyarrow.

        A null or empty text adds one end token. Without documents every token has probability 1.
        See `corpus` for other input edge cases. The manifest is written last, so `load` never reads
        a partially written model.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        if exists(documents.sparkSession, f"{model_dir}/{_MANIFEST_FILE}"):
            raise FileExistsError(f"{model_dir} already holds a model")
        corpus = Corpus.of(documents)
        file_system, hadoop_path = resolve_hadoop_path(corpus.spark, model_dir)
        file_system.mkdirs(hadoop_path)
        model_dir = file_system.makeQualified(hadoop_path).toString()

        # Workers cache memory-mapped files, so each training run needs unique file names.
        run_id = uuid.uuid4().hex
        shard_bits = (corpus.parts(SHARD_BYTES) - 1).bit_length()
        tables = NgramTables(
            f"{model_dir}/{run_id}", order, shard_bits, generate_hash_key()
        )
        tables.count(corpus)
        manifest = {
            "name": run_id,
            "shard_bits": shard_bits,
            "secret": tables.secret,
            "summaries": tables.summaries(corpus),
        }
        write_file_atomically(
            f"{model_dir}/{_MANIFEST_FILE}", [json.dumps(manifest).encode()]
        )
        return cls.load(model_dir)

    @classmethod
    def load(cls, model_dir: str) -> KneserNeyModel:
        manifest = json.loads(read_file(f"{model_dir}/{_MANIFEST_FILE}"))
        prefix = f"{model_dir}/{manifest['name']}"
        order = len(manifest["summaries"]) - 1
        tables = NgramTables(prefix, order, manifest["shard_bits"], manifest["secret"])
        return cls(tables, manifest["summaries"])

    @property
    def train_tokens(self) -> int:
        return self.summaries[0][0]

    @property
    def vocabulary_size(self) -> int:
        return self.summaries[0][-1]

    def discounts(self, n: int) -> tuple[float, ...]:
        """Return the order-`n` discounts for counts of 1, 2 and 3+."""
        count_freqs = dict(enumerate(self.summaries[n][1:5], start=1))
        if not all(count_freqs.values()):
            return FALLBACK_DISCOUNTS
        ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        estimates = tuple(
            c - (c + 1) * ratio * count_freqs[c + 1] / count_freqs[c] for c in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `n_tokens`, `n_known` (in vocabulary), `score` and `perplexity`.

        `score` is the log10 probability of the text. `unigram_score` is the same for a unigram
        baseline with add-0.5 smoothing. All unknown words share one extra vocabulary entry. A null
        or empty text is scored as just the end token. See `corpus` for other input edge cases.
        """
        return Corpus.of(documents).map_batches(self._score_batch, _SCORE_SCHEMA)

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return each token's probability given its context, interpolated from unigrams up."""
        probability = np.full(len(tokens.positions), 1 / (self.vocabulary_size + 1))
        total, n_once, n_twice, _, _, n_distinct = self.summaries[1]
        context_counts = np.array(
            [[total], [n_once], [n_twice], [n_distinct - n_once - n_twice]]
        )
        all_positions = np.arange(len(tokens.ids))
        for n in range(1, self.tables.order + 1):
            ngram_counts = self.tables.ngrams(n).lookup(
                hash_columns(tokens.ngrams(n, all_positions))
            )
            count, discounts = ngram_counts[0, tokens.positions], np.array(
                [0, *self.discounts(n)]
            )
            backoff_mass = sum(
                discount * n_types
                for discount, n_types in zip(discounts[1:], context_counts[1:])
            )
            mass = (
                count - discounts.take(count, mode="clip") + backoff_mass * probability
            )
            np.divide(
                mass, context_counts[0], out=probability, where=context_counts[0] > 0
            )
            context_counts = ngram_counts[1:].take(tokens.positions - 1, axis=1)
        return probability

    def _score_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = self.tables.tokens(get_texts(batch))
        smoothed_total = self.train_tokens + 0.5 * (self.vocabulary_size + 1)
        unigram_probs = (tokens.occurrences + 0.5) / smoothed_total
        score = arrays.sums(np.log10(self.probabilities(tokens)), tokens.bounds)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": arrays.sums(tokens.occurrences > 0, tokens.bounds),
                "unigram_score": arrays.sums(np.log10(unigram_probs), tokens.bounds),
                "score": score,
                "perplexity": 10 ** (-score / np.diff(tokens.bounds)),
            }
        )
