"""Corpus-wide aggregates for every n-gram of every document, shuffling a few bytes per n-gram.

This is equivalent to `agg(value) OVER (PARTITION BY key)` with one row per n-gram. It runs as two
shuffles of packed rows, because a Spark row is several times larger than the hash it would hold:

1. Documents are hash-partitioned into *bundles*. Each bundle pre-aggregates its values by key and
   sends each *shard* of the key space one request row containing that shard's keys.
2. Each shard aggregates the requests from all bundles and responds to each row with the totals, in
   key order.
3. The responses are cogrouped with their bundle, which recomputes the same keys to decode them.

A key is sent to its shard once per bundle regardless of its frequency, so there are no hot keys.
Bundles depend only on `doc_id`, so a task retried after executor loss produces the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.llm import arrays
from hoopline.llm.corpus import Corpus
from hoopline.llm.shuffles import repartition_evenly
from hoopline.llm.workers import clear_worker_cache

# Input text size per bundle and per n-gram shard. Each takes about 100 MB of memory to process.
BUNDLE_BYTES = 4 << 20
SHARD_BYTES = 8 << 20


class NgramRequest:
    """The n-grams for which one bundle requests corpus-wide aggregates.

    `shard_hashes` assigns each n-gram to a shard, and `keys` identifies it within that shard. Shard
    size is fixed, so an n-gram's collision probability does not grow with the corpus.
    """

    def __init__(self, shard_hashes: np.ndarray, keys: np.ndarray, values: np.ndarray):
        self.groups = arrays.HashGroups(shard_hashes)
        self.keys = keys
        self.values = values


@dataclass(frozen=True)
class Aggregator:
    """Aggregates values by key. Totals saturate at the maximum of `value_type`."""

    name: str
    operation: np.ufunc
    key_type: type
    value_type: type | np.dtype

    def requests(self, request: NgramRequest, bundle_id: int, shards: int) -> pa.Table:
        groups = request.groups
        shard_ids = ((groups.hashes >> 32) * np.uint64(shards) >> 32).view(np.int64)
        offsets = arrays.run_offsets(shard_ids)
        keys = request.keys[groups.firsts].astype(self.key_type)
        return pa.table(
            {
                "shard": shard_ids[offsets[:-1]],
                "sender": np.full(len(offsets) - 1, bundle_id),
                "keys": arrays.to_binary(keys, offsets),
                "values": arrays.to_binary(
                    self.combine(groups, request.values), offsets
                ),
            }
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        keys, offsets = arrays.from_binary(requests["keys"], self.key_type)
        values, _ = arrays.from_binary(requests["values"], self.value_type)
        groups = arrays.HashGroups(keys)
        totals = arrays.to_binary(groups.spread(self.combine(groups, values)), offsets)
        return requests.select(["shard", "sender"]).append_column("totals", totals)

    def totals(self, request: NgramRequest, responses: pa.Table) -> np.ndarray:
        """Read the corpus-wide total for each n-gram in `request` from its bundle's `responses`."""
        matching_responses = responses.filter(
            pc.equal(responses["tally"], self.name)
        ).sort_by("shard")
        return request.groups.spread(
            arrays.from_binary(matching_responses["totals"], self.value_type)[0]
        )

    def combine(self, groups: arrays.HashGroups, values: np.ndarray) -> np.ndarray:
        combined = groups.reduce(self.operation, values.astype(np.int64, copy=False))
        return np.minimum(combined, np.iinfo(self.value_type).max).astype(
            self.value_type
        )


class BundledCorpus:
    """A corpus partitioned into bundles. Steps in one Spark action reuse a single text shuffle."""

    def __init__(self, corpus: Corpus):
        self._bundles = corpus.parts(BUNDLE_BYTES)
        self._shards = corpus.parts(SHARD_BYTES)
        self._key = "_".join(["bundle", *corpus.rows.columns])
        bundle_id = F.pmod(F.xxhash64("doc_id"), F.lit(self._bundles))
        self._rows = repartition_evenly(
            corpus.rows.withColumn(self._key, bundle_id), self._key, self._bundles
        )

    def ask(
        self,
        aggregator: Aggregator,
        build_request: Callable[..., NgramRequest],
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Aggregate the requests from all bundles and return the responses.

        Each bundle calls `build_request(documents)`, or `build_request(documents, responses)` if
        `response_dfs` are given.
        """
        bundle_column, shards = self._key, self._shards

        def pack_requests(documents: pa.Table, *prior_responses: pa.Table) -> pa.Table:
            return aggregator.requests(
                build_request(documents, *prior_responses),
                documents[bundle_column][0].as_py(),
                shards,
            )

        requests_df = self.apply(
            pack_requests,
            "shard long, sender long, keys binary, values binary",
            *response_dfs,
        )
        totals_df = (
            repartition_evenly(requests_df, "shard", shards)
            .groupBy("shard")
            .applyInArrow(
                lambda shard_requests: aggregator.answer(shard_requests),
                "shard int, sender long, totals binary",
            )
        )
        return totals_df.withColumn("tally", F.lit(aggregator.name))

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str | StructType,
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Run `func(documents)` per bundle, or `func(documents, responses)` given any responses."""

        def process_bundle(*tables: pa.Table) -> pa.Table:
            clear_worker_cache()
            return func(*tables)

        bundles = self._rows.groupBy(self._key)
        if not response_dfs:
            return bundles.applyInArrow(
                lambda documents: process_bundle(documents), schema
            )
        all_responses_df = repartition_evenly(
            reduce(DataFrame.unionByName, response_dfs), "sender", self._bundles
        )
        return bundles.cogroup(all_responses_df.groupBy("sender")).applyInArrow(
            lambda documents, responses: process_bundle(documents, responses), schema
        )
