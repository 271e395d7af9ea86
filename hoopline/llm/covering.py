"""Find near-duplicate 64-bit fingerprints with covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero label of `radius + 1` bits. Every non-zero vector of that
length defines a mask, which keeps the positions whose label has an odd dot product with the vector.
Any `radius` labels are all orthogonal to some vector. For two fingerprints within Hamming distance
`radius`, some mask therefore clears every differing bit, so they share a *bucket*, keyed by the
mask and the masked fingerprint.

A bucket too large for one task is split recursively, using new masks over the bits that still vary
among its members. The same guarantee applies at each level, so there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.sql import aliased_columns
from hoopline.llm import arrays
from hoopline.llm.shuffles import MAX_TASKS, repartition_evenly
from hoopline.llm.workers import prepare_workers
from hoopline.operators.joins import skew_join, union_all
from hoopline.sources.scratch import write_down

# Up to this many fingerprints, searching a bucket is cheaper than splitting it further.
BUCKET_SIZE = 2048

# Target number of bucket entries per task.
_TASK_ROWS = 500_000

_BUCKET = ["mask", "shared"]


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Generate 2 ** (radius + 1) - 1 signed masks. For any `radius` bits, some mask clears all."""
    vectors = np.arange(1, 2 << radius)
    # Using all labels equally often makes every mask keep about half of the bits.
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.resize(rng.permutation(vectors), 64))
    mask_bits = np.bitwise_count(vectors[:, None] & labels) & 1
    return np.packbits(mask_bits, axis=1).view(np.int64).ravel().tolist()


def find_connecting_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return `id` pairs whose fingerprints are within Hamming distance `radius`.

    Both `id` and `fingerprint` must be unique. The edges give the same connected components as
    the full set of matching pairs, but each bucket emits fewer edges than it has members.
    """
    prepare_workers(fingerprints.sparkSession)
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism

    def get_partition_count(n_rows: int) -> int:
        return max(parallelism, math.ceil(n_rows / _TASK_ROWS))

    members = fingerprints.selectExpr("id", "fingerprint", "-1L AS varying")
    edge_dfs = []
    for depth in count():
        masks = covering_masks(radius, depth)
        repartitioned = members.repartition(
            min(get_partition_count(members.count() * len(masks)), MAX_TASKS), "id"
        )
        entries = _assign_buckets(repartitioned, masks)
        buckets = write_down(
            _find_bucket_collisions(entries, radius, bucket_size), "buckets"
        )
        sizes = dict(buckets.groupBy("crowded").sum("size").collect())
        candidates = skew_join(
            entries, buckets.filter("NOT crowded"), _BUCKET, "left_semi"
        )
        edge_dfs.append(
            write_down(
                _search(candidates, radius, get_partition_count(sizes.get(False, 0))),
                "links",
            )
        )
        if True not in sizes:
            return union_all(edge_dfs)
        oversized = skew_join(entries, buckets.filter("crowded"), _BUCKET)
        members = write_down(
            oversized.select("id", "fingerprint", "varying").distinct(), "crowded"
        )


def find_spanning_edges(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that form a spanning forest of the near-duplicates in each bucket.

    Runs a vectorised breadth-first search across all buckets. Visited members are removed from the
    candidates, so a bucket of near-duplicates takes a few steps instead of an all-pairs comparison.
    """
    bucket_ids = arrays.owners(offsets)
    unvisited = np.arange(len(fingerprints))
    parents = unvisited.copy()
    queue = np.empty_like(unvisited)
    tails = offsets[:-1].copy()
    for step in count():
        if not len(unvisited):
            children = np.flatnonzero(parents != np.arange(len(fingerprints)))
            return children, parents[children]
        run_offsets = arrays.run_offsets(bucket_ids[unvisited])
        first_unvisited = unvisited[run_offsets[:-1]]
        active_buckets = bucket_ids[first_unvisited]
        heads = offsets[active_buckets] + step
        # If a bucket's queue is empty, start a new component from its first unvisited member.
        pivots = np.where(
            heads < tails[active_buckets], queue[heads], first_unvisited
        ).repeat(np.diff(run_offsets))
        is_match = (
            np.bitwise_count(fingerprints[unvisited] ^ fingerprints[pivots]) <= radius
        )
        match_counts = arrays.sums(is_match, run_offsets)
        parents[unvisited[is_match]] = pivots[is_match]
        queue[arrays.ranges(tails[active_buckets], match_counts)] = unvisited[is_match]
        tails[active_buckets] += match_counts
        unvisited = unvisited[~is_match]


def _assign_buckets(members: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Emit one row per member and mask. Bits that are constant in the parent bucket are kept."""
    exploded_masks = F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))
    masked = members.withColumn("mask", exploded_masks).withColumn(
        "mask", F.expr("mask | ~varying")
    )
    return masked.selectExpr(
        "id", "fingerprint", "mask", "fingerprint & mask AS shared"
    )


def _find_bucket_collisions(
    entries: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return buckets with multiple members, flagging those that need splitting as `crowded`.

    If at most `radius` bits vary, all members match each other and no split is needed.
    """
    aggregates = aliased_columns(
        size="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
    )
    needs_split = f"size > {bucket_size} AND bit_count(varying) > {radius} AS crowded"
    return (
        entries.groupBy(*_BUCKET)
        .agg(*aggregates)
        .filter("size > 1")
        .selectExpr("*", needs_split)
    )


def _search(entries: DataFrame, radius: int, shards: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in (*_BUCKET, "id")])
        ids = shard["id"].to_numpy()
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        offsets = np.union1d(
            *(arrays.run_offsets(shard[name].to_numpy()) for name in _BUCKET)
        )
        left, right = find_spanning_edges(fingerprints, offsets, radius)
        return pa.table({"left": ids[left], "right": ids[right]})

    sharded = repartition_evenly(
        entries.withColumn("shard", F.pmod(F.xxhash64(*_BUCKET), shards)),
        "shard",
        shards,
    )
    return sharded.groupBy("shard").applyInArrow(search_shard, "left long, right long")
