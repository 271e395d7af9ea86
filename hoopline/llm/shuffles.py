"""Balanced partitioning for full-corpus shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Maximum tasks per stage. Above this, each task processes several buckets sequentially.
MAX_TASKS = 100_000


def repartition_evenly(df: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
    """Repartition `df` by `bucket_col`, which holds the ids of `n_buckets` equally sized buckets.

    Grouping by that column then needs no further shuffle. Hash partitioning would cause skew by
    assigning several buckets to some tasks.
    """
    with_int_ids = df.withColumn(bucket_col, df[bucket_col].cast("int"))
    return with_int_ids.repartitionById(min(n_buckets, MAX_TASKS), bucket_col)
