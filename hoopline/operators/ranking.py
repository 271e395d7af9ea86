"""Top-N row selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_column`.

    `order_by` holds SQL sort expressions. Spark applies the limit both before and after the
    shuffle, so each input task emits at most `n` rows per key, however skewed the key is.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS {rank_column}"
    ).filter(f"{rank_column} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_first").drop("_first")
