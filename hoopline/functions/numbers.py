"""Exact rounding and deterministic random bucketing."""

from __future__ import annotations


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two integers and round to `decimals` places, half away from zero.

    Returns null if the denominator is 0. Rounding uses integer arithmetic because a double can
    fall just below the midpoint: 23 / 160 must give 14.38 percent, not 14.37.
    """
    scale = 10**decimals
    rounding_offset = f"if(({numerator}) < 0, -1, 1) * abs({denominator})"
    scaled_ratio = (
        f"({2 * scale}L * ({numerator}) + {rounding_offset}) div (2L * ({denominator}))"
    )
    return f"if(({denominator}) = 0, NULL, ({scaled_ratio}) / {scale}D)"


def rounded_difference(left: str, right: str, decimals: int) -> str:
    """Subtract two values with `decimals` places, rounding to remove floating-point error."""
    return f"rint((({left}) - ({right})) * {10**decimals}) / {10**decimals}"


def random_bucket(columns: str, n_buckets: int, seed: int, salt: str) -> str:
    """Hash `columns` to a bucket from 0 to `n_buckets - 1`, regardless of row order.

    Different salts give independent assignments, even with the same seed.
    """
    return f"pmod(xxhash64('{salt}', {seed}L, {columns}), {n_buckets}L)"
