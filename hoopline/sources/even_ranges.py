"""Predicates that split a database table into partitions with similar row counts.

Equal-width ID ranges are prone to skew: one outlier would send all other rows through a single
connection. Instead, the database computes a histogram, and oversized bins are split recursively.
This needs only CASE and GROUP BY, which every SQL dialect supports, and transfers only aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

# Bins per histogram query, and the fraction of the target partition size above which a bin splits.
_NUM_HISTOGRAM_BINS = 64
_TOLERANCE = 0.2

QueryRunner = Callable[[str], Sequence[Sequence[int]]]


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


def build_partition_predicates(
    run_query: QueryRunner,
    table: str,
    columns: Sequence[str],
    num_partitions: int,
    base_predicate: str = "1 = 1",
) -> list[str]:
    """Build about `num_partitions` predicates so each row, even a future one, matches exactly one.

    The predicates are ranges over the first of the integer `columns`. If a single value has enough
    rows for several partitions, it is split further on the next column. `run_query` executes a SQL
    query and returns its rows.
    """
    if not columns or num_partitions < 2:
        return [base_predicate]
    column = columns[0]
    stats_select = f"SELECT MIN({column}) lo, MAX({column}) hi, COUNT({column}) n FROM"
    full_range = _KeyRange(
        *run_query(f"{stats_select} {table} WHERE {base_predicate}")[0]
    )
    target_rows = full_range.rows / num_partitions

    def split_range(key_range: _KeyRange) -> Iterator[_KeyRange]:
        if (
            key_range.low == key_range.high
            or key_range.rows <= _TOLERANCE * target_rows
        ):
            yield key_range
            return
        bin_width = (key_range.high - key_range.low) // _NUM_HISTOGRAM_BINS + 1
        bounds = enumerate(
            range(key_range.low + bin_width, key_range.high + 1, bin_width)
        )
        when_clauses = " ".join(
            f"WHEN {column} < {bound} THEN {i}" for i, bound in bounds
        )
        binned_query = (
            f"SELECT {column}, CASE {when_clauses} ELSE -1 END piece FROM {table}"
            f" WHERE {base_predicate} AND {column} BETWEEN {key_range.low} AND {key_range.high}"
        )
        for bin_stats in sorted(
            run_query(f"{stats_select} ({binned_query}) pieces GROUP BY piece")
        ):
            yield from split_range(_KeyRange(*bin_stats))

    if not full_range.rows:
        return [base_predicate]
    ranges = _merge_ranges(list(split_range(full_range)), target_rows)
    predicates = []
    for i, key_range in enumerate(ranges):
        conditions = (
            [base_predicate, f"{column} >= {key_range.low}"] if i else [base_predicate]
        )
        if i + 1 < len(ranges):
            upper_bound = f"{column} < {ranges[i + 1].low}"
            conditions.append(
                upper_bound if i else f"({upper_bound} OR {column} IS NULL)"
            )
        num_subpartitions = round(key_range.rows / target_rows)
        predicates += build_partition_predicates(
            run_query, table, columns[1:], num_subpartitions, " AND ".join(conditions)
        )
    return predicates


def _merge_ranges(ranges: list[_KeyRange], target_rows: float) -> list[_KeyRange]:
    """Merge adjacent ranges whose middle rows fall in the same partition."""
    end_offsets = accumulate(key_range.rows for key_range in ranges)
    partition_by_range = {
        key_range: (end - key_range.rows / 2) // target_rows
        for key_range, end in zip(ranges, end_offsets)
    }
    groups = (list(group) for _, group in groupby(ranges, partition_by_range.get))
    return [
        _KeyRange(
            group[0].low, group[-1].high, sum(key_range.rows for key_range in group)
        )
        for group in groups
    ]
