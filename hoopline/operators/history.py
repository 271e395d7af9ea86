"""Exact, skew-tolerant window calculations over each key's ordered history.

A standard window sorts all rows of a key in one task. Here a hot key is range-partitioned into
consecutive chunks (`_piece`) at sampled boundaries. The last rows of each chunk are copied into the
next so that sliding frames can cross the boundary, and chunk sizes convert local row numbers into
positions in the full history. Sampling only determines the boundaries; no rows are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.numbers import random_bucket
from hoopline.functions.sql import with_pushdown_barrier, descending, aliased_columns
from hoopline.operators.ranking import top_n_per_key
from hoopline.session import parallelism
from hoopline.sources.scratch import materialize

# A key with at most this many rows is never worth splitting.
SHORT_HISTORY_ROWS = 10_000

# Caps the broadcast tables of boundaries and chunk sizes, regardless of input size.
MAX_CUTS = 1 << 17

_PIECES_PER_TASK = 4
_SAMPLES_PER_PIECE = 32


@dataclass(frozen=True)
class WindowFrame:
    """A frame from `farthest` to `nearest` rows preceding, where 0 is the current row."""

    farthest: int
    nearest: int

    @classmethod
    def last(cls, rows: int, include_current: bool) -> WindowFrame:
        return cls(rows - 1, 0) if include_current else cls(rows, 1)


class _RangeBoundaries(NamedTuple):
    """Each split key's sorted boundaries (`_cuts`), and an upper bound on their count per key."""

    positions: DataFrame
    most: int


def with_rolling_sums(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    frames: Mapping[str, WindowFrame] | None = None,
    measures: Sequence[str] = (),
    rows_per_task: int | None = None,
) -> DataFrame:
    """Add each row's position in its key's history, and rolling sums over `frames`.

    `order_by` must be unique within a key, and neither may contain nulls. Adds `rows_before` and
    `rows_after`, plus `<frame>_rows` and `<frame>_<measure>` for each frame.

    Histories are split if a key has more than about `rows_per_task` rows, which defaults to an even
    share per task. Skew detection and splitting both scan `rows`, so pass a materialized table
    rather than an expensive query.
    """
    frames = frames or {}
    reach = max((frame.farthest for frame in frames.values()), default=0)
    boundaries = _sample_range_boundaries(rows, key, order_by, reach, rows_per_task)
    if boundaries is None:
        return rows.select(
            "*", *aliased_columns(_window_columns([key], order_by, frames, measures))
        )

    pieces = _with_range_partitions(rows, key, order_by, boundaries)
    windowed = (
        _with_overlap_rows(pieces, key, order_by, reach)
        .select(
            "*",
            *aliased_columns(
                _window_columns([key, "_piece"], order_by, frames, measures)
            ),
        )
        .filter("NOT _borrowed")
    )
    global_positions = {
        "rows_before": F.expr(f"rows_before + if(_piece = 0, 0, _earlier - {reach})"),
        "rows_after": F.expr("rows_after + coalesce(_later, 0)"),
    }
    return (
        windowed.join(
            F.broadcast(_count_rows_in_other_chunks(pieces, key)),
            [key, "_piece"],
            "left",
        )
        .withColumns(global_positions)
        .drop("_piece", "_last_piece", "_borrowed", "_earlier", "_later")
    )


def _window_columns(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    frames: Mapping[str, WindowFrame],
    measures: Sequence[str],
) -> dict[str, str]:
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    columns = {
        "rows_before": f"row_number() OVER ({window}) - 1L",
        "rows_after": f"count(*) OVER ({unbounded_window}) - row_number() OVER ({window})",
    }
    for name, frame in frames.items():
        rolling_window = f"{window} ROWS BETWEEN {frame.farthest} PRECEDING AND {frame.nearest} PRECEDING"
        columns[f"{name}_rows"] = f"count(*) OVER ({rolling_window})"
        columns |= {
            f"{name}_{measure}": f"sum({measure}) OVER ({rolling_window})"
            for measure in measures
        }
    return columns


def _sample_range_boundaries(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    reach: int,
    rows_per_task: int | None,
) -> _RangeBoundaries | None:
    """Return every `stride`-th sampled row per key as a boundary, or None if no key is oversized.

    Every chunk except a key's last then contains `stride` sampled rows, so it can supply `reach`
    overlap rows to the next chunk.
    """
    total_rows = rows.count()
    rows_per_task = rows_per_task or max(
        SHORT_HISTORY_ROWS, total_rows // parallelism(rows.sparkSession)
    )
    if total_rows <= rows_per_task:
        return None

    chunk_size = max(1, rows_per_task // _PIECES_PER_TASK, 2 * total_rows // MAX_CUTS)
    stride = max(reach, min(_SAMPLES_PER_PIECE, chunk_size))
    sample_bucket = random_bucket(
        ", ".join([key, *order_by]), max(1, chunk_size // stride), 0, "cut"
    )
    sample = rows.filter(f"{sample_bucket} = 0").selectExpr(
        key, f"{_sort_key_expr(order_by)} AS _cut"
    )
    largest_group = sample.groupBy(key).count().orderBy(F.desc("count")).first()
    if largest_group is None or largest_group["count"] <= _PIECES_PER_TASK * stride:
        return None

    boundaries = (
        sample.selectExpr(
            "*", f"row_number() OVER (PARTITION BY {key} ORDER BY _cut) - 1 AS _i"
        )
        .filter(f"_i > 0 AND pmod(_i, {stride}) = 0")
        .orderBy("_i", key)
        .limit(MAX_CUTS)
        .groupBy(key)
        .agg(*aliased_columns(_cuts="sort_array(collect_list(_cut))"))
    )
    return _RangeBoundaries(
        materialize(boundaries, "cuts"), largest_group["count"] // stride
    )


def _sort_key_expr(order_by: Sequence[str]) -> str:
    return f"struct({', '.join(order_by)})"


def _with_range_partitions(
    rows: DataFrame, key: str, order_by: Sequence[str], boundaries: _RangeBoundaries
) -> DataFrame:
    """Add the zero-based chunk index `_piece`, and `_last_piece` (null for unsplit keys)."""
    joined = rows.join(F.broadcast(boundaries.positions), key, "left").selectExpr(
        "*", "0 AS _passed", "array_size(_cuts) AS _last_piece"
    )
    # Unrolled binary search for the number of boundaries at or before the row.
    for bit in reversed(range(boundaries.most.bit_length())):
        boundary_reached = (
            f"get(_cuts, _passed + {(1 << bit) - 1}) <= {_sort_key_expr(order_by)}"
        )
        joined = joined.withColumn(
            "_passed", F.expr(f"_passed + if({boundary_reached}, {1 << bit}, 0)")
        )
    return joined.selectExpr("*", f"{with_pushdown_barrier('_passed')} AS _piece").drop(
        "_cuts", "_passed"
    )


def _with_overlap_rows(
    pieces: DataFrame, key: str, order_by: Sequence[str], reach: int
) -> DataFrame:
    """Copy the last `reach` rows of each chunk into the next one, flagged as `_borrowed`."""
    non_final_chunks = pieces.filter("_piece < _last_piece")
    tail_rows = top_n_per_key(
        non_final_chunks, [key, "_piece"], descending(order_by), reach, "_tail"
    ).drop("_tail")
    overlap_rows = tail_rows.withColumns(
        {"_piece": F.expr("_piece + 1"), "_borrowed": F.lit(True)}
    )
    return pieces.withColumn("_borrowed", F.lit(False)).unionByName(overlap_rows)


def _count_rows_in_other_chunks(pieces: DataFrame, key: str) -> DataFrame:
    """For each chunk of a split key, count the rows in the key's `_earlier` and `_later` chunks."""
    running_total = f"sum(count) OVER (PARTITION BY {key} ORDER BY _piece)"
    total = f"sum(count) OVER (PARTITION BY {key})"
    chunk_sizes = (
        pieces.filter("_last_piece IS NOT NULL").groupBy(key, "_piece").count()
    )
    offset_cols = aliased_columns(
        _earlier=f"{running_total} - count", _later=f"{total} - {running_total}"
    )
    return chunk_sizes.select(key, "_piece", *offset_cols)
