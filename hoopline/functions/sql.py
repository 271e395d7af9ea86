"""Helpers for building SQL expressions and converting them to columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(
    exprs: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Build one aliased column per `name: sql` pair, for use in `select` and `agg`."""
    return [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {**(exprs or {}), **named_exprs}.items()
    ]


def descending(columns: Iterable[str]) -> list[str]:
    """Return a descending sort expression for each column."""
    return [f"{column} DESC" for column in columns]


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression for the first matching label, defaulting to `otherwise` or null."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    else_clause = "" if otherwise is None else f" ELSE '{otherwise}'"
    return f"CASE {branches}{else_clause} END"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def with_pushdown_barrier(expr: str) -> str:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, which
    evaluates them more than once.
    """
    return f"explode(array({expr}))"
