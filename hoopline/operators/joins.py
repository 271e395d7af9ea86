"""Joins that stay parallel when the join key is heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.sql import any_of, aliased_columns

# Maximum number of 64-bit ids to broadcast.
MAX_BROADCAST_IDS = 2_000_000

# Bloom filter size in words. The false positive rate is 1 in 6,000 for 2 million ids and 1 in 20
# for 20 million. Beyond about 100 million ids the filter no longer saves work.
BLOOM_WORDS = 1 << 21

# Cap the game id ranges pushed down to a scan, and ignore gaps too narrow to skip a file.
MAX_ID_RANGES = 64
MIN_ID_GAP = 1000
_MAX_SPANS = 4096

# A callable with the same signature as `skew_join`.
JoinFunction = Callable[..., DataFrame]


def skew_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution split the hot keys of `rows`.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An adjacent aggregate or window on the same key
    breaks that condition. Adding the key's hash to the join key gives the join its own
    partitioning. Spark still decides whether to broadcast `other` instead, based on its size.
    """
    hash_expr = f"{_key_hash(rows, key)} AS _route"
    joined = rows.selectExpr("*", hash_expr).join(
        other.selectExpr("*", hash_expr), [*key, "_route"], how
    )
    return joined.drop("_route")


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `other`. Handles skew on either side."""
    return skew_join(rows, other.select(*key).distinct(), key, "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` without shuffling it into definite non-matches and possible matches in `other`."""
    bloom_filter = _build_bloom_filter(other, _key_hash(rows, key))
    return rows.join(*bloom_filter, "left_anti"), rows.join(*bloom_filter, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other`. Definite non-matches skip the shuffle."""
    unmatched, possible_matches = split_by_bloom_filter(rows, other, key)
    return unmatched.unionByName(
        skew_join(possible_matches, other.select(*key), key, "left_anti")
    )


def bloom_prefilter(rows: DataFrame, other: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose id is in `other`, plus any false positives, without shuffling `rows`.

    Use this to avoid expensive work on rows that a later join would discard anyway.
    """
    return rows.join(*_build_bloom_filter(other, id_column), "left_semi")


def filter_by_game_ranges(stored: DataFrame, games: DataFrame) -> DataFrame:
    """Filter `stored` to a bounded number of game id ranges that cover `games`.

    Stored tables are sorted by game id, so Parquet statistics or a database index can skip the rest.
    """
    id_ranges = _get_game_id_ranges(games.select("game_id").dropna())
    if not id_ranges:
        return stored.limit(0)
    min_ids, max_ids = zip(*id_ranges)
    gaps = [
        (prev_max, next_min)
        for prev_max, next_min in zip(max_ids, min_ids[1:])
        if next_min - prev_max > MIN_ID_GAP
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    bounds = sorted([min_ids[0], max_ids[-1], *chain(*widest_gaps)])
    predicates = (
        f"game_id >= {lower}L AND game_id <= {upper}L"
        for lower, upper in batched(bounds, 2)
    )
    return stored.filter(any_of(predicates))


def prefilter_by_games(stored: DataFrame, games: DataFrame) -> DataFrame:
    """Filter `stored` to `games`, plus any false positives, without a full scan or a shuffle."""
    return bloom_prefilter(filter_by_game_ranges(stored, games), games, "game_id")


def filter_by_games(stored: DataFrame, games: DataFrame) -> DataFrame:
    """Filter `stored` to exactly the rows whose game id is in `games`."""
    return semi_join(prefilter_by_games(stored, games), games, ["game_id"])


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id. A Bloom filter lets nearly all rows with unique ids skip the shuffle."""
    duplicate_filter = _build_bloom_filter(
        rows.groupBy(id_column).count().filter("count > 1"), id_column
    )
    unique_rows, possible_duplicates = (
        rows.join(*duplicate_filter, how) for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(possible_duplicates.dropDuplicates([id_column]))


def find_new_rows(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    scratch_dir: str | None = None,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `incoming` whose key is not in `stored`. Incoming keys must be unique.

    An anti join can only broadcast its right side, so it would shuffle an entire large table to
    check one day's rows. Instead, `stored` is first filtered to the incoming keys, or to those of
    `candidates`, a superset that is cheaper to read. The matching keys are used twice; pass an
    empty `scratch_dir` to materialize them so that `stored` is scanned only once.
    """
    keys = (incoming if candidates is None else candidates).select(*key)
    existing_keys = skew_join(stored.select(*key), keys, key, "left_semi").distinct()
    if scratch_dir:
        existing_keys.write.parquet(f"{scratch_dir}/keys")
        existing_keys = existing_keys.sparkSession.read.schema(
            existing_keys.schema
        ).parquet(f"{scratch_dir}/keys")
    return anti_join(incoming, existing_keys, key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _key_hash(rows: DataFrame, key: Sequence[str]) -> str:
    """Build a SQL hash of `key`, cast to the types in `rows` because the hash depends on type."""
    cast_exprs = (
        f"try_cast({name} AS {sql_type})" for name, sql_type in rows.select(*key).dtypes
    )
    return f"xxhash64({', '.join(cast_exprs)})"


def _build_bloom_filter(ids: DataFrame, id_column: str) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter of `ids` as a broadcast table, and the condition to probe it.

    Each id sets four bits in one 64-bit word. Only non-zero words are stored as rows, so the table
    is small when there are few ids and never exceeds `BLOOM_WORDS` rows.
    """
    hash_expr = f"xxhash64(bigint({id_column}))"
    word_index = f"shiftrightunsigned({hash_expr}, 24) % {BLOOM_WORDS}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))" for i in range(4)
    )
    words = ids.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask})")
    )
    return F.broadcast(words), F.expr(
        f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"
    )


def _get_game_id_ranges(ids: DataFrame) -> list[tuple[int, int]]:
    """Return sorted (min, max) game id pairs for at most `_MAX_SPANS` equal-width buckets."""
    shift_bits = MIN_ID_GAP.bit_length()
    min_max = (F.min("game_id"), F.max("game_id"))
    while True:
        buckets = ids.groupBy(F.shiftright("game_id", shift_bits)).agg(*min_max)
        id_ranges = sorted(row[1:] for row in buckets.limit(_MAX_SPANS + 1).collect())
        if len(id_ranges) <= _MAX_SPANS:
            return id_ranges
        shift_bits = (
            2 * (id_ranges[-1][1] - id_ranges[0][0]) // _MAX_SPANS
        ).bit_length()
