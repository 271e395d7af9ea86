"""Incremental maintenance of a store's `GameBuckets`, without reshuffling historical data.

Each table has two identically bucketed partitions, so joins across both still need no shuffle.
*base* holds a snapshot of the store at the last rebuild, and *recent* holds the rows appended
since. An incremental update rewrites only the recent partition and swaps it in atomically. A table
is rebuilt when updates would cumulatively write more rows than the base holds, so they never cost
more than the rebuild they defer. A table is also rebuilt when stored rows were updated or
compacted, and both are rebuilt when a game becomes skewed.

All four tables carry the same metadata stamp recording their source versions. It is written last,
so after an interruption the next update repeats the work, or rebuilds if the stamps differ.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import filter_by_games, union_all
from hoopline.plans.game_buckets import (
    MAX_GAME_ROWS,
    PART,
    TABLES,
    GameBuckets,
    find_skewed_games,
    build_bucket_writers,
)
from hoopline.schemas import PLAYER_GAMES, TEAM_GAMES, TableSpec
from hoopline.session import parallelism, run_concurrently
from hoopline.sources import catalog
from hoopline.sources.scratch import materialize
from hoopline.sources.store import Store

_SOURCE_TABLES = (TEAM_GAMES, PLAYER_GAMES)


def update_buckets(
    store: Store,
    prefix: str,
    root: str,
    buckets: int | None = None,
    max_game_rows: int = MAX_GAME_ROWS,
) -> GameBuckets:
    """Sync the bucketed tables named with `prefix` from the store, writing new files under `root`.

    Team rows exclude `player_imported`, which changes after they are stored. `buckets` defaults to
    the existing bucket count, or to the number of shuffle partitions for new tables.
    A database-backed store is unversioned, so its tables are fully rewritten every time.
    """
    spark = store.spark
    table_names = [prefix + name for name in TABLES]
    if store.database:
        source_dfs = (
            _drop_internal_columns(store.table(spec).read()) for spec in _SOURCE_TABLES
        )
        return GameBuckets.write(*source_dfs, prefix, root, buckets, max_game_rows)

    metadata, *other_metadata = (
        catalog.stamp_of(spark, table_name) for table_name in table_names
    )
    buckets = buckets or metadata.get("buckets") or parallelism(spark)
    layout = {"store": store.root, "buckets": buckets, "max_game_rows": max_game_rows}
    is_metadata_valid = layout.items() <= metadata.items() and all(
        other == metadata for other in other_metadata
    )
    old_versions = (
        {spec.name: _SyncedVersions(*metadata[spec.name]) for spec in _SOURCE_TABLES}
        if is_metadata_valid
        else {}
    )
    new_versions = _BucketUpdater(store, prefix, root, buckets, max_game_rows).update(
        old_versions
    )
    if new_versions != old_versions:
        for table_name in table_names:
            catalog.set_stamp(spark, table_name, layout | new_versions)
    return GameBuckets.open(spark, prefix)


class _SyncedVersions(NamedTuple):
    """A source table's versions at the last rebuild (`base`) and the last sync (`version`)."""

    base: int | None
    version: int | None
    allowance: int
    """The number of rows that incremental updates may still write before a rebuild is required."""


@dataclass(frozen=True)
class _BucketUpdater:
    store: Store
    prefix: str
    root: str
    buckets: int
    max_game_rows: int

    def update(
        self, old_versions: dict[str, _SyncedVersions]
    ) -> dict[str, _SyncedVersions]:
        if not old_versions:
            return self._build_both()
        stale_specs = [
            s
            for s in _SOURCE_TABLES
            if self.store.table(s).version() != old_versions[s.name].version
        ]
        if not stale_specs:
            return old_versions
        skewed_games = self._kept_apart()
        changes = [
            self.store.table(s).changes_since(old_versions[s.name].version)
            for s in stale_specs
        ]
        if (
            not self._crowded(changes)
            .join(skewed_games, "game_id", "left_anti")
            .isEmpty()
        ):
            return self._build_both()
        tasks = {
            s.name: partial(self._catch_up, s, old_versions[s.name], skewed_games)
            for s in stale_specs
        }
        return old_versions | dict(
            zip(tasks, run_concurrently(self.store.spark, tasks.values()))
        )

    def _catch_up(
        self, spec: TableSpec, old_versions: _SyncedVersions, skewed_games: DataFrame
    ) -> _SyncedVersions:
        table = self.store.table(spec)
        version = table.version()
        changes_df = table.changes_since(old_versions.base)
        if changes_df is None:
            return self._build(spec, skewed_games)
        row_count, updated_count = changes_df.selectExpr(
            "count(*)", "count_if(NOT appended)"
        ).first()
        if updated_count or row_count > old_versions.allowance:
            return self._build(spec, skewed_games)
        for suffix, writer in build_bucket_writers(
            _drop_internal_columns(changes_df), skewed_games, self.buckets
        ).items():
            table_name = self.prefix + spec.name + suffix
            catalog.replace_partition(
                table.spark, writer, table_name, self.root, f"{PART} = 'recent'"
            )
        return _SyncedVersions(
            old_versions.base, version, old_versions.allowance - row_count
        )

    def _build_both(self) -> dict[str, _SyncedVersions]:
        skewed_games = materialize(self._crowded([None]), "crowded")
        tasks = {
            spec.name: partial(self._build, spec, skewed_games)
            for spec in _SOURCE_TABLES
        }
        return dict(zip(tasks, run_concurrently(self.store.spark, tasks.values())))

    def _build(self, spec: TableSpec, skewed_games: DataFrame) -> _SyncedVersions:
        table = self.store.table(spec)
        version = table.version()
        snapshot_df = table.read()
        # Retry if a load committed between the two calls, or its rows would be in both partitions.
        while table.version() != version:
            version = table.version()
            snapshot_df = table.read()
        base_df = _drop_internal_columns(snapshot_df).withColumn(PART, F.lit("base"))
        for suffix, writer in build_bucket_writers(
            base_df, skewed_games, self.buckets
        ).items():
            table_name = self.prefix + spec.name + suffix
            catalog.publish_layout(
                table.spark, writer.partitionBy(PART), table_name, self.root
            )
        return _SyncedVersions(version, version, base_df.count())

    def _crowded(self, changes: list[DataFrame | None]) -> DataFrame:
        """Find skewed games among the changed games, or among all if any change set is unknown."""
        source_dfs = [self.store.table(spec).read() for spec in _SOURCE_TABLES]
        if None not in changes:
            changed_games = union_all(df.select("game_id") for df in changes)
            source_dfs = [filter_by_games(df, changed_games) for df in source_dfs]
        return find_skewed_games(*source_dfs, self.max_game_rows)

    def _kept_apart(self) -> DataFrame:
        published = GameBuckets.open(self.store.spark, self.prefix)
        skewed_games = find_skewed_games(
            published.team_games_crowded, published.player_games_crowded, 0
        )
        return materialize(skewed_games, "crowded")


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop("player_imported", "appended")
