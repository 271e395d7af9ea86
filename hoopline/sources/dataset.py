"""A directory of input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopline import schemas
from hoopline.schemas import TableSpec
from hoopline.session import run_concurrently
from hoopline.sources import feeds
from hoopline.sources.feeds import Feed, Feeds
from hoopline.sources.scratch import scratch_folder
from hoopline.sources.store import Store


@dataclass(frozen=True)
class Dataset:
    """Read-only access to feeds, stored tables and requests, using explicit schemas."""

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self._path(spec))

    def feed(self, feed: Feed) -> DataFrame:
        return self.read(feed.table)

    @property
    def schedule_feed(self) -> DataFrame:
        return self.feed(feeds.SCHEDULE)

    @property
    def team_box_feed(self) -> DataFrame:
        return self.feed(feeds.TEAM_BOX)

    @property
    def player_box_feed(self) -> DataFrame:
        return self.feed(feeds.PLAYER_BOX)

    @property
    def odds_feed(self) -> DataFrame:
        return self.feed(feeds.ODDS)

    @property
    def tipoff_odds_feed(self) -> DataFrame:
        return self.feed(feeds.TIPOFF_ODDS)

    @property
    def feeds(self) -> Feeds:
        return Feeds(
            self.schedule_feed, self.team_box_feed, self.player_box_feed, self.odds_feed
        )

    @property
    def team_games(self) -> DataFrame:
        return self.read(schemas.TEAM_GAMES)

    @property
    def player_games(self) -> DataFrame:
        return self.read(schemas.PLAYER_GAMES)

    @property
    def predictions(self) -> DataFrame:
        return self.read(schemas.PREDICTIONS)

    @property
    def load_cursors(self) -> DataFrame:
        return self.read(schemas.LOAD_CURSORS)

    @property
    def matchup_requests(self) -> DataFrame:
        return self.read(schemas.MATCHUP_REQUESTS)

    def copy_into(self, store: Store, *specs: TableSpec) -> Store:
        """Copy the tables in `specs` from this dataset into a new store."""
        copy_actions = [
            partial(store.table(spec).create, self.read(spec)) for spec in specs
        ]
        run_concurrently(self.spark, copy_actions)
        return store

    def working_copy(self, *specs: TableSpec) -> Store:
        """Create a writable scratch store seeded with copies of the tables in `specs`.

        The copies are not clustered by game, since the cost outweighs the benefit for one job.
        """
        store = Store(self.spark, scratch_folder(self.spark, "store"))
        copy_actions = [
            partial(store.table(spec).adopt, self.read(spec)) for spec in specs
        ]
        run_concurrently(self.spark, copy_actions)
        return store

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"
