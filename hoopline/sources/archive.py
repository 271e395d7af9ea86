"""Response archives partitioned by request, so loads read only the partitions they need.

`RawFiles` is the fetcher's output, with one file per response. `PackedFiles` compacts the same
responses into far fewer files and suits large archives. Loads accept either in place of a feed
table and query it by date range or game.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.sql import aliased_columns
from hoopline.functions.times import date_literal
from hoopline.operators.joins import semi_join, bloom_prefilter
from hoopline.schemas import to_ddl
from hoopline.session import create_summary_df
from hoopline.sources import folders
from hoopline.sources.feeds import FEEDS, Feed, Feeds

# Number of low-order game_id bits dropped to form the partition key for packed box scores.
GAME_BLOCK_BITS = 12


@dataclass(frozen=True)
class FeedFiles(ABC):
    """Base class for a feed's response archive under `<root>/<feed name>`."""

    spark: SparkSession
    root: str
    feed: Feed

    @classmethod
    def feeds(cls, spark: SparkSession, root: str) -> Feeds:
        return Feeds(*(cls(spark, root, feed) for feed in FEEDS))

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.feed.name}"

    def of_days(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the partitions in an inclusive feed date range. None leaves that end unbounded."""
        return self._read(
            [
                value
                for value in self._folder_values()
                if (not start_date or value >= str(start_date))
                and (not end_date or value <= str(end_date))
            ]
        )

    def of_games(self, games: DataFrame) -> DataFrame:
        """Read all rows from the partitions that cover `games`."""
        existing_partitions = ({"value": value} for value in self._folder_values())
        requested_df = games.selectExpr(f"string({self._partition[1]}) AS value")
        matched_df = semi_join(
            create_summary_df(self.spark, existing_partitions, "value STRING"),
            requested_df,
            ["value"],
        )
        return self._read([row.value for row in matched_df.collect()])

    @property
    def _partition(self) -> tuple[str, str]:
        """The top-level partition column and the SQL expression that computes it."""
        return self.feed.subject[0], self.feed.subject[0]

    def _folder_values(self) -> list[str]:
        prefix = f"{self._partition[0]}="
        names = folders.children(self.spark, self.folder)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _read(self, partition_values: list[str]) -> DataFrame:
        """Read partitions by explicit path, so Spark skips file listing for the others."""
        if not partition_values:
            return create_summary_df(self.spark, [], self.feed.table.ddl)
        paths = [
            f"{self.folder}/{self._partition[0]}={value}" for value in partition_values
        ]
        return self._scan(paths).select(*self.feed.table.columns)

    @abstractmethod
    def _scan(self, paths: list[str]) -> DataFrame:
        """Read the responses from the given partition directories."""


class RawFiles(FeedFiles):
    """An archive with one raw response body per file and its metadata encoded in the path."""

    def path_of(
        self, fetch_id: int, fetched_at: datetime, http_status: int, **request
    ) -> str:
        """Return the path where a fetcher saves a body. An empty file counts as no response."""
        partition_dirs = (
            f"{name}={quote(str(request[name]), safe='')}" for name in self.feed.request
        )
        name = f"{fetched_at:%Y%m%dT%H%M%S.%f}_{fetch_id}_{http_status}.json"
        return "/".join([self.folder, *partition_dirs, name])

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"body STRING, {to_ddl(self.feed.request)}")
        file_reader = reader.options(basePath=self.folder, pathGlobFilter="*_*_*.json")
        filename_part = (
            "split_part(replace(_metadata.file_name, '.json'), '_', {})".format
        )
        # Spark decodes each percent-encoded byte in a partition path as a character; restore UTF-8.
        request_exprs = {
            name: (
                f"string(encode({name}, 'ISO-8859-1'))"
                if sql_type == "STRING"
                else name
            )
            for name, sql_type in self.feed.request.items()
        }
        return file_reader.text(paths, wholetext=True).select(
            "body",
            *aliased_columns(
                request_exprs,
                fetched_at=f"""to_timestamp_ntz({filename_part(1)}, "yyyyMMdd'T'HHmmss.SSSSSS")""",
                fetch_id=f"bigint({filename_part(2)})",
                http_status=f"int({filename_part(3)})",
            ),
        )


class PackedFiles(FeedFiles):
    """A Parquet archive partitioned by feed date or game ID block and sorted by request key."""

    def land(self, df: DataFrame) -> None:
        """Append `df` with its bodies unchanged. Duplicate responses count once downstream."""
        partition_col, partition_expr = self._partition
        keyed_df = df.select(*self.feed.table.columns).withColumn(
            partition_col, F.expr(partition_expr)
        )
        sorted_df = keyed_df.hint("rebalance", partition_col).sortWithinPartitions(
            partition_col, *self.feed.subject
        )
        sorted_df.write.mode("append").partitionBy(partition_col).parquet(self.folder)

    @property
    def _partition(self) -> tuple[str, str]:
        if "game_id" in self.feed.subject:
            return "game_block", f"shiftright(game_id, {GAME_BLOCK_BITS})"
        return super()._partition

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.feed.table.ddl)
        return reader.option("basePath", self.folder).parquet(*paths)


# A load's response source: either a feed table or a file archive.
Responses = DataFrame | FeedFiles


def of_days(
    source: Responses, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return the responses in an inclusive feed date range.

    With no bounds, return all responses, even for feeds that have no `feed_date`.
    """
    if isinstance(source, FeedFiles):
        return source.of_days(start_date, end_date)
    for comparison, bound in ((">=", start_date), ("<=", end_date)):
        if bound:
            source = source.filter(f"feed_date {comparison} {date_literal(bound)}")
    return source


def of_games(source: Responses, games: DataFrame) -> DataFrame:
    """Return the responses for `games`, possibly with a few Bloom filter false positives."""
    responses_df = source.of_games(games) if isinstance(source, FeedFiles) else source
    return bloom_prefilter(responses_df, games, "game_id")
