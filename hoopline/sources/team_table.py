"""Team game tables that track whether each game's player stats have been imported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import filter_by_games
from hoopline.schemas import IMPORTED_GAMES
from hoopline.sources.database import DatabaseTable
from hoopline.sources.parquet_table import ParquetTable

# A null flag means the import status is unknown, and is not treated as pending.
_PENDING_CONDITION = "player_imported = 0"


class ParquetTeamTable(ParquetTable):
    """Tracks imported keys in a separate ledger table to avoid rewriting team statistics.

    The ledger is keyed by team row rather than by game, so a row written after its game was marked
    as imported makes that game pending again.
    """

    @property
    def ledger(self) -> ParquetTable:
        root = self.path.rpartition("/")[0]
        return ParquetTable(self.spark, f"{root}/{IMPORTED_GAMES.name}", IMPORTED_GAMES)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the rows with their import flags. If `player_imported` is unused, Spark eliminates
        the outer join because it can infer that the right side is unique on the join key.
        """
        imported_keys = self.ledger.read(keys).distinct().withColumn("mark", F.lit(1))
        rows = super().read(keys).join(imported_keys, list(self.spec.key), "left")
        rows_with_flags = rows.withColumn(
            "player_imported", F.coalesce("mark", "player_imported")
        )
        return rows_with_flags.select(*self.spec.columns)

    def pending(self) -> DataFrame:
        """Return the rows whose player import is pending."""
        candidates = super().read().filter(_PENDING_CONDITION)
        return candidates.join(self.ledger.read(), list(self.spec.key), "left_anti")

    def mark(self, games: DataFrame) -> DataFrame:
        """Mark all rows of `games` as imported and return the IDs of the games that changed."""
        unmarked = filter_by_games(self.read(), games).filter(
            "player_imported IS DISTINCT FROM 1"
        )
        return (
            self.ledger.append(unmarked.select(*self.spec.key))
            .select("game_id")
            .distinct()
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and clear the ledger, since `rows` include their own import flags."""
        written_rows = super().replace(rows)
        if self.ledger.version() is not None:
            self.ledger.replace(self.ledger.read().limit(0))
        return written_rows

    def compact(self) -> None:
        """Compact the table and merge the ledger's import flags into its rows."""
        if self.ledger.read().isEmpty():
            super().compact()
        else:
            self.replace(self.read())


class DatabaseTeamTable(DatabaseTable):
    """A database-backed team table that updates the import flag in place."""

    def pending(self) -> DataFrame:
        return self.read().filter(_PENDING_CONDITION)

    def mark(self, games: DataFrame) -> DataFrame:
        return self.update(games.select("game_id").distinct(), {"player_imported": 1})
