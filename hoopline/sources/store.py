"""Storage for the jobs' tables, load cursors and streaming checkpoints."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline import schemas
from hoopline.operators.joins import prefilter_by_games, find_new_rows
from hoopline.schemas import TableSpec
from hoopline.session import create_summary_df
from hoopline.settings import CURSOR_NAME
from hoopline.sources.database import Database, DatabaseTable
from hoopline.sources.parquet_table import ParquetTable
from hoopline.sources.scratch import temporary_folder
from hoopline.sources.team_table import DatabaseTeamTable, ParquetTeamTable


def read_cursor(load_cursors: DataFrame) -> date | None:
    """Return the next date for the game load to read, or None if no cursor has been saved."""
    # Compare inside the aggregate, since a pushed-down filter would use the database's collation.
    cursor_date = F.when(F.col("check_name") == CURSOR_NAME, F.col("check_date"))
    return load_cursors.agg(F.max(cursor_date)).first()[0]


@dataclass(frozen=True)
class Store:
    """Provides access to the tables under the `root` directory.

    If `database` is set, the four core tables are stored there instead. Rejects, derived tables and
    streaming checkpoints remain under `root`.
    """

    spark: SparkSession
    root: str
    database: Database | None = None

    def table(self, spec: TableSpec) -> ParquetTable | DatabaseTable:
        is_team_table = spec == schemas.TEAM_GAMES
        if self.database and spec in schemas.CORE_TABLES:
            table_cls = DatabaseTeamTable if is_team_table else DatabaseTable
            return table_cls(self.spark, self.database, spec)
        table_cls = ParquetTeamTable if is_team_table else ParquetTable
        return table_cls(self.spark, f"{self.root}/{spec.name}", spec)

    @property
    def team_games(self) -> ParquetTeamTable | DatabaseTeamTable:
        return self.table(schemas.TEAM_GAMES)

    @property
    def player_games(self) -> ParquetTable | DatabaseTable:
        return self.table(schemas.PLAYER_GAMES)

    @property
    def predictions(self) -> ParquetTable | DatabaseTable:
        return self.table(schemas.PREDICTIONS)

    def append_new(
        self,
        spec: TableSpec,
        rows: DataFrame,
        games: DataFrame,
        candidates: DataFrame | None = None,
    ) -> DataFrame:
        """Append and return the rows whose keys are not yet in the table, deduplicated by key.

        `games` should be cheap to read and must include every game ID in `rows`. See
        `find_new_rows` for `candidates`.
        """
        table = self.table(spec)
        existing_rows = prefilter_by_games(table.read(), games)
        with temporary_folder(self.spark, "stored-keys") as temp_dir:
            return table.append(
                find_new_rows(rows, existing_rows, spec.key, temp_dir, candidates)
            )

    def cursor(self) -> date | None:
        return read_cursor(self.table(schemas.LOAD_CURSORS).read())

    def advance_cursor(self, cursor_date: date) -> None:
        """Save `cursor_date`. Reads use the maximum saved date, so the cursor never moves back."""
        row = {"check_name": CURSOR_NAME, "check_date": cursor_date}
        cursors = self.table(schemas.LOAD_CURSORS)
        cursors.append(create_summary_df(self.spark, [row], cursors.spec.ddl))

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/progress/{stream_name}"
