"""JDBC access to the core tables in a relational database.

Executors read and write in parallel. They never write directly to a target table, because a task
retried after committing would insert duplicates. Instead they load a staging table, which a single
statement then applies to the target, making the write atomic.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hoopline.schemas import TableSpec
from hoopline.sources.even_ranges import build_partition_predicates
from hoopline.sources.scratch import materialize

# Reads are range-partitioned on game_id, which should be indexed. Skewed games split on player_id.
_SPLIT_COLUMNS = ("game_id", "player_id")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: a URL and `properties` such as user and password."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    """Maximum number of concurrent connections per read or write."""
    text_type: str = "VARCHAR(2000)"

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connect = spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, properties)) as connection:
            connection.createStatement().execute(statement)

    def create_table(
        self, spark: SparkSession, table_name: str, columns: Mapping[str, str]
    ) -> None:
        type_overrides = {"STRING": self.text_type, "DOUBLE": "DOUBLE PRECISION"}
        column_defs = (
            f"{column} {type_overrides.get(sql_type, sql_type)}"
            for column, sql_type in columns.items()
        )
        self.execute(spark, f"CREATE TABLE {table_name} ({', '.join(column_defs)})")


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with the read, append and update operations used by the daily loads."""

    spark: SparkSession
    database: Database
    spec: TableSpec

    def read(self) -> DataFrame:
        """Read the table with rows balanced across connections. Supports predicate pushdown."""
        partition_cols = [name for name in _SPLIT_COLUMNS if name in self.spec.key]
        name = self.spec.name
        max_connections = self.database.connections
        predicates = build_partition_predicates(
            lambda sql: self._load(query=sql).collect(),
            name,
            partition_cols,
            max_connections,
        )
        options = {key: str(value) for key, value in self._options().items()}
        df = self.spark.read.jdbc(
            self.database.url, name, predicates=predicates, properties=options
        )
        return df.coalesce(max_connections).select(*self.spec.columns)

    def create(self, df: DataFrame) -> DataFrame:
        """Create the table and load `df` into it. The table must not already exist."""
        table_name = self.spec.name
        self.database.create_table(self.spark, table_name, self.spec.columns)
        inserted_df = self.append(df)
        if "game_id" in self.spec.columns:
            self._execute(
                f"CREATE INDEX {table_name}_by_game ON {table_name} (game_id)"
            )
        return inserted_df

    def append(self, df: DataFrame) -> DataFrame:
        """Insert each row of `df` exactly once and return the inserted rows."""
        columns = ", ".join(self.spec.columns)
        with self._staged(df.select(*self.spec.columns)) as (staging_table, staged_df):
            source = staging_table
            if (
                self._load(query=f"SELECT COUNT(*) n FROM {staging_table}").first()[0]
                > staged_df.count()
            ):
                source = (
                    f"(SELECT DISTINCT row_id, {columns} FROM {staging_table}) once"
                )
            insert_clause = f"INSERT INTO {self.spec.name} ({columns})"
            self._execute(f"{insert_clause} SELECT {columns} FROM {source}")
        return staged_df

    def update(self, keys_df: DataFrame, values: Mapping[str, int]) -> DataFrame:
        """Set `values` on all rows that match a key in `keys_df`, and return the keys."""
        table_name = self.spec.name
        assignments = ", ".join(
            f"{column} = {value:d}" for column, value in values.items()
        )
        with self._staged(keys_df) as (staging_table, staged_df):
            join_condition = " AND ".join(
                f"{staging_table}.{column} = {table_name}.{column}"
                for column in keys_df.columns
            )
            is_staged = f"EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"
            self._execute(f"UPDATE {table_name} SET {assignments} WHERE {is_staged}")
        return staged_df

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
        """Write `df` to a temporary staging table and yield the table name and staged rows.

        `row_id` distinguishes duplicates caused by task retries from identical input rows.
        """
        numbered_df = df.selectExpr("monotonically_increasing_id() AS row_id", "*")
        numbered_df = materialize(numbered_df, "database-rows")
        staging_table = f"stage_{uuid.uuid4().hex}"
        columns = {name: self.spec.columns[name] for name in df.columns}
        self.database.create_table(
            self.spark, staging_table, {"row_id": "BIGINT", **columns}
        )
        try:
            options = self._options(
                dbtable=staging_table, numPartitions=self.database.connections
            )
            numbered_df.write.format("jdbc").options(**options).mode("append").save()
            yield staging_table, numbered_df.drop("row_id")
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _execute(self, statement: str) -> None:
        self.database.execute(self.spark, statement)

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options(**options)).load()

    def _options(self, **options: object) -> dict[str, object]:
        batch_options = {"fetchsize": 10_000, "batchsize": 10_000}
        return {
            "url": self.database.url,
            **batch_options,
            **self.database.properties,
            **options,
        }
