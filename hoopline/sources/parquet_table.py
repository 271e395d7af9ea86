"""A keyed table stored as numbered Parquet batch directories.

Plain Parquet does not support row updates, and a job that fails during an overwrite loses data.
Each write therefore goes to a new directory, `batch=<number>-<kind>`, which becomes visible only
after Spark writes its `_SUCCESS` marker. Writes are atomic, scale with the size of the change, and
never affect a DataFrame that is still reading the table. Concurrent writers are not supported.

Small batches of the same kind are compacted into `batch=<number>-<kind>-from-<first number>`. Rows
retain their original batch name, so this compaction is transparent to readers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.sql import aliased_columns
from hoopline.operators.joins import semi_join, skew_join, union_all
from hoopline.operators.ranking import first_per_key
from hoopline.schemas import TableSpec
from hoopline.sources import folders

# Optional tombstone column: upserting a row with this set to true deletes its key from the table.
WITHDRAWN = "withdrawn"

# Maximum live batches per kind. A write that exceeds it triggers compaction to keep reads cheap.
MAX_BATCHES = 16

# Rows are sorted by this column so that file statistics enable data skipping by game.
_CLUSTER_COLUMN = "game_id"

_REPLACE = "replace"
_APPEND = "append"
_UPSERT = "upsert"
_PROVISIONAL = "provisional"
_BATCH_NAME = re.compile(r"batch=(\d+)-([a-z]+)(?:-from-(\d+))?")


class _Batch(NamedTuple):
    name: str
    number: int
    kind: str
    first: int
    """The oldest batch number compacted into this batch, or its own number if not compacted."""


@dataclass(frozen=True)
class ParquetTable:
    """A keyed Parquet table. Each write returns the written rows, read back from disk.

    Columns outside the table schema are stored in the batch as an audit trail; `read` omits them.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If `keys` is given, return only matching rows. Its columns must be part of the table key.
        """
        return self._resolve(self._live_batches(), keys)

    def settled(self) -> DataFrame:
        """Return a snapshot of the table that excludes provisional writes."""
        return self._resolve(
            [b for b in self._live_batches() if b.kind != _PROVISIONAL]
        )

    def provisional(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the rows added by provisional writes since the last full compaction."""
        return self._resolve(
            [b for b in self._live_batches() if b.kind == _PROVISIONAL], keys
        )

    def version(self) -> int | None:
        """Return the table version, which increases with each write, or None if never written."""
        return max((batch.number for batch in self._live_batches()), default=None)

    def changes_since(self, version: int | None) -> DataFrame | None:
        """Return changes since `version` with an `appended` flag, or None after a table replace."""
        start_version = 0 if version is None else version + 1
        new_batches = [
            batch for batch in self._live_batches() if batch.number >= start_version
        ]
        if any(batch.kind == _REPLACE for batch in new_batches):
            return None
        rows = self._scan(new_batches).filter(f"written_in > '{start_version:010d}'")
        return rows.selectExpr(
            *self.spec.columns, f"written_in LIKE '%-{_APPEND}' AS appended"
        )

    def create(self, rows: DataFrame) -> DataFrame:
        """Create the table from `rows`. The table must not already exist."""
        self._require_absent()
        return self.replace(rows)

    def adopt(self, rows: DataFrame) -> DataFrame:
        """Like `create`, but skip the shuffle and sort and keep the clustering of `rows`."""
        self._require_absent()
        return self._write(rows, _REPLACE, sort=False)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`. Earlier batches stay on disk but are no longer read."""
        return self._write(self._in_ranges(rows), _REPLACE)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows`, whose keys must not already exist in the table."""
        return self._write_and_fold(rows, _APPEND)

    def upsert(self, rows: DataFrame, provisional: bool = False) -> DataFrame:
        """Insert, update or delete rows by key. The operation is idempotent.

        Streams set `provisional` to distinguish their rows from other jobs' when updating them.
        """
        return self._write_and_fold(rows, _PROVISIONAL if provisional else _UPSERT)

    def superseding(self, previous_rows: DataFrame, rows: DataFrame) -> DataFrame:
        """Build an upsert from `rows` plus tombstones for keys found only in `previous_rows`."""
        tombstones = previous_rows.selectExpr(*self.spec.key, f"true AS {WITHDRAWN}")
        tombstones_last = [f"{WITHDRAWN} NULLS FIRST"]
        return first_per_key(
            union_all([rows, tombstones]), self.spec.key, tombstones_last
        )

    def compact(self) -> None:
        """Compact all batches into one that needs no merge on read, finalizing provisional rows."""
        if any(batch.kind != _REPLACE for batch in self._live_batches()):
            self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List replaced, compacted and incomplete directories for a retention policy to delete."""
        live = self._live_batches()
        older = (
            batch
            for batch in self._batches()
            if live and batch.number < live[-1].number
        )
        return [self._folder(batch) for batch in older if batch not in live]

    def _require_absent(self) -> None:
        if self._live_batches():
            raise FileExistsError(f"{self.path} already holds a table")

    def _folder(self, batch: _Batch) -> str:
        return f"{self.path}/{batch.name}"

    def _batches(self) -> list[_Batch]:
        matches = filter(
            None, map(_BATCH_NAME.fullmatch, folders.children(self.spark, self.path))
        )
        return [_Batch(m[0], int(m[1]), m[2], int(m[3] or m[1])) for m in matches]

    def _live_batches(self) -> list[_Batch]:
        """List committed batches, oldest first, skipping superseded ones without accessing them."""
        live, compacted_from = [], {}
        for batch in reversed(self._batches()):
            if (
                batch.kind in compacted_from
                and batch.number >= compacted_from[batch.kind]
            ):
                continue
            if folders.exists(self.spark, f"{self._folder(batch)}/_SUCCESS"):
                live.append(batch)
                compacted_from[batch.kind] = batch.first
                if batch.kind == _REPLACE:
                    break
        return live[::-1]

    def _resolve(
        self, batches: list[_Batch], keys: DataFrame | None = None
    ) -> DataFrame:
        """Merge upserts and deletes with the base rows, keeping the latest write for each key."""
        base_rows = self._scan(
            [b for b in batches if b.kind in (_REPLACE, _APPEND)], keys
        )
        upsert_batches = [b for b in batches if b.kind in (_UPSERT, _PROVISIONAL)]
        if not upsert_batches:
            return base_rows.select(*self.spec.columns)
        changes = self._last_changes(upsert_batches, keys)
        changed_keys = changes.selectExpr(*self.spec.key, "written_in AS changed_in")
        unchanged_rows = skew_join(
            base_rows, changed_keys, self.spec.key, "left"
        ).filter("(changed_in > written_in) IS NOT TRUE")
        rows = union_all([changes.filter(f"{WITHDRAWN} IS NOT TRUE"), unchanged_rows])
        return rows.select(*self.spec.columns)

    def _last_changes(
        self, batches: list[_Batch], keys: DataFrame | None = None
    ) -> DataFrame:
        return first_per_key(
            self._scan(batches, keys), self.spec.key, ["written_in DESC"]
        )

    def _scan(self, batches: list[_Batch], keys: DataFrame | None = None) -> DataFrame:
        """Read `batches`, with each row's original batch name in the `written_in` column."""
        if not batches:
            columns = {
                **self.spec.columns,
                WITHDRAWN: "BOOLEAN",
                "written_in": "STRING",
            }
            nulls = {
                name: f"CAST(NULL AS {sql_type})" for name, sql_type in columns.items()
            }
            return self.spark.range(1).select(aliased_columns(nulls)).filter("false")
        rows = (
            self.spark.read.schema(
                f"{self.spec.ddl}, {WITHDRAWN} BOOLEAN, written_in STRING"
            )
            .option("basePath", self.path)
            .parquet(*map(self._folder, batches))
            .withColumn("written_in", F.coalesce("written_in", "batch"))
            .drop("batch")
        )
        return rows if keys is None else semi_join(rows, keys, keys.columns)

    def _write_and_fold(self, rows: DataFrame, kind: str) -> DataFrame:
        """Write a batch, then compact the newest batches of its kind if there are too many.

        Compaction stops before a much larger batch to limit write amplification.
        """
        written_rows = self._write(rows, kind)
        live = [batch for batch in self._live_batches() if batch.kind == kind]
        if len(live) > MAX_BATCHES:
            sizes = [
                folders.size_in_bytes(self.spark, self._folder(batch)) for batch in live
            ]
            start = len(live) - 2
            while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            compacted_rows = (self._scan if kind == _APPEND else self._last_changes)(
                live[start:]
            )
            self._write(
                self._in_ranges(compacted_rows), f"{kind}-from-{live[start].first}"
            )
        return written_rows

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        is_clustered = _CLUSTER_COLUMN in self.spec.key
        return rows.repartitionByRange(*self._order()) if is_clustered else rows

    def _order(self) -> list[str]:
        """Return the key columns in sort order, with the clustering column first.

        Including the rest of the key lets a game with very many rows span multiple files.
        """
        return sorted(self.spec.key, key=lambda name: name != _CLUSTER_COLUMN)

    def _write(self, rows: DataFrame, suffix: str, sort: bool = True) -> DataFrame:
        batch_number = max((batch.number for batch in self._batches()), default=-1) + 1
        batch_path = f"{self.path}/batch={batch_number:010d}-{suffix}"
        schema = self.spec.columns
        batch_df = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in schema.items()
            ),
            *(name for name in rows.columns if name not in schema),
        )
        if sort:
            batch_df = batch_df.sortWithinPartitions(*self._order())
        batch_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(batch_path)
        return self.spark.read.schema(batch_df.schema).parquet(batch_path)
