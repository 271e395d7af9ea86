"""Scratch storage in the shared directory configured by `spark.checkpoint.dir`.

Data written there survives executor loss. Each scratch directory has a unique random name, and
these are the only directories that the library ever deletes.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from hoopline.session import session_defaults
from hoopline.sources.folders import resolve_hadoop_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hoopline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path that is not cleaned up automatically."""
    return f"{get_checkpoint_dir(spark)}/hoopline-{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    path = new_persistent_path(spark, label)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once into a scratch table, giving the planner accurate size statistics."""
    spark = rows.sparkSession
    return _write_and_read(spark, rows, scratch_folder(spark, label))


def write_down(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` and clean up the shuffle files used to compute them."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up the shuffle files of each action in this context as soon as it completes.

    Otherwise they remain until garbage collection. An explicit session setting takes precedence.
    """
    return session_defaults(spark, {_SHUFFLE_CLEANUP: "true"})


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows`, read them back through `spark`, and delete the files on context exit."""
    with temporary_folder(spark, label) as path:
        yield _write_and_read(spark, rows, path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it on context exit."""
    path = scratch_folder(spark, label)
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary catalog database, yield its name, and drop it on context exit."""
    name = f"hoopline_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION ?",
        [f"{scratch_folder(spark, 'catalog')}/tables"],
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{path}/rows")
