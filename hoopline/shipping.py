"""Distribute this package to Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from hoopline.sources.folders import resolve_hadoop_path
from hoopline.sources.scratch import scratch_folder

_shipped_contexts: WeakSet = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the hoopline package and ship it to the executors, once per application.

    Workers import the package instead of unpickling a copy with each task, so any state they
    load is reused across tasks.
    """
    package_dir = Path(__file__).parent
    with _lock:
        # If the package is not a directory, it was imported from an archive Spark already shipped.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        file_system, zip_path = resolve_hadoop_path(
            spark, f"{scratch_folder(spark, 'code')}/hoopline.zip"
        )
        stream = file_system.create(zip_path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toString())
        _shipped_contexts.add(spark.sparkContext)
