"""Code distribution and memory management for Spark's Python workers."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from contextlib import suppress
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from hoopline.shipping import ship_library

T = TypeVar("T")

# Maximum Arrow batch size per worker. Spark's default of 10,000 rows is too large for documents.
ARROW_BATCH_BYTES = 8 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_worker_cache: dict[tuple[Callable, str], Any] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    ship_library(spark)


def load_cached(loader: Callable[[str], T], path: str) -> T:
    """Return `loader(path)`, cached on the worker across tasks. The cache holds a single entry."""
    if (loader, path) not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[loader, path] = loader(path)
        _release_unused_memory()
    return _worker_cache[loader, path]


def clear_worker_cache() -> None:
    """Evict anything cached by an earlier stage to free memory for the next task."""
    if _worker_cache:
        _worker_cache.clear()
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Return freed memory to the OS, since Arrow and libc cannot reuse each other's free pools."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
