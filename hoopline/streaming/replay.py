"""Replay archived tables through a streaming job to backfill its output tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopline.session import run_concurrently, session_defaults
from hoopline.settings import SEED
from hoopline.sources import folders
from hoopline.sources.scratch import scratch_folder

# Allow one open file per delivery partition; otherwise each task sorts all its rows before writing.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def replay(
    start_job: Callable[..., StreamingQuery],
    *tables: DataFrame,
    deliveries: int = 3,
    seed: int = SEED,
) -> None:
    """Randomly split `tables` into `deliveries` batches and replay them through a streaming job.

    `start_job` receives one stream per table. The job is restarted for each delivery, resumes from
    its checkpoint, and stops after processing all available data.
    """
    spark = tables[0].sparkSession
    staging_dirs = run_concurrently(
        spark, [partial(_stage_deliveries, table, deliveries, seed) for table in tables]
    )
    input_dirs = [scratch_folder(spark, "inbox") for _ in tables]
    streams = [
        spark.readStream.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
        for table, input_dir in zip(tables, input_dirs)
    ]
    for delivery in range(deliveries):
        for staging_dir, input_dir in zip(staging_dirs, input_dirs):
            partition_dir = f"{staging_dir}/delivery={delivery}"
            if folders.exists(spark, partition_dir):
                folders.move(spark, partition_dir, f"{input_dir}/{delivery}")
        start_job(*streams).awaitTermination()


def _stage_deliveries(table: DataFrame, deliveries: int, seed: int) -> str:
    """Write `table` to a scratch directory, partitioned by a random delivery number."""
    staging_dir = f"{scratch_folder(table.sparkSession, 'parcels')}/rows"
    assigned_rows = table.selectExpr(
        "*", f"floor(rand({seed:d}) * {deliveries:d}) AS delivery"
    )
    with session_defaults(table.sparkSession, _WRITE_UNSORTED):
        assigned_rows.write.partitionBy("delivery").parquet(staging_dir)
    return staging_dir
