"""Shared helpers for streaming jobs: checkpointing, sinks and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopline.schemas import TableSpec
from hoopline.session import session_defaults
from hoopline.sources.scratch import staged
from hoopline.sources.store import Store

# Some jobs keep state for every game, so store it on disk rather than on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
    stateful: bool = True,
) -> StreamingQuery:
    """Call `process_batch`, which must be idempotent, on each micro-batch of new or updated rows.

    If `stateful` is False, the stream keeps the session's shuffle partition count, so larger
    batches are spread over more tasks instead of making each task larger.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.progress_folder(name))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
    )
    if not stateful:
        return writer.start()
    # Use one state partition per core: they are never coalesced and each costs a commit per batch.
    partition_settings = {
        "spark.sql.shuffle.partitions": str(store.spark.sparkContext.defaultParallelism)
    }
    with session_defaults(store.spark, _ROCKSDB_STATE_SETTINGS | partition_settings):
        return writer.start()


def for_each_staged_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like `for_each_batch`, for a stateful stream whose micro-batches are joined or reused.

    Each batch is staged and read back through the store's session. This updates state only once
    and lets joins use adaptive query execution, which Spark disables inside a stateful stream.
    """

    def process_staged_batch(batch_df: DataFrame) -> None:
        with staged(store.spark, batch_df, name) as staged_df:
            # Spark also runs empty batches to evict state.
            if not staged_df.isEmpty():
                process_batch(staged_df)

    return for_each_batch(
        stream_df, store, name, process_staged_batch, trigger_interval
    )


def upsert_into(
    stream_df: DataFrame, store: Store, spec: TableSpec, trigger_interval: str | None
) -> StreamingQuery:
    """Upsert every updated row of a stream into a table. Replaying a batch is idempotent."""
    return for_each_batch(
        stream_df, store, spec.name, store.table(spec).upsert, trigger_interval
    )


def deduplicate_stream(
    responses_df: DataFrame,
    key_columns: Sequence[str],
    watermark_delay: str | None = None,
) -> DataFrame:
    """Deduplicate a stream on `key_columns`, no matter how late the duplicates arrive.

    Set `watermark_delay`, e.g. "30 days", to bound the state. Keys are then evicted once their
    `fetched_at` is that far behind the latest one, and any row that old is dropped.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would land in one
    task. A salted first pass reduces them to one row per input partition.
    """
    key_columns = list(key_columns)
    if watermark_delay:
        timestamped_df = responses_df.selectExpr(
            "*", "CAST(fetched_at AS TIMESTAMP) AS _event_time"
        )
        responses_df = timestamped_df.withWatermark("_event_time", watermark_delay)
        key_columns = [*key_columns, "_event_time"]
    salted_df = responses_df.selectExpr("*", "spark_partition_id() AS _salt")
    return (
        salted_df.dropDuplicates([*key_columns, "_salt"])
        .dropDuplicates(key_columns)
        .drop("_salt", "_event_time")
    )


def deduplicate_within_watermark(
    responses_df: DataFrame, watermark_delay: str
) -> DataFrame:
    """Drop responses that are redelivered within `watermark_delay`, e.g. "1 hour".

    The watermark tracks delivery time rather than `fetched_at`, so ids are evicted from state
    without dropping any response as late. Hot keys are salted as in `deduplicate_stream`.
    """
    timestamped_df = responses_df.selectExpr(
        "*", "current_timestamp() AS _delivered_at", "spark_partition_id() AS _salt"
    )
    return (
        timestamped_df.withWatermark("_delivered_at", watermark_delay)
        .dropDuplicatesWithinWatermark(["fetch_id", "_salt"])
        .dropDuplicatesWithinWatermark(["fetch_id"])
        .drop("_delivered_at", "_salt")
    )
