"""Archive raw responses as files and validate them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopline.functions.sql import aliased_columns
from hoopline.operators.joins import union_all
from hoopline.schemas import TableSpec
from hoopline.session import run_concurrently
from hoopline.sources.archive import PackedFiles, Responses, of_days
from hoopline.sources.feeds import FEEDS, Feed, Feeds, with_outcome
from hoopline.sources.landing import land, read_landed
from hoopline.sources.scratch import materialize
from hoopline.sources.store import Store

RESPONSE_REJECTS = TableSpec(
    "response_rejects",
    {
        "feed": "STRING",
        "fetch_id": "BIGINT",
        "fetch_day": "DATE",
        "outcome": "STRING",
        "http_status": "INT",
        "body": "STRING",
    },
    key=("feed", "fetch_id"),
)


def archive_feeds(feeds: Feeds, root: str) -> None:
    """Write every row of the four feeds to the landing zone under `root`."""
    write_tasks = [partial(land, df, feed, root) for feed, df in feeds.each()]
    run_concurrently(feeds.schedule.sparkSession, write_tasks)


def pack_feeds(
    sources: Iterable[tuple[Feed, Responses]], spark: SparkSession, root: str
) -> Feeds:
    """Add all responses in `sources` to the request-keyed archive under `root`, and return it."""
    write_tasks = [
        partial(PackedFiles(spark, root, feed).land, of_days(source))
        for feed, source in sources
    ]
    run_concurrently(spark, write_tasks)
    return PackedFiles.feeds(spark, root)


def validate_archive(store: Store, root: str) -> DataFrame:
    """Return the delivery count, outcome and record count of each response landed under `root`.

    Unusable responses are upserted into the store's `response_rejects` with their raw bodies. Valid
    bodies are dropped right after parsing, so they are never shuffled.
    """
    deliveries_df = union_all(
        with_outcome(read_landed(store.spark, feed, root), feed).select(
            "fetch_id",
            "fetch_day",
            "outcome",
            "http_status",
            *aliased_columns(
                feed=f"'{feed.name}'",
                records="array_size(records)",
                body="if(records IS NULL, body, NULL)",
            ),
        )
        for feed in FEEDS
    )
    responses_df = deliveries_df.groupBy(*deliveries_df.columns).agg(
        *aliased_columns(deliveries="count(*)")
    )
    responses_df = materialize(responses_df, "responses")
    rejected_df = responses_df.filter("outcome <> 'usable'").select(
        *RESPONSE_REJECTS.columns
    )
    store.table(RESPONSE_REJECTS).upsert(rejected_df)
    return responses_df.select(
        "feed", "fetch_id", "fetch_day", "deliveries", "outcome", "records"
    )
