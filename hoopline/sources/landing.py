"""Landing zone for raw responses, stored as JSON and partitioned by feed and UTC fetch date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.sources.feeds import Feed

# Spark's default format truncates timestamps to milliseconds, which could reorder responses.
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def land(rows: DataFrame, feed: Feed, root: str) -> None:
    """Append a feed's rows to `<root>/feed=<name>/fetch_day=<day>/`, keeping bodies as raw text."""
    dated_df = rows.selectExpr(
        *feed.table.columns, "CAST(fetched_at AS DATE) AS fetch_day"
    )
    dated_df.write.options(**_FORMAT_OPTIONS).mode("append").partitionBy(
        "fetch_day"
    ).json(_folder(root, feed))


def read_landed(
    spark: SparkSession, feed: Feed, root: str, stream: bool = False
) -> DataFrame:
    """Read a feed's landed rows, including `fetch_day`, as a batch or streaming DataFrame."""
    reader = spark.readStream if stream else spark.read
    schema = f"{feed.table.ddl}, fetch_day DATE"
    return reader.options(**_FORMAT_OPTIONS).schema(schema).json(_folder(root, feed))


def _folder(root: str, feed: Feed) -> str:
    return f"{root}/feed={feed.name}"
