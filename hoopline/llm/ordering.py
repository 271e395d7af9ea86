"""Running totals over a whole table, without moving it into a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over all rows with a smaller `key_col`.

    `key_col` must be unique. Rows are range-partitioned by it, and only one subtotal per partition
    passes through a single task. Range boundaries come from sampling, so the partitioned rows are
    materialized to keep them consistent across both uses.
    """
    partitioned = df.repartitionByRange(key_col).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    subtotals = partitioned.groupBy("_range").agg(F.sum(value_col).alias("_subtotal"))
    partition_offset = F.sum("_subtotal").over(Window.orderBy("_range")) - F.col(
        "_subtotal"
    )
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(key_col)
    ) - F.col(value_col)
    joined = partitioned.join(
        subtotals.select("_range", partition_offset.alias("_earlier")), "_range"
    )
    return joined.select(
        *df.columns, (F.col("_earlier") + local_prefix_sum).alias(output_col)
    )
