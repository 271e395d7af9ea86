"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import skew_join
from hoopline.sources.scratch import write_down


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `input_edges` has two id columns. The number of iterations is logarithmic in component size.
    Each step is a per-node minimum, partially aggregated before the shuffle, and a join that
    adaptive query execution can split, so no task has to hold all of a node's neighbours.
    """
    id_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    edges = edges.filter("node > root")
    while True:
        edges = write_down(edges.distinct(), "components")
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of `node_col` as `output_col`, defaulting to the node itself."""
    joined = skew_join(df, roots.toDF(node_col, "_root"), [node_col], "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return with_component_root(
        edges, edges.groupBy("node").agg(F.min("root")), "root", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(min_roots, "node").select(
        source_node.alias("node"), F.col("smallest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0
