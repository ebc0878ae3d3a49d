"""Connected components of a large graph, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from quoteloom.folders import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest id in its component, given edges between numeric ids `a` and `b`.

    Roots have no row of their own. Each step is a per-node minimum with map-side partial aggregation, followed by a
    join that Spark can split for high-degree nodes. The number of steps is logarithmic in the component size.
    """
    node = col("node")
    root = col("root")
    min_id = col("lowest")
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).filter(node != root)
    while not _is_star_forest(edges := materialize(edges.distinct(), "links")):
        edges = join_skewed_aggregate(
            edges, _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root"
        )
        edges = edges.select(node, coalesce(min_id, root).alias("root"))
        edges = join_skewed_aggregate(edges, _find_min_neighbours(edges), "node")
        edges = edges.select(
            when(root == min_id, node).otherwise(root).alias("node"),
            min_id.alias("root"),
        )
    return edges


def join_skewed_aggregate(df: DataFrame, aggregated: DataFrame, key: str) -> DataFrame:
    """Left join `df` to an aggregate grouped by `key`, in a way that lets Spark split skewed partitions.

    Skew join optimization does not apply when the join reuses the aggregate's partitioning. Wrapping the join key in
    a struct forces a separate shuffle.
    """
    wrapped = aggregated.withColumn("wrapped_key", struct(key)).drop(key)
    return (
        df.withColumn("wrapped_key", struct(key))
        .join(wrapped, "wrapped_key", "left")
        .drop("wrapped_key")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    is_unconverged = (F.max("points") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
