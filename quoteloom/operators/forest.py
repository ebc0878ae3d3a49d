"""Maximum spanning forests and connected components of weighted graphs.

Each edge has a `group`, endpoints `code_a` < `code_b` and a `weight`. Edges never cross groups. They are ranked by
descending weight with ties broken by endpoints, so the forest is unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    when,
)

from quoteloom.folders import materialize
from quoteloom.operators.ordering import keep_first

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "group bigint, code_a string, code_b string, weight double"

_EDGE_COLUMNS = ("group", "code_a", "code_b", "weight")


def spanning_forest(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the edges of the maximum spanning forest, with their connected component label in `tree`.

    While any group exceeds `edges_per_task`, a Boruvka step adds each node's top-ranked edge to the forest and
    contracts it, at least halving the node count. The remaining graph is then solved in memory per group.
    """
    return _build_forest(
        edges.withColumns({"u": col("code_a"), "v": col("code_b")}), edges_per_task
    )


def forest_of_ranked_edges(
    u: np.ndarray, v: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forest's edge indices and each node's component, given in-memory edges sorted best first."""
    component = np.arange(n_nodes)
    in_forest = np.zeros(len(u), bool)
    active_edges = np.arange(len(u))
    while len(
        active_edges := active_edges[
            component[u[active_edges]] != component[v[active_edges]]
        ]
    ):
        # Select each component's best edge and set its parent to the component at the other endpoint.
        best_edge = np.full(n_nodes, len(u))
        for endpoint in (u, v):
            np.minimum.at(best_edge, component[endpoint[active_edges]], active_edges)
        nodes = np.flatnonzero(best_edge < len(u))
        in_forest[best_edge[nodes]] = True
        parent = np.arange(n_nodes)
        parent[nodes] = (
            component[u[best_edge[nodes]]] + component[v[best_edge[nodes]]] - nodes
        )
        # Two components that select the same edge form a cycle. Break it by making the lower ID the root.
        roots = nodes[(parent[parent[nodes]] == nodes) & (nodes < parent[nodes])]
        parent[roots] = roots
        while (parent != parent[parent]).any():
            parent = parent[parent]
        component = parent[component]
    return np.flatnonzero(in_forest), component


def _build_forest(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Build the forest recursively. `u` and `v` are each edge's endpoints in the current contracted graph."""
    edges = materialize(edges, "edges")
    if edges.groupBy("group").count().filter(col("count") > edges_per_task).isEmpty():
        return edges.groupBy("group").applyInArrow(
            _build_group_forest, f"{EDGE_SCHEMA}, tree string"
        )

    edge_order = [desc("weight"), "code_a", "code_b"]
    bidirectional_df = edges.unionByName(
        edges.withColumns({"u": col("v"), "v": col("u")})
    )
    best_edges_df = materialize(keep_first(bidirectional_df, ["u"], edge_order), "best")
    roots_df = _find_roots(
        best_edges_df.select(col("u").alias("node"), col("v").alias("parent"))
    )

    relabelled_df = _relabel(_relabel(edges, "u", roots_df), "v", roots_df).filter(
        col("u") != col("v")
    )
    relabelled_df = relabelled_df.withColumns(
        {"u": least("u", "v"), "v": greatest("u", "v")}
    )
    contracted_df = materialize(
        keep_first(relabelled_df, ["u", "v"], edge_order), "between"
    )
    forest_df = materialize(_build_forest(contracted_df, edges_per_task), "forest")

    labels_df = (
        forest_df.join(contracted_df, ["code_a", "code_b"])
        .select(explode(array("u", "v")).alias("u"), "tree")
        .distinct()
    )
    labelled_edges_df = (
        _relabel(best_edges_df, "u", roots_df)
        .select(*_EDGE_COLUMNS, "u")
        .distinct()
        .join(labels_df, "u", "left")
    )
    return forest_df.unionByName(
        labelled_edges_df.select(*_EDGE_COLUMNS, coalesce("tree", "u").alias("tree"))
    )


def _find_roots(parents_df: DataFrame) -> DataFrame:
    """Resolve each node's `parent` to its root by pointer jumping. In a two-node cycle, the lower ID is the root."""
    node = col("node")
    parent = col("parent")
    grandparent = col("grandparent")
    while True:
        grandparents_df = parents_df.join(
            parents_df.select(node.alias("parent"), parent.alias("grandparent")),
            "parent",
        )
        new_parent = when(grandparent == node, least(node, parent)).otherwise(
            grandparent
        )
        updated_df = materialize(
            grandparents_df.select(
                node,
                new_parent.alias("parent"),
                (new_parent != parent).alias("has_moved"),
            ),
            "roots",
        )
        parents_df = updated_df.drop("has_moved")
        if updated_df.filter("has_moved").isEmpty():
            return parents_df


def _relabel(edges: DataFrame, endpoint: str, roots_df: DataFrame) -> DataFrame:
    return (
        edges.join(roots_df.withColumnRenamed("node", endpoint), endpoint)
        .withColumn(endpoint, col("parent"))
        .drop("parent")
    )


def _build_group_forest(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by(
        [("weight", "descending"), ("code_a", "ascending"), ("code_b", "ascending")]
    )
    endpoints = pa.concat_arrays(
        [*edges["u"].chunks, *edges["v"].chunks]
    ).dictionary_encode()
    u, v = endpoints.indices.to_numpy().reshape(2, -1)
    edge_indices, component = forest_of_ranked_edges(u, v, len(endpoints.dictionary))
    return (
        edges.select(_EDGE_COLUMNS)
        .take(edge_indices)
        .append_column("tree", endpoints.dictionary.take(component[u[edge_indices]]))
    )
