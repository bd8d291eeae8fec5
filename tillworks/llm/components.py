"""Distributed connected components for graphs that may not fit on a single machine.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) until every component is a star rooted at its smallest node. The edge count never
grows, and a path of n nodes converges in about log n steps. Adjacency lists are never collected:
each node's minimum neighbour is aggregated and joined back, with salting for hot keys.
"""

import numpy as np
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
    when,
)

from tillworks.operators.joins import lookup_join
from tillworks.scratch import materialize_to_parquet


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    oriented = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("root"),
    )
    edges = materialize_to_parquet(oriented.filter("node > root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(
            _small_star(materialize_to_parquet(_large_star(edges), "links")), "links"
        )
    return edges


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge from each non-root node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    edges = node_indices.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges, min_neighbours, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_neighbours, "node")
        .select(src.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").count() == 0
