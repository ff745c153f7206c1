"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation and a join, so no task collects a high-degree node's neighbours. The
number of steps is logarithmic in the size of the largest component, regardless of its topology.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.corpus import (
    broadcast_row_estimate,
    checkpoint_and_cleanup,
    written,
)
from tickwright.operators.joins import broadcast_if_small, look_up


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node; the root is its component's smallest node.

    The first two columns of ``pairs_df`` are the edge endpoints, of any orderable type. Edges are
    undirected. Duplicates, self-loops and edges with a null endpoint are ignored.
    """
    src, dst = (pairs_df[name] for name in pairs_df.columns[:2])
    edges_df = pairs_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges_df = written(edges_df.where("node != root").distinct())
    while True:
        nodes_df = checkpoint_and_cleanup(_non_root_nodes(edges_df))
        row_estimate, n_unconverged = nodes_df.agg(
            broadcast_row_estimate("node", "smallest"), F.count_if(F.col("degree") > 1)
        ).first()
        if not n_unconverged:
            return edges_df
        large_star_df = _large_star(
            edges_df, broadcast_if_small(nodes_df, row_estimate)
        )
        edges_df = written(_small_star(large_star_df, row_estimate).distinct())


def _non_root_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes with a smaller neighbour. If all have degree 1, each component is a star."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, root, root, NULL) AS (node, smaller)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("smaller").alias("smallest"), F.count("*").alias("degree")
    )
    return nodes_df.where("smallest IS NOT NULL")


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = look_up(
        edges_df.selectExpr("root AS node", "node AS larger"),
        nodes_df,
        ["node"],
        "left",
    )
    return joined_df.selectExpr("larger AS node", "coalesce(smallest, node) AS root")


def _small_star(edges_df: DataFrame, row_estimate: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    joined_df = look_up(
        edges_df, broadcast_if_small(min_neighbours_df, row_estimate), ["node"]
    )
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
