"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations grows only logarithmically with a component's size, regardless of its
diameter, and a node's neighbours are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from scorebook.operators.joins import lookup_join
from scorebook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its component.

    Roots are omitted from the ``node`` column, including nodes that have only self-loops.
    """
    src_col, dst_col = edges.columns
    parent_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    parent_edges = materialize(
        parent_edges.filter(col("node") != col("root")).distinct(), "links"
    )
    while not _has_converged(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)), "links")
    return parent_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(child_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, root, 0) as (name, is_node)"
    ).groupBy("name")
    degrees = endpoints.agg(F.sum("is_node").alias("roots"), count("*").alias("links"))
    return degrees.filter((col("roots") > 0) & (col("links") > 1)).isEmpty()
