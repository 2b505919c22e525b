"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and long chains shrink geometrically instead of by one edge per
iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for a two-column edge list.

    ``root`` is the smallest node in the component. Nodes that are their own root are omitted.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_edges = checkpoint(directed_edges.filter("node != root").distinct())
    while not _has_converged(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    parent_roots = _min_roots(edges).withColumnRenamed("node", "root")
    new_root = coalesce("lowest", "root").alias("root")
    return join_lookup(edges, parent_roots, ["root"], "left").select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(_min_roots(edges), "node")
        .select(new_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "name")
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("links"), bool_or(col("role") == "node").alias("has_root")
    )
    return degrees.filter("has_root AND links > 1").isEmpty()
