"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so no task holds a node's adjacency list in memory, and the
number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators import in_task
from tallyhouse.operators.joins import per_key
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return (`node`, `root`) for every node except the smallest in its component."""
    src, dst = edges.columns
    oriented_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def shortened(edges: DataFrame) -> DataFrame:
    """Apply path compression within each partition, preserving the components. Nodes must be bigint."""
    src, dst = edges.columns
    return (
        edges.filter(col(src) != col(dst))
        .distinct()
        .mapInArrow(in_task.stars, "node bigint, root bigint")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    with_min_neighbor = edges.join(
        _min_neighbors(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return with_min_neighbor.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        edges.join(_min_neighbors(edges), "node")
        .select(relinked_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return per_key(edges, ["node"], F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - col("is_root")) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
