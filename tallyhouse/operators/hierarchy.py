"""Traversal of arbitrarily deep hierarchies that may contain cycles.

Each iteration doubles the distance covered, so the number of iterations is logarithmic in the depth.
Iterations read materialized tables, which lets adaptive query execution (AQE) split joins that are
skewed by a node with many children.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.operators.joins import per_key
from tallyhouse.sources.scratch import materialize


def find_roots(df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Find each row's root by following `parent_col` to a row whose parent is null or does not exist.

    Returns `key_col`, `root` and `depth`. The last two are null for a row that is in a cycle or leads into one.
    """
    known_keys_df = df.select(col(key_col).alias(parent_col), lit(True).alias("known"))
    is_root = col("known").isNull()
    pointers_df = materialize(
        df.join(known_keys_df, parent_col, "left").select(
            col(key_col).alias("node"),
            when(is_root, col(key_col)).otherwise(col(parent_col)).alias("ancestor"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("arrived"),
        )
    )
    # Each iteration resolves at least one node that can reach a root, so an unchanged count means only cycles remain.
    previous_count = None
    unresolved_count = pointers_df.filter(~col("arrived")).count()
    while unresolved_count not in (0, previous_count):
        next_hop_df = pointers_df.select(
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "arrived").alias("next"),
        )
        advanced_df = (
            pointers_df.filter(~col("arrived"))
            .join(next_hop_df, "ancestor")
            .select(
                "node",
                "next.ancestor",
                col("depth") + col("next.depth"),
                "next.arrived",
            )
        )
        pointers_df = materialize(pointers_df.filter("arrived").union(advanced_df))
        previous_count = unresolved_count
        unresolved_count = pointers_df.filter(~col("arrived")).count()
    return pointers_df.select(
        col("node").alias(key_col),
        when(col("arrived"), col("ancestor")).alias("root"),
        when(col("arrived"), col("depth")).alias("depth"),
    )


def transitive_closure(edges_df: DataFrame) -> DataFrame:
    """Return every (`source`, `target`) pair connected by a path, with the shortest `distance`.

    Self-pairs are excluded. Only nodes that are themselves targets take part in the iterations;
    the far more numerous leaf nodes are added by a single join at the end.
    """
    edges_df = (
        edges_df.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    edges_df = materialize(edges_df.withColumn("distance", lit(1)))
    targets_df = per_key(edges_df.select(col("target").alias("source")), ["source"])
    paths_df = materialize(edges_df.join(targets_df, "source", "left_semi"))
    max_distance = 1
    # Any shortest path longer than `max_distance` starts with a shortest path of exactly that length.
    while not (
        frontier_df := paths_df.filter(col("distance") == max_distance)
    ).isEmpty():
        paths_df = materialize(
            _merge_shortest_paths(paths_df, _extend_paths(frontier_df, paths_df))
        )
        max_distance = 2 * max_distance
    return _merge_shortest_paths(edges_df, _extend_paths(edges_df, paths_df))


def _extend_paths(prefix_df: DataFrame, suffix_df: DataFrame) -> DataFrame:
    next_hop_df = suffix_df.select(
        col("source").alias("target"), struct("target", "distance").alias("next")
    )
    distance = (col("distance") + col("next.distance")).alias("distance")
    joined_df = prefix_df.join(next_hop_df, "target").select(
        "source", "next.target", distance
    )
    return joined_df.filter(col("source") != col("target"))


def _merge_shortest_paths(paths_df: DataFrame, new_paths_df: DataFrame) -> DataFrame:
    return (
        paths_df.unionByName(new_paths_df)
        .groupBy("source", "target")
        .agg(F.min("distance").alias("distance"))
    )
