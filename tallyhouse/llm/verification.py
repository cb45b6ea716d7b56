"""Exact verification of candidate groups without shuffling pairs.

Candidate groups overlap heavily because near-duplicates co-occur in many of them. Each group is therefore
assigned a `host`: the smallest item that shares a group with any of its members. A text is shuffled once
per distinct host of its groups, which is usually just one.

When a host has more texts than fit in one block, most of them are resolved at once as a clique (`circle`);
see `circles`. The rest are split into blocks, and each block is paired with every other block, including the
clique's, to form a tile for one task. Pairs exist only within a tile, which outputs one row per text.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.circles import find_cliques
from tallyhouse.llm.kernels.tiles import TILE_KEYS, find_similar_pairs, rebatch_by_tile
from tallyhouse.llm.screening import bloom_prefilter
from tallyhouse.llm.similarity import SimilarityConfig
from tallyhouse.operators.joins import per_key, materialize_lookup, union_all
from tallyhouse.sources.scratch import materialize

# Approximate maximum number of set elements per block, regardless of its text count.
BLOCK_ELEMENTS = 500_000

# Maps a batch of tile rows, plus the earlier and later row index of each similar pair, to an output batch.
TileReporter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


class VerificationPlan(NamedTuple):
    """Cliques as (`circle`, `item`, `detail`) rows in `circles`, and the `tiles` covering all other candidate pairs."""

    circles: DataFrame
    tiles: DataFrame
    similarity: SimilarityConfig

    def compare(self, reporter: TileReporter, schema: StructType | str) -> DataFrame:
        """Apply `reporter` to the matching pairs that are not within a clique. Each pair is passed exactly once."""
        similarity = self.similarity
        threshold = self.similarity.exact_threshold()

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in rebatch_by_tile(batches):
                yield reporter(
                    tiles,
                    *find_similar_pairs(
                        tiles, similarity.sets(tiles["text"]), threshold
                    ),
                )

        return (
            self.tiles.repartition(*TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS, "detail")
            .mapInArrow(compare_tiles, schema)
        )


def plan_verification(
    candidates: DataFrame,
    items: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    texts_per_block: int,
    *,
    mutual: bool = True,
) -> VerificationPlan:
    """Assign every pair of items that share a candidate group to one clique or one tile.

    `candidates` has a (`first`, `item`) row for each group member except the smallest, `first`. `items` has
    a non-negative `item`, the `size` of its set, and a `detail` used to sort rows within a tile. `texts` has
    `text` and a join key from `items`, and may contain duplicate rows. Texts are prefiltered with a Bloom
    filter to avoid shuffling those that are in no group. Cliques need not be `mutual` if only cluster
    membership is required.
    """
    (join_key,) = texts.drop("text").columns
    hosts = materialize(_assign_hosts(candidates))
    members = materialize(bloom_prefilter(items, hosts, "item").join(hosts, "item"))
    assigned_members = members.join(
        _assign_oversized_groups(members, texts_per_block), "item", "left"
    )
    member_texts = materialize(
        bloom_prefilter(texts, members, join_key)
        .dropDuplicates([join_key])
        .join(assigned_members, join_key)
    )
    oversized = member_texts.filter(isnotnull("crowd"))
    with_cliques = oversized.join(
        materialize(find_cliques(oversized, similarity, mutual)), "item", "left"
    )
    all_members = union_all([with_cliques, member_texts.filter(isnull("crowd"))])
    cliques = with_cliques.filter(isnotnull("circle")).select(
        "circle", "item", "detail"
    )
    return VerificationPlan(
        cliques, _assign_tiles(all_members, texts_per_block), similarity
    )


def _assign_hosts(candidates: DataFrame) -> DataFrame:
    """Return the distinct `hosts` of each `item`'s groups. An item has at most one host per group."""
    members = candidates.select("first", explode(array("first", "item")).alias("item"))
    groups = materialize(
        members.groupBy("item").agg(collect_set("first").alias("firsts"))
    )
    members = groups.select(
        "item", array_min("firsts").alias("least"), explode("firsts").alias("first")
    )
    hosts = per_key(members, ["first"], F.min("least").alias("host"))
    return (
        members.join(hosts, "first")
        .groupBy("item")
        .agg(collect_set("host").alias("hosts"))
    )


def _assign_oversized_groups(members: DataFrame, texts_per_block: int) -> DataFrame:
    """For each `item` with a multi-block host, return the largest such host as `crowd` and a `block` within it."""
    host_sizes = _aggregate_host_sizes(members).withColumn(
        "blocks", _block_count(col("texts"), col("elements"), texts_per_block)
    )
    item_hosts = members.select("item", explode("hosts").alias("host"))
    oversized = item_hosts.join(
        materialize_lookup(host_sizes.filter("blocks > 1")), "host"
    )
    largest_hosts = oversized.groupBy("item").agg(
        F.max(struct("texts", "host", "blocks")).alias("at")
    )
    return largest_hosts.select(
        "item",
        col("at.host").alias("crowd"),
        _block_id(col("at.blocks")).alias("block"),
    )


def _assign_tiles(members: DataFrame, texts_per_block: int) -> DataFrame:
    """Return one row per member and tile. A host's largest clique fills its last blocks, which are never paired together."""
    in_core = col("circle") == col("core")
    outer_blocks = coalesce("outer", lit(1))
    inner_blocks = coalesce("inner", lit(0))
    num_paired_blocks = when(in_core, outer_blocks).otherwise(
        outer_blocks + inner_blocks
    )
    assignments = (
        members.withColumn("host", explode("hosts"))
        .join(
            materialize_lookup(_plan_block_layout(members, texts_per_block)),
            "host",
            "left",
        )
        .withColumn(
            "block",
            when(in_core, outer_blocks + _block_id(inner_blocks)).otherwise(
                _block_id(outer_blocks)
            ),
        )
        .withColumn(
            "facing",
            explode(
                when(num_paired_blocks > 0, sequence(lit(0), num_paired_blocks - 1))
            ),
        )
    )
    # Treat a clique as an extra host of its members that sorts before all other hosts.
    hosts_with_clique = array_append("hosts", bitwise_not("circle"))
    return assignments.select(
        "host",
        least("block", "facing").alias("low"),
        greatest("block", "facing").alias("high"),
        "block",
        "item",
        "detail",
        F.filter(hosts_with_clique, lambda host: host < col("host")).alias(
            "earlier_hosts"
        ),
        "text",
    )


def _plan_block_layout(members: DataFrame, texts_per_block: int) -> DataFrame:
    """Return the largest clique (`core`) and the `inner` and `outer` block counts per `host` with a clique or multiple blocks."""
    largest_clique = F.max(
        when(isnotnull("circle"), struct("texts", "elements", "circle"))
    )
    by_host = _aggregate_host_sizes(members, "circle").groupBy("host")
    inner_sizes = [
        coalesce(largest_clique[name], lit(0)) for name in ("texts", "elements")
    ]
    outer_sizes = [F.sum("texts") - inner_sizes[0], F.sum("elements") - inner_sizes[1]]
    return by_host.agg(
        largest_clique["circle"].alias("core"),
        _block_count(*inner_sizes, texts_per_block).alias("inner"),
        _block_count(*outer_sizes, texts_per_block).alias("outer"),
    ).filter((col("inner") > 0) | (col("outer") > 1))


def _aggregate_host_sizes(members: DataFrame, *keys: str) -> DataFrame:
    item_hosts = members.select(*keys, "size", explode("hosts").alias("host"))
    return item_hosts.groupBy("host", *keys).agg(
        count("*").alias("texts"), F.sum("size").alias("elements")
    )


def _block_count(
    num_texts: Column, num_elements: Column, texts_per_block: int
) -> Column:
    return least(
        ceil(greatest(num_texts / texts_per_block, num_elements / BLOCK_ELEMENTS)),
        num_texts,
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("item"), num_blocks)
