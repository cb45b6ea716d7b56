"""Near-duplicate detection by a self-join on the Jaccard similarity of word shingles.

Identical texts are deduplicated first. An LSH forest generates candidate groups of the distinct texts,
candidates are verified against their full shingle sets, and linked texts are clustered.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallyhouse.llm.expressions import WORD_PATTERN, digest, sanitize_text
from tallyhouse.llm.forest import LshForest, candidate_groups, compute_signatures
from tallyhouse.llm.frames import column, pack_columns, unpack_columns
from tallyhouse.llm.kernels.arrays import union_pairs
from tallyhouse.llm.screening import MIGHT_MATCH_COL, flag_bloom_matches
from tallyhouse.llm.similarity import SimilarityConfig
from tallyhouse.llm.verification import plan_verification
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import per_key, materialize_lookup
from tallyhouse.sources.scratch import materialize


class JaccardJoin(NamedTuple):
    """Join settings: the match criteria, the LSH search, and the texts per block when splitting large groups."""

    similarity: SimilarityConfig = SimilarityConfig()
    forest: LshForest = LshForest()
    block_texts: int = 1024
    id: str = "doc_id"
    text: str = "text"


def link_documents(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each row's id, `class_id` and `n_links`, the number of other rows it is similar to.

    A cluster is a connected component of the similarity graph, and `class_id` is its minimum id. Links
    are exact up to 64-bit shingle hash collisions. The threshold is inclusive, and the LSH forest finds
    pairs at the threshold with at least its target recall. Long texts are not truncated, and a text
    shorter than one shingle only matches texts with the same words. Null, empty and blank texts match
    nothing. Duplicate rows are treated like any other copies. `class_id` is null only if every id in
    the cluster is null. Other columns are ignored. Empty input returns an empty result.
    """
    clusters = _assign_clusters(docs, join, count_links=True)
    return clusters.select(
        col("key.id").alias(join.id), col("leader.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row from each cluster found by `link_documents`, with its columns unchanged.

    The row with the minimum id is kept, with ties broken by text digest. Among rows with the same id
    and text, an arbitrary one is kept. Rows that are certain to be kept bypass the shuffle.
    """
    linked = (
        _assign_clusters(docs, join, count_links=False)
        .filter("n_links > 0")
        .groupBy("key", "leader")
        .count()
    )
    is_leader = col("key") == col("leader")
    duplicate_keys = materialize(
        linked.filter(~is_leader | (col("count") > 1)).select(
            "key", is_leader.alias("leads")
        )
    )
    keyed = docs.select(
        pack_columns(docs.columns),
        _document_key(join),
        sanitize_text(join.text).rlike(WORD_PATTERN).alias("has_words"),
    )
    flagged = flag_bloom_matches(keyed, duplicate_keys, "key")
    is_candidate = col(MIGHT_MATCH_COL) & col("has_words")
    deduplicated = (
        flagged.filter(is_candidate)
        .dropDuplicates(["key"])
        .join(duplicate_keys.filter("NOT leads"), "key", "left_anti")
    )
    return unpack_columns(flagged.filter(~is_candidate).unionByName(deduplicated))


def _document_key(join: JaccardJoin) -> Column:
    return struct(
        column(join.id).alias("id"), digest(sanitize_text(join.text)).alias("digest")
    ).alias("key")


def _assign_clusters(
    docs: DataFrame, join: JaccardJoin, count_links: bool
) -> DataFrame:
    """Return each row's `key`, the key of its cluster's representative as `leader`, and `n_links`.

    If `count_links` is false, `n_links` only indicates whether the row has any links.
    """
    texts = docs.select(
        _document_key(join), sanitize_text(join.text).alias("text")
    ).select("key.*", "text")
    signatures = materialize(compute_signatures(texts, join.forest, join.similarity))
    items = materialize(
        signatures.filter("size > 0")
        .groupBy("digest", "size", "matched", "signature")
        .agg(count("*").alias("copies"), F.min("id").alias("id"))
        .withColumn("item", monotonically_increasing_id())
    )
    verification = plan_verification(
        candidate_groups(items, join.forest, join.similarity.threshold),
        items.select("item", "digest", "size", col("copies").alias("detail")),
        texts.select("digest", "text"),
        join.similarity,
        join.block_texts,
        mutual=count_links,
    )
    tile_links = verification.compare(
        _count_tile_links, "item bigint, root bigint, links bigint"
    )
    link_counts = tile_links.unionByName(_count_clique_links(verification.circles))
    key = struct("id", "digest")
    return signatures.join(
        materialize_lookup(_build_clusters(items, materialize(link_counts))),
        "digest",
        "left",
    ).select(
        key.alias("key"),
        coalesce("leader", key).alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _count_tile_links(
    tiles: pa.RecordBatch, one: np.ndarray, other: np.ndarray
) -> pa.RecordBatch:
    """For each linked text in a tile, return its number of linked rows and an edge to its local component's root."""
    items = tiles["item"].to_numpy()
    copies = tiles["detail"].to_numpy()
    link_counts = np.bincount(one, copies[other], len(items)) + np.bincount(
        other, copies[one], len(items)
    )
    roots = union_pairs(np.arange(len(items)), one, other)
    min_items = items.copy()
    np.minimum.at(min_items, roots, items)
    return pa.record_batch(
        {"item": items, "root": min_items[roots], "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    """Return the link count and root of each clique member, which is linked to all the other members."""
    totals = per_key(
        cliques, ["circle"], F.min("item").alias("root"), F.sum("detail").alias("rows")
    )
    return cliques.join(totals, "circle").select(
        "item", "root", (col("rows") - col("detail")).alias("links")
    )


def _build_clusters(items: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return the `digest`, `leader` and `n_links` of every text that has an exact or near duplicate."""
    roots = connected_components(link_counts.select("item", "root")).withColumnRenamed(
        "node", "item"
    )
    links_and_roots = link_counts.select("item", "links").unionByName(
        roots, allowMissingColumns=True
    )
    linked = links_and_roots.groupBy("item").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    members = materialize(
        items.join(linked, "item", "left")
        .select(
            "id",
            "digest",
            coalesce("root", "item").alias("root"),
            n_links.alias("n_links"),
        )
        .filter("n_links > 0")
    )
    leader_key = F.min(struct(isnull("id"), struct("id", "digest").alias("key")))["key"]
    return members.join(
        per_key(members, ["root"], leader_key.alias("leader")), "root"
    ).select("digest", "leader", "n_links")
