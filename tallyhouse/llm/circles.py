"""Link a large group of near-duplicate candidates in linear time.

An all-pairs comparison of m texts is O(m^2), but near duplicates all lie close to one centroid, so
each text is compared only with that centroid. Texts that are close enough form a clique (`circle`)
whose members are provably linked without pairwise comparison. The choice of centroid affects only
the size of the clique, not correctness.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.llm.kernels.centres import (
    drift_budget,
    majority_elements,
    compute_drifts,
)
from tallyhouse.llm.similarity import SimilarityConfig
from tallyhouse.operators.joins import materialize_lookup

_BLOCK_KEYS = ["crowd", "block"]


def find_cliques(
    members_df: DataFrame, similarity: SimilarityConfig, require_all_pairs: bool
) -> DataFrame:
    """Return the `item` of each member of a candidate group's clique, with the group id as `circle`.

    `members_df` is a materialized table of `item`, `text`, `crowd` (the group id) and `block`, where each
    block fits in one task. With `require_all_pairs`, every pair of clique members matches. Otherwise,
    each matches the group's most representative member, which keeps them in one connected component
    and allows up to twice the radius.
    """
    first_blocks_df = members_df.groupBy("crowd").agg(F.min("block").alias("block"))
    drift_df = _compute_drift(members_df, first_blocks_df, similarity)
    if require_all_pairs:
        clique_df = drift_df.filter("2 * drift <= allowance")
    else:
        representatives_df = drift_df.groupBy("crowd").agg(
            F.min(struct("drift", "item"))["item"].alias("item")
        )
        clique_df = _compute_drift(members_df, representatives_df, similarity).filter(
            "drift <= allowance"
        )
    return clique_df.select("item", col("crowd").alias("circle"))


def _compute_drift(
    members_df: DataFrame, sample_keys_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each member's `drift` from its group's centroid, and the drift budget (`allowance`).

    The centroid is built from the group members that match `sample_keys_df`.
    """
    threshold = similarity.exact_threshold()

    def compute_centroid(sample: pa.Table) -> pa.Table:
        centroid = majority_elements(similarity.sets(sample["text"].combine_chunks()))
        return pa.table({"crowd": sample["crowd"][:1], "centre": [centroid.tobytes()]})

    def compare_to_centroid(block: pa.Table, centroids: pa.Table) -> pa.Table:
        centroid = np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
        drift = compute_drifts(
            similarity.sets(block["text"].combine_chunks()), centroid, threshold
        )
        budget = np.full(len(block), drift_budget(centroid, threshold))
        return pa.table(
            {
                "crowd": block["crowd"],
                "item": block["item"],
                "drift": drift,
                "allowance": budget,
            }
        )

    sample_df = members_df.join(
        materialize_lookup(sample_keys_df), sample_keys_df.columns, "left_semi"
    ).select("crowd", "text")
    centroids_df = sample_df.groupBy("crowd").applyInArrow(
        compute_centroid, "crowd bigint, centre binary"
    )
    block_centroids_df = centroids_df.join(
        members_df.select(*_BLOCK_KEYS).distinct(), "crowd"
    ).toDF("of_crowd", "centre", "of_block")
    cogrouped = (
        members_df.select(*_BLOCK_KEYS, "item", "text")
        .groupBy(*_BLOCK_KEYS)
        .cogroup(block_centroids_df.groupBy("of_crowd", "of_block"))
    )
    return cogrouped.applyInArrow(
        compare_to_centroid, "crowd bigint, item bigint, drift bigint, allowance bigint"
    )
