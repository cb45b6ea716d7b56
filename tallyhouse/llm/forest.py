"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) implemented as sorted, range-partitioned tables.

Each tree labels a text with its own sequence of MinHash values. With the leaves sorted by label, a
prefix trie node is a contiguous range of rows, and a shorter prefix gives wider ranges. The prefix
length is calibrated on the corpus: each text generates a probe, a subset of its elements that just
meets the similarity threshold, and the prefix is shortened until enough probes match their source.
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, posexplode, substring
from pyspark.sql.types import StructType

from tallyhouse.llm.kernels.arrays import (
    Lists,
    to_byte_lists,
    mix64,
    rebatch_by_text_bytes,
    to_binary,
)
from tallyhouse.llm.similarity import SimilarityConfig
from tallyhouse.operators.joins import per_key
from tallyhouse.sources.scratch import materialize

# Each MinHash value in a label is truncated to this type.
_DIGIT_DTYPE = np.dtype("<u2")


class LshForest(NamedTuple):
    """A forest of `trees` tries with `depth` MinHash values per label. `recall` is the target for pairs at the threshold."""

    trees: int = 32
    depth: int = 8
    recall: float = 0.9999
    seed: int = 0

    def prefix_length(self, probe_counts: Mapping[int, int], threshold: float) -> int:
        """Return the longest prefix length at which both the measured and the expected recall reach the target.

        `probe_counts` is a histogram of probes by longest matching prefix. Checking the expected recall
        guards against a corpus that is too small to reveal rare false negatives.
        """
        for length in range(self.depth, 0, -1):
            num_found = sum(
                count
                for match_length, count in probe_counts.items()
                if match_length >= length
            )
            expected_recall = 1 - (1 - threshold**length) ** self.trees
            if (
                num_found >= self.recall * sum(probe_counts.values())
                and expected_recall >= self.recall
            ):
                return length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at a similarity of {threshold}"
        )

    def labels(self, sets: Lists, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Compute the labels of the sets and of their probes, each indexed by (set, tree, level).

        A probe is a prefix of its set, which is sorted by different bits from those hashed here.
        """
        probe_sizes = -(-sets.sizes * threshold.numerator // threshold.denominator)
        starts = sets.bounds()[:-1]
        segment_starts = np.column_stack((starts, starts + probe_sizes)).ravel()
        elements = sets.values.astype(np.uint32)
        num_hashes = self.trees * self.depth
        hashes = np.full(len(elements) + 1, np.iinfo(np.uint32).max, np.uint32)
        minhashes = np.empty((num_hashes, len(segment_starts)), np.uint32)
        for row, multiplier in zip(
            minhashes,
            mix64(np.arange(1, num_hashes + 1) + self.seed * num_hashes).astype(
                np.uint32
            ),
            strict=True,
        ):
            np.multiply(elements, multiplier | 1, out=hashes[:-1])
            np.minimum.reduceat(hashes, segment_starts, out=row)
        probe_mins = minhashes[:, 0::2]
        suffix_mins = minhashes[:, 1::2]
        set_mins = np.where(
            probe_sizes < sets.sizes, np.minimum(probe_mins, suffix_mins), probe_mins
        )
        return tuple(
            mins.T.astype(_DIGIT_DTYPE, order="C").reshape(-1, self.trees, self.depth)
            for mins in (set_mins, probe_mins)
        )


def compute_signatures(
    df: DataFrame, forest: LshForest, similarity: SimilarityConfig
) -> DataFrame:
    """Replace `text` with its set `size`, MinHash `signature` and longest probe prefix match (`matched`)."""
    threshold = similarity.exact_threshold()

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            sets = similarity.sets(batch["text"])
            labels, probe_labels = forest.labels(sets, threshold)
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(sets.sizes))
                .append_column(
                    "signature", to_binary(labels, np.arange(len(labels) + 1))
                )
                .append_column(
                    "matched",
                    pa.array(_common_prefix_length(labels, probe_labels).max(axis=1)),
                )
            )

    signature_schema = StructType.fromDDL(
        "size bigint, signature binary, matched bigint"
    )
    return df.mapInArrow(
        add_signatures, StructType([*df.drop("text").schema, *signature_schema])
    )


def candidate_groups(
    signatures_df: DataFrame, forest: LshForest, threshold: float
) -> DataFrame:
    """Return (`first`, `item`) pairs linking the lowest item in each trie node, `first`, to each other item in it."""
    prefix_length = forest.prefix_length(
        dict(signatures_df.groupBy("matched").count().collect()), threshold
    )

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A leaf's longest match is with an adjacent row. That is unknown at batch boundaries, so keep those leaves.
        for batch in filter(len, batches):
            labels = (
                to_byte_lists(batch["label"])
                .values.view(_DIGIT_DTYPE)
                .reshape(-1, forest.depth)
            )
            shares_prefix = np.concatenate(
                (
                    [True],
                    _common_prefix_length(labels[1:], labels[:-1]) >= prefix_length,
                    [True],
                )
            )
            yield batch.filter(shares_prefix[:-1] | shares_prefix[1:])

    label_bytes = forest.depth * _DIGIT_DTYPE.itemsize
    labels = array(
        *(
            substring("signature", tree * label_bytes + 1, label_bytes)
            for tree in range(forest.trees)
        )
    )
    leaves_df = signatures_df.select("item", posexplode(labels).alias("tree", "label"))
    # Include the item in the range partitioning key so that a skewed node is spread across many tasks.
    sorted_df = leaves_df.repartitionByRange(
        "tree", "label", "item"
    ).sortWithinPartitions("tree", "label")
    prefix = substring("label", 1, prefix_length * _DIGIT_DTYPE.itemsize).alias(
        "prefix"
    )
    members_df = materialize(
        sorted_df.mapInArrow(drop_singletons, sorted_df.schema).select(
            "tree", prefix, "item"
        )
    )
    nodes_df = per_key(members_df, ["tree", "prefix"], F.min("item").alias("first"))
    return (
        members_df.join(nodes_df, ["tree", "prefix"])
        .filter("item > first")
        .select("first", "item")
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(left == right, axis=-1).sum(axis=-1)
