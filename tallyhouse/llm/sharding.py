"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969).

Groups are assigned, largest first, to the least-loaded shard. Groups of equal size are interchangeable,
so the heap runs on the size histogram and only computes how many groups of each size a shard receives.
B bytes yield fewer than sqrt(2B) distinct sizes, which are streamed through a single task. The groups
themselves stay distributed and are mapped to shards by their rank among groups of the same size.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
)

from tallyhouse.llm.expressions import digest
from tallyhouse.llm.frames import column, pack_columns, unpack_columns
from tallyhouse.operators.joins import materialize_lookup
from tallyhouse.operators.ordered import earlier, running_sum
from tallyhouse.session import SLICE_ROWS, get_setting
from tallyhouse.sources.scratch import materialize

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8


def record_bytes(text: str = "text") -> Column:
    """Return the UTF-8 byte length of a text (0 for null) plus `RECORD_OVERHEAD`."""
    return coalesce(octet_length(column(text)), lit(0)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group: str = "text",
    size: Column | None = None,
    id: str = "doc_id",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `carry` columns (all by default) plus each row's `shard` and its `slot` within that shard.

    Both are zero-based, and slots are contiguous. Rows with the same `group` value get the same shard
    and adjacent slots; null is treated as an empty string. `size` defaults to `record_bytes()` of the
    full text, and null or negative sizes count as 0. The largest shard is within 4/3 of optimal. Ties
    are broken by lowest shard and lowest digest, so reruns are deterministic. Duplicate rows and rows
    with null ids each get their own slot. Output columns overwrite existing columns of the same name.
    Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = record_bytes() if size is None else greatest(size.cast("bigint"), lit(0))
    group_key = digest(coalesce(column(group).cast("string"), lit("")))
    member_key = struct(group_key.alias("group"), column(id).alias("id"))
    rows = docs.select(
        pack_columns(carry or docs.columns),
        member_key.alias("member"),
        size.alias("size"),
    )
    members = materialize(
        rows.groupBy("member.group", "member.id").agg(
            F.sum("size").alias("size"), _row_count()
        )
    )
    groups = materialize(members.groupBy("group").agg(F.sum("size").alias("size")))
    member_shards = materialize(
        members.drop("size").join(_assign_groups_to_shards(groups, num_shards), "group")
    )
    slots = earlier(
        member_shards, ["shard"], ["group", "id"], slot=running_sum("count")
    )
    assigned = rows.join(
        materialize_lookup(
            slots.select(struct("group", "id").alias("member"), "shard", "slot")
        ),
        "member",
    )
    numbered = _number_duplicates(assigned, members.agg(F.max("count")).first()[0] or 0)
    return unpack_columns(
        numbered.withColumn("slot", col("slot") + col("repeat")), "shard", "slot"
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Greedily assign `count` equal-sized groups to the least-loaded shards in a min-heap of (load, shard).

    Updates the heap in place and returns the number of groups assigned to each shard. Full rounds over
    the least-loaded shards are assigned in bulk, so the running time does not depend on `count`.
    """
    if size == 0:
        return Counter({heap[0][1]: count})
    least_loaded = []
    level_sum = 0
    while (
        heap
        and heap[0][0] // size * len(least_loaded) - level_sum < count
        and len(least_loaded) < count
    ):
        least_loaded.append(heapq.heappop(heap))
        level_sum += least_loaded[-1][0] // size
    target_level, remainder = divmod(count + level_sum, len(least_loaded))
    allocation = Counter()
    for load, shard in least_loaded:
        allocation[shard] = target_level - load // size
        heapq.heappush(heap, (load + allocation[shard] * size, shard))
    for _ in range(remainder):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        allocation[shard] += 1
    return +allocation


def _row_count() -> Column:
    return F.count("*").alias("count")


def _number_duplicates(assigned: DataFrame, max_copies: int) -> DataFrame:
    """Add `repeat`, a zero-based index among the up to `max_copies` rows that share a group and id."""
    if max_copies <= 1:
        return assigned.withColumn("repeat", lit(0))
    if max_copies <= get_setting(assigned.sparkSession, SLICE_ROWS):
        return assigned.withColumn(
            "repeat",
            row_number().over(Window.partitionBy("member").orderBy("size")) - 1,
        )
    # Identical rows can only be split across tasks after they are materialized with a unique id.
    with_row_ids = materialize(
        assigned.withColumn("number", monotonically_increasing_id())
    )
    return earlier(
        with_row_ids, ["shard", "slot"], ["number"], repeat=running_sum(lit(1))
    )


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return the `shard` of each `group`."""

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            allocations = [
                assign_to_least_loaded(heap, row["size"], row["count"])
                for row in batch.to_pylist()
            ]
            shard_ids = pa.array(
                [list(allocation) for allocation in allocations], pa.list_(pa.int32())
            )
            end_ranks = pa.array(
                [list(accumulate(allocation.values())) for allocation in allocations],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {"size": batch["size"], "takers": shard_ids, "ends": end_ranks}
            )

    histogram = (
        groups.groupBy("size")
        .agg(_row_count())
        .repartition(1)
        .sortWithinPartitions(desc("size"))
    )
    quotas = materialize_lookup(
        histogram.mapInArrow(
            schedule, "size bigint, takers array<int>, ends array<bigint>"
        )
    )
    ranked = earlier(groups, ["size"], ["group"], rank=running_sum(lit(1)))
    quota_index = F.size(F.filter("ends", lambda end: end <= col("rank")))
    return ranked.join(quotas, "size").select(
        "group", col("takers")[quota_index].alias("shard")
    )
