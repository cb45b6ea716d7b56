import heapq
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.queries import shard_placements
from tallyhouse.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from tallyhouse.session import BROADCAST_ROWS, SLICE_ROWS
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    read_generated_table,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir


def assert_valid_shard_assignment(assignments, num_shards):
    """Assert that (text, shard, slot) rows form a valid shard assignment.

    Shard loads must match sequential largest-first greedy scheduling, identical texts must
    share a shard, and each shard's slots must be contiguous from zero.
    """
    group_sizes = Counter()
    shard_loads = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for text, shard, slot in assignments:
        size = len((text or "").encode()) + 8
        group_sizes[text or ""] += size
        shard_loads[shard] += size
        shards_by_text[text or ""].add(shard)
        slots_by_shard[shard].append(slot)
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(group_sizes.values(), reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    assert shard_loads == Counter({shard: load for load, shard in heap})
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=7),
    st.integers(0, 9),
    st.integers(1, 60),
)
def test_batched_assignment_matches_sequential_assignment(loads, size, count):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    expected_heap = list(heap)
    expected_counts = Counter()
    for _ in range(count):
        expected_counts[expected_heap[0][1]] += 1
        heapq.heapreplace(
            expected_heap, (expected_heap[0][0] + size, expected_heap[0][1])
        )
    assert assign_to_least_loaded(heap, size, count) == expected_counts
    assert sorted(heap) == sorted(expected_heap)


@pytest.mark.parametrize("repeats", [3, 300])
def test_handles_edge_cases_and_skewed_groups_and_sizes(
    spark, configure, output_dir, repeats
):
    configure({SLICE_ROWS: 20, BROADCAST_ROWS: 0})
    rng = Random(1)
    texts = (
        ["hot"] * 200
        + [f"{n:0400}" for n in range(200)]
        + [generate_text(rng, n) for n in range(200)]
    )
    rows = (
        make_document_rows(texts)
        + make_edge_case_documents()
        + [(None, "same", None, None)] * repeats
    )
    sharded_df = assign_shards(
        with_conflicting_columns(create_documents_df(spark, rows), "slot"), 5
    )
    assert_rows_equal(
        sharded_df.drop("shard", "slot"),
        [row + CONFLICTING_COLUMN_NAMES for row in rows],
    )
    assert_valid_shard_assignment(
        sharded_df.select("text", "shard", "slot").collect(), 5
    )
    write_shards(sharded_df, output_dir)
    shard_dirs = list(Path(output_dir).glob("shard=*"))
    assert len(shard_dirs) == 5
    for shard_dir in shard_dirs:
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_shard_assignment_is_valid_on_generated_documents(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in read_generated_table("documents")}
    assignments = shard_placements(spark, data_dir("sf0.01")).collect()
    expected_metadata = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in assignments], expected_metadata)
    assert_valid_shard_assignment(
        [(texts[row.doc_id], row.shard, row.slot) for row in assignments], 24
    )
