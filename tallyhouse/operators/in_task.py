"""The two executor-side steps of sequential admission control. Both stream Arrow record batches."""

import sys
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

_OUTPUT_BATCH_ROWS = 10_000
_EDGES_PER_BATCH = 500_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def refusals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `seq` of each rejected request.

    Input rows are legs (group, seq, delta, slack, resource key columns...) sorted by group and seq.
    """
    rejected_seqs = _iter_rejected_seqs(_iter_legs(batches))
    while chunk := list(islice(rejected_seqs, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch({"seq": pa.array(chunk, pa.int64())})


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each bounded chunk of edges, mapping every node to the smallest node in its component."""

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    edges = (
        edge
        for batch in batches
        for edge in zip(*map(_to_list, batch.columns), strict=True)
    )
    while chunk := list(islice(edges, _EDGES_PER_BATCH)):
        parents = {}
        for edge in chunk:
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
        yield pa.record_batch(
            {"node": list(parents), "root": list(map(find_root, parents))}
        )


def _iter_rejected_seqs(legs: Iterator[tuple]) -> Iterator[int]:
    for _, group_legs in groupby(legs, itemgetter(0)):
        net_deltas = {}
        for seq, request_legs in groupby(group_legs, itemgetter(1)):
            pending_deltas = []
            for _, _, resource_key, delta, has_limit, slack in request_legs:
                if has_limit and slack + net_deltas.get(resource_key, 0) < 0:
                    yield seq
                    break
                pending_deltas.append((resource_key, delta))
            else:
                for resource_key, delta in pending_deltas:
                    net_deltas[resource_key] = net_deltas.get(resource_key, 0) + delta


def _iter_legs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        group, seq, delta, slack, *resource_cols = batch.columns
        yield from zip(
            _to_list(group),
            _to_list(seq),
            zip(*map(_to_list, resource_cols), strict=True),
            _to_cents(delta),
            _to_list(slack.is_valid()),
            _to_cents(slack),
            strict=True,
        )


def _to_list(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def _to_cents(column: pa.Array) -> list[int]:
    """Convert a cents or decimal column to exact unscaled integers, even beyond 64 bits. Nulls become 0."""
    unscaled = (
        column.view(pa.decimal128(38, 0))
        if pa.types.is_decimal(column.type)
        else column
    )
    try:
        return _to_list(unscaled.cast(pa.int64()).fill_null(0))
    except pa.ArrowInvalid:
        return [int(value or 0) for value in unscaled.to_pylist()]
