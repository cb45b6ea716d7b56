"""Count hashed keys across a table using a fixed number of counters."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.kernels.arrays import to_byte_lists, run_bounds, to_binary

# The counters are split into this many stripes, which are summed in parallel.
NUM_STRIPES = 1024

_STRIPES_PER_BATCH = 32
_SCHEMA = "stripe bigint, counts binary"
_ENTRY_DTYPE = np.dtype([("counter", "<u4"), ("count", "<f4")])


def count_hashes(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_bits: int,
) -> np.ndarray:
    """Count the hashes from `hash_fn`, bucketed by their low `num_bits` bits, to seven significant digits.

    Colliding keys share a counter. The result, and the data each task holds or shuffles, is bounded
    by 2 ** `num_bits` counters regardless of table size.
    """
    num_counters = 2**num_bits

    def encode_stripes(counts: np.ndarray) -> pa.RecordBatch:
        nonzero_indices = np.flatnonzero(counts > 0)
        stripes = nonzero_indices * NUM_STRIPES >> num_bits
        bounds = run_bounds(stripes)
        entries = to_binary(
            np.rec.fromarrays([nonzero_indices, counts[nonzero_indices]], _ENTRY_DTYPE),
            bounds,
        )
        return pa.record_batch({"stripe": stripes[bounds[:-1]], "counts": entries})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            for hashes in hash_fn(batch):
                np.add.at(counts, (hashes & (num_counters - 1)).astype(np.intp), 1)
        yield encode_stripes(counts)

    def sum_stripes(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(num_counters)
        for batch in filter(len, batches):
            for start in range(0, len(batch), _STRIPES_PER_BATCH):
                entries = to_byte_lists(
                    batch["counts"][start : start + _STRIPES_PER_BATCH]
                ).values.view(_ENTRY_DTYPE)
                np.add.at(
                    counts,
                    entries["counter"].astype(np.intp),
                    entries["count"].astype(float),
                )
        return counts

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield encode_stripes(sum_stripes(batches))

    stripes_df = (
        df.mapInArrow(count_partition, _SCHEMA)
        .repartition("stripe")
        .mapInArrow(merge_partial_counts, _SCHEMA)
    )
    return sum_stripes(stripes_df.toArrow().to_batches())
