"""Skew-resistant window operations: running totals, previous rows, row numbers and ranks.

A plain window sends each group to a single task, and an unpartitioned window sends it every row.
This module uses a small sample to find the large groups and pick range boundaries that divide them
into evenly sized slices. The window runs within each slice. Each slice carries only one row of
aggregates forward to later slices, so those rows can be broadcast regardless of the input size,
and the input itself is shuffled only once.

A sort order is a list of ascending, nulls-first expressions; use `nulls_last` and `descending` for
other orders. The input is scanned more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions import documents
from tallyhouse.functions.money import zero_if_null
from tallyhouse.session import SLICE_ROWS, get_setting, get_shuffle_partitions

Order = Sequence[Column | str]

SLICE_COL = "_slice"

# These limit the sample size, the number of boundaries and the broadcast table of carried aggregates.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 24
# Slices are hash-partitioned across tasks, so having several per task evens out collisions.
SLICES_PER_TASK = 8


class RunningAggregate(NamedTuple):
    """A mergeable aggregate: its input, its aggregate function and a function to combine partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum of `value`, which is 0 over no rows."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum of `value`, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum of `value`, ignoring nulls."""
    return RunningAggregate(value, F.min, least)


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions that order `columns` ascending with nulls last."""
    return [expr for column in columns for expr in (isnull(column), col(column))]


def descending(int_col: Column | str) -> Column:
    """Return an expression that sorts an integer column in descending order. For decimals, negate instead."""
    return bitwise_not(int_col)


class SlicedWindow:
    """A window whose large groups are range-partitioned into slices, using boundaries sampled from `rows`.

    `size` is the row count of `rows`, if known. The boundaries affect only load balancing, so an
    instance can be reused for any DataFrame with the same columns. If no group is large, this is
    equivalent to a plain window.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        size: int | None = None,
    ):
        self._keys = list(keys)
        self._order = [col(expr) if isinstance(expr, str) else expr for expr in order]
        self._group = struct(*keys) if keys else lit(0)
        # Represent the group by a hash so that most position comparisons only need to compare one number.
        self._digest = f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"
        order_fields = (
            expr.alias(f"order_{index}") for index, expr in enumerate(self._order)
        )
        self._position = struct(F.expr(self._digest).alias("digest"), *order_fields)
        self._positions = rows.select(self._position.alias("position"))
        spark = rows.sparkSession
        size = rows.count() if size is None else size
        num_tasks = min(
            max(ceil(size / get_setting(spark, SLICE_ROWS)), 1),
            get_shuffle_partitions(spark),
        )
        self._slices = min(SLICES_PER_TASK * num_tasks, MAX_SLICES)
        self._cuts, self._cut_groups = (
            self._sample_cuts(size) if num_tasks > 1 or not keys else ([], [])
        )

    def earlier(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each named aggregate, computed over the preceding rows in the group."""
        return self._earlier(rows, aggregates).drop(SLICE_COL)

    def earlier_where_any(
        self, rows: DataFrame, condition: Column, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Apply `earlier`, then drop the single-slice groups in which no row satisfies `condition`."""
        has_match = F.max(condition).over(Window.partitionBy(*self._keys, SLICE_COL))
        flagged_df = self._earlier(rows, aggregates).withColumn(
            "_kept", has_match | self._is_cut() if self._cuts else has_match
        )
        return flagged_df.filter("_kept").drop(SLICE_COL, "_kept")

    def rank(self, rows: DataFrame, output_col: str, salt_col: str) -> DataFrame:
        """Add each row's rank: 1 plus the number of rows in its group that sort strictly before it.

        A very frequent value becomes a boundary and gets its own slice. Its rows all tie, so they
        are salted by `salt_col` to distribute them across tasks.
        """
        sliced_df = self.sliced(rows)
        salt = when(
            col(SLICE_COL) % 2 == 1, pmod(xxhash64(salt_col), lit(self._slices))
        )
        window = Window.partitionBy(*self._keys, SLICE_COL, salt).orderBy(*self._order)
        partial_df = sliced_df.withColumn(
            output_col, F.rank().over(window).cast("bigint")
        )
        return self._add_carried(
            partial_df, sliced_df, {output_col: running_sum(lit(1))}
        ).drop(SLICE_COL)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COL`, which increases with the sort order and is odd for rows exactly on a boundary."""
        if not self._cuts:
            return rows.withColumn(SLICE_COL, lit(0))
        # Binary search that resolves one bit per projection, which keeps it within Spark's code generation.
        position = col("_position")
        slice_index = col(SLICE_COL)
        search_df = rows.withColumns(
            {"_position": when(self._is_cut(), self._position), SLICE_COL: lit(0)}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            is_past_boundary = position > get(
                self._literal(self._cuts[2**bit - 1 :: 2 ** (bit + 1)]), slice_index
            )
            search_df = search_df.withColumn(
                SLICE_COL, 2 * slice_index + when(is_past_boundary, 1).otherwise(0)
            )
        is_on_boundary = position == get(self._literal(self._cuts), slice_index)
        return search_df.withColumn(
            SLICE_COL, 2 * slice_index + when(is_on_boundary, 1).otherwise(0)
        ).drop("_position")

    def _earlier(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        sliced_df = self.sliced(rows)
        window = _preceding_rows_window([*self._keys, SLICE_COL], self._order)
        partial_df = sliced_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        return self._add_carried(partial_df, sliced_df, aggregates)

    def _is_cut(self) -> Column:
        return F.expr(f"{self._digest} IN ({', '.join(map(str, self._cut_groups))})")

    def _literal(self, boundaries: Sequence[str]) -> Column:
        schema = ArrayType(self._positions.schema["position"].dataType)
        return from_json(
            lit(f"[{','.join(boundaries)}]"), schema, documents.TIME_FORMAT
        )

    def _sample_cuts(self, size: int) -> tuple[list[str], list[int]]:
        """Return the sorted boundaries as JSON (fewer than the slice count) and the hashes of their groups."""
        fraction = min(1.0, SAMPLES_PER_SLICE * self._slices / max(size, 1))
        sample_df = self._positions.sample(fraction, seed=0).agg(
            sort_array(collect_list("position")).alias("sample")
        )

        def get_sample_at(slice_offset: Column) -> Column:
            return get(
                "sample", (F.size("sample") / self._slices * slice_offset).cast("int")
            )

        def get_boundary_if_large_group(slice_index: Column) -> Column:
            boundary = get_sample_at(slice_index)
            neighbor_hashes = (
                get_sample_at(slice_index + offset)["digest"] for offset in (-0.5, 0.5)
            )
            return when(boundary["digest"].isin(*neighbor_hashes), boundary)

        boundaries = array_compact(
            transform(
                sequence(lit(1), lit(self._slices - 1)), get_boundary_if_large_group
            )
        )
        boundaries_df = sample_df.select(boundaries.alias("cuts"))
        return boundaries_df.select(
            transform("cuts", documents.write), array_distinct("cuts.digest")
        ).first()

    def _add_carried(
        self,
        partial_df: DataFrame,
        sliced_df: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Combine the partial aggregates within each slice with those of the group's preceding slices."""
        if not self._cuts:
            single_slice_exprs = {
                name: agg.combine(col(name), lit(None))
                for name, agg in aggregates.items()
            }
            return partial_df.withColumns(single_slice_exprs)
        slice_aggregates_df = (
            sliced_df.filter(self._is_cut())
            .groupBy(self._group.alias("_group"), SLICE_COL)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = _preceding_rows_window(["_group"], [SLICE_COL])
        cumulative_exprs = (
            agg.aggregate(name).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        carried_df = slice_aggregates_df.select(
            "_group", SLICE_COL, struct(*cumulative_exprs).alias("_carried")
        )
        combined_exprs = {
            name: agg.combine(col(name), col("_carried")[name])
            for name, agg in aggregates.items()
        }
        return (
            partial_df.withColumn("_group", self._group)
            .join(broadcast(carried_df), ["_group", SLICE_COL], "left")
            .withColumns(combined_exprs)
            .drop("_group", "_carried")
        )


def earlier(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group. `order` must have no ties."""
    return SlicedWindow(rows, keys, order).earlier(rows, **aggregates)


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of the previous row's `order` and `columns`, or null for the first row in a group."""
    return earlier(
        rows, keys, order, **{output_col: running_max(struct(*order, *columns))}
    )


def number_rows(
    rows: DataFrame, order: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`. `order` must have no ties."""
    counted_df = earlier(rows, [], order, _before=running_sum(lit(1)))
    return counted_df.withColumn(output_col, col("_before") + (after + 1)).drop(
        "_before"
    )


def rank_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, output_col: str, salt_col: str
) -> DataFrame:
    """Rank rows within each group, or globally if `keys` is empty. Ties share a rank and leave a gap."""
    return SlicedWindow(rows, keys, order).rank(rows, output_col, salt_col)


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
