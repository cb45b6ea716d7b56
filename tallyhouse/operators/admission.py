"""Accept or reject queued requests that compete for limited funds, with the same result as serial execution.

A request is a set of *legs*, each on one *resource* (`pot`), such as an account balance, a daily limit or
a unique value. Legs are rows with these columns, plus non-null key columns that identify the resource:

* `seq`: the request's position in the queue.
* `delta`: the amount the leg adds to its resource if the request is accepted.
* `slack`: the resource's headroom for this request, ignoring all earlier requests; null for a leg
  with no check. A request checks a resource at most once.

A request is accepted if each slack, plus the deltas of earlier accepted requests on that resource, is
non-negative. A running sum cannot decide this, since a rejected request consumes nothing, and neither
can one pass per payer, since a credit may fund a later debit.

Each check therefore first gets a lower and an upper bound, from the worst-case and best-case outcomes of
earlier requests. The bounds are running sums, computed in slices for hot keys. Most requests are decided
by their bounds and are folded into the slacks of the others. A resource whose checks all pass in the
worst case cannot reject anything, so its legs are pruned.

The remaining requests depend on each other, but only through resources with an undecided check. The
connected components formed by those resources are independent, so tasks process them in parallel, each
in queue order. A component too large for one task is sorted once and processed range by range, carrying
its resource totals forward.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    signum,
    when,
    xxhash64,
)

from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null
from tallyhouse.operators import in_task
from tallyhouse.operators.components import connected_components, shortened
from tallyhouse.operators.joins import broadcast_if_small, per_key, union_all
from tallyhouse.operators.ordered import SlicedWindow, rank_rows, running_sum
from tallyhouse.session import SERIAL_ROWS, get_setting
from tallyhouse.sources.scratch import materialize

# Bounding repeats as long as each pass leaves at most this fraction of its input undecided.
_MIN_PROGRESS_RATIO = 0.25
# The smallest number of cents that overflows a decimal(18,2).
_MAX_CENTS = 10**18


class AdmissionResult:
    """The admission decisions for a queue. `refused` holds the `seq` of every rejected request.

    The legs are materialized once as integer cents, which Spark sums and shuffles faster than wide decimals.
    If those sums could overflow, the input legs are scanned several times instead.
    """

    def __init__(self, legs: DataFrame, resource_keys: Sequence[str]):
        amounts = (col(name).cast(TOTAL_TYPE) for name in ("delta", "slack"))
        legs = legs.select(col("seq").cast("bigint"), *resource_keys, *amounts)
        legs_in_cents = materialize(
            legs.withColumns(
                {name: _to_cents(col(name)) for name in ("delta", "slack")}
            )
        )
        size, turnover = legs_in_cents.agg(
            count("*"), zero_if_null(F.sum(F.abs("delta").cast("double")))
        ).first()
        # Below this turnover, no delta was clamped and no sum can flip the sign of a clamped slack.
        fits_in_cents = turnover < _MAX_CENTS / 2
        self._unit = Decimal("0.01" if fits_in_cents else "1")
        self._queue = _PendingQueue(
            legs_in_cents if fits_in_cents else legs, list(resource_keys), size
        )
        self.refused = union_all(self._refusals())

    def checks(self) -> DataFrame:
        """Return the legs that have a slack, with `moved`: the sum of earlier accepted deltas on the resource."""
        rejected = broadcast_if_small(self.refused.withColumn("refused", lit(True)))
        accepted_sum = running_sum(when(isnull("refused"), col("delta")))
        totals = self._queue.by_pot.earlier(
            self._queue.legs.join(rejected, "seq", "left"), moved=accepted_sum
        )
        amount = (col("moved") * lit(self._unit)).cast(TOTAL_TYPE)
        return totals.filter(isnotnull("slack")).select(
            "seq", *self._queue.pot, amount.alias("moved")
        )

    def _refusals(self) -> Iterator[DataFrame]:
        previous_size = self._queue.size
        queue = _PendingQueue(materialize(self._queue.contested()), self._queue.pot)
        while True:
            yield queue.legs.filter("high < 0").select("seq").distinct()
            flagged_legs = queue.legs.join(_doubtful(queue.legs), "seq", "left")
            queue = _PendingQueue(materialize(queue.bounded(flagged_legs)), queue.pot)
            if not 0 < queue.size <= _MIN_PROGRESS_RATIO * previous_size:
                break
            previous_size = queue.size
        if queue.size:
            yield from queue.walk()


class _PendingQueue:
    """The legs of the requests that are still undecided."""

    def __init__(
        self, legs: DataFrame, resource_keys: list[str], size: int | None = None
    ):
        self.legs = legs
        self.pot = resource_keys
        self.size = legs.count() if size is None else size

    @cached_property
    def by_pot(self) -> SlicedWindow:
        """Window partitioned by resource. A request's check sorts before its other legs on the same resource."""
        return SlicedWindow(self.legs, self.pot, ["seq", isnull("slack")], self.size)

    def contested(self) -> DataFrame:
        """Compute initial bounds for every check, keeping the resources that are hot keys or may reject a request."""
        totals = self.by_pot.earlier_where_any(
            self.legs,
            expr("slack + may_leave < 0"),
            may_leave=running_sum(expr("if(delta < 0, delta, NULL)")),
            may_arrive=running_sum(expr("if(delta > 0, delta, NULL)")),
        )
        bounds = "slack + may_leave AS low", "slack + may_arrive AS high"
        return totals.selectExpr("seq", *self.pot, "delta", "slack", *bounds)

    def bounded(self, legs: DataFrame) -> DataFrame:
        """Keep the undecided legs and recompute their bounds. `undecided` is null on accepted legs."""
        totals = self.by_pot.earlier(
            legs,
            accepted=running_sum(expr("if(undecided IS NULL, delta, NULL)")),
            may_leave=running_sum(expr("if(undecided AND delta < 0, delta, NULL)")),
            may_arrive=running_sum(expr("if(undecided AND delta > 0, delta, NULL)")),
        )
        return totals.filter("undecided").selectExpr(
            "seq",
            *self.pot,
            "delta",
            "slack + accepted AS slack",
            "slack + accepted + may_leave AS low",
            "slack + accepted + may_arrive AS high",
        )

    def walk(self) -> Iterator[DataFrame]:
        """Process bounded legs serially in request order, yielding the rejected requests of each range."""
        max_rows = get_setting(self.legs.sparkSession, SERIAL_ROWS)
        if self.size <= max_rows:
            yield _walk_groups(self._grouped(), self.pot)
            return
        grouped = materialize(self._grouped())
        if grouped.groupBy("group").count().filter(col("count") > max_rows).isEmpty():
            yield _walk_groups(grouped, self.pot)
            return
        ranges = self._in_ranges(grouped, max_rows)
        carried_totals = ranges.select(
            *self.pot, "last_range", col("delta").alias("moved")
        ).limit(0)
        for (range_id,) in sorted(ranges.select("range").distinct().collect()):
            legs = ranges.filter(col("range") == range_id)
            adjusted_legs = legs.join(carried_totals, self.pot, "left").withColumn(
                "slack", col("slack") + zero_if_null("moved")
            )
            rejected = _walk_groups(adjusted_legs, self.pot)
            yield rejected
            accepted_deltas = carried_totals.union(
                legs.join(rejected, "seq", "left_anti").select(
                    *self.pot, "last_range", "delta"
                )
            )
            deltas_to_carry = accepted_deltas.filter(col("last_range") > range_id)
            carried_totals = materialize(
                deltas_to_carry.groupBy(*self.pot, "last_range").agg(
                    F.sum("moved").alias("moved")
                )
            )

    def _grouped(self) -> DataFrame:
        """Return the legs on resources with an undecided check, with their connected component as `group`."""
        contested = self.legs.join(
            per_key(self.legs.filter("low < 0"), self.pot), self.pot, "left_semi"
        )
        # Resources are linked by hash. A collision is harmless, as it only merges two groups.
        resource_hash = xxhash64(*self.pot)
        legs = materialize(
            contested.withColumn(
                "node", F.min(resource_hash).over(Window.partitionBy("seq"))
            )
        )
        roots = connected_components(
            shortened(legs.select("node", resource_hash.alias("pot_node")))
        )
        group = coalesce("root", "node").alias("group")
        return legs.join(roots, "node", "left").select(
            group, "seq", "delta", "slack", *self.pot
        )

    def _in_ranges(self, grouped: DataFrame, max_rows: int) -> DataFrame:
        """Split each group into chunks of about `max_rows` legs, numbered by `range`, and add each resource's `last_range`."""
        ranked = rank_rows(grouped, ["group"], ["seq"], "rank", "seq")
        legs = materialize(
            ranked.withColumn("range", floor((col("rank") - 1) / max_rows)).drop("rank")
        )
        with_last_range = legs.join(
            per_key(legs, self.pot, F.max("range").alias("last_range")), self.pot
        )
        return materialize(
            with_last_range.repartitionByRange("range", "seq").sortWithinPartitions(
                "range"
            )
        )


def _to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, clamped to +/- `_MAX_CENTS`."""
    exact_cents = (amount.try_cast("decimal(18,2)") * 100).cast("bigint")
    return coalesce(exact_cents, signum(amount).cast("bigint") * _MAX_CENTS)


def _doubtful(bounded_legs: DataFrame) -> DataFrame:
    """Return the requests that their bounds do not accept, flagging each as `undecided` (true) or rejected (false)."""
    return (
        bounded_legs.filter("low < 0")
        .groupBy("seq")
        .agg(expr("min(high) >= 0 AS undecided"))
    )


def _walk_groups(legs: DataFrame, resource_keys: Sequence[str]) -> DataFrame:
    partitioned = legs.select(
        "group", "seq", "delta", "slack", *resource_keys
    ).repartition("group")
    return materialize(
        partitioned.sortWithinPartitions("group", "seq").mapInArrow(
            in_task.refusals, "seq bigint"
        )
    )
