"""Tests that ordered admission matches serial execution regardless of how the work is partitioned."""

from collections import Counter
from decimal import Decimal
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators import admission
from tallyhouse.operators.admission import AdmissionResult
from tallyhouse.session import SERIAL_ROWS, SLICE_ROWS
from tests.support import assert_rows_equal, create_df

LEGS_SCHEMA = "seq bigint, pot bigint, delta decimal(38,2), slack decimal(38,2)"


def assert_matches_serial_execution(spark, legs: list[tuple]) -> int:
    net_deltas = Counter()
    expected_rejections = []
    expected_checks = []
    for seq, request_legs in groupby(legs, lambda leg: leg[0]):
        request_legs = [leg[1:] for leg in request_legs]
        expected_checks += [
            (seq, key, net_deltas[key])
            for key, _, slack in request_legs
            if slack is not None
        ]
        if all(
            slack is None or slack + net_deltas[key] >= 0
            for key, _, slack in request_legs
        ):
            for key, delta, _ in request_legs:
                net_deltas[key] += delta
        else:
            expected_rejections.append((seq,))
    result = AdmissionResult(create_df(spark, LEGS_SCHEMA, legs), ["pot"])
    assert_rows_equal(result.refused, expected_rejections)
    assert_rows_equal(result.checks(), expected_checks)
    return len(expected_rejections)


def transfer(
    seq: int, sender: int, receiver: int, amount: int, opening: int
) -> list[tuple]:
    return [(seq, sender, -amount, opening - amount), (seq, receiver, amount, None)]


@pytest.mark.parametrize(
    ("serial_rows", "scale"), [(30, 1), (200, 1), (100_000, 10**25)]
)
def test_random_transfers_with_hot_account(spark, configure, serial_rows, scale):
    configure({SERIAL_ROWS: serial_rows, SLICE_ROWS: 50})
    rng, legs = Random(serial_rows), []
    for seq in range(60 if serial_rows == 30 else 400):
        sender, receiver = (
            rng.choice([0, rng.randrange(30), rng.randrange(30)]) for _ in range(2)
        )
        legs += transfer(
            seq,
            sender,
            receiver,
            rng.randint(1, 9) * scale,
            opening=sender % 7 * 2 * scale,
        )
    assert assert_matches_serial_execution(spark, legs) > 0


@pytest.mark.parametrize("first_balance", [5, 4])
def test_long_chain_of_dependent_transfers(spark, configure, first_balance):
    configure(
        {SERIAL_ROWS: 1500, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    legs = [
        leg
        for seq in range(2000)
        for leg in transfer(seq, seq, seq + 1, 5, 0 if seq else first_balance)
    ]
    assert assert_matches_serial_execution(spark, legs) == (
        0 if first_balance == 5 else 2000
    )


def test_request_must_pass_check_for_every_key(spark):
    rng, legs = Random(5), []
    for seq in range(300):
        for key in rng.sample(range(25), 3):
            legs.append((seq, key, rng.randint(-6, 4), rng.choice([None, -1, 0, 3, 9])))
    assert assert_matches_serial_execution(spark, legs) > 0


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on an admission function and records the first argument of each call."""

    def spy(name: str) -> list:
        captured_dfs = []
        original_fn = getattr(admission, name)
        monkeypatch.setattr(
            admission,
            name,
            lambda df, *args: captured_dfs.append(df) or original_fn(df, *args),
        )
        return captured_dfs

    return spy


def test_replays_only_undecided_requests_grouped_by_independent_chain(spark, calls):
    replayed_dfs = calls("_walk_groups")
    funded_legs = [leg for seq in range(100) for leg in transfer(seq, -1, -2, 1, 1000)]
    unfunded_legs = [
        leg for seq in range(100, 200) for leg in transfer(seq, -3, -2, 1, 0)
    ]
    chain_seqs = [seq for seq in range(1000, 1400) if seq % 20 < 19]
    chain_legs = [
        leg
        for seq in chain_seqs
        for leg in transfer(seq, seq, seq + 1, 5, 0 if seq % 20 else 5)
    ]
    assert (
        assert_matches_serial_execution(spark, funded_legs + unfunded_legs + chain_legs)
        == 100
    )
    (legs_df,) = replayed_dfs
    assert {row.seq for row in legs_df.collect()} == {
        seq for seq in chain_seqs if seq % 20
    }
    assert legs_df.select("group").distinct().count() == 20
    assert (
        legs_df.repartition(8, "group").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_materialized_rows_scale_linearly_for_hot_key(spark, configure, calls):
    configure({SERIAL_ROWS: 500})
    materialized_dfs = calls("materialize")
    row_counts = []
    for size in (600, 2400):
        legs = [
            (seq, 0, 3, None) if seq % 2 else (seq, 0, -5, -5)
            for seq in range(2 * size)
        ]
        assert_matches_serial_execution(spark, legs)
        row_counts.append(sum(df.count() for df in materialized_dfs))
        materialized_dfs.clear()
    assert row_counts[1] < 4.2 * row_counts[0]


def test_computes_bounds_once_for_keys_that_cannot_reject(spark, calls):
    bounds_input_dfs = calls("_doubtful")
    funded_legs = [leg for seq in range(50) for leg in transfer(seq, seq, -2, 1, 1000)]
    underfunded_legs = [
        leg for seq in range(50, 53) for leg in transfer(seq, -1, 7, 2, 3)
    ]
    assert (
        assert_matches_serial_execution(
            spark, funded_legs + underfunded_legs + transfer(53, 7, -2, 1, 1000)
        )
        == 2
    )
    assert {row.pot for legs_df in bounds_input_dfs for row in legs_df.collect()} == {
        -1
    }


def test_many_short_chains_are_not_split_into_ranges(spark, configure, calls):
    configure({SERIAL_ROWS: 20})
    ranked_dfs = calls("rank_rows")
    assert (
        assert_matches_serial_execution(
            spark, [(seq, seq % 30, -2, 3) for seq in range(150)]
        )
        == 90
    )
    assert not ranked_dfs


@pytest.mark.parametrize(
    "amount", [Decimal("0.01"), Decimal("999999999999999.99"), 9 * 10**15, 10**17]
)
def test_amounts_and_slacks_keep_precision_near_int64_limit(spark, amount):
    slacks = [10**20, -(10**20), amount, 2 * amount - Decimal("0.01")]
    assert (
        assert_matches_serial_execution(
            spark, [(seq, 0, -amount, slack) for seq, slack in enumerate(slacks)]
        )
        == 2
    )
