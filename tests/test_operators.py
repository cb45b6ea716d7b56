"""Unit tests for the mutation, constraint, join, hierarchy and validity interval operators."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators import constraints, hierarchy, joins, mutations
from tallyhouse.operators.foreign_keys import delete_cascading
from tallyhouse.operators.intervals import Timeline
from tallyhouse.operators.uniqueness import first_wins
from tallyhouse.operators.views import FilteredView
from tallyhouse.session import BROADCAST_ROWS
from tallyhouse.sources.merge import Merge
from tallyhouse.sources.specs import Field, ForeignKey, TableSpec
from tests.support import assert_rows_equal, get_final_plan, create_df

SHELVES = TableSpec(
    "shelves",
    (Field("shelf", "int"), Field("label", "varchar(3)", default="'new'")),
    key=("shelf",),
)
BOXES = TableSpec(
    "boxes",
    (Field("box", "int"), Field("shelf", "int"), Field("weight", "int")),
    key=("box",),
    checks={"light": "weight BETWEEN 1 AND 10"},
    foreign_keys=(ForeignKey(("shelf",), "shelves"),),
)


def test_update_uses_old_values_and_rounds_to_integers(spark):
    df = create_df(spark, "a int, b int", [(1, 5), (None, 7), (-3, 1)])
    result = mutations.update(
        df, {"a": col("b") * Decimal("0.5"), "b": col("a")}, col("a") > 0
    )
    assert_rows_equal(result.table, [(3, 1), (None, 7), (-3, 1)])
    assert_rows_equal(result.rows, [((1, 5), (3, 1))])
    with pytest.raises(ValueError, match="unknown columns: c"):
        mutations.update(df, {"c": lit(1)})


def test_insert_applies_defaults_only_to_omitted_columns(spark):
    df = create_df(spark, SHELVES.schema, [])
    df = mutations.insert(df, create_df(spark, "shelf string", [("1",)]), SHELVES).table
    df = mutations.insert(
        df, create_df(spark, SHELVES.schema, [(2, None)]), SHELVES
    ).table
    assert_rows_equal(df, [(1, "new"), (2, None)])


@pytest.mark.parametrize(
    ("values", "verdicts"),
    [
        ([], [True, True, True]),
        ([1], [False, True, None]),
        ([1, None], [False, None, None]),
        ([None], [None] * 3),
    ],
)
def test_not_in_uses_three_valued_logic(spark, values, verdicts):
    df = create_df(spark, "a int", [(1,), (2,), (None,)])
    values_df = create_df(spark, "b int", zip(values))
    expected = list(zip([1, 2, None], verdicts, strict=True))
    assert_rows_equal(joins.flag_not_in(df, "a", values_df, "absent"), expected)
    assert_rows_equal(
        mutations.delete_not_in(df, "a", values_df).table,
        [(a,) for a, absent in expected if not absent],
    )


def test_diff_and_merge_treat_null_keys_as_equal(spark):
    before_df = create_df(spark, "k int, v int", [(None, 1), (1, None), (2, 2), (3, 3)])
    after_df = create_df(
        spark, "k int, v int", [(None, 9), (1, None), (2, None), (4, 4)]
    )
    changes_df = mutations.diff_snapshots(before_df, after_df, ["k"]).select(
        "k", "change_kind"
    )
    assert_rows_equal(
        changes_df, [(None, "update"), (2, "update"), (3, "delete"), (4, "insert")]
    )
    assert_rows_equal(
        Merge(after_df, ["k"]).into(before_df),
        [(None, 9), (1, None), (2, None), (3, 3), (4, 4)],
    )


def test_view_rejects_writes_that_violate_its_filter(spark):
    view = FilteredView(
        create_df(spark, BOXES.schema, [(1, 1, 2), (2, 1, 6), (3, 1, 20)]),
        col("weight") < 10,
    )
    update_result = view.update({"weight": col("weight") * 2}, lit(True))
    assert_rows_equal(update_result.table, [(1, 1, 4), (2, 1, 6), (3, 1, 20)])
    assert_rows_equal(update_result.refused, [(2, 1, 12)])
    insert_result = view.insert(
        create_df(spark, BOXES.schema, [(4, 1, 1), (5, 1, None)]), BOXES
    )
    assert_rows_equal(insert_result.refused, [(5, 1, None)])
    assert_rows_equal(
        FilteredView(insert_result.table, view.shows).read().select("box"),
        [(1,), (2,), (4,)],
    )


def test_rejected_row_does_not_block_later_rows_in_conflict_chain(spark, tiny_tasks):
    df = create_df(
        spark,
        "id bigint, email int, phone int",
        [(n, n // 2, (n + 1) // 2) for n in range(200)],
    )
    assert_rows_equal(
        first_wins(df, "id", [["email"], ["phone"]]),
        [(n, n - 1) for n in range(1, 200, 2)],
    )


def test_load_is_validated_against_existing_rows(spark):
    existing = {
        "shelves": create_df(spark, SHELVES.schema, [(1, "old")]),
        "boxes": create_df(spark, BOXES.schema, [(1, 1, 1)]),
    }
    shelves = [
        (1, 1, "dup", "duplicate"),
        (2, 2, "long", "bad_type"),
        (3, 3, None, None),
    ]
    boxes = [
        (1, 1, 3, 5, "duplicate"),
        (2, 2, 2, 5, "foreign_key"),
        (3, 2, 1, 11, "check"),
        (4, 2, 1, None, None),
        (5, 2, None, 5, "duplicate"),
        (6, None, 3, 5, "not_null"),
        (7, 3, 3, 5, None),
    ]
    incoming = {
        spec.name: create_df(
            spark, f"line bigint, {spec.schema}, expected string", rows
        )
        for spec, rows in ((BOXES, boxes), (SHELVES, shelves))
    }
    validated = constraints.validate_load([BOXES, SHELVES], incoming, "line", existing)
    for df in validated.values():
        assert_rows_equal(df.select("line", "fault"), df.select("line", "expected"))
    with pytest.raises(constraints.ConstraintViolation):
        constraints.require_no_violations(validated)
    constraints.require_no_violations(
        {name: df.filter("expected IS NULL") for name, df in validated.items()}
    )


def test_restrict_foreign_key_blocks_delete_of_referenced_row(spark):
    tables = {
        "shelves": create_df(spark, SHELVES.schema, [(1, "a"), (2, "b")]),
        "boxes": create_df(spark, BOXES.schema, [(1, 1, 1)]),
    }
    assert_rows_equal(
        delete_cascading([SHELVES, BOXES], tables, "shelves", col("shelf") == 2)[
            "shelves"
        ].table,
        [(1, "a")],
    )
    with pytest.raises(constraints.ConstraintViolation, match="boxes still refers"):
        delete_cascading([SHELVES, BOXES], tables, "shelves", col("shelf") == 1)


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain = [(node, node - 1) for node in range(300)]
    cycles = [(1000, 1001), (1001, 1002), (1002, 1000), (1003, 1000), (2000, 2000)]
    result = hierarchy.find_roots(
        create_df(spark, "id bigint, boss bigint", chain + cycles), "id", "boss"
    )
    assert_rows_equal(
        result,
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles],
    )


def test_transitive_closure_finds_shortest_paths_in_cycle(spark):
    size = 37
    edges = create_df(
        spark,
        "source int, target int",
        [(node, (node + 1) % size) for node in range(size)] + [(99, 0), (5, 5)],
    )
    cycle_paths = [
        (start, (start + hops) % size, hops)
        for start in range(size)
        for hops in range(1, size)
    ]
    assert_rows_equal(
        hierarchy.transitive_closure(edges),
        cycle_paths + [(99, node, node + 1) for node in range(size)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_timeline_picks_the_latest_valid_period(spark, configure, broadcast_rows):
    configure(
        {BROADCAST_ROWS: broadcast_rows, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    rng = Random(8)
    minutes = [
        datetime(2024, 1, 1) + timedelta(minutes=offset) for offset in range(700)
    ]
    periods = [("a", datetime(1900, 1, 1), datetime(9999, 12, 31), -1)]
    for value in range(300):
        start = rng.randrange(50, 500)
        length = rng.choice([0, 1, 2, 3, 10, 150, *[1] * 20, None])
        periods.append(
            (
                rng.choice("ab"),
                minutes[start],
                None if length is None else minutes[start + length],
                value,
            )
        )
    facts = [(key, time) for key in ("a", "b", "c", None) for time in [*minutes, None]]

    def get_price_as_of(key, time):
        valid = [
            (p[1], p[3])
            for p in periods
            if time and p[0] == key and p[1] <= time and (not p[2] or p[2] > time)
        ]
        return max(valid)[1] if valid else None

    periods_df = create_df(
        spark,
        "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, price int",
        periods,
    )
    result = Timeline(periods_df, ["key"], ["price"]).attach(
        create_df(spark, "key string, at timestamp_ntz", facts),
        [col("key")],
        "at",
        "held",
    )
    assert_rows_equal(
        result.select("key", "at", "held.price"),
        [(*fact, get_price_as_of(*fact)) for fact in facts],
    )
    assert ("Broadcast" in get_final_plan(result)) == bool(broadcast_rows)
