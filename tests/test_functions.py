"""Edge-case tests for column expressions."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull

from tallyhouse.functions import dates, documents, money, text
from tests import awkward
from tests.models.values import (
    HIGH_PRECISION_CONTEXT,
    canonical,
    try_cast_field,
    try_parse_json,
    parse_object,
    round_half_up,
)
from tests.support import assert_rows_equal, create_df, collect_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

SQL_TYPES = [
    "string",
    "varchar(3)",
    "int",
    "bigint",
    "decimal(15,2)",
    "decimal(38,10)",
    "date",
    "boolean",
]
# Raw JSON literals, including some that are deliberately malformed.
JSON_LITERALS = r"""
    7 "7" "007" -0 5.0 5.00 1e3 1E+2 10.125 -10.125 "1." ".5" "+1" "1\n" "1" "١" 1234567890123.455
    9999999999999.995 2147483648 -9223372036854775808 9223372036854775808 0.00000000005 true "true" null
    0.123456789049999999999999999999999999999999999999 9999999999999999999999999999.9999999999 [] "[]" {"v":1}
    "" "𠮷𠮷𠮷" "abcd" "a\"b:" "\\" "=1" "2024-4-4" "2024-02-30" "0000-01-01" "0001-01-01" "1582-10-10" "12024-1-1"
    01 1. - NaN -Infinity 'a' "open tru 1,2 1} 1]
""".split()


def assert_casts_match_reference(spark, json_strings: list[str | None]) -> None:
    parsed_df = documents.parse_once(
        create_df(spark, "text string", zip(json_strings)),
        "row",
        documents.parse_literals(col("text"), ["v"]),
    )
    result_df = parsed_df.select(
        "text",
        isnotnull("row"),
        *(documents.cast_literal(col("row.v"), sql_type) for sql_type in SQL_TYPES),
    )
    objects = map(parse_object, json_strings)
    expected = [
        (
            raw,
            row is not None,
            *(try_cast_field(row, "v", sql_type) for sql_type in SQL_TYPES),
        )
        for raw, row in zip(json_strings, objects)
    ]
    assert_rows_equal(result_df, expected)


def test_casts_json_literals_from_exact_source_text(spark):
    assert_casts_match_reference(
        spark, [f'{{"w": [1, "x"], "v": {literal}}}' for literal in JSON_LITERALS]
    )


def test_document_must_be_single_complete_json_object(spark):
    edge_cases = [
        '{"v": 1}{"v": 2}',
        '{"v": 1}, {"v": 2}',
        '{"v": 1}]',
        "{1: 2}",
        '{"v": 1, "v": 2}',
        '\n{"V": 1}\t',
        '""',
    ]
    assert_casts_match_reference(
        spark,
        awkward.INVALID_JSON_OBJECTS + awkward.JSON_INJECTION_OBJECTS + edge_cases,
    )


def test_parses_large_documents_without_truncation(spark):
    assert_casts_match_reference(
        spark, [json.dumps({"w": list(range(50_000)), "x": '"\\' * 100_000, "v": 12.5})]
    )


json_numbers = st.integers(-3, 3) | st.sampled_from([1.0, 2.5, 1e22, 10**22])
json_values = st.recursive(
    st.none() | st.booleans() | json_numbers | st.text('1a"\\', max_size=2),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from("ab"), children),
    max_leaves=4,
)


@few_examples
@given(st.lists(json_values, min_size=25, max_size=25))
def test_json_equal_compares_type_and_content(spark, values):
    json_strings = [json.dumps({"v": value}) for value in values]
    pairs = [(left, right) for left in json_strings for right in json_strings]
    operands = (documents.parse_value_map(col(name))["v"] for name in ("one", "other"))
    result_df = create_df(spark, "one string, other string", pairs).withColumn(
        "same", documents.json_equal(*operands)
    )
    assert_rows_equal(
        result_df,
        [
            (
                left,
                right,
                canonical(try_parse_json(left)) == canonical(try_parse_json(right)),
            )
            for left, right in pairs
        ],
    )


def test_json_equal_compares_numbers_exactly_and_uses_last_duplicate_key(spark):
    operands = (documents.parse_value_map(col(name))["v"] for name in ("one", "other"))
    pairs_df = create_df(
        spark, "one string, other string, same boolean", awkward.JSON_COMPARISON_CASES
    )
    assert_rows_equal(
        pairs_df.withColumn("same", documents.json_equal(*operands)),
        awkward.JSON_COMPARISON_CASES,
    )


def test_append_items_preserves_exact_values(spark):
    source_json = '[ {"a": 1.10, "b": "1=", "c": [1e400, "=\\"", null, true]}, {} ]'
    arrays_df = create_df(
        spark,
        "own string, more string",
        [(" [ ]\n", source_json), ("[7]", source_json), ("[7]", None)],
    )
    appended_df = arrays_df.select(
        documents.append_items(col("own"), documents.split_json_array(col("more")))
    )
    expected_items = '{"a":1.10,"b":"1=","c":[1e400,"=\\"",null,true]},{}'
    assert [row[0].replace(" ", "") for row in appended_df.collect()] == [
        f"[{expected_items}]",
        f"[7,{expected_items}]",
        "[7]",
    ]


def test_to_json_object_preserves_nulls_and_precision(spark):
    df = create_df(
        spark,
        "a decimal(20,2), b string, c timestamp_ntz",
        [("123456789012345678.90", None, "2024-01-01 00:00:00.000001")],
    )
    serialized = df.select(documents.to_json_object(a="a", b="b", c="c")).first()[0]
    assert (
        serialized
        == '{"a":123456789012345678.90,"b":null,"c":"2024-01-01T00:00:00.000001"}'
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-(10**9), 10**9)),
        min_size=40,
        max_size=40,
    )
)
def test_safe_divide_avoids_double_rounding(spark, cents):
    cents += [(499_996, 100_000_000), (1, 200), (-1, 200), (1, -200), (5, 0)]
    pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    result_df = create_df(spark, "a decimal(38,2), b decimal(38,2)", pairs).withColumn(
        "q", money.safe_divide(col("a"), col("b"), 2)
    )
    assert_rows_equal(
        result_df,
        [
            (a, b, round_half_up(HIGH_PRECISION_CONTEXT.divide(a, b)) if b else None)
            for a, b in pairs
        ],
    )


def test_whole_years_increments_on_anniversary(spark):
    cases = [
        (date(2020, 2, 29), date(2021, 2, 28), 0),
        (date(2020, 2, 29), date(2021, 3, 1), 1),
        (date(2020, 5, 31), date(2024, 5, 31), 4),
        (date(2025, 5, 30), date(2024, 5, 31), 0),
        (date(2025, 5, 31), date(2024, 5, 31), -1),
    ]
    df = create_df(spark, "start date, end date, years int", cases)
    assert_rows_equal(
        df.withColumn("years", dates.whole_years(col("start"), col("end"))), cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    # This local time does not exist in New York because it falls in the daylight saving time gap.
    timestamp = dates.timestamp_literal(datetime(2024, 3, 10, 2, 30, 0, 1))
    result_df = spark.range(1).select(
        dates.hour_start(timestamp),
        dates.micros_between(timestamp, dates.timestamp_literal(date(2024, 3, 10))),
    )
    assert collect_rows(result_df) == [(datetime(2024, 3, 10, 2), -9_000_000_001)]


def test_format_template_renders_null_as_empty_string(spark):
    df = create_df(spark, "a string, b decimal(5,2), c string", [("5%s", "0.5", None)])
    assert (
        df.select(text.format_template("%s|%s|%s", "a", "b", "c")).first()[0]
        == "5%s|0.50|"
    )
