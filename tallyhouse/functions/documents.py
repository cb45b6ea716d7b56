"""Strict, lossless JSON parsing and serialization.

By default, Spark's JSON reader converts numbers through doubles, accepts trailing text after a
document and cannot distinguish `"true"` from `true`. That is unsafe for money and audit data, so
documents are parsed into one of two representations:

* *literals*, which preserve the original text of each string or number. `cast_literal` casts a
  literal to a SQL type, treating `7` and `"7"` the same;
* *values*, which also preserve the JSON type, for comparisons in which `0` differs from `"0"`.

In both, a duplicate object key resolves to its last value.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    forall,
    from_json,
    get,
    isnotnull,
    json_array_length,
    length,
    lit,
    ltrim,
    map_from_arrays,
    map_keys,
    map_values,
    parse_json,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    translate,
    when,
)

from tallyhouse.functions.binding import let

Scalar = str | int | float | bool

TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Skips punctuation, keywords and keys, up to the next string or number.
_SKIP_TO_SCALAR = rf'\G((?:[^"\d-]++|"{_STRING_BODY}"\s*+:)*+)'
_NEXT_SCALAR = rf'{_SKIP_TO_SCALAR}(?:"({_STRING_BODY})"|({_NUMBER})(?!\s*+:))'
# Literals prefix both strings and numbers with this marker. Values use it as a suffix for numbers instead.
_TYPE_MARKER = "="
_NEXT_TAGGED_VALUE = rf'{_SKIP_TO_SCALAR}(?:("){_TYPE_MARKER}({_STRING_BODY}")|"({_NUMBER}){_TYPE_MARKER}")'
_VALUE_TOKEN = rf'"{_STRING_BODY}"(?:\s*+:)?+|[a-z]++|[\[\]{{}}]'

_INTEGER = r"-?\d+"
_LITERAL_PATTERNS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "decimal": rf"{_INTEGER}(?:\.\d+)?",
    "date": r"(?!0000)\d{4}-\d\d?-\d\d?",
}


def write(value: Column) -> Column:
    """Serialize a struct or array to JSON, preserving nulls, exact numbers and microseconds."""
    return to_json(value, {"ignoreNullFields": "false", **TIME_FORMAT})


def to_json_object(**fields: Column | str) -> Column:
    """Build a JSON object from the given fields. String arguments are treated as column names."""
    columns = {
        key: col(value) if isinstance(value, str) else value
        for key, value in fields.items()
    }
    return write(struct(*(value.alias(key) for key, value in columns.items())))


def parse_once(df: DataFrame, col_name: str, parsed: Column) -> DataFrame:
    """Add a parsed document as a column that downstream filters reuse without reparsing.

    Catalyst inlines a projected expression into every filter it pushes down, but it does not push
    down filters on the output of a generator.
    """
    return df.withColumn(col_name, explode_outer(array(parsed)))


def parse_literals(document: Column, keys: Iterable[str]) -> Column:
    """Parse `keys` into a struct of literals. Returns null unless the document is a JSON object."""
    return _parse_object(_encode_literals(document), list(keys))


def parse_literal_array(document: Column, keys: Iterable[str]) -> Column:
    """Parse a JSON array into one struct of literals per item. Returns null unless it is an array of objects."""
    key, *other_keys = keys
    schema = f"array<{_struct_schema([key, *other_keys])}>"
    items = _parse(
        _encode_literals(document),
        schema,
        lambda nonce: [{key: nonce}],
        lambda sentinel: get(sentinel, 0)[key],
    )
    return let(items, lambda parsed: when(forall(parsed, isnotnull), parsed))


def split_json_array(json_array: Column) -> Column:
    """Split a JSON array of objects into one JSON string per item, preserving numbers exactly as written."""
    items = _parse(
        _encode_values(json_array),
        "array<string>",
        lambda nonce: [nonce],
        lambda sentinel: get(sentinel, 0),
    )
    return transform(
        items, lambda item: regexp_replace(item, _NEXT_TAGGED_VALUE, "$1$2$3$4")
    )


def append_items(json_array: Column, items: Column) -> Column:
    """Append the JSON strings in `items` to a serialized JSON array. Null `items` leaves it unchanged."""
    trimmed = btrim(json_array, lit(" \t\r\n"))
    existing = when(
        json_array_length(json_array) > 0, substr(trimmed, lit(2), length(trimmed) - 2)
    )
    return when(
        size(items) > 0, concat(lit("["), concat_ws(",", existing, items), lit("]"))
    ).otherwise(json_array)


def cast_literal(literal: Column, sql_type: str) -> Column:
    """Cast a literal to `sql_type`, or return null if it does not fit. Never trims or truncates."""
    base_type, _, max_length = sql_type.rstrip(")").partition("(")
    text = substr(literal, lit(2))
    if base_type == "boolean":
        return when(literal.isin("true", "false"), literal == "true")
    if base_type == "string":
        return when(literal.startswith(_TYPE_MARKER), text)
    if base_type == "varchar":
        return when(
            literal.startswith(_TYPE_MARKER) & (length(text) <= int(max_length)), text
        )
    return when(
        literal.rlike(rf"\A{_TYPE_MARKER}{_LITERAL_PATTERNS[base_type]}\z"),
        text.try_cast(sql_type),
    )


def values(document: Column, keys: Iterable[str]) -> Column:
    """Parse `keys` into a struct of type-tagged values. Returns null unless the document is a JSON object."""
    return _parse_object(_encode_values(document), list(keys))


def parse_value_map(document: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to values, keeping JSON null as a value. Non-objects yield null."""

    def deduplicate_keys(parsed: Column) -> Column:
        last_indices = _last_occurrence_indices(map_keys(parsed))
        keys = transform(last_indices, lambda i: map_keys(parsed)[i])
        last_values = transform(
            last_indices, lambda i: coalesce(map_values(parsed)[i], lit("null"))
        )
        return map_from_arrays(keys, last_values)

    entries = _parse(
        _encode_values(document),
        "map<string,string>",
        lambda nonce: {"end": nonce},
        lambda sentinel: sentinel["end"],
    )
    return let(entries, deduplicate_keys)


def string_value(value: Column) -> Column:
    """Return the text of a JSON string value, or null for any other type."""
    return cast_literal(value, "string")


def json_equal(left: Column, right: Column) -> Column:
    """Return whether two values have the same type and content, comparing numbers exactly and ignoring key order."""
    return (left == right) | (
        size(array_distinct(transform(array(left, right), _canonicalize))) == 1
    )


def contains(fields: Column, pattern: Mapping[str, Scalar]) -> Column:
    """Return whether a struct from `values` contains every key-value pair in `pattern`."""

    def equals(value: Column, expected: Scalar) -> Column:
        if isinstance(expected, str):
            return value == _TYPE_MARKER + expected
        if isinstance(expected, bool):
            return value == json.dumps(expected)
        return json_equal(value, lit(json.dumps(expected) + _TYPE_MARKER))

    return reduce(
        and_, (equals(fields[key], expected) for key, expected in pattern.items())
    )


def may_contain(document: Column, pattern: Mapping[str, Scalar]) -> Column:
    """Return a cheap prefilter for `pattern` on raw JSON text. It allows false positives but no false negatives."""
    substrings = [
        *pattern,
        *(value for value in pattern.values() if isinstance(value, str)),
    ]
    return reduce(
        and_, (document.contains(substring) for substring in substrings)
    ) | document.contains("\\")


def _struct_schema(keys: Iterable[str]) -> str:
    names = (key.replace("`", "``") for key in keys)
    return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"


def _encode_literals(document: Column) -> Column:
    return regexp_replace(document, _NEXT_SCALAR, f'$1"{_TYPE_MARKER}$2$3"')


def _encode_values(document: Column) -> Column:
    return regexp_replace(document, _NEXT_SCALAR, f'$1"$3{_TYPE_MARKER}$2"')


def _parse_object(document: Column, keys: list[str]) -> Column:
    return _parse(
        document,
        _struct_schema(keys),
        lambda nonce: {keys[0]: nonce},
        lambda sentinel: sentinel[keys[0]],
    )


def _parse(
    document: Column,
    schema: str,
    wrap: Callable[[str], object],
    unwrap: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value.

    The document is embedded as the first item of a two-item array. The second is a sentinel, built
    by `wrap`, that holds a random nonce, which is also the array's key. Input that closes the array
    early can therefore neither forge the sentinel nor reopen the array.
    """
    nonce = f"s{token_hex(8)}"
    envelope = from_json(
        concat(lit(f'{{"{nonce}":['), document, lit(f",{json.dumps(wrap(nonce))}]}}")),
        f"{nonce} array<{schema}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        items = parsed[nonce]
        is_valid = (
            parsed["corrupt"].isNull()
            & (size(items) == 2)
            & (unwrap(get(items, 1)) == nonce)
        )
        return when(is_valid, get(items, 0))

    return let(envelope, extract_payload)


def _canonicalize(value: Column) -> Column:
    """Return a canonical string that is identical for two values if and only if they are equal."""
    return (
        when(value.rlike(r"\A[-\d]"), _canonicalize_number(value))
        .when(value.rlike(r"\A[\[{]"), _canonicalize_container(value))
        .otherwise(value)
    )


def _canonicalize_number(number: Column) -> Column:
    """Normalize a number to its sign, significant digits and exponent, working directly on its text."""
    integer, fraction, power = (
        regexp_extract(number, regex, 1)
        for regex in (r"(\d+)", r"\.(\d+)", r"[eE]([+-]?\d+)")
    )
    digits = concat(integer, fraction)
    significand = btrim(digits, lit("0"))
    shift = length(ltrim(digits, lit("0"))) - length(fraction)
    exponent = when(power == "", "0").otherwise(power).try_cast("decimal(37,0)") + shift
    canonical = concat(
        regexp_extract(number, r'\A"?(-?)', 1),
        significand,
        lit("e"),
        exponent.cast("string"),
    )
    return when(significand == "", "0").otherwise(coalesce(canonical, number))


def _canonicalize_container(container: Column) -> Column:
    """Canonicalize an array or object bottom-up, using a stack with one member list per open container."""

    def append_to_top(stack: Column, member: Column) -> Column:
        return concat(array(array_append(stack[0], member)), pop(stack))

    def pop(stack: Column) -> Column:
        return F.slice(stack, 2, size(stack))

    def sorted_entries(members: Column) -> Column:
        last_indices = _last_occurrence_indices(
            F.filter(members, lambda _, i: i % 2 == 0)
        )
        return sort_array(
            transform(
                last_indices,
                lambda i: concat_ws(":", members[2 * i], members[2 * i + 1]),
            )
        )

    def consume_token(stack: Column, token: Column) -> Column:
        scalar = (
            when(token.rlike(r'\A"[-\d].*"\z'), _canonicalize_number(token))
            .when(token.startswith('"'), to_json(parse_json(rtrim(token, lit(":")))))
            .otherwise(token)
        )
        members = array_join(
            when(token == "}", sorted_entries(stack[0])).otherwise(stack[0]), ","
        )
        return (
            when(token.isin("[", "{"), concat(empty_frame, stack))
            .when(
                token.isin("]", "}"),
                append_to_top(
                    pop(stack), concat(translate(token, "]}", "[{"), members, token)
                ),
            )
            .otherwise(append_to_top(stack, scalar))
        )

    empty_frame = array(array()).cast("array<array<string>>")
    return aggregate(
        regexp_extract_all(container, lit(_VALUE_TOKEN), 0), empty_frame, consume_token
    )[0][0]


def _last_occurrence_indices(keys: Column) -> Column:
    """Return the index of the last occurrence of each distinct key."""

    def find_indices(reversed_keys: Column) -> Column:
        def last_index(key: Column) -> Column:
            return (size(reversed_keys) - array_position(reversed_keys, key)).cast(
                "int"
            )

        distinct_keys = array_distinct(reversed_keys)
        all_indices = transform(reversed_keys, lambda _, i: i)
        return when(
            size(distinct_keys) < size(reversed_keys),
            transform(distinct_keys, last_index),
        ).otherwise(all_indices)

    return let(reverse(keys), find_indices)
