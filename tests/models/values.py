"""Helpers for parsing JSON and casting its values to SQL types."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

HIGH_PRECISION_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


class JsonNumber(str):
    """A JSON number stored as its original text."""


class CastError(ValueError):
    """Raised when a value cannot be cast to the target SQL type."""


def try_parse_json(text: str | None):
    try:
        return json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return None


def parse_object(text: str | None) -> dict | None:
    value = try_parse_json(text)
    return value if isinstance(value, dict) else None


def round_half_up(value: Decimal, places: int = 2) -> Decimal:
    return HIGH_PRECISION_CONTEXT.quantize(value, Decimal(1).scaleb(-places))


def fit(value, sql_type: str):
    """Cast a parsed JSON value to `sql_type`, raising `CastError` on failure."""
    if value is None or (isinstance(value, bool) and sql_type == "boolean"):
        return value
    if isinstance(value, str):
        base_type, *type_params = re.findall(r"\w+", sql_type)
        type_params = [int(param) for param in type_params]
        if base_type == "string" or (
            base_type == "varchar" and len(value) <= type_params[0]
        ):
            return str(value)
        if base_type in ("int", "bigint") and re.fullmatch(r"-?[0-9]+", value):
            limit = 2**31 if base_type == "int" else 2**63
            if -limit <= int(value) < limit:
                return int(value)
        if base_type == "decimal" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            rounded = round_half_up(Decimal(value), type_params[1])
            if rounded.copy_abs() < 10 ** (type_params[0] - type_params[1]):
                return rounded
        if base_type == "date" and re.fullmatch(
            r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", value
        ):
            try:
                return date(*map(int, value.split("-")))
            except ValueError as error:
                raise CastError(value) from error
    raise CastError(value)


def try_cast_field(document: dict | None, key: str, sql_type: str):
    """Cast a field to `sql_type`, returning None if it is missing or the cast fails."""
    try:
        return fit((document or {}).get(key), sql_type)
    except CastError:
        return None


def canonical(value):
    """Return a hashable canonical form that compares values by JSON type and content."""
    if isinstance(value, dict):
        return "object", frozenset(
            (key, canonical(item)) for key, item in value.items()
        )
    if isinstance(value, list):
        return "array", tuple(map(canonical, value))
    if isinstance(value, JsonNumber | Decimal) or type(value) is int:
        return "number", Decimal(value)
    return type(value).__name__, value
