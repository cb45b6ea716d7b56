"""Reference implementation that validates and loads the insert feed line by line."""

from collections import defaultdict
from types import SimpleNamespace

from tests.models.values import CastError, fit, parse_object
from tests.support import load_rows

PRICE, NAME = "decimal(38,10)", "varchar(50)"
COLUMNS = {
    "customers": dict(
        customer_id="bigint",
        name="string",
        email="string",
        phone="string",
        registration_date="date",
    ),
    "products": dict(
        product_id="bigint",
        name="string",
        description="string",
        price=PRICE,
        stock_quantity="int",
    ),
    "orders": dict(
        order_id="bigint",
        customer_id="bigint",
        order_date="date",
        total_amount=PRICE,
        status="string",
    ),
    "order_details": dict(
        order_detail_id="bigint",
        order_id="bigint",
        product_id="bigint",
        quantity="int",
        unit_price=PRICE,
    ),
    "employees": dict(
        first_name=NAME,
        last_name=NAME,
        department=NAME,
        salary="decimal(10,2)",
        hire_date="date",
        status="string",
    ),
}
REQUIRED_COLUMNS = {
    "customers": ["customer_id", "name", "email", "registration_date"],
    "products": ["product_id", "name"],
    "orders": ["order_id", "order_date"],
    "order_details": ["order_detail_id"],
}
MIN_VALUES = {
    "price": 0,
    "stock_quantity": 0,
    "total_amount": 0,
    "quantity": 1,
    "unit_price": 0,
}
ORDER_STATES = ("pending", "processing", "shipped", "delivered", "cancelled", None)
FOREIGN_KEYS = {"orders": ["customer_id"], "order_details": ["order_id", "product_id"]}


def read_lines(input_dir: str) -> list[SimpleNamespace]:
    """Read, deduplicate and validate the feed lines.

    Each line gains these attributes:
        fields: The parsed JSON object, or None if it is malformed.
        row: The values cast to their column types.
        misfit: The first column that failed to cast, if any.
        fault: The row-level validation error, if any. Key constraints are not checked here.
    """
    lines = load_rows(input_dir, "insert_feed")
    for line in lines:
        line.fields, line.row, line.misfit = parse_object(line.row_json), {}, None
        line.fault = _get_validation_error(line)
    return lines


def read_valid_hires(input_dir: str) -> list[SimpleNamespace]:
    return [
        line
        for line in read_lines(input_dir)
        if line.target == "employees" and not line.fault
    ]


def compute_shop_outcomes(input_dir: str) -> list[tuple]:
    return _simulate_load(read_lines(input_dir), defaultdict(set))


def compute_daily_shop_outcomes(input_dir: str) -> list[tuple]:
    lines = read_lines(input_dir)
    existing_keys = defaultdict(set)
    return [
        (line_id, target, day, *outcome)
        for day in sorted({line.received_at.date() for line in lines})
        for line_id, target, *outcome in _simulate_load(
            [line for line in lines if line.received_at.date() == day], existing_keys
        )
    ]


def _simulate_load(
    lines: list[SimpleNamespace], existing_keys: dict[str, set]
) -> list[tuple]:
    outcomes = []
    for target, (primary_key, *_) in REQUIRED_COLUMNS.items():
        unique_columns = (
            [primary_key, "email"] if target == "customers" else [primary_key]
        )
        for line in (line for line in lines if line.target == target):
            non_null_foreign_keys = [
                name
                for name in FOREIGN_KEYS.get(target, ())
                if line.row.get(name) is not None
            ]
            if line.fault:
                outcome = line.fault
            elif any(
                line.row[name] not in existing_keys[name]
                for name in non_null_foreign_keys
            ):
                outcome = "foreign_key"
            elif any(line.row[name] in existing_keys[name] for name in unique_columns):
                outcome = "duplicate"
            else:
                outcome = "accepted"
                for name in unique_columns:
                    existing_keys[name].add(line.row[name])
            outcomes.append(
                (
                    line.line_id,
                    target,
                    outcome,
                    line.row[primary_key] if outcome == "accepted" else None,
                )
            )
    return outcomes


def _get_validation_error(line) -> str | None:
    if line.target not in COLUMNS:
        return "unknown_target"
    if line.fields is None:
        return "malformed"
    for name, sql_type in COLUMNS[line.target].items():
        try:
            line.row[name] = fit(line.fields.get(name), sql_type)
        except CastError:
            line.misfit = name
            return "bad_type"
    if any(line.row[name] is None for name in REQUIRED_COLUMNS.get(line.target, ())):
        return "not_null"
    if any(
        line.row.get(name) is not None and line.row[name] < min_value
        for name, min_value in MIN_VALUES.items()
    ):
        return "check"
    if line.target == "orders" and line.row["status"] not in ORDER_STATES:
        return "check"
    return None
