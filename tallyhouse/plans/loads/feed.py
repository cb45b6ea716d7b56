"""Table specs and parsing for the insert feed, where each JSON line targets one of five tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    json_object_keys,
    when,
)

from tallyhouse.functions import documents
from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.operators.constraints import rejected, row_violation
from tallyhouse.operators.mutations import default_value
from tallyhouse.sources.specs import Field, ForeignKey, TableSpec

_PRICE_TYPE = "decimal(38,10)"

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("name", required=True),
        Field("email", required=True),
        Field("phone"),
        Field("registration_date", "date", required=True),
    ),
    key=("customer_id",),
    unique=(("email",),),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", "bigint"),
        Field("name", required=True),
        Field("description"),
        Field("price", _PRICE_TYPE),
        Field("stock_quantity", "int"),
    ),
    key=("product_id",),
    checks={
        "price_not_negative": "price >= 0",
        "stock_not_negative": "stock_quantity >= 0",
    },
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("order_date", "date", required=True),
        Field("total_amount", _PRICE_TYPE),
        Field("status"),
    ),
    key=("order_id",),
    checks={
        "total_not_negative": "total_amount >= 0",
        "status_known": "status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')",
    },
    foreign_keys=(ForeignKey(("customer_id",), "customers"),),
)

ORDER_DETAILS = TableSpec(
    "order_details",
    (
        Field("order_detail_id", "bigint"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int"),
        Field("unit_price", _PRICE_TYPE),
    ),
    key=("order_detail_id",),
    checks={
        "quantity_positive": "quantity > 0",
        "price_not_negative": "unit_price >= 0",
    },
    foreign_keys=(
        ForeignKey(("order_id",), "orders"),
        ForeignKey(("product_id",), "products"),
    ),
)

HIRES = TableSpec(
    "employees",
    (
        Field("first_name", "varchar(50)"),
        Field("last_name", "varchar(50)"),
        Field("department", "varchar(50)"),
        Field("salary", "decimal(10,2)"),
        Field("hire_date", "date"),
        Field("status", default="'Active'"),
    ),
)

SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)
TARGET_TABLES = (*SHOP_TABLES, HIRES)

LINE_COLUMNS = ("line_id", "statement_id", "target", "row_json")


def filter_lines_by_target(feed_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the lines that target one of the given tables."""
    return feed_df.filter(col("target").isin([spec.name for spec in specs]))


def deduplicate_lines(feed_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the lines for the given tables, deduplicated on `line_id` to drop redeliveries."""
    return (
        filter_lines_by_target(feed_df, specs)
        .select(*LINE_COLUMNS)
        .dropDuplicates(["line_id"])
    )


def parse_lines(
    lines_df: DataFrame, specs: Sequence[TableSpec], defaults: bool = True
) -> DataFrame:
    """Parse each line into typed columns and record any row-level error in `fault`. Supports streaming input.

    Adds one column per distinct field name in `specs`. `fault` is `unknown_target` if the line targets
    none of the tables, `malformed` if it is not a JSON object, `bad_type` if the field named in `misfit`
    cannot be cast to its column type, or otherwise any row-level constraint violation. With `defaults`,
    omitted fields take their column default; explicit nulls stay null.
    """
    column_names = list(dict.fromkeys(name for spec in specs for name in spec.columns))
    raw_json = col("row_json")
    parsed_row = col("_row")

    def parse_field(field: Field) -> Column:
        typed_value = documents.cast_literal(parsed_row[field.name], field.type)
        if not (defaults and field.default):
            return typed_value
        return coalesce(
            typed_value,
            when(
                ~array_contains(json_object_keys(raw_json), field.name),
                default_value(field),
            ),
        )

    def first_failed_cast(spec: TableSpec) -> Column:
        return first_matching_label(
            {
                name: F.expr(f"_row.{name} IS NOT NULL AND {name} IS NULL")
                for name in spec.columns
            }
        )

    def select_by_target(exprs_by_target: dict[str, Column]) -> Column:
        return coalesce(
            *(
                when(col("target") == name, expr)
                for name, expr in exprs_by_target.items()
            )
        )

    typed_columns = {
        name: select_by_target(
            {s.name: parse_field(s[name]) for s in specs if name in s.columns}
        )
        for name in column_names
    }
    parse_errors = {
        "unknown_target": ~col("target").isin([spec.name for spec in specs]),
        "malformed": parsed_row.isNull(),
        "bad_type": isnotnull("misfit"),
    }
    return (
        documents.parse_once(
            lines_df, "_row", documents.parse_literals(raw_json, column_names)
        )
        .withColumns(typed_columns)
        .withColumn(
            "misfit",
            select_by_target({spec.name: first_failed_cast(spec) for spec in specs}),
        )
        .withColumn(
            "fault",
            coalesce(
                first_matching_label(parse_errors),
                select_by_target({s.name: row_violation(s) for s in specs}),
            ),
        )
        .drop("_row")
    )


def select_valid_lines(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return `line_id` and the typed columns of the valid lines for one table."""
    return parsed_df.filter(isnull("fault") & (col("target") == spec.name)).select(
        "line_id", *spec.columns
    )


def select_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw JSON and rejection reason."""
    return rejected(parsed_df).select(*LINE_COLUMNS, "fault", "misfit")
