"""Helpers for building small inputs and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import TABLE_SPECS


def data_dir(name: str) -> str:
    """Return the path of a generated dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def load_rows(folder: str, table_name: str) -> list[SimpleNamespace]:
    """Load a table's rows, deduplicated and sorted by the first column."""
    rows = pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    rows_by_key = {next(iter(row.values())): row for row in rows}
    return [SimpleNamespace(**rows_by_key[key]) for key in sorted(rows_by_key)]


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema.

    Decimals, dates and timestamps may be given as strings. Missing keys become null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    columns = [
        pa.array(
            [_coerce_value(row.get(field.name), field.type) for row in records],
            field.type,
        )
        for field in arrow_schema
    ]
    return pa.table(columns, schema=arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table in `TABLE_SPECS` to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in TABLE_SPECS.items():
        pq.write_table(
            create_arrow_table(spec.schema, tables.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalise_row,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    missing = list((expected_counts - actual_counts).elements())
    unexpected = list((actual_counts - expected_counts).elements())
    assert (
        not missing and not unexpected
    ), f"{len(missing)} missing, such as {missing[:3]}; {len(unexpected)} unexpected, such as {unexpected[:3]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the columns and rows match the result of running `sql` in DuckDB on the tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _normalise_row(row: tuple) -> tuple:
    return tuple(repr(value) if value != value else value for value in row)


def _coerce_value(value, data_type: pa.DataType):
    if pa.types.is_struct(data_type) and value is not None:
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_decimal(data_type) and value is not None:
        return Decimal(value)
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if pa.types.is_date(data_type) and isinstance(value, str):
        return date.fromisoformat(value)
    return value
