"""Lossless, splittable CSV storage for tables.

Line breaks in strings are percent-encoded, so each row is one line and large files can be read in
parallel. Nulls are written as `\\N`; backslashes are also escaped, so no string collides with that marker.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from tallyhouse.functions.documents import TIME_FORMAT
from tallyhouse.sources.specs import TableSpec

# Order matters: the percent sign must be escaped first and unescaped last.
_ESCAPES = {"%": "%25", "\\": "%5C", "\n": "%0A", "\r": "%0D", "\0": "%00"}

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **TIME_FORMAT,
}


def write_delimited(rows: DataFrame, spec: TableSpec, folder: str) -> None:
    """Write a table as CSV files to `folder`, which must not already exist."""
    escaped_columns = {
        name: _apply_replacements(name, _ESCAPES) for name in _get_string_columns(spec)
    }
    rows.select(*spec.columns).withColumns(escaped_columns).write.options(
        **_CSV_OPTIONS
    ).csv(folder)


def read_delimited(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    """Read CSV files with the declared schema, capturing corrupt records in `raw_line`."""
    rows = spark.read.options(**_CSV_OPTIONS, columnNameOfCorruptRecord="raw_line").csv(
        folder, schema=f"{spec.schema}, raw_line string"
    )
    unescapes = {code: character for character, code in reversed(_ESCAPES.items())}
    return rows.withColumns(
        {
            name: _apply_replacements(name, unescapes)
            for name in _get_string_columns(spec)
        }
    )


def _get_string_columns(spec: TableSpec) -> list[str]:
    return [column.name for column in spec.fields if column.stored_type == "string"]


def _apply_replacements(column_name: str, replacements: dict[str, str]) -> Column:
    text = col(column_name)
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
