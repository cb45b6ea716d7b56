"""Bulk INSERT, UPDATE and DELETE as DataFrame transformations that also return the affected rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from tallyhouse.functions.conditions import is_true
from tallyhouse.functions.money import cast_for_assignment
from tallyhouse.operators.joins import flag_not_in
from tallyhouse.sources.specs import Field, TableSpec

Assignments = Mapping[str, Column]


class MutationResult(NamedTuple):
    """The table after a statement, and the rows that the statement affected.

    After an insert or delete, `rows` has the table's schema. After an update, it has two struct
    columns, `old` and `new`.
    """

    table: DataFrame
    rows: DataFrame


def default_value(field: Field) -> Column:
    """Return the value a column takes when a statement omits it or resets it to its default."""
    return expr(field.default or "NULL").cast(field.stored_type)


def with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the columns missing from `df` with their default values. Explicit nulls are preserved."""
    missing_fields = [field for field in spec.fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: default_value(field) for field in missing_fields}
    )


def insert(
    target_df: DataFrame, source_df: DataFrame, spec: TableSpec
) -> MutationResult:
    """Append `source_df`, filling missing columns with defaults and casting to the target schema."""
    columns = (
        cast_for_assignment(col(c.name), c.dataType).alias(c.name)
        for c in target_df.schema
    )
    inserted_df = with_defaults(source_df, spec).select(*columns)
    return MutationResult(target_df.unionByName(inserted_df), inserted_df)


def update(
    target_df: DataFrame, assignments: Assignments, condition: Column | None = None
) -> MutationResult:
    """Update the rows where `condition` is true. All expressions are evaluated against the original row."""
    return _apply_update(target_df, target_df.columns, assignments, condition)


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Assignments,
    condition: Column | None = None,
) -> MutationResult:
    """Update rows using expressions that can also reference `source_df`, which must be unique on `keys`.

    The source columns are null for unmatched target rows.
    """
    return _apply_update(
        target_df.join(source_df, list(keys), "left"),
        target_df.columns,
        assignments,
        condition,
    )


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows where `condition` is true and those where it is false or null."""
    return df.filter(condition), df.filter(~is_true(condition))


def delete(target_df: DataFrame, condition: Column) -> MutationResult:
    """Delete the rows where `condition` is true. Rows where it is null are kept."""
    deleted_df, remaining_df = split(target_df, condition)
    return MutationResult(remaining_df, deleted_df)


def delete_not_in(
    target_df: DataFrame, column: str, values_df: DataFrame
) -> MutationResult:
    """Delete the rows where `column NOT IN values_df` is true. Nothing is deleted if any value is null."""
    result = delete(
        flag_not_in(target_df, column, values_df, "_absent"), col("_absent")
    )
    return MutationResult(*(df.drop("_absent") for df in result))


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row-level changes between two snapshots of a table that is unique on `keys`.

    The result has the keys, `change_kind` (insert, update or delete) and the rows as structs `old` and `new`.
    """
    key_struct = struct(*keys).alias("_key")
    row_struct = struct(*before_df.columns)
    old, new = col("old"), col("new")
    joined_df = before_df.select(key_struct, row_struct.alias("old")).join(
        after_df.select(key_struct, row_struct.alias("new")), "_key", "full"
    )
    change_kind = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        "_key.*", change_kind.alias("change_kind"), old, new
    )


def _apply_update(
    df: DataFrame,
    columns: Sequence[str],
    assignments: Assignments,
    condition: Column | None,
) -> MutationResult:
    if unknown_cols := sorted(assignments.keys() - set(columns)):
        raise ValueError(f"cannot set unknown columns: {', '.join(unknown_cols)}")
    condition = lit(True) if condition is None else condition
    update_exprs = {
        name: when(
            condition, cast_for_assignment(value, df.schema[name].dataType)
        ).otherwise(col(name))
        for name, value in assignments.items()
    }
    new_cols = [update_exprs.get(name, col(name)).alias(name) for name in columns]
    affected_df = df.filter(condition).select(
        struct(*columns).alias("old"), struct(*new_cols).alias("new")
    )
    return MutationResult(df.select(*new_cols), affected_df)
