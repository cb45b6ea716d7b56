"""Enforce declared constraints as data-quality checks that split a load into accepted and rejected rows."""

from collections.abc import Iterable, Mapping
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    length,
    lit,
    stack,
    struct,
    when,
)

from tallyhouse.functions.conditions import (
    all_matching_labels,
    any_of,
    first_matching_label,
)
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import flag_matches
from tallyhouse.operators.mutations import with_defaults
from tallyhouse.operators.uniqueness import Key, is_key_non_null, first_wins, key_text
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.specs import TableSpec, group_by_dependency_level

_ALL_ROWS_KEY = ""


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint in an all-or-nothing load."""


def failed_checks(spec: TableSpec) -> Column:
    """Return the names of all check constraints that evaluate to false for a row."""
    return all_matching_labels(
        {name: ~expr(condition) for name, condition in spec.checks.items()}
    )


def row_violation(spec: TableSpec) -> Column:
    """Return the first row-level violation: `bad_type`, `not_null` or `check`, or null if the row is valid."""
    length_limited_fields = [
        column for column in spec.fields if column.max_length is not None
    ]
    conditions_by_violation = {
        "bad_type": [
            length(column.name) > column.max_length for column in length_limited_fields
        ],
        "not_null": [isnull(name) for name in spec.required],
        "check": [~expr(condition) for condition in spec.checks.values()],
    }
    return first_matching_label(
        {
            violation: any_of(conditions)
            for violation, conditions in conditions_by_violation.items()
        }
    )


def count_violations(
    df: DataFrame, checks: Mapping[str, Column], unique: Mapping[str, Key]
) -> DataFrame:
    """Return `rule_name`, `rows_checked`, `violations` and `can_add` for each rule, in a single scan.

    A check is violated by each row where it is false, and a unique key by each duplicate after the first row.
    """
    rule = col("rule")
    value = col("value")
    row_count = col("count")
    rule_values = {
        _ALL_ROWS_KEY: lit(""),
        **{name: when(~condition, "") for name, condition in checks.items()},
        **{name: key_text(key) for name, key in unique.items()},
    }
    stack_args = [
        arg
        for name, rule_value in rule_values.items()
        for arg in (lit(name), rule_value)
    ]
    value_counts = (
        df.select(stack(lit(len(rule_values)), *stack_args).alias("rule", "value"))
        .filter(value.isNotNull())
        .groupBy(rule, value)
        .count()
    )

    def count_for_rule(name: str) -> Column:
        return zero_if_null(
            F.sum(when(rule == name, row_count - 1 if name in unique else row_count))
        )

    report = array(
        *(
            struct(lit(name), count_for_rule(_ALL_ROWS_KEY), count_for_rule(name))
            for name in (*checks, *unique)
        )
    )
    totals = value_counts.agg(report.alias("report")).select(inline("report"))
    return totals.toDF("rule_name", "rows_checked", "violations").withColumn(
        "can_add", col("violations") == 0
    )


def validate_load(
    specs: Iterable[TableSpec],
    incoming: Mapping[str, DataFrame],
    order_col: str,
    existing: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Tag each incoming row of a set of related tables with its first violation in `fault`, or null if it is valid.

    Parent tables load first, and rows load in order of the unique integer column `order_col`. A `fault`
    already set on a row takes precedence, followed by `row_violation`, `foreign_key` and `duplicate`, so a
    row that fails another constraint does not reserve a unique key. `existing` holds the rows already in the tables.

    Each table is computed once. Cross-row constraints then shuffle only its key columns.
    """
    specs = list(specs)
    spark = next(iter(incoming.values())).sparkSession

    def validate_rows(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, materialize(
            _add_violation(
                with_defaults(incoming[spec.name], spec), row_violation(spec)
            )
        )

    row_validated = dict(
        run_concurrently(
            spark,
            (partial(validate_rows, spec) for spec in specs if spec.name in incoming),
        )
    )
    key_violations = find_key_violations(specs, row_validated, order_col, existing)
    return {
        name: with_violations(df, key_violations[name])
        for name, df in row_validated.items()
    }


def find_key_violations(
    specs: Iterable[TableSpec],
    validated: Mapping[str, DataFrame],
    order_col: str,
    existing: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Return, per table, the `order_col` and `fault` of otherwise valid rows that violate a foreign or unique key.

    The `validated` DataFrames, which already have a `fault` column, are scanned several times and should be materialized.
    """
    specs = {spec.name: spec for spec in specs}
    existing = existing or {}
    spark = next(iter(validated.values())).sparkSession
    parent_keys = {name: df.select(*specs[name].key) for name, df in existing.items()}

    def validate_keys(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, materialize(
            _find_table_key_violations(
                spec,
                validated[spec.name],
                order_col,
                parent_keys,
                existing.get(spec.name),
            )
        )

    violations = {}
    for level in group_by_dependency_level(specs[name] for name in validated):
        violations.update(
            run_concurrently(spark, (partial(validate_keys, spec) for spec in level))
        )
        for spec in level:
            valid_rows = validated[spec.name].filter(isnull("fault"))
            accepted_keys = valid_rows.join(
                violations[spec.name], order_col, "left_anti"
            ).select(*spec.key)
            parent_keys[spec.name] = (
                parent_keys[spec.name].union(accepted_keys)
                if spec.name in parent_keys
                else accepted_keys
            )
    return violations


def with_violations(validated: DataFrame, violations: DataFrame) -> DataFrame:
    """Merge the results of `find_key_violations` into the `fault` column of validated rows."""
    order_col = violations.columns[0]
    return _add_violation(
        validated.join(violations.toDF(order_col, "_fault"), order_col, "left"),
        col("_fault"),
    ).select(*validated.columns)


def accepted(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows without a violation, projected to the table's columns."""
    return validated.filter(col("fault").isNull()).select(*spec.columns)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a violation."""
    return validated.filter(col("fault").isNotNull())


def require_no_violations(validated: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintViolation` if any row is rejected. Call before writing for an all-or-nothing load."""
    for name, df in validated.items():
        if example := rejected(df).select("fault").first():
            raise ConstraintViolation(
                f"{name} has a row with the fault {example.fault}"
            )


def _find_table_key_violations(
    spec: TableSpec,
    df: DataFrame,
    order_col: str,
    parent_keys: Mapping[str, DataFrame],
    existing: DataFrame | None,
) -> DataFrame:
    key_columns = dict.fromkeys(
        chain(*spec.unique_keys, *(key.columns for key in spec.foreign_keys))
    )
    keys = unjoined_keys = df.filter(isnull("fault")).select(
        order_col, "fault", *key_columns
    )
    for foreign_key in spec.foreign_keys:
        if foreign_key.parent == spec.name:
            raise ValueError(
                f"{spec.name} is its own parent; test that key with `orphans` instead"
            )
        keys = flag_matches(
            keys, foreign_key.columns, parent_keys[foreign_key.parent], "_found"
        )
        keys = _add_violation(
            keys,
            when(is_key_non_null(foreign_key.columns) & ~col("_found"), "foreign_key"),
        ).drop("_found")
    for unique_key in spec.unique_keys if existing is not None else ():
        keys = flag_matches(keys, unique_key, existing.select(*unique_key), "_found")
        keys = _add_violation(keys, when(col("_found"), "duplicate")).drop("_found")
    if not spec.unique_keys:
        return rejected(keys).select(order_col, "fault")
    if keys is not unjoined_keys:
        keys = materialize(keys)
    duplicates = first_wins(keys.filter(isnull("fault")), order_col, spec.unique_keys)
    return (
        rejected(keys)
        .select(order_col, "fault")
        .union(duplicates.select(order_col, lit("duplicate")))
    )


def _add_violation(df: DataFrame, violation: Column) -> DataFrame:
    return df.withColumn(
        "fault", coalesce("fault", violation) if "fault" in df.columns else violation
    )
