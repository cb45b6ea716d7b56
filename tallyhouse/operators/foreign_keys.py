"""Referential integrity between stored tables: orphan detection and RESTRICT / CASCADE deletes."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, explode, lit

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.joins import flag_matches
from tallyhouse.operators.mutations import MutationResult, delete
from tallyhouse.operators.uniqueness import is_key_non_null
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.specs import TableSpec, group_by_dependency_level


def find_orphans(
    child_df: DataFrame, fk_cols: Sequence[str], parent_keys_df: DataFrame
) -> DataFrame:
    """Return child rows whose non-null foreign key is not in `parent_keys_df`, matching columns by position."""
    return child_df.filter(is_key_non_null(fk_cols)).join(
        parent_keys_df.toDF(*fk_cols), list(fk_cols), "left_anti"
    )


def count_references(
    child_df: DataFrame, child_key: str, fk_cols: Sequence[str], parent_key: str
) -> DataFrame:
    """Count the child rows that reference each parent in any of `fk_cols` and would block its deletion.

    Returns `parent_key`, `referring_rows` and `first_blocker_id`. A child row counts once per parent.
    """
    referenced_key = explode(array_distinct(array(*fk_cols))).alias(parent_key)
    return (
        child_df.select(child_key, referenced_key)
        .dropna(subset=parent_key)
        .groupBy(parent_key)
        .agg(
            count("*").alias("referring_rows"),
            F.min(child_key).alias("first_blocker_id"),
        )
    )


def delete_cascading(
    specs: Iterable[TableSpec],
    tables: Mapping[str, DataFrame],
    root_table: str,
    condition: Column,
) -> dict[str, MutationResult]:
    """Delete matching rows from `root_table` and propagate the delete through CASCADE foreign keys.

    Raises `ConstraintViolation`, changing nothing, if a remaining row references a deleted row
    through a RESTRICT foreign key.
    """
    specs = [spec for level in group_by_dependency_level(specs) for spec in level]
    parent_tables = {fk.parent for spec in specs for fk in spec.foreign_keys}
    results = {}
    deleted_keys = {}
    for spec in specs:
        cascade_fks = [fk for fk in spec.foreign_keys if fk.on_delete == "cascade"]
        if any(fk.parent == spec.name for fk in cascade_fks):
            raise ValueError(f"a delete cannot cascade from {spec.name} to itself")
        cascade_fks = [fk for fk in cascade_fks if fk.parent in deleted_keys]
        flagged_df = tables[spec.name].withColumn(
            "_doomed", condition if spec.name == root_table else lit(False)
        )
        for fk in cascade_fks:
            flagged_df = flag_matches(
                flagged_df, fk.columns, deleted_keys[fk.parent], "_reached"
            )
            flagged_df = flagged_df.withColumn(
                "_doomed", col("_doomed") | col("_reached")
            ).drop("_reached")
        results[spec.name] = MutationResult(
            *(df.drop("_doomed") for df in delete(flagged_df, col("_doomed")))
        )
        if spec.name in parent_tables and (cascade_fks or spec.name == root_table):
            deleted_keys[spec.name] = materialize(
                results[spec.name].rows.select(*spec.key)
            )
    for spec in specs:
        _enforce_restrict(spec, results[spec.name].table, deleted_keys)
    return results


def _enforce_restrict(
    spec: TableSpec, remaining_df: DataFrame, deleted_keys: Mapping[str, DataFrame]
) -> None:
    for fk in spec.foreign_keys:
        if fk.on_delete == "restrict" and fk.parent in deleted_keys:
            deleted_parents_df = deleted_keys[fk.parent].toDF(*fk.columns)
            if not remaining_df.join(
                deleted_parents_df, list(fk.columns), "left_semi"
            ).isEmpty():
                raise ConstraintViolation(
                    f"{spec.name} still refers to deleted rows of {fk.parent}"
                )
