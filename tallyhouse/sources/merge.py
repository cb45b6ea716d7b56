"""Key-based upserts and deletes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.conditions import is_true

DELETED_COLUMN = "_deleted"


class Merge(NamedTuple):
    """Source rows to upsert into a target table, matched on `keys` with null-safe equality.

    A row whose optional `DELETED_COLUMN` is true deletes its key instead. If all matching target rows
    are known to satisfy a predicate, pass it as `among` to avoid shuffling the remaining rows.
    """

    rows: DataFrame
    keys: Sequence[str]
    among: Column | None = None

    def into(self, target: DataFrame) -> DataFrame:
        """Return `target` with the merge applied, adding any columns that exist only in the source."""
        return self._other_rows(target).unionByName(
            self.live_rows(), allowMissingColumns=True
        )

    def replaced_in(self, target: DataFrame) -> DataFrame:
        """Return the target rows that match a source key."""
        return self._join(target, "left_semi")

    def live_rows(self) -> DataFrame:
        """Return the source rows that are not marked as deleted."""
        if DELETED_COLUMN not in self.rows.columns:
            return self.rows
        return self.rows.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)

    def _other_rows(self, target: DataFrame) -> DataFrame:
        if self.among is None:
            return self._join(target, "left_anti")
        return target.filter(~is_true(self.among)).union(
            self._join(target.filter(self.among), "left_anti")
        )

    def _join(self, target: DataFrame, how: str) -> DataFrame:
        source_keys = self.rows.select(
            *(col(key).alias(f"_{key}") for key in self.keys)
        )
        return target.join(
            source_keys, [col(key).eqNullSafe(col(f"_{key}")) for key in self.keys], how
        )
