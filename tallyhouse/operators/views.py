"""Temporary views, updatable views and materialized views."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from tallyhouse.operators import mutations
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.sources.merge import DELETED_COLUMN, Merge
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.warehouse import Warehouse


def define_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view, which stores no data, and return it from the session catalog."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class ViewWriteResult(NamedTuple):
    """The base table after a write through a view, along with the written and rejected rows."""

    table: DataFrame
    written: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class FilteredView:
    """An updatable view of the rows of `base` that satisfy the predicate `shows`.

    Writes affect only those rows. As with SQL's WITH CHECK OPTION, a row that would not be visible
    in the view after the write is rejected.
    """

    base: DataFrame
    shows: Column

    def read(self) -> DataFrame:
        return self.base.filter(self.shows)

    def insert(self, df: DataFrame, spec: TableSpec) -> ViewWriteResult:
        written_df, rejected_df = mutations.split(
            mutations.with_defaults(df, spec), self.shows
        )
        return ViewWriteResult(
            mutations.insert(self.base, written_df, spec).table, written_df, rejected_df
        )

    def update(
        self, assignments: mutations.Assignments, condition: Column
    ) -> ViewWriteResult:
        update_condition = self.shows & condition
        candidates_df = mutations.update(
            self.base, assignments, update_condition
        ).rows.select("old", "new.*")
        written_df, rejected_df = mutations.split(candidates_df, self.shows)
        unchanged_df = mutations.delete(self.base, update_condition).table.unionByName(
            rejected_df.select("old.*")
        )
        return ViewWriteResult(
            unchanged_df.unionByName(written_df.drop("old")),
            written_df.drop("old"),
            rejected_df.drop("old"),
        )


class ViewNotRefreshedError(LookupError):
    """Raised when a materialized view is read before its first refresh."""


@dataclass(frozen=True)
class MaterializedView:
    """A query whose result is stored as a table and changes only when refreshed.

    Creating an instance writes nothing. Readers see the previous result until a refresh completes.
    """

    warehouse: Warehouse
    name: str
    query: Callable[[], DataFrame]

    def read(self) -> DataFrame:
        if not self.warehouse.has(self.name):
            raise ViewNotRefreshedError(
                f"{self.name} holds no data until it is refreshed"
            )
        return self.warehouse.read(self.name)

    def refresh(self) -> DataFrame:
        """Run a full refresh and return the stored result."""
        self.warehouse.publish({self.name: self.query()})
        return self.read()

    def refresh_by_key(self, keys: Sequence[str]) -> DataFrame:
        """Merge only the changed rows, and return them in the format of `mutations.diff_snapshots`."""
        current_df = self.read()
        refreshed_df = materialize(self.query())
        versions_df = current_df.withColumn("_fresh", lit(False)).unionByName(
            refreshed_df.withColumn("_fresh", lit(True))
        )
        if (
            not versions_df.groupBy("_fresh", *keys)
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            raise ConstraintViolation(
                f"{', '.join(keys)} is not a unique key of {self.name}"
            )
        changes_df = materialize(
            mutations.diff_snapshots(current_df, refreshed_df, keys)
        )
        merge_source_df = changes_df.select(
            coalesce("new", "old").alias("row"), isnull("new").alias(DELETED_COLUMN)
        )
        self.warehouse.publish(
            merge={
                self.name: Merge(merge_source_df.select("row.*", DELETED_COLUMN), keys)
            }
        )
        return changes_df
