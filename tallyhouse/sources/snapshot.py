"""Snapshot reads of the tables in a directory."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Location
from tallyhouse.sources.layout import TableLayout
from tallyhouse.sources.tables import TABLE_SPECS, table_path


class Snapshot:
    """A consistent, point-in-time view of the tables in a directory.

    The directory contains either declared tables stored as `<name>.parquet` or tables published by
    jobs. In the latter case, the latest release (a small JSON manifest) lists the Parquet paths of
    each published table and points to the `base` directory that contains the remaining tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        if release_number := get_latest_release(spark, folder):
            self._release = json.loads(
                get_release_file(spark, folder, release_number).read_text()
            )
        else:
            self._release = {
                "base": Location(spark, folder).absolute(),
                "tables": {},
                "steps": [],
                "batches": {},
            }

    def has(self, name: str) -> bool:
        """Return whether the table has been published or exists in the base directory."""
        if name in self._release["tables"]:
            return True
        return (
            name in TABLE_SPECS and Location(self.spark, self._base_path(name)).exists()
        )

    def read(self, name: str, days: tuple[date, date] | None = None) -> DataFrame:
        """Read the latest published version of a table, falling back to the base directory.

        `days` is an inclusive date range used to prune date-partitioned tables. It is not a row filter.
        """
        entry = self._release["tables"].get(name)
        if entry is None:
            if name not in TABLE_SPECS:
                raise LookupError(f"table {name} is neither declared nor published")
            return self.spark.read.schema(TABLE_SPECS[name].schema).parquet(
                self._base_path(name)
            )
        return self.layout(name).read(
            self.spark, StructType.fromJson(entry["schema"]), self.paths(name), days
        )

    def layout(self, name: str) -> TableLayout:
        return TableLayout(**self._entry(name)["layout"])

    def paths(self, name: str) -> list[str]:
        """Return the directory and file paths that make up a table."""
        return self._entry(name)["folders"]

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(Location(self.spark, path).size() for path in self.paths(name))

    def last_id(self, name: str) -> int:
        """Return a declared table's maximum primary key, or 0. Skips the scan if the manifest has the value."""
        max_id = self._entry(name).get("last_id")
        if max_id is None and self.has(name):
            max_id = self.read(name).agg(F.max(TABLE_SPECS[name].key[0])).first()[0]
        return max_id or 0

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in filter(self.has, TABLE_SPECS | self._release["tables"]):
            self.read(name).createOrReplaceTempView(name)

    def _entry(self, name: str) -> dict:
        return self._release["tables"].get(name) or {
            "layout": {},
            "folders": [self._base_path(name)],
        }

    def _base_path(self, name: str) -> str:
        return table_path(self._release["base"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table from a directory."""
    return Snapshot(spark, folder).read(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same snapshot of a directory."""
    return list(map(Snapshot(spark, folder).read, names))


def get_latest_release(spark: SparkSession, folder: str) -> int:
    """Return the latest release number in a directory, or 0 if nothing has been published."""
    file_names = Location(spark, f"{folder}/_releases").names()
    return max(
        (
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ),
        default=0,
    )


def get_release_file(spark: SparkSession, folder: str, release_number: int) -> Location:
    return Location(spark, f"{folder}/_releases/{release_number:08d}.json")
