"""Partitioning, sorting and bucketing for Parquet tables, used in place of database indexes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, to_date
from pyspark.sql.types import StructType

_DAY_PARTITION_COLUMN = "stored_day"


@dataclass(frozen=True)
class TableLayout:
    """The physical file layout of a table.

    `partition_by` enables partition pruning and `sort_by` enables row group skipping. `by_day_of`
    partitions by the date of a timestamp column without adding a column to the table schema.
    `bucket_by` enables bucket pruning for equality lookups and shuffle-free joins on that column.
    End `sort_by` with a unique column so that a skewed date or bucket is written by multiple tasks.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 0
    by_day_of: str | None = None

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to `path`, which must not already exist."""
        bucket_exprs = (
            [pmod(F.hash(self.bucket_by), lit(self.buckets))] if self.bucket_by else []
        )
        if self.by_day_of:
            df = df.withColumn(_DAY_PARTITION_COLUMN, to_date(self.by_day_of))
        if sort_keys := [*self._partitions(), *bucket_exprs, *self.sort_by]:
            df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        writer = df.write.format("parquet").option("path", path)
        if self._partitions():
            writer = writer.partitionBy(*self._partitions())
        if self.bucket_by:
            writer = writer.bucketBy(self.buckets, self.bucket_by).sortBy(
                self.bucket_by
            )
            writer.saveAsTable(_get_catalog_name(path))
        else:
            writer.save()

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        paths: Sequence[str],
        days: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Read table or partition paths as one DataFrame, pruned to the `days` range if partitioned by day."""
        if self.bucket_by:
            dfs = [self._bucketed(spark, schema, path) for path in paths]
        elif partition_columns := self._partitions():
            storage_schema = StructType(
                [
                    *schema,
                    *(
                        StructType.fromDDL(f"{_DAY_PARTITION_COLUMN} date")
                        if self.by_day_of
                        else ()
                    ),
                ]
            )
            paths_by_base = groupby(
                paths, lambda path: path.rsplit(f"/{partition_columns[0]}=", 1)[0]
            )
            dfs = [
                spark.read.schema(storage_schema)
                .option("basePath", base_path)
                .parquet(*subpaths)
                for base_path, subpaths in paths_by_base
            ]
        else:
            return spark.read.schema(schema).parquet(*paths)
        df = reduce(DataFrame.unionByName, dfs)
        return (
            df.filter(col(_DAY_PARTITION_COLUMN).between(*days))
            if days and self.by_day_of
            else df
        ).select(*schema.names)

    def _partitions(self) -> list[str]:
        return (
            [_DAY_PARTITION_COLUMN, *self.partition_by]
            if self.by_day_of
            else list(self.partition_by)
        )

    def _bucketed(
        self, spark: SparkSession, schema: StructType, path: str
    ) -> DataFrame:
        """Read a bucketed table, registering it if needed, since bucket metadata exists only in the catalog."""
        table_name = _get_catalog_name(path)
        if not spark.catalog.tableExists(table_name):
            partition_columns = ", ".join(self.partition_by)
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                + (
                    f"PARTITIONED BY ({partition_columns}) "
                    if partition_columns
                    else ""
                )
                + f"CLUSTERED BY ({self.bucket_by}) SORTED BY ({self.bucket_by}) "
                + f"INTO {self.buckets} BUCKETS LOCATION :folder",
                args={"folder": path},
            )
            if partition_columns:
                spark.catalog.recoverPartitions(table_name)
        return spark.table(table_name)


def _get_catalog_name(path: str) -> str:
    return f"tallyhouse_{sha256(path.encode()).hexdigest()[:24]}"
