"""Helpers for passing input columns through an operator without name collisions.

An operator packs the input columns into a single struct, `ROW_COL`, and adds its working columns alongside it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyhouse.sources.tables import table_path

ROW_COL = "row"


def quote_identifier(name: str) -> str:
    """Quote a name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return col(quote_identifier(name))


def pack_columns(names: Sequence[str]) -> Column:
    """Pack the named columns into the `ROW_COL` struct."""
    return struct(*map(column, names)).alias(ROW_COL)


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the packed columns followed by `result_cols`, which replace packed columns of the same name."""
    result_names = {name.lower() for name in result_cols}
    names = [
        name
        for name in df.schema[ROW_COL].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(*(col(ROW_COL)[name].alias(name) for name in names), *result_cols)


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory with all of its columns."""
    return spark.read.parquet(table_path(input_dir, name))
