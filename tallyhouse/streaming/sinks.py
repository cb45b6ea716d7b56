"""Streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.merge import Merge
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Warehouse


def append_sink(df: DataFrame, warehouse: Warehouse, name: str) -> DataStreamWriter:
    """Append to the directory `name` with Spark's file sink, whose metadata log guarantees exactly-once writes."""
    return (
        _create_stream_writer(df, warehouse, name)
        .format("parquet")
        .option("path", f"{warehouse.output_dir}/{name}")
    )


def read_appended(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the rows that an `append_sink` stream has committed so far."""
    return warehouse.spark.read.parquet(f"{warehouse.output_dir}/{name}")


def publish_sink(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Pass each micro-batch to `batch_handler`, which publishes at most one release.

    The release records the batch ID, so a batch that Spark replays after a restart is skipped.
    `batch_handler` receives a materialized copy in the warehouse's session. This way the stream's state is
    updated only once, and adaptive query execution, which stateful streams disable, can split skewed joins.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            materialized_df = materialize(batch_df, reader=warehouse.spark)
            with warehouse.stream_batch(name, batch_id) as is_new:
                if is_new:
                    batch_handler(materialized_df)

    return _create_stream_writer(df, warehouse, name).foreachBatch(process_batch)


def upsert_sink(
    aggregated_df: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Keep the table `name` in sync with a streaming aggregate by upserting each micro-batch's updated groups."""

    def upsert_batch(updates_df: DataFrame) -> None:
        warehouse.publish(merge={name: Merge(updates_df, keys)})

    return publish_sink(aggregated_df, warehouse, name, upsert_batch).outputMode(
        "update"
    )


def _create_stream_writer(
    df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", f"{warehouse.output_dir}/_checkpoints/{name}"
    )
