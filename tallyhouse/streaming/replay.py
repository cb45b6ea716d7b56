"""Replay a stored table through a stream for backfills or testing."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyhouse.session import BATCH_BYTES, get_setting, get_shuffle_partitions
from tallyhouse.sources.files import Location
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.tables import TABLE_SPECS
from tallyhouse.sources.warehouse import Warehouse

# Default minimum number of micro-batches per replay. Large tables use more, based on `BATCH_BYTES`.
DEFAULT_NUM_BATCHES = 3

StreamBuilder = Callable[[DataFrame, Warehouse], DataStreamWriter]

_MIN_FILE_BYTES = 2**20


def replay(
    warehouse: Warehouse, table_name: str, build_stream: StreamBuilder, min_batches: int
) -> None:
    """Replay an input table through a stream in arbitrary order, in roughly `min_batches` or more micro-batches.

    The table's files are streamed in place. It is copied only if it has too few files, is partitioned
    or spans multiple paths.
    """
    source = Snapshot(warehouse.spark, warehouse.input_dir)

    def prepare_source_dir() -> str:
        df, (path, *other_paths) = source.read(table_name), source.paths(table_name)
        if (
            not other_paths
            and not source.layout(table_name).partition_by
            and len(df.inputFiles()) >= max(min_batches, 2)
        ):
            return path
        staging_dir = warehouse.new_folder("replays")
        df.repartition(
            _compute_batch_count(source, table_name, min_batches)
        ).write.parquet(staging_dir)
        return staging_dir

    source_dir = _get_or_create_source_folder(
        warehouse, f"{table_name}_in_any_order", prepare_source_dir
    )
    max_batch_bytes = max(
        Location(warehouse.spark, source_dir).size()
        // _compute_batch_count(source, table_name, min_batches),
        1,
    )
    _run_stream(
        build_stream(
            _create_stream_reader(source, table_name)
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(source_dir),
            warehouse,
        )
    )


def replay_in_order(
    warehouse: Warehouse, table_name: str, build_stream: StreamBuilder, min_batches: int
) -> None:
    """Replay an input table through a stream in micro-batches ordered by its first column.

    The table is range-partitioned into one directory per key range, and the directories are streamed
    sequentially. The checkpoint tracks processed files, so a restarted run skips them.
    """
    source = Snapshot(warehouse.spark, warehouse.input_dir)

    def write_range_partitions() -> str:
        df = source.read(table_name)
        num_ranges = _compute_batch_count(source, table_name, min_batches)
        files_per_range = min(
            ceil((source.size(table_name) + 1) / num_ranges / _MIN_FILE_BYTES),
            get_shuffle_partitions(source.spark),
        )
        partitioned_df = df.repartitionByRange(
            num_ranges * files_per_range, df.columns[0]
        )
        staging_dir = warehouse.new_folder("replays")
        partitioned_df.withColumn(
            "range", floor(spark_partition_id() / files_per_range)
        ).write.partitionBy("range").parquet(staging_dir)
        return staging_dir

    source_dir = _get_or_create_source_folder(
        warehouse, f"{table_name}_in_order", write_range_partitions
    )
    partition_dirs = sorted(
        Location(warehouse.spark, source_dir).data_names(),
        key=lambda name: int(name.removeprefix("range=")),
    )
    for partition_dir in partition_dirs:
        _run_stream(
            build_stream(
                _create_stream_reader(source, table_name).parquet(
                    f"{source_dir}/{partition_dir}/*.parquet"
                ),
                warehouse,
            )
        )
    if not partition_dirs:
        # An empty table has no partitions, but the stream must still create its output tables.
        replay(warehouse, table_name, build_stream, 1)


def _compute_batch_count(source: Snapshot, table_name: str, min_batches: int) -> int:
    return max(
        ceil(source.size(table_name) / get_setting(source.spark, BATCH_BYTES)),
        min_batches,
    )


def _get_or_create_source_folder(
    warehouse: Warehouse, replay_name: str, prepare_source_dir: Callable[[], str]
) -> str:
    """Return a replay's source directory. The path is saved in the output directory so that restarts reuse it."""
    pointer_file = Location(
        warehouse.spark, f"{warehouse.output_dir}/replays/{replay_name}"
    )
    if not pointer_file.exists():
        pointer_file.create(prepare_source_dir())
    return pointer_file.read_text()


def _create_stream_reader(source: Snapshot, table_name: str) -> DataStreamReader:
    """Create a reader in a new session, sizing shuffle partitions to the data because each has its own state store."""
    spark = source.spark
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - stream_session.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            stream_session.conf.set(key, value)
    target_partitions = max(
        source.size(table_name) // _MIN_FILE_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    stream_session.conf.set(
        "spark.sql.shuffle.partitions",
        min(target_partitions, get_shuffle_partitions(spark)),
    )
    # By default, the file source ignores files more than a week older than the newest one.
    return stream_session.readStream.schema(TABLE_SPECS[table_name].schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )


def _run_stream(writer: DataStreamWriter) -> None:
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
