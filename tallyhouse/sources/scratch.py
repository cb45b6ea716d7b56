"""Intermediate tables written to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Location

_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A cluster must set it.

    A local session, whose executors are its own threads, falls back on Spark's folder for that session.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tallyhouse-{purpose}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope` or the application exits."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back with `reader`, which defaults to the same session.

    This truncates the lineage and gives later scans column pruning and accurate size statistics.
    """
    spark = reader or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running streams."""
    scratch_dir = new_folder(spark, "scratch")
    location = Location(spark, scratch_dir)
    location.make_temporary()
    token = _scoped_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        location.remove_temporary()


def scoped(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a `scratch_scope`. Its result must read only input or published tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, shared_folder(spark))
    if cache_key not in _application_folders:
        scratch_dir = new_folder(spark, "scratch")
        Location(spark, scratch_dir).make_temporary()
        _application_folders[cache_key] = scratch_dir
    return _application_folders[cache_key]
