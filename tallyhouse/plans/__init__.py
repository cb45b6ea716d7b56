"""Spark jobs, organized into one package per business domain.

A job is a function of `(spark, input_dir)` that returns a DataFrame. Jobs that modify or write
tables also take `output_dir`; if it is omitted, they publish to a new directory under
`spark.checkpoint.dir`. Each package lists its jobs in `__all__`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(job: Callable) -> str | None:
    """Return the job's equivalent DuckDB SQL from `<job name>.sql` next to its module, or None if absent."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text() if path.exists() else None
