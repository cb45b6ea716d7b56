"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import streaming
from tallyhouse.plans import (
    access,
    audit,
    changes,
    currency,
    layouts,
    loads,
    maintenance,
    payments,
    quality,
    reports,
    staff,
    views,
)

AREAS = (
    payments,
    currency,
    reports,
    audit,
    changes,
    access,
    loads,
    quality,
    maintenance,
    staff,
    views,
    layouts,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in AREAS for name in module.__all__
}
