"""Date and TIMESTAMP_NTZ expressions that are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    day,
    hour,
    lit,
    make_dt_interval,
    month,
    year,
)

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is converted to midnight on that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Return whether `timestamp` is within the inclusive date range, using a predicate that can be pushed down."""
    return (timestamp >= timestamp_literal(start_date)) & (
        timestamp < timestamp_literal(end_date) + lit(timedelta(days=1))
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def whole_years(start: Column, end: Column) -> Column:
    """Return the full years between two dates, counted by anniversary and negative if `end` is earlier."""

    def to_yyyymmdd(date_col: Column) -> Column:
        return (
            year(date_col).cast("bigint") * 10_000
            + month(date_col) * 100
            + day(date_col)
        )

    return call_function(
        "div", to_yyyymmdd(end) - to_yyyymmdd(start), lit(10_000)
    ).cast("int")
