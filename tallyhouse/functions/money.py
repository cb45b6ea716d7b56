"""Exact decimal arithmetic that rounds half away from zero and avoids double rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, try_mod
from pyspark.sql.types import DataType, IntegralType

TOTAL_TYPE = "decimal(38,2)"
# The widest balance type that retains all eight decimal places when multiplied by a rate.
BALANCE_TYPE = "decimal(27,2)"


def multiply_amount(amount: Column, factor: Column | Decimal, precision: int) -> Column:
    """Multiply `amount` by `factor` and round to cents."""
    return F.round(amount * lit(factor), 2).cast(f"decimal({precision},2)")


def total(amount: Column | str) -> Column:
    """Sum a money column. Returns null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, preserving the column's type."""
    return coalesce(value, expr("tinyint(0)"))


def safe_divide(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return `dividend / divisor` rounded once to `scale` decimal places (at most 5), or null if the divisor is zero.

    Spark keeps only six decimal places of a wide quotient, so 0.00499996 can become a tie and round up.
    To avoid this, subtract the remainder to truncate the quotient at `scale + 1` places before rounding.
    """
    multiplier = 10 ** (scale + 1)
    scaled = dividend * multiplier
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(31,0)"
    )
    return F.round(truncated * lit(Decimal(1) / multiplier), scale)


def cast_for_assignment(value: Column, data_type: DataType) -> Column:
    """Cast a computed value for storage in a `data_type` column, rounding rather than truncating for integer types."""
    return (F.round(value) if isinstance(data_type, IntegralType) else value).cast(
        data_type
    )
