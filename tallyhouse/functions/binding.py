"""Let-binding for reusing a value within a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
