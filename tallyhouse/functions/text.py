"""String formatting expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, format_string, lit


def format_template(template: str, *values: Column | str) -> Column:
    """Substitute columns into the `%s` placeholders of a template, rendering nulls as empty strings."""
    return format_string(template, *(concat_ws("", value) for value in values))


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate two name columns with a space. Returns null if either is null."""
    return concat(first_name_col, lit(" "), last_name_col)
