"""Helpers for combining and labelling nullable boolean conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, lit, when


def is_true(condition: Column) -> Column:
    """Return whether a condition is true, treating null as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions. Labels must be non-empty strings."""
    labels = array(
        *(
            when(condition, label).otherwise("")
            for label, condition in conditions.items()
        )
    )
    return array_remove(labels.cast("array<string>"), "")


def label_by_threshold(
    value: Column, thresholds: Mapping[str, int], otherwise: str
) -> Column:
    """Return the label of the highest threshold that `value` exceeds, or `otherwise` if it exceeds none or is null."""
    labels_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return coalesce(
        first_matching_label(
            {label: value > thresholds[label] for label in labels_desc}
        ),
        lit(otherwise),
    )
