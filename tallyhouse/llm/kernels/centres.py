"""Lower bounds on the Jaccard similarity of sets, derived from their distances to a common centre.

Suppose a set is missing `a` elements of a centre C and has `x` extra elements, and likewise `b` and `y`
for a second set. Their intersection has at least |C| - a - b elements and their union at most |C| + x + y.
They therefore meet a threshold t if their drifts (weighted distances), a + t x and b + t y, sum to at most
(1 - t) |C|. This is sufficient for any centre, and also necessary when comparing a set with the centre itself.
"""

from fractions import Fraction

import numpy as np

from tallyhouse.llm.kernels.arrays import Lists


def majority_elements(sets: Lists) -> np.ndarray:
    """Return the elements that occur in more than half of the sets."""
    elements, counts = np.unique(sets.values, return_counts=True)
    return elements[2 * counts > len(sets.sizes)]


def compute_drifts(sets: Lists, centre: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's drift from the centre, scaled by the threshold's denominator."""
    overlap = np.bincount(
        sets.owners()[np.isin(sets.values, centre)], minlength=len(sets.sizes)
    )
    return (len(centre) - overlap) * threshold.denominator + (
        sets.sizes - overlap
    ) * threshold.numerator


def drift_budget(centre: np.ndarray, threshold: Fraction) -> int:
    """Return the largest sum of two `compute_drifts` values that still guarantees a match."""
    return len(centre) * (threshold.denominator - threshold.numerator)
