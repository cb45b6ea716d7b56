"""Text similarity configuration."""

from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa

from tallyhouse.llm.kernels.arrays import Lists
from tallyhouse.llm.kernels.words import shingle_sets


class SimilarityConfig(NamedTuple):
    """Two texts match if the Jaccard similarity of their sets of `words`-word shingles is at least `threshold`."""

    words: int = 5
    threshold: float = 0.8
    ignore_case: bool = True

    def exact_threshold(self) -> Fraction:
        """Return the threshold as a fraction, so that 4/5 meets 0.8 regardless of floating-point rounding."""
        if not (0 < self.threshold <= 1 and self.words > 0):
            raise ValueError(
                "a similarity needs a threshold in (0, 1] and at least one word per shingle"
            )
        return Fraction(self.threshold).limit_denominator(10_000)

    def sets(self, texts: pa.Array) -> Lists:
        return shingle_sets(texts, self.words, self.ignore_case)
