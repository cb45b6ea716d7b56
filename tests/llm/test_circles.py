from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyhouse.llm.kernels.arrays import Lists
from tallyhouse.llm.kernels.centres import drift_budget, compute_drifts
from tallyhouse.llm.similarity import SimilarityConfig
from tallyhouse.llm.verification import plan_verification
from tests.llm.corpus import meets_jaccard_threshold, generate_text
from tests.support import create_df

BASE_SET = frozenset(range(30))
variants = st.sets(st.integers(0, 45), max_size=8).map(BASE_SET.symmetric_difference)


@given(st.lists(variants, min_size=2, max_size=8))
def test_drift_within_budget_guarantees_jaccard_match(sets):
    threshold = Fraction(4, 5)
    centre = np.array(sorted(BASE_SET), np.uint64)
    lists = Lists(
        np.array([element for variant in sets for element in variant], np.uint64),
        np.array(list(map(len, sets))),
    )
    sets_with_drift = list(zip(sets, compute_drifts(lists, centre, threshold)))
    budget = drift_budget(centre, threshold)
    for variant, drift in sets_with_drift:
        assert (drift <= budget) == meets_jaccard_threshold(variant, BASE_SET)
    for (left, left_drift), (right, right_drift) in combinations(sets_with_drift, 2):
        assert left_drift + right_drift > budget or meets_jaccard_threshold(left, right)


def verify_single_group(spark, texts, mutual):
    texts_df = create_df(spark, "item bigint, text string", list(enumerate(texts)))
    candidates_df = texts_df.select(
        lit(0).cast("bigint").alias("first"), "item"
    ).filter("item > 0")
    items_df = texts_df.select(
        "item", lit(100).alias("size"), col("item").alias("detail")
    )
    return plan_verification(
        candidates_df, items_df, texts_df, SimilarityConfig(), 10, mutual=mutual
    )


@pytest.mark.parametrize("copies", [100, 400])
def test_near_duplicates_are_shuffled_once_regardless_of_cluster_size(spark, copies):
    rng = Random(1)
    base_text = generate_text(rng, 100)
    unrelated_text = generate_text(rng, 100)
    verification = verify_single_group(
        spark,
        [unrelated_text, *(f"{base_text} {i}" for i in range(copies))],
        mutual=True,
    )
    assert verification.circles.count() == copies
    # The unrelated text is paired with itself and with each block of ten copies.
    assert verification.tiles.count() == copies + copies // 10 + 1


def test_copies_matching_only_the_original_cluster_only_in_non_mutual_mode(spark):
    rng = Random(2)
    base_text = generate_text(rng, 100)
    texts = [*(f"{base_text} {generate_text(rng, 20)}" for _ in range(60)), base_text]
    non_mutual_plan = verify_single_group(spark, texts, mutual=False)
    assert (non_mutual_plan.circles.count(), non_mutual_plan.tiles.count()) == (61, 0)
    assert [
        row.item
        for row in verify_single_group(spark, texts, mutual=True).circles.collect()
    ] == [60]
