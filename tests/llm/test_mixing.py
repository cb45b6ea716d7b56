from collections import Counter
from fractions import Fraction
from itertools import cycle
from math import ceil, floor, sqrt

import pytest

from tallyhouse.llm.mixing import (
    MixConfig,
    cyclic_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
)
from tallyhouse.llm.queries import source_mix
from tests.llm.corpus import (
    assert_no_python_udfs,
    create_documents_df,
    read_generated_table,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, data_dir


def compute_expected_targets(sizes):
    """Compute per-source targets, capping each at three times its size and iteratively redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: Fraction(remaining * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (targets | capped).items()
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_mix_matches_targets(plan_rows):
    sizes = Counter()
    sampled_sizes = Counter()
    variance = Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        variance[row.source] += row.size**2 * (row.rate % 1) * (1 - row.rate % 1)
    targets = compute_expected_targets(sizes)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert floor(row.rate) <= row.copies <= ceil(row.rate) <= 3
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 4 * sqrt(variance[source])
        for source in sizes
    )


def test_redistributes_excess_and_repeats_rows_as_planned(spark):
    counts = {"big": 5000, "Zeta": 900, "ａ": 150, "é": 40, "small": 2}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(doc_id, "w " * 20, "xx", source) for doc_id, source in enumerate(sources)]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, *make_edge_case_documents(), (9100, "", "xx", "mute")]
        )
    )
    config = MixConfig(cyclic_weights([1, 2, 3]))
    plan_rows = plan_mix(docs_df, config).collect()
    assert all(row.size == len(split_words(row.text)) for row in plan_rows)
    assert_mix_matches_targets(plan_rows)
    mixed_df = mix_sources(docs_df.repartition(5), config)
    assert mixed_df.columns == docs_df.columns
    assert_no_python_udfs(mixed_df)
    assert_rows_equal(
        [row[:4] for row in mixed_df.collect()],
        [row[:4] for row in plan_rows for _ in range(row.copies)],
    )


def test_fixed_weights_with_volume_exceeding_available_data(spark):
    rows = [(1, "a b", None, "web"), (2, "c", None, None), (3, "d", None, "unlisted")]
    config = MixConfig(fixed_weights({"web": 1, None: 5}), volume=10, max_repeats=2)
    assert_rows_equal(
        mix_sources(create_documents_df(spark, rows), config), rows[:2] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(
            create_documents_df(spark, []), MixConfig(cyclic_weights([1]))
        ).collect()
        == []
    )


def test_generated_documents(spark):
    plan_rows = source_mix(spark, data_dir("sf0.01")).collect()
    expected_sizes = [
        (doc["doc_id"], len(split_words(doc["text"])))
        for doc in read_generated_table("documents")
    ]
    assert_rows_equal([row[:2] for row in plan_rows], expected_sizes)
    assert all(row.taken == row.size * row.copies for row in plan_rows)
    assert_mix_matches_targets(plan_rows)
