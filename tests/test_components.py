"""Tests for connected components, with and without partition-local path compression."""

from itertools import pairwise
from random import Random

import pytest

from tallyhouse.operators.components import connected_components, shortened
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize(
    "prepare", [lambda edges_df: edges_df, shortened], ids=["plain", "shortened"]
)
def test_components_of_long_chains_with_random_node_ids(spark, configure, prepare):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = Random(5).sample(range(-5000, 5000), 300)
    chains = nodes[:200], nodes[200:]
    edges_df = create_df(
        spark,
        "one bigint, other bigint",
        [edge for chain in chains for edge in pairwise(chain)],
    )
    assert_rows_equal(
        connected_components(prepare(edges_df)),
        [(node, min(chain)) for chain in chains for node in sorted(chain)[1:]],
    )
