import pytest
from pyspark.sql.functions import lit, nullif, struct

from tallyhouse.llm.screening import (
    MIGHT_MATCH_COL,
    flag_bloom_matches,
    bloom_prefilter,
)
from tallyhouse.session import BROADCAST_BYTES


@pytest.mark.parametrize(
    ("limit", "least", "most"),
    [(2**25, 0, 200), (2**11, 10_000, 90_000), (0, 96_000, 96_000)],
)
def test_no_false_negatives_and_false_positives_depend_on_filter_size(
    spark, configure, limit, least, most
):
    configure({BROADCAST_BYTES: limit})
    matched_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(100_000), spark.range(0, 100_000, 25), "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 100_000, 25))
    assert least <= len(matched_ids) - 4000 <= most


def test_handles_duplicate_keys_and_null_key_fields(spark):
    input_df = spark.range(6).select(
        struct(nullif("id", lit(0)).alias("id"), lit("a").alias("kind")).alias("key")
    )
    keys_df = input_df.filter("key.id IS NULL OR key.id = 4")
    flagged_rows = flag_bloom_matches(input_df, keys_df.union(keys_df), "key").collect()
    assert len(flagged_rows) == 6
    assert {row.key.id for row in flagged_rows if row[MIGHT_MATCH_COL]} == {None, 4}


def test_empty_key_set_matches_no_rows(spark):
    assert [
        row[MIGHT_MATCH_COL]
        for row in flag_bloom_matches(spark.range(3), spark.range(0), "id").collect()
    ] == [False] * 3
