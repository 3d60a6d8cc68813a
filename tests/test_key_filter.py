"""Tests that Bloom-filtered joins return the same rows as unfiltered joins."""

import pytest

from tallylake.operators.hot_keys import join_by_entity_id, skew_join
from tallylake.operators.key_filter import bloom_filter_join, apply_bloom_filter
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_bloom_filter_preserves_join_results(spark, no_broadcasts, how):
    large_df = spark.range(2000).selectExpr("id", "nullif(id % 700, 0) AS key")
    small_df = spark.range(0, 900, 3).selectExpr("nullif(id, 0) AS key", "-id AS value")
    assert_same_rows(
        bloom_filter_join(large_df, small_df, ["key"], how),
        skew_join(large_df, small_df, ["key"], how),
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    assert (
        1000
        <= apply_bloom_filter(spark.range(100_000), spark.range(1000), ["id"]).count()
        < 1010
    )


def test_null_entity_ids_do_not_match(spark):
    df = spark.range(3).selectExpr("id", "nullif(id, 0) AS entity_id")
    joined_df = join_by_entity_id(
        df, df.toDF("other", "entity_id"), ["entity_id"], ["id"]
    )
    assert_same_rows(joined_df, [(0, None, None), (1, 1, 1), (2, 2, 2)])
