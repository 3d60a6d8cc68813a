"""Tests that hot keys are distributed across tasks without affecting results."""

import random

from pyspark.sql import functions as F

from tallylake.operators import hot_keys
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_running_aggregates_span_range_boundaries(spark, tiny_groups):
    rng = random.Random(0)
    keys = ["hot"] * 150 + [None] * 40 + ["pair"] * 2 + ["single"]
    rows = [(key, n, rng.choice([None] * 9 + [n % 17])) for n, key in enumerate(keys)]
    value = F.col("value")
    first_pass = {
        "sum_before": hot_keys.sum_before(value),
        "sum_after": hot_keys.sum_after(value),
        "max_before": hot_keys.max_before(value),
        "last_before": hot_keys.last_before(value),
        "first_after": hot_keys.first_after(value),
    }
    second_pass = {"next_sum": hot_keys.first_after(F.col("sum_before"))}
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, n int, value int"
    )

    def compute_expected_row(key, n, current_value):
        before = [v for k, m, v in rows if k == key and m < n and v is not None]
        after = [v for k, m, v in rows if k == key and m > n and v is not None]
        has_next = any(k == key and m > n for k, m, _ in rows)
        nearest = [None, *before][-1], [*after, None][0]
        next_sum = sum(before) + (current_value or 0) if has_next else None
        return (
            key,
            n,
            current_value,
            sum(before),
            sum(after),
            max(before, default=None),
            *nearest,
            next_sum,
        )

    result = hot_keys.in_order(df, ["key"], ["n"], first_pass, second_pass)
    assert_same_rows(result, [compute_expected_row(*row) for row in rows])


def test_hot_key_sort_is_split_across_partitions(spark, tiny_groups):
    df = spark.range(8000).withColumn("key", F.lit(1))
    numbered_df = hot_keys.in_order(
        df, ["key"], ["id"], {"earlier": hot_keys.sum_before(F.lit(1))}
    )
    rows = collect_rows(numbered_df.select("id", "earlier", F.spark_partition_id()))
    assert all(row_id == preceding_count for row_id, preceding_count, _ in rows)
    assert len({partition_id for _, _, partition_id in rows}) >= 4


def test_join_with_aggregate_uses_aqe_skew_optimization(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 > 0, -1, id) AS key"
    )
    joined_df = hot_keys.skew_join(df, df.groupBy("key").count(), ["key"], "left")
    totals_df = joined_df.groupBy("key").agg(F.max("count"), F.max("id"))
    assert (-1, 90_000, 99_999) in map(tuple, totals_df.collect())
    assert "skew=true" in get_physical_plan(totals_df)


def test_get_last_row_per_key_preserves_entire_row(spark):
    rows = [(1, 1, "a"), (1, 2, None), (None, 1, "b")]
    df = spark.createDataFrame(rows, "k int, n int, v string")
    last_rows_df = hot_keys.get_last_row_per_key(df, ["k"], ["n"], rows=F.count("*"))
    assert_same_rows(last_rows_df, [(1, 2, None, 2), (None, 1, "b", 1)])
