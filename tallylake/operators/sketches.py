"""Approximate distinct counts using theta sketches, built per input partition and then merged.

A sketch retains the smallest hashes of its input set. Its estimate is independent of duplicates,
row order and partitioning, and is exact up to ``2 ** SKETCH_BITS`` distinct values. Beyond that,
its relative standard error is 0.8 percent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import utc_day
from tallylake.operators.history_audits import explode_payload_values

SKETCH_BITS = 14


def _theta_sketch(value: Column | str, *scope_columns: str) -> Column:
    return F.theta_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(*scope_columns, value)), SKETCH_BITS
    )


def estimate_entity_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct entities and versions per resource, by UTC day and overall (``all``)."""
    metric_columns = {"entities": "entity_id", "versions": "row_hash"}
    daily_sketches = df.groupBy("resource", utc_day("loaded_at").alias("day")).agg(
        *(
            _theta_sketch(column, "tenant_id").alias(name)
            for name, column in metric_columns.items()
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(n, SKETCH_BITS)).alias(n)
        for n in metric_columns
    ]
    periods = daily_sketches.withColumn(
        "period", F.expr("explode(array(string(day), 'all'))")
    )
    return periods.groupBy("resource", "period").agg(*estimates)


def estimate_column_cardinality(history: DataFrame) -> DataFrame:
    """Count versions with a non-null value and estimate cardinality per resource and payload key."""
    value = F.nullif("value_json", F.lit("null"))
    return (
        explode_payload_values(history)
        .groupBy("resource", "column_name")
        .agg(
            F.count(value).alias("filled_versions"),
            F.theta_sketch_estimate(_theta_sketch(value)).alias("distinct_values"),
        )
    )
