"""Point lookups over overlapping intervals without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join


def max_over_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the maximum ``value_col`` of the same-key intervals containing each point ``at``.

    Each half-open integer interval ``[starts, ends)`` is decomposed into at most two aligned
    (dyadic) blocks of each size 2^level, and a point lies in one block of each size. The lookup is
    therefore an equi-join on blocks, and stays linear however many intervals overlap.
    """
    levels = "explode(sequence(0, 62)) AS level"
    candidate_intervals = skew_join(
        intervals, points.select(*keys).distinct(), keys, "left_semi"
    )
    blocks = (
        candidate_intervals.selectExpr("*", levels)
        .withColumn("low", F.expr("-shiftright(-starts, level)"))
        .withColumn("high", F.expr("shiftright(ends, level) - 1"))
        .filter("low <= high")
        .selectExpr(*keys, value_col, "level", "stack(2, low, high) AS block")
        .groupBy(*keys, "level", "block")
        .agg(F.max(value_col).alias(value_col))
    )
    probes = points.selectExpr("*", levels).selectExpr(
        "*", "shiftright(at, level) AS block"
    )
    matches = skew_join(probes, blocks, (*keys, "level", "block"))
    return matches.groupBy(*keys, "at").agg(F.max(value_col).alias(value_col))
