"""Tests point lookups in overlapping intervals against a brute-force reference."""

import random

import pytest

from tallylake.operators.intervals import max_over_covering_intervals
from tests.support import assert_same_rows


@pytest.mark.parametrize("unit", [1, 10**15 + 7])
def test_max_over_covering_intervals_matches_brute_force(spark, unit):
    rng = random.Random(unit)
    keys = ["hot", "hot", "hot", "cold", None]
    starts = [(rng.choice(keys), rng.randint(-60, 60) * unit) for _ in range(150)]
    intervals = [
        (key, start, start + rng.randint(-2, 20) * unit, value)
        for value, (key, start) in enumerate(starts)
    ]
    intervals.append(("cold", -3 * unit, 2**63 - 1, -1))
    points = [(rng.choice(keys), rng.randint(-70, 90) * unit) for _ in range(400)]

    expected = {}
    for key, start, end, value in sorted(intervals, key=lambda interval: interval[-1]):
        expected |= {
            (k, at): value for k, at in points if k == key and start <= at < end
        }

    result = max_over_covering_intervals(
        spark.createDataFrame(points, "key string, at bigint"),
        spark.createDataFrame(
            intervals, "key string, starts bigint, ends bigint, value int"
        ),
        ["key"],
        "value",
    )
    assert_same_rows(result, [(*point, value) for point, value in expected.items()])
