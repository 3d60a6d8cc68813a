"""Bloom filter joins: prune wide rows that cannot match a small key set before shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join

# Session config: the maximum number of narrow rows to broadcast, which also caps a Bloom filter's
# word count. The false positive rate is 1% at 5 keys per word and 16% at 16; there are no false
# negatives.
MAX_BROADCAST_ROWS_CONF = "spark.tallylake.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1 << 20


def get_max_broadcast_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )


def _probe_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(
        f"pmod({key_hash} & {2**32 - 1}, {max(get_max_broadcast_rows(rows), 1)})"
    )
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (32, 38, 44, 50)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )

    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    all_bits_set = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), all_bits_set, how)


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep ``rows`` whose keys may occur in ``build_side``, using a blocked Bloom filter.

    The result can include false positives. The keys must have the same types on both sides.
    """
    return _probe_bloom_filter(rows, build_side, keys, "left_semi")


def bloom_filter_join(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti ``skew_join`` after ``apply_bloom_filter``.

    ``build_side`` is read twice, so it should be materialized. Join types that keep unmatched rows
    also read ``rows`` twice, which is cheaper than shuffling them. If ``build_side`` is narrow,
    pass an upper bound on its row count as ``at_most``; within the limit, it is broadcast instead.
    """
    if at_most is not None and at_most <= get_max_broadcast_rows(rows):
        return skew_join(rows, F.broadcast(build_side), keys, how)
    joined = skew_join(
        apply_bloom_filter(rows, build_side, keys), build_side, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        _probe_bloom_filter(rows, build_side, keys, "left_anti"),
        allowMissingColumns=True,
    )
