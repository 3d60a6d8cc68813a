"""Test that packed per-shard counts aggregate to the same totals as an unsharded count of the host."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallylake.llm.shard_counts import (
    PACKED_SCHEMA,
    ShardCounts,
    aggregate_shard_counts,
)


@pytest.mark.parametrize("shards", [1, 2, 100])
def test_each_shard_receives_host_totals_for_its_hashes(spark, shards):
    rng = np.random.default_rng(1)
    hash_pool = np.r_[0, -1, -(2**63), 2**63 - 1, rng.integers(-(2**63), 2**63, 40)]
    counts_by_shard, expected = [], Counter()
    for shard in range(shards):
        size = (30_000, 0, 3)[shard % 3]
        hashes, doc_indices = rng.choice(hash_pool, size), rng.integers(0, 400, size)
        counts_by_shard.append(ShardCounts.of(hashes, doc_indices, shards))
        expected.update(
            hash_value
            for hash_value, _ in set(zip(hashes.tolist(), doc_indices.tolist()))
        )

    packed = pa.concat_tables(
        counts.packed(7, shard) for shard, counts in enumerate(counts_by_shard)
    )
    packed_df = spark.createDataFrame(packed.combine_chunks(), PACKED_SCHEMA)
    totals = aggregate_shard_counts(packed_df, "totals").toArrow().sort_by("bucket")
    for shard, counts in enumerate(counts_by_shard):
        actual = counts.in_host(totals.filter(pc.field("shard") == shard)["totals"])
        assert actual.tolist() == [
            expected[hash_value] for hash_value in counts.names.tolist()
        ]
