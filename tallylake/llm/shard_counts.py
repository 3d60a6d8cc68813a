"""Aggregation of per-hash page counts across the shards of a host.

There can be as many hashes as words, so one row per hash would be larger than the pages themselves.
Instead, each shard emits one packed row per hash *bucket*. Totals are returned in the same order,
without the hashes, since the shard can recompute them.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import prefix_sums

PACKED_SCHEMA = "host bigint, shard bigint, bucket bigint, names binary, pages binary"

# A host gets one bucket per this many shards, so a task aggregates about that many shards' hashes.
SHARDS_PER_BUCKET = 32


def _pack(numbers: np.ndarray) -> bytes:
    """Encode as a byte-width header, then byte planes from lowest to highest, to compress well."""
    byte_width = max((int(numbers.max()).bit_length() + 7) // 8, 1)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return bytes([byte_width]) + planes[:byte_width].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : len(planes)] = planes.T
    return numbers.view("<u8").ravel()


def count_distinct_pages(
    substring_ids: np.ndarray, page_indices: np.ndarray
) -> np.ndarray:
    """Count distinct pages per substring id, given parallel arrays of occurrences."""
    return np.bincount(pd.unique(substring_ids << 32 | page_indices) >> 32)


@dataclass(frozen=True)
class ShardCounts:
    """One shard's distinct hashes (``names``) and their page counts (``pages``).

    Entries are sorted by bucket and hash, so they do not depend on page order. ``shards`` is the
    number of shards in the host.
    """

    names: np.ndarray
    pages: np.ndarray
    shards: int

    @classmethod
    def of(
        cls, hashes: np.ndarray, page_indices: np.ndarray, num_shards: int
    ) -> "ShardCounts":
        """Count distinct pages per hash. ``page_indices`` gives the page of each occurrence."""
        unique_hashes, hash_ids = np.unique(hashes.view(np.uint64), return_inverse=True)
        order = np.argsort(unique_hashes % _num_buckets(num_shards), kind="stable")
        return cls(
            unique_hashes[order].view(np.int64),
            count_distinct_pages(hash_ids, page_indices)[order],
            num_shards,
        )

    def packed(self, host: int, shard: int) -> pa.Table:
        """Build the input rows for ``aggregate_shard_counts``.

        A single-shard host already has its totals, so it emits no rows.
        """
        hashes = self.names if self.shards > 1 else self.names[:0]
        quotients, buckets = np.divmod(
            hashes.view(np.uint64), _num_buckets(self.shards)
        )
        buckets, starts = np.unique(buckets.astype(np.int64), return_index=True)
        spans = list(map(slice, starts, [*starts[1:], len(hashes)]))
        deltas = (np.diff(quotients[span], prepend=np.uint64(0)) for span in spans)
        columns = {
            "host": np.full_like(buckets, host),
            "shard": np.full_like(buckets, shard),
            "bucket": buckets,
            "names": pa.array(map(_pack, deltas), pa.binary()),
            "pages": pa.array((_pack(self.pages[span]) for span in spans), pa.binary()),
        }
        return pa.table(columns)

    def in_host(self, totals: pa.ChunkedArray) -> np.ndarray:
        """Return each hash's host-wide page count from this shard's bucket-ordered ``totals``."""
        if self.shards == 1 or not len(self.names):
            return self.pages
        return np.concatenate([*map(_unpack, totals.drop_null().to_pylist())]).astype(
            np.int64
        )


def _num_buckets(num_shards: int) -> np.uint64:
    return np.uint64(-(-num_shards // SHARDS_PER_BUCKET))


def aggregate_shard_counts(packed: DataFrame, output_col: str) -> DataFrame:
    """Return each ``PACKED_SCHEMA`` row's host, shard and bucket, with totals in ``output_col``."""

    def sum_page_counts(table: pa.Table) -> pa.Table:
        shard_keys = [_unpack(deltas).cumsum() for deltas in table["names"].to_pylist()]
        page_counts = np.concatenate([*map(_unpack, table["pages"].to_pylist())])
        key_ids, _ = pd.factorize(np.concatenate(shard_keys))
        totals = np.bincount(key_ids, page_counts)[key_ids]
        packed_totals = map(
            _pack, np.split(totals, prefix_sums([*map(len, shard_keys)])[1:-1])
        )
        id_columns = table.select(["host", "shard", "bucket"])
        return id_columns.append_column(
            output_col, pa.array(packed_totals, pa.binary())
        )

    output_schema = f"host bigint, shard bigint, bucket bigint, {output_col} binary"
    return packed.groupBy("host", "bucket").applyInArrow(sum_page_counts, output_schema)


register_pickle_by_value(__name__)
