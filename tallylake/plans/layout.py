"""Partitioning schemes for output tables and write options for JSON documents.

Mutable state is partitioned by resource and tenant bucket, so a load rewrites only the partitions
that changed. Each directory name includes the bucket count it was written with, which allows the
count to change between jobs.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.file_names import folder_name
from tallylake.sources.dataset import Part

JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}

# The bucket count is a power of two that scales with the number of shuffle partitions.
MIN_BUCKETS, MAX_BUCKETS = 4, 1024
PARTITIONS_PER_BUCKET = 64

# (resource directory name, tenant hash modulo ``MAX_BUCKETS``)
PartitionKey = tuple[str, int]


def _tenant_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("tenant_id"), F.lit(num_buckets))


def _bucket_folder() -> Column:
    shuffle_partitions = int(
        SparkSession.active().conf.get("spark.sql.shuffle.partitions")
    )
    target_buckets = 1 << (shuffle_partitions // PARTITIONS_PER_BUCKET).bit_length()
    num_buckets = min(max(target_buckets, MIN_BUCKETS), MAX_BUCKETS)
    return F.concat(
        _tenant_bucket(num_buckets).cast("string"), F.lit(f"-of-{num_buckets}")
    )


def by_resource() -> dict[str, Column]:
    """Partition by resource."""
    return {"table": folder_name(F.col("resource"))}


def by_place() -> dict[str, Column]:
    return by_resource() | {"bucket": _bucket_folder()}


def by_state() -> dict[str, Column]:
    """Partition by state, so that regular loads neither read nor rewrite closed versions."""
    return {"state": F.expr("if(valid_to IS NULL, 'active', 'closed')")}


def by_place_and_state() -> dict[str, Column]:
    """Partition by resource, state and bucket. Closed versions are append-only, so use one bucket."""
    bucket = F.when(F.isnull("valid_to"), _bucket_folder()).otherwise("0-of-1")
    return by_resource() | by_state() | {"bucket": bucket}


def collect_partition_keys(condition: str = "true") -> Column:
    """Aggregate the distinct partition keys of matching rows, up to ``MAX_BUCKETS`` per resource."""
    partition_key = F.struct(by_resource()["table"], _tenant_bucket(MAX_BUCKETS))
    return F.collect_set(F.when(F.expr(condition), partition_key))


def prune_parts(
    parts: Iterable[Part], partition_keys: Iterable[PartitionKey]
) -> list[Part]:
    """Return the ``parts`` that may contain rows for ``partition_keys``."""
    buckets_by_table = defaultdict(set)
    for table, bucket in partition_keys:
        buckets_by_table[table].add(bucket)

    def matches_partition(part: Part) -> bool:
        part_bucket, num_buckets = map(
            int, part.folders.get("bucket", "0-of-1").split("-of-")
        )
        return any(
            bucket % num_buckets == part_bucket
            for bucket in buckets_by_table[part.folders["table"]]
        )

    return list(filter(matches_partition, parts))
