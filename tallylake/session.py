"""Spark session configuration tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs run many short, similar queries, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Page log rows can be several megabytes, too large for the default batch size of 4096.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Output tables have two directories per resource. Listing on the driver is faster than a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# Applied in local mode, where Spark runs in a single JVM and startup overhead dominates.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
)
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    "spark.sql.shuffle.partitions": "8",
}

# Compressed JSON expands severalfold when read, so this yields about 1 GB per task.
INPUT_BYTES_PER_PARTITION = 128 << 20
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    defaults = (
        SETTINGS | LOCAL_SETTINGS if (master or "").startswith("local") else SETTINGS
    )
    builder = SparkSession.builder.appName("tallylake").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the number of shuffle partitions if the input size requires it.

    Overestimating is cheap because adaptive query execution coalesces small partitions.
    """
    target_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if target_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", target_partitions)
