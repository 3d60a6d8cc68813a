"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.landing import read_landing
from tallylake.queries.inputs import with_landing_names
from tallylake.sources.dataset import Dataset
from tallylake.sources.scratch import scratch_path
from tallylake.sources.tables import read_table, stream_table
from tallylake.streaming import lines, pages


def _run_stream_to_completion(
    start: Callable, spark: SparkSession, folder: str, table: str, *static
) -> Dataset:
    root = scratch_path(spark)
    start(stream_table(spark, folder, table), *static, root).awaitTermination()
    return Dataset(spark, root)


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest staged lines into the landing table with exactly-once semantics."""
    dataset = _run_stream_to_completion(
        lines.start_landing, spark, folder, "staged_lines"
    )
    return (
        read_landing(dataset)
        .drop("payload")
        .withColumnRenamed("file_path", "meta_filename")
    )


def stream_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, updated and unchanged rows per extract from a stream of staged lines."""
    dataset = _run_stream_to_completion(
        lines.start_change_counts, spark, folder, "staged_lines"
    )
    return with_landing_names(lines.EXTRACT_COUNTS.read(dataset))


def stream_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged lines into SCD Type 2 history, placing late-arriving files in time order."""
    dataset = _run_stream_to_completion(
        lines.start_history_merge, spark, folder, "staged_lines"
    )
    columns = [
        "tenant_id",
        "resource",
        "entity_id",
        "valid_from",
        "valid_to",
        "row_hash",
    ]
    return with_landing_names(lines.STREAMED_HISTORY.read(dataset).select(*columns))


def stream_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each entity's latest record. Late-arriving records never overwrite newer ones."""
    dataset = _run_stream_to_completion(
        lines.start_current_entities, spark, folder, "staged_lines"
    )
    return with_landing_names(lines.CURRENT.read(dataset))


def stream_scan_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page log and track which scans are complete and which are pending."""
    catalog = read_table(spark, folder, "resource_catalog")
    dataset = _run_stream_to_completion(
        pages.start_scan_states, spark, folder, "api_pages", catalog
    )
    return pages.SCAN_STATES.read(dataset)


def stream_request_health(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor requests, errors and throttling per resource in 15-minute tumbling windows."""
    dataset = _run_stream_to_completion(
        pages.start_request_health, spark, folder, "api_pages"
    )
    return pages.REQUEST_HEALTH.read(dataset)
