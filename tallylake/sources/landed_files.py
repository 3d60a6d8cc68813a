"""Readers for extracts written as plain files by an external tool."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.file_names import percent_decode

_PAGE_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
    "wholetext": True,
}
_LINE_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.ndjson"}


def _path_segment(position_from_end: int) -> Column:
    return percent_decode(
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(-position_from_end))
    )


def read_page_files(
    spark: SparkSession, root: str, loaded_at: datetime, run_id: str = ""
) -> DataFrame:
    """Read one run's page bodies at ``<root>/<tenant_id>/<resource>/<offset>.json`` as a page log.

    If a file's path lacks a numeric tenant ID or offset, the path is recorded in ``misplaced_at``.
    """
    pages = spark.read.text(root, **_PAGE_READ_OPTIONS).select(
        _path_segment(3).try_cast("bigint").alias("tenant_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(loaded_at).alias("loaded_at"),
        _path_segment(2).alias("resource"),
        F.substring_index(_path_segment(1), ".json", 1)
        .try_cast("bigint")
        .alias("page_offset"),
        F.lit(1).alias("attempt"),
        F.col("_metadata.file_modification_time").alias("requested_at"),
        F.lit(200).alias("http_status"),
        F.lit(None).cast("int").alias("elapsed_ms"),
        F.make_valid_utf8("value").alias("body"),
        F.col("_metadata.file_path").alias("misplaced_at"),
    )
    invalid_path = F.expr(
        "if(tenant_id IS NULL OR page_offset IS NULL, misplaced_at, NULL)"
    )
    return pages.withColumn("misplaced_at", invalid_path)


def _unnumbered_lines(raw_lines: DataFrame) -> DataFrame:
    """Add file metadata to lines. Those with no numeric tenant keep the full path for quarantine."""
    tenant_id = _path_segment(3).try_cast("bigint")
    relative_path = F.concat_ws("/", _path_segment(2), _path_segment(1))
    return raw_lines.select(
        tenant_id.alias("tenant_id"),
        F.when(tenant_id.isNull(), F.col("_metadata.file_path"))
        .otherwise(relative_path)
        .alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("staged_at"),
        F.make_valid_utf8("value").alias("line_text"),
    )


def read_line_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of the envelope files at ``<root>/<tenant_id>/<run>/<resource>.ndjson``.

    Large files are split across tasks, so each line has only its ``split`` offset and no line
    number. ``envelopes.number_lines`` converts these rows into staged lines.
    """
    return _unnumbered_lines(spark.read.text(root, **_LINE_READ_OPTIONS))


def stream_line_files(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of ``read_line_files``. Files must be written atomically; each path is read once."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _unnumbered_lines(reader.text(root, **_LINE_READ_OPTIONS))
