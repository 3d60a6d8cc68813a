"""Input table schemas, with batch and streaming readers.

A source directory stores each table as ``<name>.parquet``. It may also be a dataset containing
tables with these names, so one job's output can be the next job's input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.dataset import Dataset, Table
from tallylake.sources.file_system import Folder

SCHEMAS = {
    "resource_catalog": "resource string, api_path string, page_limit int",
    "api_pages": """
        tenant_id bigint, run_id string, loaded_at timestamp, resource string, page_offset bigint,
        attempt int, requested_at timestamp, http_status int, elapsed_ms int, body string""",
    "staged_lines": """
        tenant_id bigint, file_path string, line_no bigint, staged_at timestamp,
        line_text string""",
    "entity_history": """
        tenant_id bigint, resource string, entity_id string, row_hash string, payload string,
        extract_run_id string, valid_from timestamp, valid_to timestamp""",
    "fingerprint_files": "tenant_id bigint, resource string, content string",
    "resource_runs": """
        tenant_id bigint, run_id string, loaded_at timestamp, resource string, status string,
        extracted_rows bigint, rows_new bigint, rows_updated bigint, rows_unchanged bigint,
        rows_without_id bigint, error string, started_at timestamp, finished_at timestamp""",
    "purchase_bills": """
        bill_seq bigint, tenant_id bigint, bill_id string, document_no string, title string,
        status string, bill_date string, vendor string, attachment_ids string""",
    "manual_entries": """
        entry_seq bigint, tenant_id bigint, manual_entry_id bigint, reference_nr string,
        entry_date string, booking_type string,
        entries array<struct<id string, description string, amount string>>""",
    "entry_files": """
        file_seq bigint, tenant_id bigint, manual_entry_id bigint, entry_id string,
        file_uuid string, name string, extension string, mime_type string, size_bytes bigint""",
    "inbox_files": """
        inbox_seq bigint, tenant_id bigint, file_id bigint, file_uuid string, name string,
        extension string, mime_type string, size_bytes bigint, created_at timestamp""",
    "download_responses": """
        response_seq bigint, tenant_id bigint, file_uuid string, file_id bigint, http_status int,
        content_disposition string, body_bytes bigint, error string""",
    "stored_files": "tenant_id bigint, file_path string, size_bytes bigint, modified_at timestamp",
    "listing_pages": """
        tenant_id bigint, listing string, page_offset bigint, attempt int, http_status int,
        body string""",
    "entry_file_lists": """
        tenant_id bigint, request_path string, attempt int, http_status int, body string""",
}
# Manually entered contacts may be stored separately from ingested ones.
SCHEMAS["contact_history"] = SCHEMAS["entity_history"]

# Jobs store the catalog they used alongside their output, for downstream jobs and reports.
CATALOG = Table("resource_catalog", SCHEMAS["resource_catalog"])


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which is either a Parquet file or a directory of Parquet files."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def _is_plain_table(spark: SparkSession, folder: str, name: str) -> bool:
    return Folder(spark, table_path(folder, name)).exists()


def find_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read an input table with its declared schema, or return None if it does not exist."""
    if _is_plain_table(spark, folder, name):
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    dataset = Dataset(spark, str(folder))
    return (
        dataset.read(Table(name, SCHEMAS[name])) if name in dataset.tables() else None
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a required input table with its declared schema."""
    df = find_table(spark, folder, name)
    if df is None:
        raise ValueError(f"{folder} lacks the table {name}")
    return df


def repartition_small_scan(df: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Repartition a scan with too few splits across all cores. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_partitions = df.rdd.getNumPartitions() >= num_cores * splits_per_core
    return df if has_enough_partitions else df.repartition(num_cores)


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for parallel JSON parsing, which costs far more than its file size suggests."""
    # Page sizes are so skewed that one split per core would leave most cores idle.
    return repartition_small_scan(
        read_table(spark, folder, name), 2 if name == "api_pages" else 1
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream with its declared schema."""
    if not _is_plain_table(spark, folder, name):
        raise ValueError(f"{folder} lacks the table {name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Use a glob so that the path can match either a single file or a directory.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
