"""Queries over the page log: scans, scan items, flattened rows and schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import flat_rows, scan_audits
from tallylake.operators.keys import ITEM_KEY
from tallylake.plans import wide_tables
from tallylake.plans.history_load import REJECTED_PAGES, quarantine_pages
from tallylake.queries.inputs import (
    read_pages_and_catalog,
    read_input_scans,
    create_scratch_dataset,
)
from tallylake.sources.tables import read_table

CONTACT_COLUMNS = (
    "id",
    "name_1",
    "name_2",
    "mail",
    "fax",
    "address_street",
    "address_postcode",
    "address_city",
    "address_country_id",
    "group_ids",
    "remarks",
    "updated_at",
)


def scan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Follow each scan's pagination to the end and classify it as ok, skipped or failed."""
    return read_input_scans(spark, folder).outcomes()


def page_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per item of every successful scan, numbered in scan order."""
    items = read_input_scans(spark, folder, "entity_id", "item_json").items()
    return items.select(*ITEM_KEY, "page_offset", "entity_id", "item_json")


def raw_page_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw elements of paginated lists, including those that are not JSON objects."""
    return (
        read_input_scans(spark, folder, "item_json", raw=True)
        .items()
        .select(*ITEM_KEY, "item_json")
    )


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the response that stopped each skipped or failed scan."""
    dataset = create_scratch_dataset(spark)
    quarantine_pages(dataset, *read_pages_and_catalog(spark, folder))
    return dataset.read(REJECTED_PAGES)


def truncated_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful scans that appear truncated and would wrongly expire active rows."""
    return scan_audits.find_truncated_scans(read_input_scans(spark, folder).stored())


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate IDs within each scan and report whether their records conflict."""
    items = read_input_scans(spark, folder, "entity_id", "row_hash").stored().items()
    return scan_audits.find_duplicate_ids(items)


def request_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate retries, throttling, server errors and backoff time per run and resource."""
    return scan_audits.retry_stats(read_table(spark, folder, "api_pages"))


def approx_request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate latency percentiles per resource, for tuning page limits and timeouts."""
    return scan_audits.request_latency(read_table(spark, folder, "api_pages"))


def flatten_long(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten arbitrarily nested items into long format, with one row per flattened column."""
    return flat_rows.to_long_format(
        read_input_scans(spark, folder, "json_cells").items()
    )


def flatten_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Write each resource as a wide table of strings and return the standard contact columns."""
    dataset = create_scratch_dataset(spark)
    wide_tables.load_wide_tables(dataset, *read_pages_and_catalog(spark, folder))
    return wide_tables.read_columns(dataset, "contacts", CONTACT_COLUMNS)


def typed_resource_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write each resource as a table with inferred types and describe the stored columns."""
    dataset = create_scratch_dataset(spark)
    wide_tables.load_wide_tables(
        dataset, *read_pages_and_catalog(spark, folder), typed=True
    )
    return wide_tables.describe_typed_tables(dataset)


def flatten_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find collisions where two JSON paths flatten to the same column name, losing a value."""
    return flat_rows.find_name_collisions(
        read_input_scans(spark, folder, "collisions").items()
    )


def row_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hash of each item's business columns, as stored in history and fingerprints."""
    return (
        read_input_scans(spark, folder, "row_hash")
        .items()
        .select(*ITEM_KEY, "row_hash")
    )


def lineage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flattened item with its hash, load time and run ID, as both load modes store it."""
    items = read_input_scans(spark, folder, "row_json").items()
    return items.selectExpr(
        *ITEM_KEY, "nullif(run_id, '') AS extract_run_id", "row_json"
    )


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each resource's columns, reporting populated value counts and a suggested type."""
    return flat_rows.profile_schema(
        read_input_scans(spark, folder, "column_types").stored()
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect added columns, removed columns and type changes between a resource's consecutive scans."""
    return flat_rows.detect_schema_drift(
        read_input_scans(spark, folder, "column_types").stored()
    )
