"""Queries over staged lines and the landing table."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import landing_audits, landing_views, sketches
from tallylake.operators.keys import ENTITY_KEY, VERSION_KEY
from tallylake.plans import landing
from tallylake.plans.history_store import HISTORY
from tallylake.plans.history_upkeep import merge_landing
from tallylake.queries.inputs import (
    read_entity_lines,
    read_invoice_lines,
    get_or_create_landing_dataset,
    read_line_headers,
    read_input_lines,
    create_scratch_dataset,
    with_landing_names,
)
from tallylake.sources.tables import read_for_parsing, read_table


def landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged lines into the append-only landing table."""
    dataset = create_scratch_dataset(spark)
    landing.land_lines(dataset, read_table(spark, folder, "staged_lines"))
    landed = landing.read_landing(dataset).drop("payload")
    return landed.withColumnRenamed("file_path", "meta_filename")


def landing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid staged lines with their source location and rejection reason."""
    dataset = create_scratch_dataset(spark)
    landing.quarantine_lines(dataset, read_for_parsing(spark, folder, "staged_lines"))
    return dataset.read(landing.REJECTED_LINES)


def landing_hash_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find landed lines whose hash is missing or does not match their business columns."""
    return landing_audits.find_invalid_hashes(
        read_input_lines(spark, folder, "computed_hash")
    )


def landing_file_log(spark: SparkSession, folder: str) -> DataFrame:
    """Report loaded, rejected and duplicate line counts and arrival delay per staged file."""
    return landing_audits.build_file_log(read_input_lines(spark, folder))


def envelope_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count landed lines per run and resource, including resources missing from a run."""
    catalog = read_table(spark, folder, "resource_catalog")
    return landing_audits.run_completeness(read_input_lines(spark, folder), catalog)


def landing_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's latest landed line and whether it appears in the latest extract."""
    current = landing_views.get_current_entities(read_line_headers(spark, folder))
    columns = [
        "loaded_at",
        "extract_run_id",
        "row_hash",
        "first_loaded_at",
        "in_latest_extract",
    ]
    return with_landing_names(current.select(*ENTITY_KEY, *columns, "payload"))


def landing_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 history from all landed extracts, treating each as a full snapshot."""
    dataset = create_scratch_dataset(spark)
    merge_landing(dataset, get_or_create_landing_dataset(spark, folder), complete=True)
    versions = dataset.read(HISTORY).select(
        *VERSION_KEY, "valid_to", "entity_id", "extract_run_id"
    )
    return with_landing_names(versions)


def landing_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deduplicated landing table, dropping lines where an entity's content is unchanged."""
    dataset = create_scratch_dataset(spark)
    landing.write_changed_lines(dataset, read_line_headers(spark, folder))
    return with_landing_names(
        dataset.read(landing.CHANGED_LINES).drop("extract_run_id", "payload")
    )


def landing_invoices_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each landed invoice as typed columns."""
    return landing_views.typed_invoices(read_invoice_lines(spark, folder))


def landing_invoice_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flattened positions (line items) of each landed invoice as a child table."""
    return landing_views.invoice_positions(read_invoice_lines(spark, folder))


def approx_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and total entity and version counts to size the resulting history table."""
    return with_landing_names(
        sketches.estimate_entity_counts(read_entity_lines(spark, folder))
    )
