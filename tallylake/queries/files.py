"""Queries over booking attachments, inbox documents and the file store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.file_names import header_name
from tallylake.operators import attachments, downloads, store_audits
from tallylake.operators.attachments import FILE_KEY
from tallylake.plans import listings
from tallylake.plans.file_sync import (
    INVENTORY,
    read_manifest_fields,
    sync_attachments,
    sync_inbox,
)
from tallylake.queries.inputs import read_bookings, read_inbox, create_scratch_dataset
from tallylake.sources.dataset import Dataset
from tallylake.sources.tables import read_for_parsing, read_table


def _read_responses_and_store(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    responses = read_table(spark, folder, "download_responses")
    return responses, read_table(spark, folder, "stored_files")


def _build_listings_dataset(spark: SparkSession, folder: str) -> Dataset:
    dataset = create_scratch_dataset(spark)
    response_logs = (
        read_for_parsing(spark, folder, name)
        for name in ("listing_pages", "entry_file_lists")
    )
    listings.list_files_from_logs(dataset, *response_logs)
    return dataset


def file_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four file sync listings from logged API responses, preserving every field."""
    return listings.read_listed_items(_build_listings_dataset(spark, folder))


def manifest_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Run both file sync jobs from logged responses and return manifests with all file metadata."""
    output = _build_listings_dataset(spark, folder)
    inputs = _read_responses_and_store(spark, folder)
    sync_attachments(output, listings.read_listed_bookings(output), *inputs)
    sync_inbox(output, listings.read_listed_documents(output), inputs[0])

    def read_manifest_entries(job: str, key_column: str) -> DataFrame:
        manifest = read_manifest_fields(
            output, job, "tenant_id", key_column, "status", "local_path", "file_meta"
        )
        return manifest.selectExpr(
            "bigint(tenant_id) AS tenant_id",
            f"'{job}' AS job",
            f"{key_column} AS entry_key",
            "status",
            "local_path",
            "file_meta AS meta_json",
        )

    return read_manifest_entries("attachments", "file_uuid").union(
        read_manifest_entries("inbox", "item_no")
    )


def bill_attachment_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one reference per bill and file id, regardless of the id list's format."""
    return attachments.extract_bill_file_references(
        read_table(spark, folder, "purchase_bills")
    )


def manual_entry_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files attached to manual entries at entry or line level."""
    bookings = read_bookings(spark, folder)
    return attachments.extract_entry_file_references(
        bookings.entries, bookings.entry_files
    )


def attachment_sources(spark: SparkSession, folder: str) -> DataFrame:
    """List the bookings that reference each attached file, in manifest order."""
    sources = read_bookings(spark, folder).sources()
    return sources.selectExpr(
        *FILE_KEY,
        "source_no",
        "source_type",
        "coalesce(bill_id, string(manual_entry_id)) AS booking_id",
        "coalesce(document_no, reference_nr) AS booking_ref",
        "coalesce(bill_date, entry_date) AS booking_date",
        "attachment_level",
    )


def attachment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan one download per attached file, with its folder, merged metadata and sanitized name."""
    return read_bookings(spark, folder).plan()


def inbox_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inbox document's sanitized file name and whether it still needs downloading."""
    plan = downloads.plan_inbox_downloads(read_inbox(spark, folder))
    matched = downloads.match_by_name(plan, read_table(spark, folder, "stored_files"))
    to_fetch = F.isnull("stored_path").alias("to_fetch")
    return matched.select(
        "inbox_seq", *downloads.DOCUMENT_KEY, "fallback_name", to_fetch
    )


def download_names(spark: SparkSession, folder: str) -> DataFrame:
    """The safe file name in each download's Content-Disposition header."""
    file_name = header_name(F.col("content_disposition")).alias("header_name")
    return read_table(spark, folder, "download_responses").select(
        "response_seq", file_name
    )


def booking_attachments_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync attachments, skipping files already stored, and write a manifest of outcomes."""
    bookings = read_bookings(spark, folder)
    output = create_scratch_dataset(spark)
    manifest = sync_attachments(
        output, bookings, *_read_responses_and_store(spark, folder)
    )
    return manifest.select(
        *FILE_KEY, "folder", "source_count", *downloads.OUTCOME_COLUMNS
    )


def inbox_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the inbox, skipping documents already stored, and write a manifest of outcomes."""
    inbox = read_inbox(spark, folder)
    output = create_scratch_dataset(spark)
    manifest = sync_inbox(output, inbox, *_read_responses_and_store(spark, folder))
    return manifest.select(
        "inbox_seq", *downloads.DOCUMENT_KEY, *downloads.OUTCOME_COLUMNS
    )


def file_sync_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run the attachment sync twice to show the redundant downloads that prefix matching avoids."""
    bookings = read_bookings(spark, folder)
    output = create_scratch_dataset(spark)
    responses, stored_files = _read_responses_and_store(spark, folder)
    first_manifest = sync_attachments(output, bookings, responses, stored_files)
    first_inventory = output.read(INVENTORY)
    second_manifest = sync_attachments(output, bookings, responses)
    rerun = downloads.match_by_prefix(second_manifest, first_inventory).selectExpr(
        *FILE_KEY,
        "status AS second_status",
        "if(stored_path IS NULL, status, 'skipped_existing') AS prefix_status",
    )
    return first_manifest.selectExpr(*FILE_KEY, "status AS first_status").join(
        rerun, list(FILE_KEY)
    )


def manifest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize files found, their sources and download outcomes per tenant and sync job."""
    responses, stored_files = _read_responses_and_store(spark, folder)
    attachment_matches = downloads.match_by_name(
        read_bookings(spark, folder).plan(), stored_files
    )
    inbox_matches = downloads.match_by_name(
        downloads.plan_inbox_downloads(read_inbox(spark, folder)), stored_files
    )
    outcomes = downloads.resolve_attachment_outcomes(
        attachment_matches, responses
    ).unionByName(
        downloads.resolve_inbox_outcomes(inbox_matches, responses),
        allowMissingColumns=True,
    )
    return downloads.summarize_outcomes(outcomes)


def stored_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the file store against both plans for empty, renamed, misplaced and orphaned files."""
    stored_files = read_table(spark, folder, "stored_files")
    documents = downloads.plan_inbox_downloads(read_inbox(spark, folder))
    return store_audits.classify_stored_files(
        stored_files, read_bookings(spark, folder).plan(), documents
    )


def stored_size_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored files that differ from their listed size and are probably truncated or stale."""
    stored_files = read_table(spark, folder, "stored_files")
    documents = downloads.plan_inbox_downloads(read_inbox(spark, folder))
    return store_audits.find_size_mismatches(
        stored_files, read_bookings(spark, folder).plan(), documents
    )


def bookings_without_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find bills and manual entries with no attached file, to audit for missing receipts."""
    return read_bookings(spark, folder).without_files()


def unlinked_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find inbox documents that no booking references and that still need to be booked."""
    unlinked = read_bookings(spark, folder).unlinked(read_inbox(spark, folder))
    return unlinked.select(
        *downloads.DOCUMENT_KEY, "file_uuid", "name", "size_bytes", "created_at"
    )
