"""Download planned files that are missing from the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.file_names import percent_encode
from tallylake.operators import downloads
from tallylake.operators.attachments import Bookings
from tallylake.plans.file_sync import sync_attachments, sync_inbox
from tallylake.sources.dataset import Dataset, Table
from tallylake.sources.file_store import list_store, try_write_file
from tallylake.sources.file_system import Folder
from tallylake.sources.scratch import scratch_scope
from tallylake.sources.service import Service, fetch
from tallylake.sources.tables import SCHEMAS

DOWNLOAD_LOG = Table(
    "download_responses", f"{SCHEMAS['download_responses']}, local_path string"
)

_TARGET_COLUMNS = ("tenant_id", "file_uuid", "file_id", "folder", "fallback_name")


def find_missing_files(
    bookings: Bookings,
    inbox: DataFrame,
    store: DataFrame,
    match: downloads.MatchStrategy = downloads.match_by_name,
) -> DataFrame:
    """Return the attachments and inbox documents missing from the store, deduplicated by path."""
    attachments = match(bookings.plan(), store)
    documents = downloads.match_by_name(
        downloads.plan_inbox_downloads(inbox).drop("file_uuid"), store
    )
    planned = attachments.unionByName(documents, allowMissingColumns=True)
    return planned.filter("stored_path IS NULL").select(*_TARGET_COLUMNS).distinct()


def download_files(
    dataset: Dataset,
    missing_files: DataFrame,
    service: Service,
    store_root: str,
    files_path: str = "files",
    connections: int = 8,
) -> None:
    """Download ``missing_files`` to the store and overwrite ``DOWNLOAD_LOG`` with all attempts.

    ``missing_files`` comes from ``find_missing_files``. All executors must be able to write to
    ``store_root`` through PyArrow. Each body is fetched and stored within one task, and is never
    shuffled. A file that cannot be fetched or stored is logged as a failure without blocking the
    others. The log is the input to the manifest jobs.
    """
    encoded_id = percent_encode(
        F.coalesce("file_uuid", F.col("file_id").cast("string"))
    )
    path = F.concat_ws("/", F.lit(files_path), encoded_id, F.lit("download"))
    responses = fetch(
        missing_files.withColumn("path", path), service, _TARGET_COLUMNS, connections
    )
    target_path = F.when(
        F.isnull("file_id"),
        downloads.build_download_path("file_uuid", downloads.attachment_prefix()),
    ).otherwise(downloads.build_download_path("file_id", downloads.document_prefix()))
    with_target = responses.withColumn(
        "target", F.when(F.col("http_status") < 400, target_path)
    )
    store_uri = Folder(dataset.spark, store_root).uri()
    write_error = try_write_file(
        store_uri, F.col("tenant_id"), F.col("target"), F.col("content")
    )
    log = with_target.withColumn("not_stored", write_error).selectExpr(
        "monotonically_increasing_id() AS response_seq",
        "tenant_id",
        "file_uuid",
        "file_id",
        "if(not_stored IS NULL, http_status, NULL) AS http_status",
        "content_disposition",
        "bigint(length(content)) AS body_bytes",
        "coalesce(not_stored, error) AS error",
        "if(not_stored IS NULL, target, NULL) AS local_path",
    )
    dataset.commit(dataset.replacement(DOWNLOAD_LOG, log))


def mirror_files(
    output: Dataset,
    bookings: Bookings,
    inbox: DataFrame,
    service: Service,
    store_root: str,
    files_path: str = "files",
    match: downloads.MatchStrategy = downloads.match_by_name,
    connections: int = 8,
) -> None:
    """Run both file jobs end to end: download missing files, then write the manifests."""
    with scratch_scope(output.spark):
        existing_files = list_store(output.spark, store_root)
        missing_files = find_missing_files(bookings, inbox, existing_files, match)
        download_files(
            output, missing_files, service, store_root, files_path, connections
        )
        responses = output.read(DOWNLOAD_LOG)
        sync_attachments(output, bookings, responses, existing_files, match)
        sync_inbox(output, inbox, responses)
