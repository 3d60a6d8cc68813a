"""Build the listings of bills, manual entries, entry files and inbox documents.

An incomplete listing would make files appear unreferenced, so each tenant's listing is published
in full or not at all. Failure reasons are recorded in ``FAILED_LISTINGS``.
"""

import logging
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators import listings
from tallylake.operators.attachments import Bookings
from tallylake.operators.catalog import api_path
from tallylake.operators.hot_keys import get_last_row_per_key, skew_join
from tallylake.operators.keys import FEED_KEY, SCAN_KEY
from tallylake.operators.scans import read_scans
from tallylake.sources.dataset import Dataset, Table
from tallylake.sources.scratch import run_concurrently, materialize, scratch_scope
from tallylake.sources.service import Service, fetch
from tallylake.sources.tables import CATALOG

logger = logging.getLogger(__name__)

# Listing names and their output tables. The first three are also catalog resources.
BILLS = "bills"
ENTRIES = "manual_entries"
DOCUMENTS = "files"
ENTRY_FILES = "entry_files"
TABLES = {
    BILLS: "purchase_bills",
    ENTRIES: "manual_entries",
    DOCUMENTS: "inbox_files",
    ENTRY_FILES: "entry_files",
}
# Page sizes requested by the file jobs.
PAGE_LIMITS = {BILLS: 500, ENTRIES: 2000, DOCUMENTS: 2000}

FAILED_LISTINGS = Table(
    "failed_listings", "tenant_id bigint, listing string, reason string"
)

# Takes file list requests and returns their responses, with attempt, http_status and body columns.
FileListFetcher = Callable[[DataFrame], DataFrame]


def _read_latest_scans(
    pages: DataFrame, catalog: DataFrame, *resources: str, raw: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the items from each feed's latest successful scan, and the feeds that failed."""
    field = "item_json" if raw else "payload"
    resource_pages = pages.filter(F.col("resource").isin(*resources))
    scans = read_scans(resource_pages, catalog, field, raw=raw).stored()
    outcomes = scans.endings().selectExpr(*SCAN_KEY, "ending", "status = 'ok' AS is_ok")
    latest_scans = get_last_row_per_key(outcomes, FEED_KEY, ["is_ok", "loaded_at"])
    items = scans.items(of=latest_scans.select(*SCAN_KEY)).selectExpr(
        *FEED_KEY, "item_no", f"{field} AS item_json"
    )
    items = materialize(items)
    invalid_items = items.filter(~F.col("item_json").startswith("{")).selectExpr(
        *FEED_KEY, "'bad_item'"
    )
    failures = materialize(
        latest_scans.filter("NOT is_ok")
        .select(*FEED_KEY, "ending")
        .union(invalid_items.distinct())
    )
    return skew_join(items, failures, FEED_KEY, "left_anti"), failures


def build_listings(
    dataset: Dataset,
    pages: DataFrame,
    catalog: DataFrame,
    fetch_file_lists: FileListFetcher,
) -> None:
    """Rebuild the four listings used by the file jobs from each tenant's latest successful scans.

    Bills and documents are flattened. Pages do not include the files of manual entries, so these
    are fetched separately, once per entry and line.
    """
    with scratch_scope(dataset.spark):
        (flat_items, flat_failures), (nested_items, nested_failures) = run_concurrently(
            dataset.spark,
            lambda: _read_latest_scans(pages, catalog, BILLS, DOCUMENTS, raw=False),
            lambda: _read_latest_scans(pages, catalog, ENTRIES, raw=True),
        )
        entries = materialize(
            listings.entry_listing(listings.with_sequence(nested_items))
        )
        requests = listings.build_file_list_requests(entries)
        responses = materialize(
            listings.with_latest_responses(requests, fetch_file_lists(requests))
        )
        reason = F.min_by(F.expr("problem || ' at ' || request_path"), "place")
        fetch_failures = (
            responses.filter("problem IS NOT NULL")
            .groupBy("tenant_id")
            .agg(F.lit(ENTRY_FILES), reason)
        )
        files = listings.explode_response_files(
            skew_join(responses, fetch_failures, ["tenant_id"], "left_anti")
        )

        bills, documents = (
            flat_items.filter(F.col("resource") == name) for name in (BILLS, DOCUMENTS)
        )
        listings_by_name = {
            BILLS: listings.bill_listing(listings.with_sequence(bills)),
            ENTRIES: entries,
            DOCUMENTS: listings.inbox_listing(listings.with_sequence(documents)),
            ENTRY_FILES: listings.entry_file_listing(listings.with_sequence(files)),
        }
        failures = flat_failures.union(nested_failures).union(fetch_failures)
        dataset.commit(
            *(
                dataset.replacement(Table(TABLES[name], rows.schema), rows)
                for name, rows in listings_by_name.items()
            ),
            dataset.replacement(
                FAILED_LISTINGS, failures.toDF(*FAILED_LISTINGS.struct.names)
            ),
            dataset.replacement(CATALOG, catalog),
        )
    for listing, tenant_count in (
        dataset.read(FAILED_LISTINGS).groupBy("listing").count().collect()
    ):
        logger.warning(
            "%s could not be listed for %d tenants; see %s",
            listing,
            tenant_count,
            FAILED_LISTINGS.name,
        )


def list_files(
    dataset: Dataset,
    pages: DataFrame,
    catalog: DataFrame,
    service: Service,
    connections: int = 8,
) -> None:
    """Run ``build_listings`` on a page log, fetching manual entry file lists from the service."""
    path = listings.file_list_path(api_path(catalog, ENTRIES), encoded=True)

    def fetch_file_lists(requests: DataFrame) -> DataFrame:
        unique_requests = requests.groupBy(*listings.FILE_LIST_REQUEST_KEY).agg(
            F.min(path).alias("path")
        )
        attempts = fetch(
            unique_requests, service, listings.FILE_LIST_REQUEST_KEY, connections
        )
        return materialize(
            attempts.withColumn(
                "body", F.make_valid_utf8(attempts.content.cast("string"))
            )
        )

    build_listings(dataset, pages, catalog, fetch_file_lists)


def list_files_from_logs(
    dataset: Dataset, listing_pages: DataFrame, file_lists: DataFrame
) -> None:
    """Run ``build_listings`` on the responses logged by one run of the file jobs."""
    resources = list(PAGE_LIMITS)
    limits = pa.array(PAGE_LIMITS.values(), pa.int32())
    catalog = pa.table(
        {"resource": resources, "api_path": resources, "page_limit": limits}
    )
    pages = listing_pages.selectExpr(
        "* EXCEPT (listing)",
        "listing AS resource",
        "'' AS run_id",
        "timestamp_micros(0) AS loaded_at",
        "timestamp(NULL) AS requested_at",
        "int(NULL) AS elapsed_ms",
    )
    build_listings(
        dataset, pages, dataset.spark.createDataFrame(catalog), lambda _: file_lists
    )


def read_listed_items(dataset: Dataset) -> DataFrame:
    """Read the items of all four listings, with their full JSON and sequence numbers."""

    def read_items(listing: str) -> DataFrame:
        path_expr = (
            "request_path" if listing == ENTRY_FILES else "string(NULL) AS request_path"
        )
        rows = dataset.read(TABLES[listing])
        return rows.selectExpr(
            "tenant_id", f"'{listing}' AS listing", "item_no", path_expr, "item_json"
        )

    return reduce(DataFrame.union, map(read_items, TABLES))


def read_listed_bookings(dataset: Dataset) -> Bookings:
    """Read the bookings of tenants whose bill, entry and entry file listings are all complete."""
    failures = dataset.read(FAILED_LISTINGS).filter(F.col("listing") != DOCUMENTS)
    bills, entries, files = (
        skew_join(dataset.read(TABLES[name]), failures, ["tenant_id"], "left_anti")
        for name in (BILLS, ENTRIES, ENTRY_FILES)
    )
    return Bookings(bills, entries, files.filter("NOT is_repeat"))


def read_listed_documents(dataset: Dataset) -> DataFrame:
    return dataset.read(TABLES[DOCUMENTS])
