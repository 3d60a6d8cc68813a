"""Extract every page of each tenant's resources from the service into a page log."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.catalog import explode_by_resource, filter_to_catalog
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.keys import REQUEST_KEY, RUN_KEY, SCAN_KEY
from tallylake.operators.scans import decode_responses, scan_states
from tallylake.sources.dataset import Dataset, Table, Write
from tallylake.sources.scratch import materialize_with_metrics, scratch_scope
from tallylake.sources.service import Service, fetch
from tallylake.sources.tables import CATALOG, SCHEMAS

PAGE_LOG = Table("api_pages", SCHEMAS["api_pages"])
MISPLACED_PAGES = Table(
    "misplaced_page_files", "misplaced_at string, loaded_at timestamp, body string"
)


def import_pages(dataset: Dataset, pages: DataFrame, catalog: DataFrame) -> None:
    """Append page files not already in ``PAGE_LOG``, and quarantine misplaced ones."""
    misplaced = pages.filter("misplaced_at IS NOT NULL")
    dataset.commit(
        dataset.addition(PAGE_LOG, pages.filter("misplaced_at IS NULL"), REQUEST_KEY),
        dataset.addition(MISPLACED_PAGES, misplaced, ["misplaced_at", "loaded_at"]),
        dataset.replacement(CATALOG, catalog),
    )


def _fetch_pages(
    scans: DataFrame, page_range: range, service: Service, connections: int
) -> DataFrame:
    """Fetch a range of pages for each scan, returning one row per attempt.

    Offsets and attempt numbers continue from the scan's ``stop_offset`` and ``attempts``.
    """
    path = F.format_string(
        "%s?limit=%d&offset=%d", "api_path", "page_limit", "page_offset"
    )
    requests = (
        scans.withColumn(
            "page_no", F.expr(f"explode(sequence({page_range[0]}L, {page_range[-1]}L))")
        )
        .withColumn("page_offset", F.expr("stop_offset + page_no * page_limit"))
        .withColumn("path", path)
    )
    responses = fetch(
        requests, service, [*SCAN_KEY, "run_id", "page_offset", "attempts"], connections
    )
    body = F.make_valid_utf8(F.col("content").cast("string"))
    return responses.withColumns(
        {"body": body, "attempt": F.expr("attempts + attempt")}
    )


def _get_unfinished_scans(
    dataset: Dataset, runs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the new, interrupted or failed scans of ``runs``, with their resume offsets."""
    min_loaded_at = F.timestamp_micros(
        F.lit(runs.select(F.min(F.unix_micros("loaded_at"))).first()[0] or 0)
    )
    recent_pages = dataset.read(PAGE_LOG).filter(F.col("loaded_at") >= min_loaded_at)
    pages = skew_join(recent_pages, runs, RUN_KEY, "left_semi")
    attempts = pages.groupBy(*SCAN_KEY).agg(F.max("attempt").alias("attempts"))
    progress = scan_states(decode_responses(pages, catalog)).join(
        attempts, list(SCAN_KEY)
    )
    return (
        filter_to_catalog(explode_by_resource(runs, catalog), catalog)
        .join(progress, list(SCAN_KEY), "left")
        .filter("state IS NULL OR state IN ('waiting', 'failed')")
        .fillna(0, ["stop_offset", "attempts"])
    )


def extract_pages(
    dataset: Dataset,
    runs: DataFrame,
    catalog: DataFrame,
    service: Service,
    connections: int = 8,
) -> None:
    """Scan each catalog resource for ``runs`` (tenant_id, loaded_at, run_id) into ``PAGE_LOG``.

    A collection's length is unknown until a partial page is returned. Instead of using one task per
    scan, pages are fetched in batches of 1, 2, 4, ... per unfinished scan, spread over all tasks.
    At most half of a scan's requests are wasted past its end, and readers of the log ignore them.

    Each batch is committed immediately. A rerun resumes failed or interrupted scans from the page
    where they stopped.
    """
    with scratch_scope(dataset.spark):
        unfinished = _get_unfinished_scans(dataset, runs, catalog)
        for batch_size in (2**batch_no for batch_no in count()):
            unfinished, metrics = materialize_with_metrics(
                unfinished, scans=F.count("*")
            )
            if not metrics["scans"]:
                return
            responses = _fetch_pages(
                unfinished,
                range(batch_size - 1, 2 * batch_size - 1),
                service,
                connections,
            )
            dataset.commit(
                Write(PAGE_LOG, responses), dataset.replacement(CATALOG, catalog)
            )
            pages = dataset.read(
                PAGE_LOG, dataset.parts_since(PAGE_LOG, dataset.version - 1)
            )
            full_page_counts = (
                decode_responses(pages, catalog)
                .filter("ending IS NULL")
                .groupBy(*SCAN_KEY)
                .count()
            )
            continuing_scans = full_page_counts.filter(F.col("count") == batch_size)
            unfinished = unfinished.join(continuing_scans, list(SCAN_KEY), "left_semi")
