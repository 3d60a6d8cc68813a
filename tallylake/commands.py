"""CLI command handlers. Each docstring is used as the command's help text."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators import downloads
from tallylake.operators.catalog import api_path
from tallylake.operators.history_audits import preview_load
from tallylake.operators.keys import VERSION_KEY
from tallylake.plans import extraction, file_sync, history_upkeep, listings
from tallylake.plans.file_download import mirror_files
from tallylake.plans.history_store import HISTORY, get_unhashed_columns
from tallylake.plans.incremental_load import load_incrementally
from tallylake.plans.landing import land_lines
from tallylake.plans.load import LoadSettings, following, run_export, run_load
from tallylake.plans.wide_tables import load_wide_tables
from tallylake.queries.index import get_named_queries
from tallylake.queries.inputs import (
    read_bookings,
    read_inbox,
    read_pages_and_catalog,
    read_input_scans,
)
from tallylake.sources.dataset import Dataset
from tallylake.sources.file_store import list_store
from tallylake.sources.landed_files import read_page_files, stream_line_files
from tallylake.sources.service import HttpService, Service, TokenFiles
from tallylake.sources.standard_catalog import standard_catalog
from tallylake.sources.tables import find_table, read_table, stream_table
from tallylake.streaming import lines, pages

# Streaming job name -> (start function, streaming source table, *static tables).
STREAMS = {
    "landing": (lines.start_landing, "staged_lines"),
    "current": (lines.start_current_entities, "staged_lines"),
    "counts": (lines.start_change_counts, "staged_lines"),
    "history": (lines.start_history_merge, "staged_lines"),
    "scans": (pages.start_scan_states, "api_pages", "resource_catalog"),
    "health": (pages.start_request_health, "api_pages"),
}
# Output tables of the streaming jobs. Each is stored as a log and merged on read.
STREAMED_TABLES = {
    log.name: log
    for log in (
        lines.CURRENT,
        lines.EXTRACT_COUNTS,
        lines.STREAMED_HISTORY,
        pages.SCAN_STATES,
        pages.REQUEST_HEALTH,
    )
}
MATCH_STRATEGIES = {
    "name": downloads.match_by_name,
    "prefix": downloads.match_by_prefix,
}


def _create_service(args: Namespace) -> Service:
    return HttpService(args.url, TokenFiles(args.tokens))


def _load_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.catalog:
        return read_table(spark, args.catalog, "resource_catalog")
    return standard_catalog(spark)


def _load_stored_files(
    spark: SparkSession, output: Dataset, args: Namespace
) -> DataFrame | None:
    if args.store:
        return list_store(spark, args.store)
    if file_sync.INVENTORY.name in output.tables():
        return output.read(file_sync.INVENTORY)
    return find_table(spark, args.source, "stored_files")


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Fetch all pages of every tenant's resources from the service into a page log."""
    tenants = spark.read.csv(
        args.tenants, "tenant_id bigint", mode="FAILFAST"
    ).distinct()
    runs = tenants.withColumns(
        {"loaded_at": F.lit(args.loaded_at), "run_id": F.lit(args.run_id)}
    )
    output = Dataset(spark, args.output)
    extraction.extract_pages(
        output,
        runs,
        _load_catalog(spark, args),
        _create_service(args),
        args.connections,
    )


def import_pages(spark: SparkSession, args: Namespace) -> None:
    """Import one run's page files, written by another tool, into a page log."""
    page_bodies = read_page_files(spark, args.files, args.loaded_at, args.run_id)
    extraction.import_pages(
        Dataset(spark, args.output), page_bodies, _load_catalog(spark, args)
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load logged pages into history, or into the landing table via a staging area."""
    settings = LoadSettings(
        args.source,
        args.warehouse,
        args.dataset,
        mode=args.mode,
        stage=args.stage,
        since=args.since,
        wide_history=args.wide_history,
    )
    run_load(spark, settings)


def preview(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a load of logged pages and show the versions it would open and close."""
    dataset = Dataset(spark, args.dataset)
    scans = read_input_scans(
        spark, args.source, "row_hash", ignoring=get_unhashed_columns(dataset)
    )
    _save_or_show(preview_load(dataset.read(HISTORY), scans.stored()), args)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export scans to a staging area as JSON envelopes, skipping those already staged."""
    run_export(spark, args.source, args.output, args.since, args.again)


def widen(spark: SparkSession, args: Namespace) -> None:
    """Append logged items to one wide table per resource."""
    output = Dataset(spark, args.output)
    with following(output, "typed" if args.typed else "widen", args.source) as page_log:
        load_wide_tables(output, *page_log, typed=args.typed)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the items newer than each resource's updated_at cursor."""
    output = Dataset(spark, args.output)
    with following(output, "upsert", args.source) as page_log:
        load_incrementally(output, *page_log)


def land(spark: SparkSession, args: Namespace) -> None:
    """Append staged lines to the landing table."""
    land_lines(
        Dataset(spark, args.output), read_table(spark, args.source, "staged_lines")
    )


def land_files(spark: SparkSession, args: Namespace) -> None:
    """Append new envelope files from a folder to the landing table."""
    stream_df = stream_line_files(spark, args.stage, args.files_per_batch)
    lines.start_file_landing(stream_df, args.output, args.every).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    start_job, source_table, *static_table_names = STREAMS[args.job]
    static_dfs = [read_table(spark, args.source, name) for name in static_table_names]
    stream_df = stream_table(spark, args.source, source_table, args.files_per_batch)
    start_job(stream_df, *static_dfs, args.output, args.every).awaitTermination()


def list_files(spark: SparkSession, args: Namespace) -> None:
    """Build the listings for the file jobs from a page log and the service."""
    output = Dataset(spark, args.output)
    page_log = read_pages_and_catalog(spark, args.source)
    listings.list_files(output, *page_log, _create_service(args), args.connections)


def download(spark: SparkSession, args: Namespace) -> None:
    """Download attachments and inbox documents missing from the store, and write the manifests."""
    mirror_files(
        Dataset(spark, args.output),
        read_bookings(spark, args.source),
        read_inbox(spark, args.source),
        _create_service(args),
        args.store,
        api_path(
            read_table(spark, args.source, "resource_catalog"), listings.DOCUMENTS
        ),
        MATCH_STRATEGIES[args.match],
        args.connections,
    )


def attachments(spark: SparkSession, args: Namespace) -> None:
    """Write the attachment manifest for bills and manual entries from logged downloads."""
    output = Dataset(spark, args.output)
    bookings = read_bookings(spark, args.source)
    responses = read_table(spark, args.source, "download_responses")
    stored_files = _load_stored_files(spark, output, args)
    file_sync.sync_attachments(
        output, bookings, responses, stored_files, MATCH_STRATEGIES[args.match]
    )


def inbox(spark: SparkSession, args: Namespace) -> None:
    """Write the inbox document manifest from logged downloads."""
    output = Dataset(spark, args.output)
    listing = read_inbox(spark, args.source)
    responses = read_table(spark, args.source, "download_responses")
    file_sync.sync_inbox(
        output, listing, responses, _load_stored_files(spark, output, args)
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the records landed since the last merge into a dataset's history."""
    history_upkeep.merge_landing(
        Dataset(spark, args.dataset), complete=not args.partial
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move closed versions past the retention period to a dataset's archive."""
    retention = timedelta(days=args.keep_days)
    history_upkeep.archive_old_versions(Dataset(spark, args.dataset), retention)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy history to a new dataset, merging versions that differ only in volatile columns."""
    dataset = Dataset(spark, args.dataset)
    volatile_cols = [*get_unhashed_columns(dataset), *args.volatile]
    history_upkeep.compact_into(
        Dataset(spark, args.output), dataset.read(HISTORY), volatile_cols
    )


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Copy history to a new dataset, rolling back all loads at or after a given time."""
    dataset = Dataset(spark, args.dataset)
    versions = dataset.read(HISTORY.name).select(*HISTORY.struct.names)
    archived = dataset.read(history_upkeep.ARCHIVE).join(
        versions, list(VERSION_KEY), "left_anti"
    )
    output = Dataset(spark, args.output)
    history = versions.unionByName(archived)
    history_upkeep.roll_back_into(
        output, history, args.since, get_unhashed_columns(dataset)
    )


def rebuild_fingerprints(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a dataset's fingerprints from the active versions in its history."""
    dataset = Dataset(spark, args.dataset)
    history_upkeep.rebuild_fingerprints(dataset, dataset.read(HISTORY.name))


def unused(spark: SparkSession, args: Namespace) -> None:
    """Print the dataset folders that no table references any more. Nothing is deleted."""
    for path in Dataset(spark, args.dataset).unused_folders():
        print(path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over the input tables."""
    _save_or_show(get_named_queries()[args.name](spark, args.source), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show or save a table from a dataset."""
    dataset = Dataset(spark, args.dataset)
    log = STREAMED_TABLES.get(args.table)
    _save_or_show(log.read(dataset) if log else dataset.read(args.table), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against a dataset's tables."""
    dataset = Dataset(spark, args.dataset)
    dataset.create_views()
    for name, log in STREAMED_TABLES.items():
        if dataset.parts(log.table):
            log.read(dataset).createOrReplaceTempView(name)
    _save_or_show(spark.sql(args.statement), args)
