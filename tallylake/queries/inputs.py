"""Input readers shared by the query modules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.attachments import Bookings
from tallylake.operators.envelopes import (
    LineHeaders,
    select_entity_lines,
    prefilter_by_keyword,
    unwrap_lines,
)
from tallylake.operators.scans import Scans, read_scans
from tallylake.plans.history_store import get_unhashed_columns
from tallylake.plans.landing import LANDING_LINES, land_lines, read_landing
from tallylake.plans.listings import (
    FAILED_LISTINGS,
    read_listed_bookings,
    read_listed_documents,
)
from tallylake.sources.dataset import Dataset
from tallylake.sources.scratch import scratch_path
from tallylake.sources.tables import read_for_parsing, read_table


def create_scratch_dataset(spark: SparkSession) -> Dataset:
    return Dataset(spark, scratch_path(spark))


def read_pages_and_catalog(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    pages = read_for_parsing(spark, folder, "api_pages")
    return pages, read_table(spark, folder, "resource_catalog")


def read_input_scans(
    spark: SparkSession, folder: str, *fields: str, **options
) -> Scans:
    return read_scans(*read_pages_and_catalog(spark, folder), *fields, **options)


def read_input_lines(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return unwrap_lines(read_for_parsing(spark, folder, "staged_lines"), *fields)


def _try_read_landing(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the already parsed landing lines, or None if ``folder`` has no landing table."""
    dataset = Dataset(spark, str(folder))
    return read_landing(dataset) if LANDING_LINES.name in dataset.tables() else None


def get_or_create_landing_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Open ``folder`` if it has a landing table, else load its staged lines into a scratch dataset."""
    dataset = Dataset(spark, str(folder))
    if LANDING_LINES.name not in dataset.tables():
        dataset = create_scratch_dataset(spark)
        land_lines(dataset, read_table(spark, folder, "staged_lines"))
    return dataset


def read_entity_lines(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    landed = _try_read_landing(spark, folder)
    return select_entity_lines(
        read_input_lines(spark, folder, *fields) if landed is None else landed
    )


def read_line_headers(spark: SparkSession, folder: str) -> LineHeaders:
    if (landed := _try_read_landing(spark, folder)) is not None:
        return LineHeaders.of_landed(landed)
    return LineHeaders.of_staged(read_table(spark, folder, "staged_lines"))


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read candidate invoice entity lines with their payloads. May include other resources."""
    if (landed := _try_read_landing(spark, folder)) is not None:
        return select_entity_lines(landed)
    staged = prefilter_by_keyword(
        read_for_parsing(spark, folder, "staged_lines"), "invoices"
    )
    return select_entity_lines(unwrap_lines(staged, "payload_json"))


def read_input_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entity_history")


def read_history_for_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history table for queries that parse most of its payloads."""
    return read_for_parsing(spark, folder, "entity_history")


def read_unhashed_columns(spark: SparkSession, folder: str) -> Sequence[str]:
    return get_unhashed_columns(Dataset(spark, str(folder)))


def _try_open_listings(spark: SparkSession, folder: str) -> Dataset | None:
    """Open ``folder`` if it is a listings dataset, else return None. Listings keep all API fields."""
    dataset = Dataset(spark, str(folder))
    return dataset if FAILED_LISTINGS.name in dataset.tables() else None


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    if listings := _try_open_listings(spark, folder):
        return read_listed_documents(listings)
    return read_table(spark, folder, "inbox_files")


def read_bookings(spark: SparkSession, folder: str) -> Bookings:
    if listings := _try_open_listings(spark, folder):
        return read_listed_bookings(listings)
    tables = ("purchase_bills", "manual_entries", "entry_files")
    return Bookings(*(read_table(spark, folder, table) for table in tables))


def with_landing_names(df: DataFrame) -> DataFrame:
    """Rename the ``resource`` and ``payload`` columns to match the landing table."""
    return df.withColumnsRenamed(
        {"resource": "resource_name", "payload": "payload_json"}
    )
