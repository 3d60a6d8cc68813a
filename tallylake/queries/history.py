"""Queries over stored SCD Type 2 history. Default dates match the March 2026 reports."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import history_audits, history_views, sketches
from tallylake.operators.keys import ENTITY_KEY, FEED_KEY, VERSION_KEY
from tallylake.plans import history_upkeep
from tallylake.plans.history_store import HISTORY, import_state
from tallylake.queries.inputs import (
    read_input_history,
    read_line_headers,
    read_history_for_parsing,
    create_scratch_dataset,
    read_unhashed_columns,
)
from tallylake.sources.tables import read_table

REPORTING_INSTANTS = tuple(datetime(2026, 3, day, tzinfo=UTC) for day in (8, 15, 22))


def history_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return all active versions, flagging the latest for each entity."""
    return history_views.get_active_versions(read_input_history(spark, folder))


def history_as_of(
    spark: SparkSession, folder: str, instants: Sequence[datetime] = REPORTING_INSTANTS
) -> DataFrame:
    """Return a point-in-time snapshot of every resource at each of ``instants``."""
    return history_views.as_of(read_input_history(spark, folder), instants)


def history_diff(
    spark: SparkSession,
    folder: str,
    old: datetime = REPORTING_INSTANTS[0],
    new: datetime = REPORTING_INSTANTS[-1],
) -> DataFrame:
    """Return the entities added, removed or changed between two timestamps."""
    return history_views.net_changes(read_input_history(spark, folder), old, new)


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return a change feed of inserts, updates and deletes, flagging reinserts and reverts."""
    return history_views.change_feed(read_input_history(spark, folder))


def history_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns that changed between consecutive versions, with old and new values."""
    return history_views.field_changes(read_input_history(spark, folder))


def history_daily_counts(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2026, 3, 1),
    last_day: date = date(2026, 3, 31),
) -> DataFrame:
    """Count opened, closed and active versions per resource and day."""
    return history_views.daily_counts(
        read_input_history(spark, folder), first_day, last_day
    )


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid or overlapping intervals, conflicting active versions and hash mismatches."""
    return history_audits.find_integrity_violations(
        read_history_for_parsing(spark, folder), read_unhashed_columns(spark, folder)
    )


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the run log's change counts with the versions opened and closed in history."""
    run_log = read_table(spark, folder, "resource_runs")
    return history_audits.reconcile_counts(run_log, read_input_history(spark, folder))


def incremental_miss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of actual changes an ``updated_at`` cursor would miss, per resource."""
    return history_audits.count_cursor_misses(read_history_for_parsing(spark, folder))


def volatile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count each column's changes, in total and alone, to choose columns to ignore in compaction."""
    return history_audits.profile_column_volatility(read_input_history(spark, folder))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidate keys and constant columns."""
    return sketches.estimate_column_cardinality(read_history_for_parsing(spark, folder))


def history_merge_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Merge possibly incomplete staged extracts into history without retiring missing entities."""
    dataset = create_scratch_dataset(spark)
    import_state(dataset, read_input_history(spark, folder))
    history_upkeep.merge_lines(
        dataset, read_line_headers(spark, folder), complete=False
    )
    return dataset.read(HISTORY).select(
        *ENTITY_KEY, "row_hash", "valid_from", "valid_to"
    )


def history_retention(
    spark: SparkSession, folder: str, keep_for: timedelta = timedelta(days=14)
) -> DataFrame:
    """Archive closed versions past the retention period and return each version's disposition."""
    dataset = create_scratch_dataset(spark)
    import_state(dataset, read_input_history(spark, folder))
    history_upkeep.archive_old_versions(dataset, keep_for)
    retained = dataset.read(HISTORY).selectExpr(*VERSION_KEY, "'kept' AS disposition")
    archived = dataset.read(history_upkeep.ARCHIVE)
    return retained.unionByName(
        archived.selectExpr(*VERSION_KEY, "'archived' AS disposition")
    )


def history_compaction(
    spark: SparkSession, folder: str, volatile: Sequence[str] = ("updated_at",)
) -> DataFrame:
    """Write a new history table, merging versions that differ only in volatile columns."""
    dataset = create_scratch_dataset(spark)
    history_upkeep.compact_into(
        dataset, read_history_for_parsing(spark, folder), volatile
    )
    return dataset.read(history_upkeep.COMPACTED_HISTORY).selectExpr(
        *FEED_KEY,
        "first_hash",
        "valid_from",
        "entity_id",
        "row_hash AS new_hash",
        "valid_to",
        "merged_versions",
    )


def history_rollback(
    spark: SparkSession, folder: str, since: datetime = REPORTING_INSTANTS[-1]
) -> DataFrame:
    """Write a new history table with all loads at or after ``since`` rolled back."""
    dataset = create_scratch_dataset(spark)
    history_upkeep.roll_back_into(dataset, read_input_history(spark, folder), since)
    return dataset.read(HISTORY).select(*VERSION_KEY, "entity_id", "valid_to")
