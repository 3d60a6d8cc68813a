"""Load and change detection queries over the API page log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.json_values import LINEAGE_COLUMNS
from tallylake.operators import changes
from tallylake.operators.history_audits import column_evolution, preview_load
from tallylake.operators.keys import FEED_KEY, ITEM_KEY, VERSION_KEY
from tallylake.operators.snapshots import build_snapshot_sequence
from tallylake.plans.history_load import (
    RUN_LOG,
    commit_history,
    load_history,
    track_changes,
)
from tallylake.plans.history_store import FINGERPRINTS, HISTORY, import_state
from tallylake.plans.history_upkeep import rebuild_fingerprints
from tallylake.plans.incremental_load import ENTITIES, load_incrementally
from tallylake.plans.landing import read_landing
from tallylake.plans.load import LoadSettings, run_export, run_load
from tallylake.plans.run_archive import read_archived_scans
from tallylake.plans.staging import EXPORTS
from tallylake.plans.wide_tables import HISTORY_TABLES, publish_wide_history
from tallylake.queries.inputs import (
    read_input_history,
    read_pages_and_catalog,
    read_input_scans,
    create_scratch_dataset,
)
from tallylake.sources.dataset import Dataset
from tallylake.sources.scratch import scratch_path
from tallylake.sources.tables import read_table


def _read_fingerprint_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fingerprint_files")


def _read_stored_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    entries = changes.read_fingerprint_files(_read_fingerprint_files(spark, folder))
    return entries.filter("NOT is_damaged").drop("is_damaged")


def _run_scratch_load(
    spark: SparkSession, folder: str, report: bool = False, wide: bool = False
) -> Dataset:
    return run_load(
        spark,
        LoadSettings(folder, scratch_path(spark), report=report, wide_history=wide),
    )


def _run_change_tracking(spark: SparkSession, folder: str) -> Dataset:
    dataset = create_scratch_dataset(spark)
    import_state(dataset, fingerprint_files=_read_fingerprint_files(spark, folder))
    track_changes(dataset, *read_pages_and_catalog(spark, folder))
    return dataset


def history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load end to end and return the resulting history versions."""
    return (
        _run_scratch_load(spark, folder)
        .read(HISTORY)
        .select(*VERSION_KEY, "entity_id", "valid_to")
    )


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load and report each scan's archived outcome and its load ID's versions."""
    dataset = _run_scratch_load(spark, folder, report=True)
    return read_archived_scans(dataset, dataset.read(HISTORY))


def typed_history_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load and return the populated cells of each resource's typed history table."""
    cells = HISTORY_TABLES.cells(_run_scratch_load(spark, folder, wide=True))
    populated_cells = cells.filter(
        F.isnotnull("column_type") & ~cells.column_name.isin(*LINEAGE_COLUMNS)
    )
    value_columns = (
        f"{type_name}_value" for type_name in ("bigint", "double", "boolean", "text")
    )
    return populated_cells.select(
        *VERSION_KEY,
        "column_name",
        "valid_to",
        "column_type",
        "is_misfit",
        *value_columns,
    )


def history_load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the versions each scan would open and close in a dry run, flagging mass closures."""
    return preview_load(
        read_input_history(spark, folder),
        read_input_scans(spark, folder, "row_hash").stored(),
    )


def history_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash between the latest run's commits, resume, and summarize the state."""
    pages, catalog = read_pages_and_catalog(spark, folder)
    latest_loaded_at = pages.select(F.max("loaded_at")).scalar()
    dataset = create_scratch_dataset(spark)
    import_state(
        dataset,
        read_input_history(spark, folder),
        _read_fingerprint_files(spark, folder),
    )
    load_history(dataset, pages.filter(F.col("loaded_at") < latest_loaded_at), catalog)
    commit_history(dataset, pages, catalog)

    resumed_dataset = Dataset(spark, dataset.root)
    load_history(resumed_dataset, pages, catalog)

    metric_exprs = {
        HISTORY.name: ["1L AS versions", "bigint(valid_to IS NULL) AS active_versions"],
        FINGERPRINTS.name: ["1L AS fingerprint_ids"],
        RUN_LOG.name: [
            "1L AS logged_scans",
            "rows_new AS logged_new",
            "rows_updated AS logged_updated",
        ],
    }
    table_metrics = [
        resumed_dataset.read(table).selectExpr(*FEED_KEY, *metric_exprs[table])
        for table in metric_exprs
    ]
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_metrics
    ).fillna(0)
    sum_exprs = [F.sum(name).alias(name) for name in metrics.drop(*FEED_KEY).columns]
    return (
        metrics.groupBy(*FEED_KEY)
        .agg(*sum_exprs)
        .filter("versions > 0 OR logged_scans > 0")
    )


def history_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load wide history tables with schema evolution and list their columns."""
    dataset = create_scratch_dataset(spark)
    import_state(dataset, read_input_history(spark, folder))
    commit_history(dataset, *read_pages_and_catalog(spark, folder))
    publish_wide_history(dataset)
    return column_evolution(HISTORY_TABLES.cells(dataset))


def incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only the items past each resource's ``updated_at`` cursor."""
    dataset = create_scratch_dataset(spark)
    load_incrementally(dataset, *read_pages_and_catalog(spark, folder))
    return dataset.read(ENTITIES).drop("payload")


def stage_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each complete scan to a stage as JSON envelopes and return the queued exports."""
    return (
        run_export(spark, folder, stage=scratch_path(spark))
        .read(EXPORTS)
        .drop("responses")
    )


def export_and_land(spark: SparkSession, folder: str) -> DataFrame:
    """Run staging mode end to end: export the scans, then ingest them into the landing table."""
    settings = LoadSettings(
        folder, scratch_path(spark), mode="staging", stage=scratch_path(spark)
    )
    return read_landing(run_load(spark, settings)).selectExpr(
        "tenant_id",
        "loaded_at",
        "resource_name",
        "line_no AS item_no",
        "extract_run_id",
        "entity_id",
        "row_hash",
        "size(json_object_keys(payload_json)) AS payload_keys",
    )


def fingerprint_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored fingerprint files as an ID-to-hash table, treating corrupt files as empty."""
    dataset = create_scratch_dataset(spark)
    import_state(dataset, fingerprint_files=_read_fingerprint_files(spark, folder))
    return dataset.read(FINGERPRINTS).drop("loaded_at")


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify items as new, updated, unchanged or missing an ID against the last successful scan."""
    scans = read_input_scans(spark, folder, "entity_id", "row_hash").stored()
    items = scans.items(of=build_snapshot_sequence(scans.successful()))
    classified = changes.classify_changes(
        items, _read_stored_fingerprints(spark, folder)
    )
    return classified.select(*ITEM_KEY, "entity_id", "change", "previous_hash")


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write each scan's status and its counts of new, updated and unchanged rows to a run log."""
    run_log = _run_change_tracking(spark, folder).read(RUN_LOG)
    return run_log.select(
        "tenant_id", "loaded_at", "resource", "status", *changes.COUNT_COLUMNS
    )


def fingerprint_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fingerprint store after each successful scan overwrites its resource's entries."""
    return _run_change_tracking(spark, folder).read(FINGERPRINTS)


def deleted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs that were deleted from the source between successful scans."""
    scans = read_input_scans(spark, folder, "entity_id", "row_hash").stored()
    return changes.find_deleted_ids(scans, _read_stored_fingerprints(spark, folder))


def fingerprint_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs with a mismatch between the fingerprint store and the active history versions."""
    history = read_input_history(spark, folder)
    dataset = Dataset(spark, str(folder))
    if FINGERPRINTS.name in dataset.tables():
        return changes.fingerprint_drift(
            dataset.read(FINGERPRINTS), history, tenants=history
        )
    fingerprints = _read_stored_fingerprints(spark, folder)
    files = _read_fingerprint_files(spark, folder)
    return changes.fingerprint_drift(fingerprints, history, tenants=files)


def fingerprint_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a missing or stale fingerprint store from the active history versions."""
    dataset = create_scratch_dataset(spark)
    rebuild_fingerprints(dataset, read_input_history(spark, folder))
    return dataset.read(FINGERPRINTS)
