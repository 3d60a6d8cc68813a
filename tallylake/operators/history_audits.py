"""Data quality checks on stored history, and metrics for choosing a load strategy."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import validate_updated_at
from tallylake.functions.json_columns import object_hash, extract_object_members
from tallylake.operators.history_merge import (
    get_last_change_times,
    filter_after_watermark,
)
from tallylake.operators.history_views import (
    LINEAGE_KEY,
    with_changed_fields,
    filter_with_entity_id,
    with_payload_fields,
    with_lineage_key,
)
from tallylake.operators.hot_keys import (
    in_order,
    last_before,
    max_before,
    sum_after,
    sum_before,
)
from tallylake.operators.keys import (
    ENTITY_KEY,
    FEED_KEY,
    SCAN_KEY,
    VERSION_KEY,
    VERSION_ORDER,
)
from tallylake.operators.scans import Scans
from tallylake.operators.snapshots import (
    align_with_previous_snapshot,
    build_snapshot_sequence,
    with_stored_state,
)


def find_integrity_violations(
    history: DataFrame, excluded_columns: Iterable[str] = ()
) -> DataFrame:
    """Return one row per version and failed integrity check.

    The checks cover validity intervals, conflicts between an entity's versions, and payloads.
    ``excluded_columns`` lists the columns that a compacted history omits from its hashes.
    """
    versions = with_lineage_key(history).select(
        *LINEAGE_KEY,
        *VERSION_ORDER,
        "valid_to",
        object_hash("payload", excluded_columns).alias("payload_hash")
    )
    window_aggs = {
        "active_before": sum_before(F.isnull("valid_to")),
        "active_after": sum_after(F.isnull("valid_to")),
        "latest_end": max_before(F.col("valid_to")),
    }
    checks = {
        "bad_interval": "valid_to <= valid_from",
        "overlap": "active_before > 0 OR latest_end > valid_from",
        "multiple_active": "valid_to IS NULL AND active_before + active_after > 0",
        "bad_payload": "payload_hash IS NULL",
        "hash_mismatch": "payload_hash != row_hash",
    }
    violations = F.array(
        *(F.when(F.expr(condition), name) for name, condition in checks.items())
    )
    return (
        in_order(versions, LINEAGE_KEY, VERSION_ORDER, window_aggs)
        .select(*VERSION_KEY, F.explode(violations).alias("problem"), "entity_id")
        .filter("problem IS NOT NULL")
    )


def reconcile_counts(run_log: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile each successful scan's reported changes with the versions it opened and closed."""
    events = history.selectExpr(
        *FEED_KEY,
        "entity_id",
        "stack(2, valid_from, true, valid_to, false) AS (loaded_at, opens)"
    )
    count_conditions = {
        "versions_opened": "opens",
        "opened_without_id": "opens AND entity_id IS NULL",
        "versions_closed": "NOT opens",
    }
    actual_counts = (
        events.filter("loaded_at IS NOT NULL")
        .groupBy(*SCAN_KEY)
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    reported_counts = run_log.filter("status = 'ok'").selectExpr(
        *SCAN_KEY,
        "coalesce(rows_new, 0) + coalesce(rows_updated, 0) AS reported_changes"
    )
    return (
        reported_counts.join(actual_counts, list(SCAN_KEY), "left")
        .fillna(0, list(count_conditions))
        .withColumn(
            "unexplained",
            F.expr("reported_changes - versions_opened + opened_without_id"),
        )
    )


def count_cursor_misses(history: DataFrame) -> DataFrame:
    """Count the changes per resource that an incremental ``updated_at`` cursor would have missed."""
    versions = with_payload_fields(filter_with_entity_id(history), "updated_at").select(
        *VERSION_KEY,
        "entity_id",
        validate_updated_at(F.col("updated_at")).alias("stamp")
    )
    window_aggs = {"before": last_before(F.struct("row_hash", "stamp"))}
    return (
        in_order(versions, ENTITY_KEY, VERSION_ORDER, window_aggs)
        .filter("before.row_hash != row_hash")
        .groupBy("resource")
        .agg(
            F.count("*").alias("changes"),
            F.expr("count_if(stamp IS NULL OR before.stamp IS NULL)").alias(
                "unstamped"
            ),
            F.expr("count_if(stamp > before.stamp)").alias("advanced"),
            F.expr("count_if(stamp <= before.stamp)").alias("silent"),
        )
        .withColumn("missed_share", F.expr("(unstamped + silent) / changes"))
    )


def profile_column_volatility(history: DataFrame) -> DataFrame:
    """Count changes per resource and column, and the versions in which only that column changed.

    Compaction could merge the latter versions if the column were excluded from the hash.
    """
    changes = with_changed_fields(history).selectExpr(
        "resource", "size(fields) = 1 AS is_sole", "map_keys(fields) AS names"
    )
    return (
        changes.selectExpr("resource", "is_sole", "explode(names) AS column_name")
        .groupBy("resource", "column_name")
        .agg(F.count("*").alias("changes"), F.count_if("is_sole").alias("sole_changes"))
    )


def preview_load(history: DataFrame, scans: Scans) -> DataFrame:
    """Dry-run a load, counting the versions that each eligible scan would open and close.

    A scan is flagged ``is_suspect`` if it would reduce the active version count by more than half.
    Scan items must include the ``row_hash`` field.
    """
    non_empty_scans = scans.successful().filter("item_count > 0")
    snapshots = build_snapshot_sequence(
        filter_after_watermark(non_empty_scans, get_last_change_times(history))
    )
    active = history.filter("valid_to IS NULL").select(*FEED_KEY, "row_hash")
    snapshot_rows = with_stored_state(
        scans.items("row_hash", of=snapshots), active, snapshots
    )
    return (
        align_with_previous_snapshot(snapshot_rows, "row_hash", "true", "true")
        .groupBy(*SCAN_KEY)
        .agg(
            F.count("previous").alias("active_before"),
            F.count_if(F.isnull("previous")).alias("to_open"),
            F.count_if(F.isnull("current")).alias("to_close"),
            F.count("current").alias("active_after"),
        )
        .withColumn("is_suspect", F.expr("2 * active_after < active_before"))
    )


def explode_payload_values(history: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each payload's top-level keys into rows of ``column_name`` and canonical ``value_json``."""
    parsed = history.select(
        "resource",
        *passthrough_columns,
        extract_object_members("payload").alias("members")
    )
    values = F.explode("members").alias("column_name", "value_json")
    return parsed.select("resource", *passthrough_columns, values)


def column_evolution(cells: DataFrame) -> DataFrame:
    """Summarize when each column of wide history first appeared and how many versions populate it.

    ``is_new`` is true if the column only appears in versions that have a ``load_id``.
    """
    return cells.groupBy("resource", "column_name").agg(
        F.min("valid_from").alias("first_seen"),
        F.count("column_type").alias("filled_versions"),
        F.expr("count_if(column_type IS NOT NULL AND valid_to IS NULL)").alias(
            "filled_active"
        ),
        F.bool_and(F.isnotnull("load_id")).alias("is_new"),
    )
