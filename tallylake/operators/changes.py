"""Change detection using fingerprints, which map each id in a feed to its latest row hash.

Items must carry their scan's ``previous_at`` and ``next_at``, as computed by
``build_snapshot_sequence`` over all successful scans, including empty ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.json_columns import parse_string_map
from tallylake.operators.hot_keys import (
    join_by_entity_id,
    get_last_row_per_key,
    skew_join,
)
from tallylake.operators.keys import ENTITY_KEY, FEED_KEY, SCAN_KEY, VERSION_ORDER
from tallylake.operators.scans import Scans
from tallylake.operators.snapshots import (
    align_with_previous_snapshot,
    build_snapshot_sequence,
    with_stored_state,
)

# Maps each change type to its count column in the run log.
COUNT_COLUMN_BY_CHANGE = {
    "new": "rows_new",
    "updated": "rows_updated",
    "unchanged": "rows_unchanged",
    "no_id": "rows_without_id",
}
COUNT_COLUMNS = ("extracted_rows", *COUNT_COLUMN_BY_CHANGE.values())


def read_fingerprint_files(files: DataFrame) -> DataFrame:
    """Parse each file into one row per id, or a single ``is_damaged`` row if it is invalid JSON.

    ``loaded_at`` is null because the files don't record which scan wrote them.
    """
    parsed = files.select(*FEED_KEY, parse_string_map("content").alias("hashes"))
    entries = parsed.withColumn("is_damaged", F.isnull("hashes")).select(
        *FEED_KEY,
        F.explode_outer("hashes").alias("entity_id", "row_hash"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
        "is_damaged",
    )
    return entries.filter("is_damaged OR entity_id IS NOT NULL")


def build_scan_fingerprints(
    items: DataFrame, order: Sequence[str] = ("item_no",)
) -> DataFrame:
    """Build each scan's fingerprint: one row per id, with the hash of its last item by ``order``."""
    items_with_id = items.filter("entity_id IS NOT NULL").select(
        *SCAN_KEY, "entity_id", "row_hash", *order
    )
    return get_last_row_per_key(items_with_id, ("entity_id", *SCAN_KEY), order).drop(
        *order
    )


def classify_changes(
    items: DataFrame,
    stored_fingerprints: DataFrame | None = None,
    order: Sequence[str] = ("item_no",),
) -> DataFrame:
    """Add ``change`` and ``previous_hash`` to each item.

    Each scan is compared with the previous scan, and a feed's first scan with
    ``stored_fingerprints``. ``order`` lists the columns that sort items within a scan.
    """
    baseline = build_scan_fingerprints(items.filter("next_at IS NOT NULL"), order)
    if stored_fingerprints is not None:
        baseline = baseline.unionByName(
            stored_fingerprints.select(*ENTITY_KEY, "row_hash"),
            allowMissingColumns=True,
        )
    baseline = baseline.selectExpr(
        *ENTITY_KEY, "loaded_at AS previous_at", "row_hash AS previous_hash"
    )
    change_type = F.expr("""
        CASE WHEN entity_id IS NULL THEN 'no_id'
             WHEN previous_hash IS NULL THEN 'new'
             WHEN previous_hash = row_hash THEN 'unchanged'
             ELSE 'updated' END""")
    return join_by_entity_id(
        items, baseline, (*ENTITY_KEY, "previous_at"), order
    ).withColumn("change", change_type)


def count_changes(classified: DataFrame) -> DataFrame:
    """Count the items in each non-empty scan, in total and by change type."""
    return classified.groupBy(*SCAN_KEY).agg(
        F.count("*").alias("extracted_rows"),
        *(
            F.count_if(F.col("change") == change).alias(name)
            for change, name in COUNT_COLUMN_BY_CHANGE.items()
        ),
    )


def compute_scan_statistics(outcomes: DataFrame, classified: DataFrame) -> DataFrame:
    """Add change counts to every scan: zero if it is empty, null if its status is not ``ok``."""
    with_counts = outcomes.join(count_changes(classified), list(SCAN_KEY), "left")
    return with_counts.withColumns(
        {
            name: F.expr(f"if(status = 'ok', coalesce({name}, 0), NULL)")
            for name in COUNT_COLUMNS
        }
    )


def update_fingerprints(
    stored_fingerprints: DataFrame, items: DataFrame, scans: DataFrame
) -> DataFrame:
    """Replace each feed's fingerprint with that of its latest successful scan, even if empty."""
    retained = skew_join(
        stored_fingerprints, scans.filter("next_at IS NULL"), FEED_KEY, "left_anti"
    )
    return retained.unionByName(
        build_scan_fingerprints(items.filter("next_at IS NULL"))
    )


def derive_fingerprints_from_history(history: DataFrame) -> DataFrame:
    """Return the hash and load time of the latest active version of each id."""
    active = history.filter("valid_to IS NULL AND entity_id IS NOT NULL")
    latest = get_last_row_per_key(
        active.select(*ENTITY_KEY, *VERSION_ORDER), ENTITY_KEY, VERSION_ORDER
    )
    return latest.selectExpr(*ENTITY_KEY, "row_hash", "valid_from AS loaded_at")


def find_deleted_ids(scans: Scans, stored_fingerprints: DataFrame) -> DataFrame:
    """Find ids deleted between successful scans, with ``returned_at`` set if they reappear."""
    successful_scans = scans.successful()
    snapshots = build_snapshot_sequence(successful_scans)
    items = scans.items(of=snapshots).filter("entity_id IS NOT NULL")
    snapshot_rows = with_stored_state(
        items, stored_fingerprints.select(*ENTITY_KEY, "row_hash"), snapshots
    )
    aligned = align_with_previous_snapshot(
        snapshot_rows, "entity_id", "true", "struct(item_no, row_hash)"
    )
    # Inserts and deletes alternate for each id, so the event after a delete is its reinsertion.
    next_event_at = F.lead("loaded_at").over(
        Window.partitionBy(*ENTITY_KEY).orderBy("loaded_at")
    )
    deleted = (
        aligned.filter("current IS NULL OR previous IS NULL")
        .withColumn("returned_at", next_event_at)
        .filter("current IS NULL")
    )
    return skew_join(
        deleted, successful_scans.select(*SCAN_KEY, "item_count"), SCAN_KEY
    ).selectExpr(
        *SCAN_KEY,
        "entity_id",
        "previous.row_hash AS last_hash",
        "item_count = 0 AS scan_empty",
        "returned_at",
    )


def fingerprint_drift(
    fingerprints: DataFrame, history: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Find ids that differ between fingerprints and active history, for ``tenants`` that store both."""
    active = history.filter("valid_to IS NULL AND entity_id IS NOT NULL")
    active = skew_join(
        active, tenants.select("tenant_id").distinct(), ["tenant_id"], "left_semi"
    )
    combined = active.select(*ENTITY_KEY, *VERSION_ORDER).unionByName(
        fingerprints.selectExpr(*ENTITY_KEY, "row_hash", "true AS in_fingerprint"),
        allowMissingColumns=True,
    )
    per_hash = combined.groupBy(*ENTITY_KEY, "row_hash").agg(
        F.max("valid_from").alias("valid_from"),
        F.bool_or("in_fingerprint").alias("in_fingerprint"),
    )
    in_history = F.isnotnull("valid_from")
    per_entity = per_hash.groupBy(*ENTITY_KEY).agg(
        F.max(F.when(F.col("in_fingerprint"), F.col("row_hash"))).alias(
            "fingerprint_hash"
        ),
        F.max(F.when(in_history, F.struct(*VERSION_ORDER))).row_hash.alias(
            "history_hash"
        ),
        F.count_if(in_history & F.col("in_fingerprint")).alias("agreeing"),
    )
    problem_expr = """
        CASE WHEN fingerprint_hash IS NULL THEN 'missing_in_fingerprint'
             WHEN history_hash IS NULL THEN 'missing_in_history'
             ELSE 'hash_differs' END AS problem"""
    mismatches = per_entity.filter("agreeing = 0")
    return mismatches.selectExpr(
        *ENTITY_KEY, problem_expr, "fingerprint_hash", "history_hash"
    )
