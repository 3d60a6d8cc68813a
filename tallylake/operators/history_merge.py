"""SCD Type 2 merge: apply extracts to versions whose validity is bounded by load times.

Each merge applies any number of runs in one pass. It is planned on narrow *observations*, which
have the scan key, ``row_hash``, and ``position_cols`` that locate the row in the scan. The caller
then fetches payloads only for rows that open a version, so payloads are never grouped or sorted.
Every window partition has at most one row per run, because an aggregation deduplicates first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.conversions import utc_text
from tallylake.operators.hot_keys import (
    join_by_entity_id,
    get_last_row_per_key,
    skew_join,
)
from tallylake.operators.keys import ENTITY_KEY, FEED_KEY, SCAN_KEY, VERSION_ORDER
from tallylake.operators.snapshots import (
    align_with_previous_snapshot,
    with_stored_state,
)
from tallylake.sources.scratch import materialize_with_metrics

HISTORY_COLUMNS = (
    *ENTITY_KEY,
    "row_hash",
    "payload",
    "extract_run_id",
    "valid_from",
    "valid_to",
)


def load_id(loaded_at: str) -> Column:
    """Build the deterministic id linking a scan's run log row to the versions it opened."""
    return F.concat_ws(
        "/", utc_text(loaded_at), F.col("tenant_id").cast("string"), "resource"
    )


def get_last_change_times(history: DataFrame) -> DataFrame:
    """Return the last time each feed had a version opened or closed, as ``until``."""
    return history.groupBy(*FEED_KEY).agg(
        F.expr("max(greatest(valid_from, valid_to)) AS until")
    )


def filter_after_watermark(rows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep rows loaded after their feed's ``until`` watermark, making reruns idempotent."""
    joined = skew_join(rows, watermarks, FEED_KEY, "left")
    return joined.filter("until IS NULL OR loaded_at > until").drop("until")


def rewind_history(history: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Revert the changes made after ``until`` for each feed in ``watermarks``."""
    return (
        skew_join(history, watermarks, FEED_KEY, "left")
        .filter("until IS NULL OR valid_from <= until")
        .withColumn("valid_to", F.expr("if(valid_to > until, NULL, valid_to)"))
        .drop("until")
    )


@dataclass(frozen=True)
class MergePlan:
    """A merge's changes: a function to ``close`` active versions, and the ``opened`` versions.

    ``at_most`` is an upper bound on the row count of ``opened``. ``changed`` holds the feed key and
    ``loaded_at`` of every event that may open or close a version.
    """

    close: Callable[[DataFrame], DataFrame]
    opened: DataFrame
    at_most: int
    changed: DataFrame

    def versions(
        self, active: DataFrame, attach_payloads: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        """Return ``active`` with ``valid_to`` updated, plus the new versions with payloads."""
        opened = attach_payloads(self.opened, self.at_most).select(
            *HISTORY_COLUMNS, load_id("valid_from")
        )
        return self.close(active).select(*HISTORY_COLUMNS, "load_id").union(opened)


def merge_snapshots(
    active: DataFrame,
    observations: DataFrame,
    snapshots: DataFrame,
    position_cols: Sequence[str],
) -> MergePlan:
    """Plan the merge of full snapshots into the ``active`` versions.

    A snapshot opens a version for each hash missing from the previous snapshot, and closes versions
    whose hash has disappeared. ``snapshots`` comes from ``build_snapshot_sequence``, and
    ``observations`` must carry its columns. If a hash is duplicated, the first observation by
    ``position_cols`` opens the version.
    """
    combined = with_stored_state(
        observations, active.select(*FEED_KEY, "row_hash"), snapshots
    )
    aligned = align_with_previous_snapshot(
        combined, "row_hash", f"struct({', '.join(position_cols)})", "true", pick=F.min
    )
    # Open and close events alternate for a hash, so the event after an open ends that version.
    hash_window = Window.partitionBy("row_hash", *FEED_KEY).orderBy("loaded_at")
    events, metrics = materialize_with_metrics(
        aligned.filter("current IS NULL OR previous IS NULL").select(
            *SCAN_KEY,
            "row_hash",
            "current",
            F.lag("loaded_at").over(hash_window).alias("event_before"),
            F.lead("loaded_at").over(hash_window).alias("event_after"),
        ),
        opened=F.count("current"),
    )
    closed = events.filter("current IS NULL AND event_before IS NULL").selectExpr(
        *FEED_KEY, "row_hash", "loaded_at AS valid_to"
    )
    opened = events.filter("current IS NOT NULL").selectExpr(
        *FEED_KEY,
        "row_hash",
        "current.*",
        "loaded_at AS valid_from",
        "event_after AS valid_to",
    )

    def close_versions(versions: DataFrame) -> DataFrame:
        return skew_join(
            versions.drop("valid_to"), closed, (*FEED_KEY, "row_hash"), "left"
        )

    return MergePlan(
        close_versions, opened, metrics["opened"], events.select(*SCAN_KEY)
    )


def build_entity_versions(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build versions with validity intervals from rows with an id, without inferring deletes.

    Rows are deduplicated to the last by ``order_by`` per entity and load time. A version starts
    whenever the hash differs from the previous one, and lasts until the next version starts.
    """
    deduplicated = get_last_row_per_key(
        rows.filter("entity_id IS NOT NULL"), ("entity_id", *SCAN_KEY), order_by
    )
    entity_window = Window.partitionBy("entity_id", *FEED_KEY).orderBy("loaded_at")
    return (
        deduplicated.withColumn("hash_before", F.lag("row_hash").over(entity_window))
        .filter("hash_before IS DISTINCT FROM row_hash")
        .withColumn("valid_to", F.lead("loaded_at").over(entity_window))
        .selectExpr(
            "* EXCEPT (loaded_at, hash_before)",
            "loaded_at AS valid_from",
            "hash_before IS NULL AS is_first",
        )
    )


def merge_partial(
    active: DataFrame, observations: DataFrame, position_cols: Sequence[str]
) -> MergePlan:
    """Plan the merge of possibly incomplete extracts into the ``active`` versions.

    Only an entity's first incoming row is compared with its stored versions: those with the same
    hash are kept instead of that row, and the others are closed. Absent entities are unchanged.
    """
    incoming, metrics = materialize_with_metrics(
        build_entity_versions(observations, position_cols), rows=F.count("*")
    )
    first_incoming = incoming.filter("is_first").selectExpr(
        *ENTITY_KEY, "struct(row_hash, valid_from, valid_to) AS first"
    )

    def close_versions(versions: DataFrame) -> DataFrame:
        valid_to = F.expr(
            "if(row_hash = first.row_hash, first.valid_to, first.valid_from)"
        )
        return join_by_entity_id(
            versions, first_incoming, ENTITY_KEY, VERSION_ORDER
        ).withColumn("valid_to", valid_to)

    active_hashes = active.selectExpr(*ENTITY_KEY, "row_hash", "true AS is_first")
    opened = incoming.join(active_hashes, active_hashes.columns, "left_anti")
    changed = incoming.selectExpr(*FEED_KEY, "valid_from AS loaded_at")
    return MergePlan(close_versions, opened, metrics["rows"], changed)
