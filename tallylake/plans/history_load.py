"""Load logged pages into SCD Type 2 history, fingerprints and a run log.

A load makes two commits. The first publishes history. The second publishes the fingerprints, run
log and quarantine together, and only that commit marks the scans as done. Merging a scan into
history is idempotent, so a load interrupted at any point can be completed by rerunning it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators import changes
from tallylake.operators.history_merge import load_id, merge_snapshots
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.keys import FEED_KEY, RUN_KEY, SCAN_KEY
from tallylake.operators.scans import count_responses, read_scans
from tallylake.plans.history_store import (
    FINGERPRINTS,
    INITIAL_FINGERPRINTS,
    HistoryUpdate,
    get_unhashed_columns,
    with_start_watermark,
)
from tallylake.plans.layout import prune_parts, collect_partition_keys
from tallylake.plans.pending import Backlog
from tallylake.sources.dataset import Dataset, StagedWrite, Table, Write
from tallylake.sources.scratch import (
    run_concurrently,
    materialize_with_metrics,
    scratch_scope,
)
from tallylake.sources.tables import CATALOG, SCHEMAS

RUN_LOG = Table(
    "resource_runs", f"{SCHEMAS['resource_runs']}, load_id string, responses bigint"
)
REJECTED_PAGES = Table(
    "rejected_pages",
    """tenant_id bigint, loaded_at timestamp, resource string, page_offset bigint, reason string,
    attempt int, http_status int, body string, items_discarded bigint""",
)


def _adjacent_scan_times(condition: str) -> Column:
    """Return ``previous_at`` and ``next_at`` among a feed's scans that match ``condition``.

    The result is null for all other scans. See also ``build_snapshot_sequence``.
    """
    scan_time = F.when(F.expr(condition), F.col("loaded_at"))
    before, after = (
        Window.partitionBy(*FEED_KEY)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("loaded_at"), F.desc("loaded_at"))
    )
    adjacent = F.max(scan_time).over(before).alias("previous_at"), F.min(
        scan_time
    ).over(after).alias("next_at")
    return F.when(F.expr(condition), F.struct(*adjacent))


def _select_sequenced_scans(df: DataFrame, sequence_column: str) -> DataFrame:
    return df.filter(F.isnotnull(sequence_column)).select("*", f"{sequence_column}.*")


class PendingScans:
    """Builds the writes for the scans in a page log that a dataset has not loaded yet.

    If a scan is completed or revised after later ones were loaded, its feed is reprocessed from
    that point. The preceding successful scan is also read, only as a baseline for comparison. If
    some of these scans are missing from the page log, the late scan is merged into history only if
    no version has changed since, and it does not overwrite a newer fingerprint.
    """

    def __init__(
        self,
        dataset: Dataset,
        pages: DataFrame,
        catalog: DataFrame,
        *fields: str,
        arrived: DataFrame | None = None,
    ) -> None:
        self._dataset = dataset
        self._pending = Backlog(dataset, RUN_LOG, pages, catalog, arrived).in_order()
        fields = ("entity_id", "row_hash", *fields)
        unhashed = get_unhashed_columns(dataset)
        self._scans = read_scans(
            self._pending.pages, catalog, *fields, ignoring=unhashed
        ).stored()
        self._plan, self._places = materialize_with_metrics(
            self._planned_scans(),
            merged=collect_partition_keys("stands_for_feed"),
            rewound=collect_partition_keys("is_rewound"),
            counted=collect_partition_keys("status = 'ok' OR redo_from IS NOT NULL"),
        )
        scan_metadata = self._plan.select(
            *SCAN_KEY, "successful", "snapshot", "is_newest"
        )
        self._items = self._scans.items(
            "entity_id", "row_hash", of=scan_metadata, stored=True
        )
        self._fingerprint_parts = prune_parts(
            dataset.parts(FINGERPRINTS), self._places["counted"]
        )
        self._fingerprints = self._fingerprints_met()

    def _planned_scans(self) -> DataFrame:
        """Return one row per scan with its outcome, request statistics and sequencing metadata."""
        responded_at = (
            "timestampadd(MILLISECOND, coalesce(elapsed_ms, 0), requested_at)"
        )
        request_stats = count_responses(
            self._scans.responses,
            run_id=F.max("run_id"),
            started_at=F.min("requested_at"),
            finished_at=F.max(F.expr(responded_at)),
        )
        scans = self._scans.endings().join(request_stats, list(SCAN_KEY))
        scans = skew_join(scans, self._pending.late, FEED_KEY, "left")
        is_snapshot = """
            status = 'ok' AND is_logged AND items_before + item_count > 0
            AND (until IS NULL OR loaded_at > until)"""
        merged_at = F.expr(f"if(is_rewound OR {is_snapshot}, loaded_at, NULL)")
        metadata_columns = {
            "successful": _adjacent_scan_times("status = 'ok'"),
            "snapshot": _adjacent_scan_times(is_snapshot),
            "is_newest": F.expr(
                "redo_from IS NOT NULL OR (loaded_at < loaded_until) IS NOT TRUE"
            ),
            "stands_for_feed": merged_at
            == F.min(merged_at).over(Window.partitionBy(*FEED_KEY)),
        }
        scans = scans.withColumn(
            "is_logged", F.expr("(loaded_at < redo_from) IS NOT TRUE")
        )
        return with_start_watermark(self._dataset, "pages", scans).withColumns(
            metadata_columns
        )

    def _fingerprints_met(self) -> DataFrame:
        dataset = self._dataset
        replayed_feeds = self._pending.redone_feeds()
        current = dataset.read(FINGERPRINTS, self._fingerprint_parts)
        if replayed_feeds.isEmpty():
            return current
        initial_parts = prune_parts(
            dataset.parts(INITIAL_FINGERPRINTS), self._places["counted"]
        )
        initial = skew_join(
            dataset.read(INITIAL_FINGERPRINTS, initial_parts),
            replayed_feeds,
            FEED_KEY,
            "left_semi",
        )
        return skew_join(current, replayed_feeds, FEED_KEY, "left_anti").union(initial)

    def history(self) -> tuple[StagedWrite | Write, Write]:
        """Rewrite the active versions in changed partitions and append newly closed versions."""
        feeds = self._plan.filter("stands_for_feed")
        partitions = self._places
        update = HistoryUpdate(
            self._dataset, feeds, partitions["merged"], partitions["rewound"]
        )
        items, snapshots = (
            _select_sequenced_scans(df, "snapshot") for df in (self._items, self._plan)
        )
        merge = merge_snapshots(
            update.active(), items, snapshots, ("item_no", "row_id")
        )
        return update.changes(merge, self._with_content)

    def _with_content(self, new_versions: DataFrame, max_rows: int) -> DataFrame:
        enriched = self._scans.look_up(new_versions, max_rows, "entity_id", "payload")
        return enriched.withColumn("extract_run_id", F.expr("nullif(run_id, '')"))

    def fingerprints(self) -> Write:
        """Replace the fingerprint of every feed that has a successful scan."""
        latest = (
            _select_sequenced_scans(df, "successful").filter("is_newest")
            for df in (self._items, self._plan)
        )
        updated = changes.update_fingerprints(self._fingerprints, *latest)
        return Write(FINGERPRINTS, updated, replacing=self._fingerprint_parts)

    def run_log(self) -> Write:
        """Log each scan's status and change counts, with its run's request start and end times.

        Existing rows of the same runs are rewritten, so that a run is always stored in one part.
        """
        dataset = self._dataset
        items = _select_sequenced_scans(self._items, "successful")
        error = "concat_ws(' ', ending, string(http_status), 'at offset', string(page_offset))"
        scans = self._plan.filter("is_logged").withColumns(
            {
                "error": F.expr(f"if(status = 'failed', {error}, NULL)"),
                "load_id": F.when(F.col("status") == "ok", load_id("loaded_at")),
            }
        )
        scan_stats = changes.compute_scan_statistics(
            scans, changes.classify_changes(items, self._fingerprints)
        )
        updates = scans.limit(0) if self._pending.only_new_runs else scans
        parts = dataset.parts_holding(
            RUN_LOG, lambda log: log.join(updates, list(RUN_KEY), "left_semi")
        )
        existing = dataset.read(RUN_LOG, parts).join(
            updates, list(SCAN_KEY), "left_anti"
        )
        run_aggs = {"run_id": F.max, "started_at": F.min, "finished_at": F.max}
        log_df = existing.union(scan_stats.select(*existing.columns)).withColumns(
            {
                name: agg(name).over(Window.partitionBy(*RUN_KEY))
                for name, agg in run_aggs.items()
            }
        )
        return Write(RUN_LOG, log_df, replacing=parts)

    def quarantine(self) -> Write:
        """Quarantine the responses that stopped scans, and remove entries that no longer apply."""
        rejects = self._scans.rejects()
        reopened = self._pending.reopened
        return self._dataset.renewal(REJECTED_PAGES, rejects, reopened, SCAN_KEY)


def load_history(
    dataset: Dataset,
    pages: DataFrame,
    catalog: DataFrame,
    arrived: DataFrame | None = None,
) -> None:
    """Load all pending scans. Skipped or failed scans keep their state and do not block others."""
    spark = dataset.spark
    with scratch_scope(spark):
        pending = PendingScans(dataset, pages, catalog, "payload", arrived=arrived)
        history_writes, *state_writes = run_concurrently(
            spark,
            lambda: dataset.draft(*pending.history()),
            lambda: dataset.draft(pending.run_log()),
            lambda: dataset.draft(pending.fingerprints()),
            lambda: dataset.draft(
                pending.quarantine(), dataset.replacement(CATALOG, catalog)
            ),
        )
        dataset.commit(*history_writes)
        dataset.commit(*(write for writes in state_writes for write in writes))


def commit_history(dataset: Dataset, pages: DataFrame, catalog: DataFrame) -> None:
    """Make only the first commit of a load, which leaves the merged scans pending."""
    with scratch_scope(dataset.spark):
        dataset.commit(*PendingScans(dataset, pages, catalog, "payload").history())


def track_changes(dataset: Dataset, pages: DataFrame, catalog: DataFrame) -> None:
    """Update only the fingerprints and run log, for a dataset that keeps no history."""
    with scratch_scope(dataset.spark):
        pending = PendingScans(dataset, pages, catalog)
        dataset.commit(pending.fingerprints(), pending.run_log())


def quarantine_pages(dataset: Dataset, pages: DataFrame, catalog: DataFrame) -> None:
    """Quarantine the response that stopped each skipped or failed scan once, without loading."""
    with scratch_scope(dataset.spark):
        rejects = read_scans(pages, catalog).rejects()
        dataset.commit(dataset.addition(REJECTED_PAGES, rejects, SCAN_KEY))
