"""Incremental load: upsert only the rows selected by an ``updated_at`` cursor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.operators.incremental import (
    advance_cursors,
    get_rows_after_cursor,
    upsert,
)
from tallylake.operators.keys import FEED_KEY, SCAN_KEY
from tallylake.operators.scans import read_scans
from tallylake.plans.layout import by_place, prune_parts, collect_partition_keys
from tallylake.plans.pending import Backlog, make_ledger_table
from tallylake.sources.dataset import Dataset, Table, Write
from tallylake.sources.scratch import materialize_with_metrics, scratch_scope

ENTITIES = Table(
    "entities",
    """tenant_id bigint, resource string, entity_id string, updated_at string, row_hash string,
    payload string, loaded_at timestamp, writes bigint""",
    by_place,
)
CURSORS = Table("cursors", "tenant_id bigint, resource string, cursor string")
UPSERTED_SCANS = make_ledger_table("upserted_scans")

_FIELDS = ("entity_id", "updated_at", "row_hash", "payload")


def load_incrementally(
    dataset: Dataset,
    pages: DataFrame,
    catalog: DataFrame,
    new_pages: DataFrame | None = None,
) -> None:
    """Upsert the flattened rows past each feed's cursor, then advance the cursors.

    If the job fails between the two commits, a rerun reads the same rows and the upsert is a no-op.
    Overwritten rows are not retained, so a feed with a late scan is rebuilt from the page log.
    """
    with scratch_scope(dataset.spark):
        backlog = Backlog(dataset, UPSERTED_SCANS, pages, catalog, new_pages)
        pending = backlog.in_order(from_start=True)
        scans = read_scans(pending.pages, catalog, *_FIELDS).stored()
        replayed_feeds = pending.redone_feeds()
        cursors = skew_join(
            dataset.read(CURSORS), replayed_feeds, FEED_KEY, "left_anti"
        )
        incremental_rows, metrics = materialize_with_metrics(
            get_rows_after_cursor(scans, cursors),
            rows=F.count("*"),
            places=collect_partition_keys(),
        )
        partition_keys = [
            *metrics["places"],
            *replayed_feeds.agg(collect_partition_keys()).first()[0],
        ]
        parts = prune_parts(dataset.parts(ENTITIES), partition_keys)
        existing_rows = skew_join(
            dataset.read(ENTITIES, parts), replayed_feeds, FEED_KEY, "left_anti"
        )
        updates = scans.look_up(incremental_rows, metrics["rows"], *_FIELDS).drop(
            "run_id", "row_id"
        )
        entities_write, *checkpoint_writes = dataset.draft(
            Write(ENTITIES, upsert(existing_rows, updates), replacing=parts),
            dataset.replacement(CURSORS, advance_cursors(cursors, scans)),
            dataset.renewal(
                UPSERTED_SCANS, scans.ledger_rows(), pending.reopened, SCAN_KEY
            ),
        )
    dataset.commit(entities_write)
    dataset.commit(*checkpoint_writes)
