"""Maintenance jobs that modify the history table and its fingerprints outside the daily load."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.json_columns import object_hash
from tallylake.operators.changes import derive_fingerprints_from_history
from tallylake.operators.envelopes import LineHeaders
from tallylake.operators.history_merge import (
    get_last_change_times,
    merge_partial,
    merge_snapshots,
)
from tallylake.operators.history_upkeep import (
    compact_history,
    roll_back_history,
    with_retention_status,
)
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.keys import FEED_KEY, EXTRACT_LINE_ORDER, SCAN_KEY, VERSION_KEY
from tallylake.operators.snapshots import build_snapshot_sequence
from tallylake.plans.history_store import (
    FINGERPRINTS,
    HISTORY,
    PROGRESS,
    UNHASHED_COLUMNS_KEY,
    HistoryUpdate,
    prepare_initial_fingerprints,
    prepare_initial_history,
    read_progress,
    get_unhashed_columns,
    with_start_watermark,
)
from tallylake.plans.landing import read_landing
from tallylake.plans.layout import by_resource, collect_partition_keys
from tallylake.sources.dataset import Dataset, StagedWrite, Table, Write
from tallylake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

ARCHIVE = Table("history_archive", HISTORY.schema, by_resource)
COMPACTED_HISTORY = replace(
    HISTORY, schema=f"{HISTORY.schema}, first_hash string, merged_versions bigint"
)


def _build_extract_sequence(lines: LineHeaders) -> DataFrame:
    return build_snapshot_sequence(lines.rows.select(*SCAN_KEY).distinct())


def _prepare_history_merge(
    dataset: Dataset,
    writer: str,
    lines: LineHeaders,
    read_lines_after: Callable[[Column], LineHeaders] | None,
    complete: bool,
) -> tuple[StagedWrite | Write, Write]:
    """Prepare the writes that merge new ``lines``. Rewinding feeds requires ``read_lines_after``."""
    first_loaded_at = F.min("loaded_at").over(Window.partitionBy(*FEED_KEY))
    new_extracts = _build_extract_sequence(lines).withColumn(
        "redo_from", F.when(F.lit(bool(read_lines_after)), first_loaded_at)
    )
    planned_extracts, metrics = materialize_with_metrics(
        with_start_watermark(dataset, writer, new_extracts),
        places=collect_partition_keys(),
        rewound=collect_partition_keys("is_rewound"),
        earliest=F.expr("min(if(is_rewound, unix_micros(until), NULL))"),
    )
    feeds = planned_extracts.filter("previous_at IS NULL")
    if metrics["rewound"]:
        lines = read_lines_after(F.timestamp_micros(F.lit(metrics["earliest"])))
        planned_extracts = materialize(
            skew_join(
                _build_extract_sequence(lines),
                feeds.select(*FEED_KEY, "until"),
                FEED_KEY,
            )
        )

    update = HistoryUpdate(dataset, feeds, metrics["places"], metrics["rewound"])
    extracts = planned_extracts.filter("until IS NULL OR loaded_at > until").selectExpr(
        *SCAN_KEY,
        "if(previous_at <= until, NULL, previous_at) AS previous_at",
        "next_at",
    )
    extract_lines = skew_join(lines.rows, extracts, SCAN_KEY)
    if complete:
        locator_columns = (*EXTRACT_LINE_ORDER, "entity_id", "extract_run_id")
        merge = merge_snapshots(
            update.active(), extract_lines, extracts, locator_columns
        )
    else:
        unmerged_lines = extract_lines.select(*lines.rows.columns)
        merge = merge_partial(update.active(), unmerged_lines, EXTRACT_LINE_ORDER)
    return update.changes(merge, lines.with_payloads, reached=extracts)


def merge_lines(dataset: Dataset, lines: LineHeaders, *, complete: bool) -> None:
    """Merge entity lines into the history, skipping extracts at or before their feed's watermark.

    If ``complete`` is true, extracts are full snapshots and versions missing from them are closed.
    Otherwise, only the entities present in the extracts are versioned.
    """
    with scratch_scope(dataset.spark):
        dataset.commit(*_prepare_history_merge(dataset, "lines", lines, None, complete))


def merge_landing(
    dataset: Dataset, landing: Dataset | None = None, *, complete: bool
) -> None:
    """Merge lines landed since the last call, in this dataset or another. See ``merge_lines``.

    The result is independent of arrival order. If all or part of an extract arrives late, its feed
    is reprocessed from that extract onward. Older landing table parts are read only in that case.
    """
    landing = landing or dataset
    checkpoint_key = (
        "landing" if landing.root == dataset.root else f"landing {landing.root}"
    )

    def build_headers(lines: DataFrame) -> LineHeaders:
        if unhashed_columns := get_unhashed_columns(dataset):
            stable_hash = F.coalesce(
                object_hash("payload_json", unhashed_columns), "row_hash"
            )
            hashed_lines = lines.filter("row_hash IS NOT NULL").drop("payload")
            lines = materialize(hashed_lines.withColumn("row_hash", stable_hash))
        return LineHeaders.of_landed(lines)

    def read_lines_after(watermark: Column) -> LineHeaders:
        return build_headers(
            read_landing(landing).filter(F.col("loaded_at") > watermark)
        )

    with scratch_scope(dataset.spark):
        new_lines = build_headers(
            read_landing(landing, since=dataset.mark(checkpoint_key))
        )
        changes = _prepare_history_merge(
            dataset, checkpoint_key, new_lines, read_lines_after, complete
        )
        dataset.commit(*changes, marks={checkpoint_key: landing.version})


def archive_old_versions(dataset: Dataset, retention_period: timedelta) -> None:
    """Archive closed versions past retention, removing them from history only after that commit.

    History is final up to the end of its last archived version, even if late data arrives.
    """
    closed_parts = dataset.parts(HISTORY, state={"closed"})
    classified = with_retention_status(dataset.read(HISTORY), retention_period)
    with scratch_scope(dataset.spark):
        classified = materialize(classified.filter("valid_to IS NOT NULL"))
        expired_versions = classified.filter("disposition = 'archived'")
        archive_watermarks = get_last_change_times(expired_versions).withColumnRenamed(
            "until", "archived_until"
        )
        progress = skew_join(
            read_progress(dataset), archive_watermarks, FEED_KEY, "left"
        ).withColumn("final_until", F.greatest("final_until", "archived_until"))
        *archive_writes, history_write = dataset.draft(
            dataset.addition(ARCHIVE, expired_versions, VERSION_KEY),
            dataset.replacement(PROGRESS, progress),
            Write(
                HISTORY,
                classified.filter("disposition = 'kept'"),
                replacing=closed_parts,
            ),
        )
    dataset.commit(*archive_writes)
    dataset.commit(history_write)


def _require_no_history(target: Dataset) -> None:
    if HISTORY.name in target.tables():
        raise ValueError(
            f"{target.root} already has a history; this job needs a new dataset"
        )


def _initialize_dataset(
    target: Dataset, table: Table, history: DataFrame, unhashed_columns: Sequence[str]
) -> None:
    """Initialize a new dataset with the state that subsequent loads require."""
    fingerprints = Write(FINGERPRINTS, derive_fingerprints_from_history(history))
    staged_fingerprints, *staged_writes = target.draft(
        fingerprints, *prepare_initial_history(history, table)
    )
    marks = {UNHASHED_COLUMNS_KEY: sorted(set(unhashed_columns))}
    target.commit(
        *staged_writes, *prepare_initial_fingerprints(staged_fingerprints), marks=marks
    )


def compact_into(
    target: Dataset, history: DataFrame, volatile_columns: Sequence[str]
) -> None:
    """Rehash and compact history, ignoring ``volatile_columns``, and write it to a new dataset.

    The column list is stored with the dataset, so later loads, merges and audits ignore them too.
    """
    _require_no_history(target)
    with scratch_scope(target.spark):
        _initialize_dataset(
            target,
            COMPACTED_HISTORY,
            materialize(compact_history(history, volatile_columns)),
            volatile_columns,
        )


def roll_back_into(
    target: Dataset,
    history: DataFrame,
    since: datetime,
    unhashed_columns: Sequence[str] = (),
) -> None:
    """Create a new dataset from history and fingerprints as they were just before ``since``.

    Use this to recover from a bad load: later valid runs can be replayed into the new dataset,
    leaving the original unchanged. Pass ``unhashed_columns`` if the history was compacted.
    """
    _require_no_history(target)
    _initialize_dataset(
        target, HISTORY, roll_back_history(history, since), unhashed_columns
    )


def rebuild_fingerprints(dataset: Dataset, history: DataFrame) -> None:
    """Rebuild missing or stale fingerprints from the active versions in ``history``.

    Without this, the next load would report the rows of a missing fingerprint as new.
    """
    dataset.commit(
        dataset.replacement(FINGERPRINTS, derive_fingerprints_from_history(history))
    )
