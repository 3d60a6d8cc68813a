"""Incrementally update tables from a stream of staged lines that may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.conversions import utc_day
from tallylake.operators.changes import COUNT_COLUMNS, classify_changes, count_changes
from tallylake.operators.envelopes import (
    select_entity_lines,
    number_lines,
    unwrap_lines,
)
from tallylake.operators.history_merge import build_entity_versions
from tallylake.operators.hot_keys import get_last_row_per_key, skew_join
from tallylake.operators.keys import ENTITY_KEY, FEED_KEY, EXTRACT_LINE_ORDER, SCAN_KEY
from tallylake.operators.landing_views import latest_lines
from tallylake.operators.snapshots import build_snapshot_sequence
from tallylake.plans.landing import landing_writes
from tallylake.sources.dataset import Dataset, Write
from tallylake.sources.scratch import materialize, materialize_with_metrics
from tallylake.sources.tables import repartition_small_scan
from tallylake.streaming.batches import start_journal_writer, start_batch_writer
from tallylake.streaming.logs import Log, keep_latest_revision

_LINE_SCHEMA = """
    tenant_id bigint, resource string, entity_id string, loaded_at timestamp, file_path string,
    line_no bigint, row_hash string"""
_VERSION_KEY = (*ENTITY_KEY, "valid_from")


def _latest_version_starts(starts: DataFrame) -> DataFrame:
    """Keep each version's latest revision. Tombstones (null hashes) lose ties within a batch."""
    return get_last_row_per_key(starts, _VERSION_KEY, ["revision", "row_hash"])


def _with_valid_to(starts: DataFrame) -> DataFrame:
    next_start = F.lead("valid_from").over(
        Window.partitionBy(*ENTITY_KEY).orderBy("valid_from")
    )
    return starts.filter("row_hash IS NOT NULL").withColumn("valid_to", next_start)


CURRENT = Log(
    "current_entities", f"{_LINE_SCHEMA}, payload string", ENTITY_KEY, latest_lines
)
HASH_JOURNAL = Log("hash_journal", _LINE_SCHEMA, SCAN_KEY, dated_by="loaded_at")
EXTRACT_COUNTS = Log(
    "extract_counts",
    "tenant_id bigint, resource string, loaded_at timestamp, "
    + ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    FEED_KEY,
    keep_latest_revision(*FEED_KEY, "loaded_at"),
)
PAYLOAD_JOURNAL = Log(
    "payload_journal",
    f"{_LINE_SCHEMA}, payload string, extract_run_id string",
    ENTITY_KEY,
    dated_by="loaded_at",
)
# valid_to is derived on read, so closing a version does not rewrite any rows.
STREAMED_HISTORY = Log(
    "streamed_history",
    """tenant_id bigint, resource string, entity_id string, valid_from timestamp, row_hash string,
    payload string, extract_run_id string""",
    ENTITY_KEY,
    _latest_version_starts,
    _with_valid_to,
)


def _parse_entity_lines(batch: DataFrame, *fields: str) -> DataFrame:
    return select_entity_lines(unwrap_lines(repartition_small_scan(batch), *fields))


def start_landing(
    staged: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each staged line exactly once to either the landing table or the quarantine table."""
    return start_batch_writer(staged, root, "landing", landing_writes, every)


def start_file_landing(
    raw_lines_df: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Add line numbers to a stream of envelope files, then ingest it as in ``start_landing``."""

    def build_writes(dataset: Dataset, batch: DataFrame) -> list[Write]:
        return landing_writes(dataset, number_lines(batch))

    return start_batch_writer(raw_lines_df, root, "file_landing", build_writes, every)


def start_current_entities(
    staged: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each entity's latest line into ``CURRENT``. Late lines never overwrite newer ones."""

    def upsert(dataset: Dataset, batch: DataFrame) -> list[Write]:
        lines_df = _parse_entity_lines(batch, "payload_json").drop("extract_run_id")
        return [CURRENT.appending(dataset, latest_lines(lines_df))]

    return start_batch_writer(
        staged, root, CURRENT.table.name, upsert, every, [CURRENT]
    )


def _recompute_extract_counts(
    dataset: Dataset, arrived: DataFrame, days: set[str]
) -> DataFrame:
    """Recount each extract with new lines, and the next extract, which is diffed against it."""
    existing_counts_df = EXTRACT_COUNTS.look_up(dataset, arrived)
    feed_window = Window.partitionBy(*FEED_KEY).orderBy("loaded_at")
    extracts_df, metrics = materialize_with_metrics(
        arrived.selectExpr(*SCAN_KEY, "true AS has_grown")
        .union(existing_counts_df.selectExpr(*SCAN_KEY, "false"))
        .groupBy(*SCAN_KEY)
        .agg(F.bool_or("has_grown").alias("has_grown"))
        .withColumn(
            "is_outdated", F.bool_or("has_grown").over(feed_window.rowsBetween(-1, 0))
        )
        .withColumn(
            "is_needed", F.bool_or("has_grown").over(feed_window.rowsBetween(-1, 1))
        )
        .filter("is_needed"),
        days=F.collect_set(utc_day("loaded_at").cast("string")),
    )
    journal_df = HASH_JOURNAL.look_up(
        dataset, extracts_df, metrics["days"].__contains__
    )
    lines_df = skew_join(
        arrived.union(journal_df), build_snapshot_sequence(extracts_df), SCAN_KEY
    )
    classified_df = classify_changes(lines_df, order=EXTRACT_LINE_ORDER)
    counts_df = count_changes(
        classified_df.select(*SCAN_KEY, *EXTRACT_LINE_ORDER, "change").distinct()
    )
    return counts_df.join(
        extracts_df.filter("is_outdated"), list(SCAN_KEY), "left_semi"
    )


def start_change_counts(
    staged: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each extract's new, updated and unchanged row counts in ``EXTRACT_COUNTS``."""
    return start_journal_writer(
        staged,
        root,
        HASH_JOURNAL,
        _parse_entity_lines,
        EXTRACT_COUNTS,
        _recompute_extract_counts,
        every,
    )


def _recompute_history(
    dataset: Dataset, arrived: DataFrame, days: set[str]
) -> DataFrame:
    """Rebuild each affected entity's versions, starting from its earliest incoming line.

    The version valid just before that point is the baseline, so earlier lines are not replayed.
    Versions from that point on are tombstoned, then reinserted if they are still valid.
    """
    first_day = min(days)
    entities_df = materialize(
        arrived.groupBy(*ENTITY_KEY).agg(F.min("loaded_at").alias("since"))
    )
    history_df = STREAMED_HISTORY.look_up(
        dataset, entities_df, columns=[*_VERSION_KEY, "row_hash"]
    )
    versions_df = skew_join(
        history_df.filter("row_hash IS NOT NULL"), entities_df, ENTITY_KEY
    )
    prior_versions_df = get_last_row_per_key(
        versions_df.filter("valid_from < since"), ENTITY_KEY, ["valid_from"]
    )
    baseline_df = prior_versions_df.selectExpr(
        *ENTITY_KEY, "row_hash", "valid_from AS loaded_at"
    )

    journal_df = PAYLOAD_JOURNAL.look_up(
        dataset, entities_df, lambda day: day >= first_day
    )
    replay_df = (
        skew_join(journal_df, entities_df, ENTITY_KEY)
        .filter("loaded_at >= since")
        .drop("since")
    )
    lines_df = arrived.union(replay_df).unionByName(
        baseline_df, allowMissingColumns=True
    )
    rebuilt_df = build_entity_versions(lines_df, EXTRACT_LINE_ORDER).filter(
        "line_no IS NOT NULL"
    )
    tombstones_df = versions_df.filter("valid_from >= since").select(*_VERSION_KEY)
    return rebuilt_df.unionByName(tombstones_df, allowMissingColumns=True)


def start_history_merge(
    staged: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Merge new and late lines into ``STREAMED_HISTORY``. Missing entities are not expired."""

    def build_entries(batch: DataFrame) -> DataFrame:
        return _parse_entity_lines(batch, "payload_json").filter(
            "entity_id IS NOT NULL"
        )

    return start_journal_writer(
        staged,
        root,
        PAYLOAD_JOURNAL,
        build_entries,
        STREAMED_HISTORY,
        _recompute_history,
        every,
    )
