"""Append-only landing table in which each staged line is landed or quarantined exactly once."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.envelopes import (
    LineHeaders,
    deduplicate_lines,
    unwrap_lines,
    with_variant,
)
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.keys import LINE_KEY, STAGED_FILE_KEY
from tallylake.operators.landing_audits import get_rejected_lines
from tallylake.operators.landing_views import deduplicate_consecutive_lines
from tallylake.plans.staging import ENVELOPES, list_staged_files, staged_lines
from tallylake.sources.dataset import Dataset, Table, Write
from tallylake.sources.scratch import materialize_with_metrics, scratch_scope

# ``payload`` supports querying by key. ``payload_json`` preserves the exact text for hash
# verification, which the variant cannot do because it serializes 1.0 as 1.
_LANDING_BASE_SCHEMA = """
    tenant_id bigint, file_path string, line_no bigint, meta_scan_time timestamp,
    extract_run_id string, loaded_at timestamp, resource_name string, entity_id string,
    row_hash string, payload_json string, payload variant"""

# Landed and quarantined lines are two partitions of one table, so a single pass writes both.
LANDING_LINES = Table(
    "landing",
    f"{_LANDING_BASE_SCHEMA}, is_simplified boolean, reason string, line_text string",
    lambda: {"outcome": F.expr("if(reason IS NULL, 'landed', 'quarantined')")},
    rebalance=False,
    sorted_by=("resource_name", "loaded_at"),
)
LOADED_FILES = Table(
    "loaded_files", "tenant_id bigint, file_path string, version bigint"
)
MAX_LOADED_FILES_PARTS = 30
REJECTED_LINES = Table(
    "rejected_lines",
    "tenant_id bigint, file_path string, line_no bigint, reason string, line_text string",
)
CHANGED_LINES = Table(
    "changed_lines",
    """tenant_id bigint, file_path string, line_no bigint, resource string, entity_id string,
    row_hash string, loaded_at timestamp, last_seen timestamp, line_count bigint,
    extract_run_id string, payload string""",
)


def read_landing(dataset: Dataset, since: int = 0) -> DataFrame:
    """Read the landed lines, optionally only those committed after version ``since``."""
    parts = dataset.parts_since(LANDING_LINES, since, outcome={"landed"})
    return dataset.read(replace(LANDING_LINES, schema=_LANDING_BASE_SCHEMA), parts)


def read_quarantine(dataset: Dataset) -> DataFrame:
    """Read the quarantined lines with their rejection reasons."""
    parts = dataset.parts(LANDING_LINES, outcome={"quarantined"})
    return dataset.read(replace(LANDING_LINES, schema=REJECTED_LINES.schema), parts)


def _record_loaded_files(dataset: Dataset, files: DataFrame) -> Write:
    """Prepare an append to ``LOADED_FILES``, compacting it as needed since every load reads it."""
    loaded_files = files.withColumn(
        "version", F.lit(dataset.version + 1).cast("bigint")
    )
    if len(dataset.parts(LOADED_FILES)) < MAX_LOADED_FILES_PARTS:
        return Write(LOADED_FILES, loaded_files)
    return dataset.replacement(
        LOADED_FILES, dataset.read(LOADED_FILES).union(loaded_files).distinct()
    )


def _read_previously_landed_lines(dataset: Dataset, files: DataFrame) -> DataFrame:
    """Read the landing table parts with lines from ``files``, according to ``LOADED_FILES``."""
    loaded_files = skew_join(
        dataset.read(LOADED_FILES), files, STAGED_FILE_KEY, "left_semi"
    )
    versions = {
        version for (version,) in loaded_files.select("version").distinct().collect()
    }
    return dataset.read(
        LANDING_LINES,
        [part for part in dataset.parts(LANDING_LINES) if part.version in versions],
    )


def landing_writes(
    dataset: Dataset, staged: DataFrame, new_files: DataFrame | None = None
) -> list[Write]:
    """Prepare the writes that append the ``staged`` lines not yet in the dataset.

    Deduplication checks only the commits that loaded the same files, so loading new files never
    scans the landing table, regardless of its size. Passing ``new_files`` saves a pass over the
    lines; it must include every file that has new lines.
    """
    files = staged.select(*STAGED_FILE_KEY).distinct()
    new_lines = staged.select(*LINE_KEY, "line_text")
    if dataset.parts(LANDING_LINES):
        new_lines = skew_join(
            new_lines,
            _read_previously_landed_lines(dataset, files),
            LINE_KEY,
            "left_anti",
        )
    unwrapped = unwrap_lines(
        deduplicate_lines(new_lines), "payload_json", spare_cells=True
    )
    lines = with_variant(unwrapped).withColumns(
        {
            "meta_scan_time": F.current_timestamp(),
            "line_text": F.when(F.isnotnull("reason"), F.col("line_text")),
        }
    )
    return [
        Write(LANDING_LINES, lines),
        _record_loaded_files(dataset, files if new_files is None else new_files),
    ]


def land_lines(dataset: Dataset, staged: DataFrame) -> None:
    """Idempotently append staged lines to the landing table."""
    dataset.commit(*landing_writes(dataset, staged))


def land_stage(dataset: Dataset, stage: Dataset) -> None:
    """Load the files published to ``stage`` since the last call into the landing table."""
    checkpoint_key = f"stage {stage.root}"
    since = dataset.mark(checkpoint_key)
    if parts := stage.parts_since(ENVELOPES, since):
        writes = landing_writes(
            dataset, staged_lines(stage, parts), list_staged_files(stage, since)
        )
        dataset.commit(*writes, marks={checkpoint_key: stage.version})


def quarantine_lines(dataset: Dataset, staged: DataFrame) -> None:
    """Idempotently append invalid lines to ``REJECTED_LINES`` without loading the valid ones."""
    dataset.commit(
        dataset.addition(
            REJECTED_LINES, get_rejected_lines(unwrap_lines(staged)), LINE_KEY
        )
    )


def write_changed_lines(dataset: Dataset, lines: LineHeaders) -> None:
    """Overwrite ``CHANGED_LINES`` with the lines that differ from their entity's previous line."""
    with scratch_scope(dataset.spark):
        changed_lines = deduplicate_consecutive_lines(lines.rows)
        changed_lines, metrics = materialize_with_metrics(
            changed_lines, rows=F.count("*")
        )
        rows = lines.with_payloads(changed_lines, metrics["rows"])
        dataset.commit(dataset.replacement(CHANGED_LINES, rows))
