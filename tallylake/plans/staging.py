"""Export each complete scan to the staging directory as line-delimited JSON envelopes.

Files are partitioned as ``run=<run id>/loaded=<load time>/table=<resource>``. The load time
separates runs that have no id. Tenants share files so the file count does not grow with the number
of tenants.
"""

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import utc_text
from tallylake.functions.file_names import folder_name, default_if_empty
from tallylake.operators.envelopes import with_origin, wrap_items
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.keys import SCAN_KEY, STAGED_FILE_KEY
from tallylake.operators.scans import read_scans
from tallylake.plans.layout import by_resource
from tallylake.sources.dataset import Dataset, Part, Table, Write
from tallylake.sources.scratch import scratch_scope

UNNAMED_RUN = "run"
_PARTITION_COLUMNS = ("run", "loaded", "table")
_FILE_PATH_EXPR = "concat(run, '/', loaded, '/', `table`, '.ndjson') AS file_path"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ENVELOPES = Table(
    "envelopes",
    "value string",
    lambda: {name: F.col(name) for name in _PARTITION_COLUMNS},
    format="text",
)
EXPORTS = Table(
    "exports",
    """tenant_id bigint, loaded_at timestamp, resource string, status string, line_count bigint,
    distinct_hashes bigint, responses bigint""",
)


def _with_partition_columns(df: DataFrame) -> DataFrame:
    loaded = F.regexp_replace(utc_text("loaded_at"), r"\+00:00|[-:]", "")
    return df.withColumns({"loaded": loaded, **by_resource()})


def _read_published_lines(stage: Dataset, parts: Iterable[Part]) -> DataFrame:
    """Read lines with their origin and partition columns. ``parts`` must not be empty."""
    path_pattern = (
        "/".join(f"{name}=([^/]+)" for name in _PARTITION_COLUMNS) + r"/[^/]+\z"
    )
    partition_exprs = {
        name: F.regexp_extract("_metadata.file_path", path_pattern, group)
        for group, name in enumerate(_PARTITION_COLUMNS, start=1)
    }
    return with_origin(stage.read(ENVELOPES, parts).withColumns(partition_exprs))


def staged_lines(stage: Dataset, parts: Iterable[Part]) -> DataFrame:
    """Read ``parts`` for ingestion. File paths and line numbers are stable across re-exports."""
    return _read_published_lines(stage, parts).selectExpr(
        "tenant_id", _FILE_PATH_EXPR, "line_no", "value AS line_text"
    )


def list_staged_files(stage: Dataset, since_version: int) -> DataFrame:
    """Return the tenant and ``staged_lines`` path of scans exported after commit ``since_version``.

    Tenants come from the export log and runs from the partition values. Lines are read only when
    the two cannot be joined: a load time and resource have multiple runs, or the load time is null.
    """
    parts_by_scan = defaultdict(list)
    matched_partitions = []
    unmatched_parts = []
    for part in stage.parts_since(ENVELOPES, since_version):
        parts_by_scan[part.folders["loaded"], part.folders["table"]].append(part)
    for (loaded, _), parts in parts_by_scan.items():
        if len(parts) == 1 and loaded != _NULL_PARTITION:
            matched_partitions.append(parts[0].folders)
        else:
            unmatched_parts += parts

    partitions = pa.Table.from_pylist(
        matched_partitions, pa.schema(dict.fromkeys(_PARTITION_COLUMNS, pa.string()))
    )
    queued = stage.read(EXPORTS, stage.parts_since(EXPORTS, since_version)).filter(
        "line_count > 0"
    )
    files = (
        _with_partition_columns(queued)
        .join(stage.spark.createDataFrame(partitions), ["loaded", "table"])
        .selectExpr("tenant_id", _FILE_PATH_EXPR)
    )
    if unmatched_parts:
        files = files.union(
            staged_lines(stage, unmatched_parts).select(*STAGED_FILE_KEY).distinct()
        )
    return files


def _prepare_envelopes_write(
    stage: Dataset, items: DataFrame, outcomes: DataFrame
) -> Write:
    """Build the envelope write for ``items``, replacing lines already staged for the same scans."""
    run = folder_name(default_if_empty(F.col("run_id"), F.lit(UNNAMED_RUN)))
    lines = (
        _with_partition_columns(wrap_items(items))
        .withColumn("run", run)
        .select("value", *_PARTITION_COLUMNS)
    )
    scans = _with_partition_columns(outcomes)
    if existing_parts := stage.parts_for(ENVELOPES, "loaded", scans):
        join_keys = ("tenant_id", "loaded", "table")
        retained_lines = skew_join(
            _read_published_lines(stage, existing_parts), scans, join_keys, "left_anti"
        )
        lines = lines.union(retained_lines.select(*lines.columns))
    return Write(ENVELOPES, lines, replacing=existing_parts)


def _prepare_export_log_write(
    stage: Dataset, items: DataFrame, outcomes: DataFrame
) -> Write:
    """Build the write that upserts each scan's status and counts into the export log."""
    published_counts = items.groupBy(*SCAN_KEY).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("row_hash").alias("distinct_hashes"),
    )
    status = F.expr(
        "if(status != 'ok', status, if(item_count > 0, 'queued', 'empty_skip'))"
    )
    exports = (
        outcomes.join(published_counts, list(SCAN_KEY), "left")
        .withColumn("status", status)
        .fillna(0)
    )
    return stage.renewal(EXPORTS, exports, outcomes, SCAN_KEY)


def export_scans(stage: Dataset, pages: DataFrame, catalog: DataFrame) -> None:
    """Publish the items of every successful scan and log each scan's outcome in ``EXPORTS``.

    Re-exporting a scan replaces its lines. Lines from other runs and tenants are preserved.
    """
    with scratch_scope(stage.spark):
        scans = read_scans(pages, catalog, "row_hash", "row_json").stored()
        outcomes = scans.outcomes()
        stage.commit(
            _prepare_envelopes_write(stage, scans.items("row_json"), outcomes),
            _prepare_export_log_write(
                stage, scans.items("row_hash"), scans.ledger_rows()
            ),
        )
