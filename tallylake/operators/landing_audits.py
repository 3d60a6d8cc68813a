"""Data quality checks on staged lines and files. All take the output of ``unwrap_lines``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import seconds_between
from tallylake.operators.catalog import explode_by_resource
from tallylake.operators.envelopes import deduplicate_lines, select_entity_lines
from tallylake.operators.keys import LINE_KEY, RUN_KEY, SCAN_KEY, STAGED_FILE_KEY
from tallylake.sources.scratch import materialize


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines with their source location and rejection reason."""
    return deduplicate_lines(
        lines.filter("reason IS NOT NULL").select(*LINE_KEY, "reason", "line_text")
    )


def find_invalid_hashes(lines: DataFrame) -> DataFrame:
    """Return landed lines whose hash is missing or differs from ``computed_hash``."""
    has_invalid_hash = "reason IS NULL AND computed_hash IS NOT NULL AND NOT row_hash <=> computed_hash"
    return deduplicate_lines(
        lines.filter(has_invalid_hash).selectExpr(
            *LINE_KEY,
            "if(row_hash IS NULL, 'missing', 'mismatch') AS problem",
            "row_hash AS stored_hash",
            "computed_hash",
        )
    )


def build_file_log(
    lines: DataFrame, late_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Summarize each staged file: line and duplicate counts, status, and delay after its run."""
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.count("*").alias("copies"),
        F.bool_or(F.isnull("reason")).alias("landed"),
        F.min("staged_at").alias("staged_at"),
        F.min("loaded_at").alias("loaded_at"),
    )
    per_file = per_line.groupBy(*STAGED_FILE_KEY).agg(
        F.count("*").alias("line_count"),
        F.expr("sum(copies - 1)").alias("repeated_rows"),
        F.count_if("landed").alias("landed_lines"),
        F.when(F.bool_and("landed"), "loaded")
        .when(F.bool_or("landed"), "partially_loaded")
        .otherwise("load_failed")
        .alias("status"),
        F.min("staged_at").alias("staged_at"),
        F.min("loaded_at").alias("loaded_at"),
    )
    delay = seconds_between("loaded_at", "staged_at")
    is_late = F.coalesce(delay > late_threshold.total_seconds(), F.lit(False))
    return per_file.withColumns({"delay_seconds": delay, "is_late": is_late})


def run_completeness(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count landed lines per run and resource, flagging absent or uncataloged resources."""
    measures = {
        "line_count": F.count("*"),
        "file_count": F.count_distinct("file_path"),
        "entity_count": F.count_distinct("entity_id"),
    }
    landed_counts = materialize(
        deduplicate_lines(select_entity_lines(lines))
        .groupBy(*SCAN_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    expected = explode_by_resource(
        landed_counts.selectExpr(*RUN_KEY, "true AS is_listed").distinct(), catalog
    )
    status = """
        CASE WHEN is_listed IS NULL THEN 'unlisted'
             WHEN line_count = 0 THEN 'absent'
             ELSE 'landed' END AS status"""
    joined = landed_counts.join(expected, list(SCAN_KEY), "full").fillna(
        0, list(measures)
    )
    return joined.selectExpr(*SCAN_KEY, *measures, status)
