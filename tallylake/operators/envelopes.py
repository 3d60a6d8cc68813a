"""Serialize rows to line-delimited JSON envelopes for staging, and parse staged lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import as_instant, utc_text
from tallylake.functions.json_columns import parse_envelope
from tallylake.operators.hot_keys import in_order, sum_before
from tallylake.operators.key_filter import bloom_filter_join
from tallylake.operators.keys import LINE_KEY, STAGED_FILE_KEY
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import repartition_small_scan

# Each exported line starts with its tenant id and item number, so tenants can share large files.
_LINE_ORIGIN_PATTERN = r'\A\{"_tenant_id":(-?\d+),"_item_no":(\d+),'
# Half the variant size limit, leaving room for encoding overhead.
_MAX_SIMPLIFIED_BYTES = 64 << 20


def wrap_items(items: DataFrame) -> DataFrame:
    """Serialize each item to a JSON envelope in the ``value`` column. Requires ``row_json``."""
    header = F.to_json(
        F.struct(
            F.col("tenant_id").alias("_tenant_id"),
            F.col("item_no").alias("_item_no"),
            F.col("run_id").alias("_extract_run_id"),
            utc_text("loaded_at").alias("_loaded_at"),
            F.col("resource").alias("_resource"),
        )
    )
    line = F.concat(
        F.rtrim(header, F.lit("}")), F.lit(',"payload":'), "row_json", F.lit("}")
    )
    return items.withColumn("value", line).drop("row_json")


def with_origin(exported_lines: DataFrame) -> DataFrame:
    """Add ``tenant_id`` and ``line_no`` to lines from ``wrap_items`` without parsing the JSON."""
    return exported_lines.withColumns(
        {
            name: F.regexp_extract("value", _LINE_ORIGIN_PATTERN, group).cast("bigint")
            for group, name in enumerate(["tenant_id", "line_no"], start=1)
        }
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Convert raw text rows into staged lines with a per-file ``line_no``.

    Rows must come directly from text files and include their split offset. They are ordered by
    split and then by position within it, so line numbers don't depend on how a file was split.
    """
    lines = materialize(
        raw_lines.withColumn("arrival", F.monotonically_increasing_id())
    )
    numbered = in_order(
        lines, STAGED_FILE_KEY, ["split", "arrival"], {"earlier": sum_before(F.lit(1))}
    )
    return numbered.selectExpr(
        *STAGED_FILE_KEY, "earlier + 1 AS line_no", "staged_at", "line_text"
    )


def prefilter_by_keyword(staged_lines: DataFrame, keyword: str) -> DataFrame:
    """Drop lines that cannot contain ``keyword``, to avoid parsing them.

    ``keyword`` must consist of ASCII letters. Lines with Unicode escapes that could encode it are kept.
    """
    return staged_lines.filter(
        F.col("line_text").contains(keyword) | F.col("line_text").contains(r"\u00")
    )


def unwrap_lines(
    staged_lines: DataFrame, *fields: str, spare_cells: bool = False
) -> DataFrame:
    """Add the parsed envelope fields, ``entity_id``, ``row_hash`` and the requested ``PAYLOAD_FIELDS``.

    ``reason`` holds the rejection reason and is null for valid lines. Rows are not deduplicated.
    """
    envelope = parse_envelope(
        "line_text", ["entity_id", "row_hash", *fields], spare_cells
    )
    path_error = F.when(F.isnull("tenant_id"), "bad_path")
    timestamp_error = F.expr(
        "if(loaded_text IS NOT NULL AND loaded_at IS NULL, 'bad_time', NULL)"
    )
    return (
        staged_lines.withColumn("content", envelope)
        .select(*staged_lines.columns, "content.*")
        .withColumn("loaded_at", as_instant(F.col("loaded_text")))
        .withColumn("reason", F.coalesce(path_error, "problem", timestamp_error))
        .drop("problem", "loaded_text")
    )


def with_variant(lines: DataFrame) -> DataFrame:
    """Parse ``payload_json`` into the variant column ``payload``. Requires ``spare_cells``.

    Not every JSON value fits in a variant. As a fallback, top-level values that are too deeply
    nested or too long are stored as JSON strings and ``is_simplified`` is set. The payload is null
    if it is too large even for this fallback.
    """
    value_expr = """
        CASE cell.value_type
            WHEN 'string' THEN CAST(cell.value_text AS variant)
            ELSE nvl(try_parse_json(nvl(cell.value_text, 'null')), CAST(cell.value_text AS variant))
        END"""
    map_expr = f"map_from_entries(transform(spare_cells, cell -> (cell.column_name, {value_expr})))"
    simplified_payload = F.coalesce(
        F.to_variant_object(F.expr(map_expr)), F.col("payload_json").cast("variant")
    )
    within_size_limit = F.octet_length("payload_json") <= _MAX_SIMPLIFIED_BYTES
    return lines.withColumn("payload", F.try_parse_json("payload_json")).withColumns(
        {
            "payload": F.coalesce(
                "payload", F.when(within_size_limit, simplified_payload)
            ),
            "is_simplified": F.isnull("payload") & F.isnotnull("payload_json"),
        }
    )


def select_entity_lines(lines: DataFrame) -> DataFrame:
    """Keep the parsed or landed lines that have a resource, a load time and a hash.

    ``resource_name`` is renamed to ``resource`` so that an extract has the same key as a scan.
    """
    has_required_fields = (
        "resource_name IS NOT NULL AND loaded_at IS NOT NULL AND row_hash IS NOT NULL"
    )
    return (
        lines.filter(has_required_fields)
        .drop("reason", "line_text", "staged_at", "meta_scan_time", "payload")
        .withColumnsRenamed({"resource_name": "resource", "payload_json": "payload"})
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on ``LINE_KEY``, since a file may be queued more than once."""
    return lines.dropDuplicates(list(LINE_KEY))


@dataclass(frozen=True)
class LineHeaders:
    """Entity line metadata, with payloads fetched only for the lines that a job needs.

    Most lines in a full extract are unchanged from the previous day. Late materialization leaves
    their payloads in the source table, which avoids copying and sorting them.
    """

    rows: DataFrame
    source: DataFrame
    payload: Column

    @classmethod
    def of_staged(cls, staged_lines: DataFrame) -> "LineHeaders":
        rows = materialize(
            select_entity_lines(unwrap_lines(repartition_small_scan(staged_lines)))
        )
        payload = parse_envelope("source_text", ["payload_json"]).payload_json
        return cls(
            rows,
            staged_lines.selectExpr(*LINE_KEY, "line_text AS source_text"),
            payload,
        )

    @classmethod
    def of_landed(cls, landed_lines: DataFrame) -> "LineHeaders":
        source = landed_lines.selectExpr(*LINE_KEY, "payload_json AS source_text")
        return cls(
            select_entity_lines(landed_lines).drop("payload"),
            source,
            F.col("source_text"),
        )

    def with_payloads(self, selected_rows: DataFrame, max_rows: int) -> DataFrame:
        """Join ``payload`` from the source table onto ``selected_rows``.

        The rows must be materialized, unique on ``LINE_KEY`` and number at most ``max_rows``.
        """
        matched = deduplicate_lines(
            bloom_filter_join(self.source, selected_rows, LINE_KEY, at_most=max_rows)
        )
        return matched.withColumn("payload", self.payload).drop("source_text")
