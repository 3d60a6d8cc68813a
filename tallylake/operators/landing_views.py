"""Views over append-only landing rows. All take ``select_entity_lines`` output, or its headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import as_amount, as_date
from tallylake.functions.json_columns import extract_object_cells
from tallylake.operators.envelopes import LineHeaders, deduplicate_lines
from tallylake.operators.history_views import with_payload_fields
from tallylake.operators.hot_keys import (
    first_after,
    in_order,
    last_before,
    get_last_row_per_key,
    skew_join,
    sum_before,
)
from tallylake.operators.keys import ENTITY_KEY, FEED_KEY, LINE_ORDER
from tallylake.sources.scratch import materialize_with_metrics


def latest_lines(lines: DataFrame) -> DataFrame:
    """Return each entity's last line by load time, file and line number, ignoring arrival time."""
    return get_last_row_per_key(
        lines.filter("entity_id IS NOT NULL"), ENTITY_KEY, LINE_ORDER
    )


def get_current_entities(lines: LineHeaders) -> DataFrame:
    """Return each entity's latest line with its first load time and ``in_latest_extract`` flag."""
    # Keep null-id lines as one group per feed, since they can also determine the latest extract.
    latest = get_last_row_per_key(
        lines.rows, ENTITY_KEY, LINE_ORDER, first_loaded_at=F.min("loaded_at")
    )
    latest, metrics = materialize_with_metrics(latest, rows=F.count("*"))
    latest_extracts = latest.groupBy(*FEED_KEY).agg(
        F.max("loaded_at").alias("latest_extract")
    )
    current = (
        skew_join(latest.filter("entity_id IS NOT NULL"), latest_extracts, FEED_KEY)
        .withColumn("in_latest_extract", F.expr("loaded_at = latest_extract"))
        .drop("latest_extract")
    )
    return lines.with_payloads(current, metrics["rows"])


def deduplicate_consecutive_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with the same hash as their entity's previous line.

    Each remaining line gets the ``line_count`` and ``last_seen`` time of its group of duplicates.
    """
    window_aggs = {
        "position": sum_before(F.lit(1)),
        "hash_before": last_before(F.col("row_hash")),
        "hash_after": first_after(F.col("row_hash")),
    }
    group_end = F.when(
        F.expr("NOT hash_after <=> row_hash"), F.struct("position", "loaded_at")
    )
    group_end_aggs = {"later_end": first_after(group_end)}
    lines_with_id = lines.filter("entity_id IS NOT NULL")
    windowed = in_order(
        deduplicate_lines(lines_with_id),
        ENTITY_KEY,
        LINE_ORDER,
        window_aggs,
        group_end_aggs,
        sized_like=lines_with_id,
    )
    deduplicated = (
        windowed.filter("NOT hash_before <=> row_hash")
        .withColumn("last", F.coalesce(group_end, "later_end"))
        .selectExpr(
            *lines.columns,
            "last.loaded_at AS last_seen",
            "last.position - position + 1 AS line_count",
        )
    )
    lines_without_id = deduplicate_lines(lines.filter("entity_id IS NULL"))
    return deduplicated.unionByName(
        lines_without_id.selectExpr("*", "loaded_at AS last_seen", "1L AS line_count")
    )


def typed_invoices(lines: DataFrame) -> DataFrame:
    """Return the latest state of each invoice as typed columns, counting failed conversions."""
    string_fields = ("document_nr", "contact_id", "status", "currency")
    converters = {"issue_date": as_date, "due_date": as_date, "total": as_amount}
    typed_cols = {name: convert(F.col(name)) for name, convert in converters.items()}
    invalid_count = sum(
        (F.isnotnull(name) & F.isnull(typed_cols[name])).cast("int")
        for name in typed_cols
    )
    invoices = latest_lines(lines.filter("resource = 'invoices'"))
    return with_payload_fields(invoices, *string_fields, *typed_cols).select(
        "tenant_id",
        "entity_id",
        *string_fields,
        *(value.alias(name) for name, value in typed_cols.items()),
        invalid_count.alias("bad_values"),
    )


def unflatten_list(parents: DataFrame, list_name: str, *fields: str) -> DataFrame:
    """Unflatten a list into child rows: ``<list_name>_<n>_<field>`` becomes a column of row n."""
    prefix = f"{list_name}_"
    parsed = parents.select(
        *ENTITY_KEY, extract_object_cells("payload", prefix).alias("cells")
    )
    name_parts = F.split(F.substr("column_name", F.lit(len(prefix) + 1)), "_", 2)
    cells = (
        parsed.select(*ENTITY_KEY, F.inline("cells"))
        .withColumns({"position": F.get(name_parts, 0), "field": F.get(name_parts, 1)})
        .filter(F.isnotnull("field") & F.col("position").rlike(r"\A(0|[1-9]\d{0,8})\z"))
    )
    return cells.groupBy(
        *ENTITY_KEY, F.col("position").cast("int").alias("position_no")
    ).agg(
        *(
            F.max(F.when(F.col("field") == name, F.col("value_text"))).alias(name)
            for name in fields
        )
    )


def invoice_positions(lines: DataFrame) -> DataFrame:
    """Return one row per position (line item) in the latest state of each invoice."""
    invoices = latest_lines(lines.filter("resource = 'invoices'"))
    return unflatten_list(
        invoices, "positions", "id", "text", "quantity", "unit_price"
    ).select(
        "tenant_id",
        "entity_id",
        "position_no",
        F.col("id").alias("position_id"),
        F.col("text").alias("item_text"),
        as_amount(F.col("quantity")).alias("quantity"),
        as_amount(F.col("unit_price")).alias("unit_price"),
    )
