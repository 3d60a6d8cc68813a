"""Long-format views of flattened items, with schema profiling and drift detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.json_values import TYPE_NAMES
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.keys import ITEM_KEY, SCAN_KEY
from tallylake.operators.scans import Scans
from tallylake.operators.snapshots import (
    align_with_previous_snapshot,
    build_snapshot_sequence,
)

# Sets of value types are encoded as bitmasks over these names, which aggregate faster than collect_set.
_NON_NULL_TYPES = sorted(set(TYPE_NAMES.values()) - {"null"})

# Suggested column type for each set of value types. Any other combination falls back to text.
TYPE_HINTS = {
    "": "unknown",
    "integer": "bigint",
    "float": "double",
    "float,integer": "double",
    "boolean": "boolean",
    "list": "json",
    "object": "json",
    "list,object": "json",
}


def to_long_format(items: DataFrame) -> DataFrame:
    """Explode the ``json_cells`` field into one row per item and column."""
    return items.select(*ITEM_KEY, F.inline("json_cells"))


def find_name_collisions(items: DataFrame) -> DataFrame:
    """Find column names shared by multiple flattened leaf fields of an item. Requires ``collisions``."""
    return items.select(*ITEM_KEY, F.inline("collisions")).select(
        *ITEM_KEY,
        "column_name",
        F.size("values").cast("bigint").alias("leaf_count"),
        F.size(F.array_distinct("values")).cast("bigint").alias("distinct_values"),
        F.element_at("values", -1).alias("kept_json"),
    )


def _type_to_bitmask(column: str) -> Column:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {1 << bit}" for bit, name in enumerate(_NON_NULL_TYPES)
    )
    return F.expr(f"CASE {column} {when_clauses} ELSE 0 END")


def _bitmask_to_type_names(column: str) -> Column:
    name_exprs = (
        f"if(getbit({column}, {bit}) = 1, '{name}', NULL)"
        for bit, name in enumerate(_NON_NULL_TYPES)
    )
    return F.expr(
        f"if({column} IS NULL, NULL, concat_ws(',', {', '.join(name_exprs)}))"
    )


def profile_schema(scans: Scans) -> DataFrame:
    """Profile each resource's columns: presence and null counts, observed types and a suggested type.

    Scan items must include the ``column_types`` field.
    """
    column_stats = (
        scans.items()
        .select("resource", "tenant_id", F.inline("column_types"))
        .groupBy("resource", "column_name")
        .agg(
            F.count("*").alias("present_items"),
            F.expr("count_if(value_type = 'null')").alias("null_items"),
            F.count_distinct("tenant_id").alias("tenants"),
            F.bit_or(_type_to_bitmask("value_type")).alias("types"),
        )
        .withColumn("value_types", _bitmask_to_type_names("types"))
    )
    item_counts = (
        scans.successful()
        .groupBy("resource")
        .agg(F.sum("item_count").alias("resource_items"))
    )
    type_hints = F.create_map(
        *(F.lit(text) for pair in TYPE_HINTS.items() for text in pair)
    )
    return skew_join(column_stats, item_counts, ["resource"]).select(
        "resource",
        "column_name",
        "resource_items",
        "present_items",
        "null_items",
        "tenants",
        "value_types",
        F.coalesce(type_hints[F.col("value_types")], F.lit("text")).alias("type_hint"),
    )


def detect_schema_drift(scans: Scans) -> DataFrame:
    """Detect columns added, dropped or retyped between consecutive non-empty scans of a feed.

    Scan items must include the ``column_types`` field.
    """
    scan_columns = (
        scans.items(
            of=build_snapshot_sequence(scans.successful().filter("item_count > 0"))
        )
        .selectExpr(
            *SCAN_KEY,
            "next_at",
            "previous_at IS NULL AS is_first",
            "inline(column_types)",
        )
        .groupBy(*SCAN_KEY, "next_at", "is_first", "column_name")
        .agg(F.bit_or(_type_to_bitmask("value_type")).alias("types"))
    )
    aligned = align_with_previous_snapshot(
        scan_columns, "column_name", "struct(types, is_first)", "types"
    )
    change_type = F.expr(
        """
        CASE WHEN current IS NULL THEN 'dropped'
             WHEN previous IS NULL AND NOT current.is_first THEN 'added'
             WHEN previous != 0 AND current.types NOT IN (0, previous) THEN 'retyped' END"""
    )
    return aligned.select(
        *SCAN_KEY,
        "column_name",
        change_type.alias("change"),
        _bitmask_to_type_names("previous").alias("old_types"),
        _bitmask_to_type_names("current.types").alias("new_types"),
    ).filter("change IS NOT NULL")
