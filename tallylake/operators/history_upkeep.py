"""History maintenance: archive old versions, compact redundant ones and roll back bad loads."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.json_columns import object_hash
from tallylake.operators.history_views import (
    LINEAGE_KEY,
    filter_with_entity_id,
    with_lineage_key,
)
from tallylake.operators.hot_keys import (
    first_after,
    in_order,
    join_by_entity_id,
    last_before,
    sum_before,
)
from tallylake.operators.keys import ENTITY_KEY, VERSION_ORDER


def with_retention_status(history: DataFrame, retention: timedelta) -> DataFrame:
    """Mark each version ``archived`` or ``kept``.

    A version is archived if it was closed at least ``retention`` before the newest version opened,
    unless it is the last known state of its entity.
    """
    max_valid_from = history.select(F.max(F.unix_micros("valid_from"))).scalar()
    is_expired = F.unix_micros("valid_to") <= max_valid_from - retention // timedelta(
        microseconds=1
    )
    sort_key = F.struct(*VERSION_ORDER)
    closed_entities = (
        filter_with_entity_id(history)
        .groupBy(*ENTITY_KEY)
        .agg(F.max(F.struct(sort_key.alias("position"), "valid_to")).alias("last"))
        .filter("last.valid_to IS NOT NULL")
    )
    is_last = sort_key.eqNullSafe(F.col("last.position"))
    disposition = F.when(is_expired & ~is_last, "archived").otherwise("kept")
    joined = join_by_entity_id(history, closed_entities, ENTITY_KEY, VERSION_ORDER)
    return joined.select(*history.columns, disposition.alias("disposition"))


def compact_history(history: DataFrame, volatile_cols: Sequence[str]) -> DataFrame:
    """Rehash versions without ``volatile_cols``, and merge those whose new hashes match.

    Only consecutive versions with no gap or overlap are merged. The result keeps the first
    version's payload and, as ``first_hash``, its old hash; ``row_hash`` is the new hash.
    """
    versions = with_lineage_key(history).withColumn(
        "new_hash", F.coalesce(object_hash("payload", volatile_cols), "row_hash")
    )
    window_aggs = {
        "position": sum_before(F.lit(1)),
        "before": last_before(F.struct("new_hash", "valid_to")),
        "after": first_after(F.struct("new_hash", "valid_from")),
    }
    continues_previous = "before.new_hash = new_hash AND before.valid_to = valid_from"
    is_group_start = F.expr(f"({continues_previous}) IS NOT TRUE")
    is_group_end = F.expr(
        "(after.new_hash = new_hash AND after.valid_from = valid_to) IS NOT TRUE"
    )
    group_end = F.when(is_group_end, F.struct("position", "valid_to"))
    windowed = in_order(
        versions,
        LINEAGE_KEY,
        VERSION_ORDER,
        window_aggs,
        {"later_end": first_after(group_end)},
    )
    return (
        windowed.filter(is_group_start)
        .withColumn("last", F.coalesce(group_end, "later_end"))
        .selectExpr(
            *history.drop(
                "row_hash", "valid_to", "first_hash", "merged_versions"
            ).columns,
            "new_hash AS row_hash",
            "last.valid_to",
            "row_hash AS first_hash",
            "last.position - position + 1 AS merged_versions",
        )
    )


def roll_back_history(history: DataFrame, since: datetime) -> DataFrame:
    """Revert all loads made at or after ``since``."""
    valid_to = F.when(F.col("valid_to") < since, F.col("valid_to"))
    return history.filter(F.col("valid_from") < since).withColumn("valid_to", valid_to)
