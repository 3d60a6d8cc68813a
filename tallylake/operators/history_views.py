"""Views over SCD Type 2 history: current state, point-in-time state and change feeds."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.conversions import utc_day
from tallylake.functions.json_columns import (
    extract_object_fields,
    extract_object_members,
)
from tallylake.operators.hot_keys import (
    first_after,
    in_order,
    join_by_entity_id,
    last_before,
    get_last_row_per_key,
    skew_join,
)
from tallylake.operators.keys import ENTITY_KEY, FEED_KEY, VERSION_KEY, VERSION_ORDER
from tallylake.sources.scratch import materialize

# Groups versions by entity. Each version with a null entity id forms its own group.
LINEAGE_KEY = (*ENTITY_KEY, "_alone")


def with_lineage_key(history: DataFrame) -> DataFrame:
    """Add the ``_alone`` column required by ``LINEAGE_KEY``."""
    return history.withColumn(
        "_alone", F.when(F.isnull("entity_id"), F.struct(*VERSION_ORDER))
    )


def filter_with_entity_id(history: DataFrame) -> DataFrame:
    """Keep versions with a non-null ``entity_id``."""
    return history.filter("entity_id IS NOT NULL")


def is_valid_at(instant: Column) -> Column:
    """Return whether a version is valid at ``instant``. ``valid_to`` is exclusive."""
    ends_later = F.isnull("valid_to") | (F.col("valid_to") > instant)
    return (F.col("valid_from") <= instant) & ends_later


def with_payload_fields(rows: DataFrame, *fields: str) -> DataFrame:
    """Replace ``payload`` with a string column for each of the given top-level ``fields``."""
    parsed = rows.withColumn("_fields", extract_object_fields("payload", fields))
    return parsed.select("*", "_fields.*").drop("_fields", "payload")


def get_active_versions(history: DataFrame) -> DataFrame:
    """Return all open versions, flagging each entity's latest with ``is_latest``."""
    active = history.filter("valid_to IS NULL")
    sort_key = F.struct(*VERSION_ORDER)
    # Few entities have multiple active versions. Materializing them gives Spark their size, so it
    # can broadcast them instead of shuffling payloads.
    multi_version_entities = materialize(
        filter_with_entity_id(active)
        .groupBy(*ENTITY_KEY)
        .agg(F.count("*").alias("rivals"), F.max(sort_key).alias("latest"))
        .filter("rivals > 1")
    )
    is_latest = F.isnull("latest") | (sort_key == F.col("latest"))
    return join_by_entity_id(
        active, multi_version_entities, ENTITY_KEY, VERSION_ORDER
    ).select(*VERSION_KEY, "entity_id", "payload", is_latest.alias("is_latest"))


def get_latest_versions(active: DataFrame) -> DataFrame:
    """Return the latest version of each entity, plus all versions without an id."""
    return get_last_row_per_key(
        with_lineage_key(active), LINEAGE_KEY, VERSION_ORDER
    ).drop("_alone")


def get_current_rows(history: DataFrame, resource: str, *fields: str) -> DataFrame:
    """Return a resource's current rows, with the given payload ``fields`` as string columns."""
    active = history.filter((F.col("resource") == resource) & F.isnull("valid_to"))
    active = active.select(*VERSION_KEY, "entity_id", "payload")
    return get_latest_versions(
        with_payload_fields(active, *fields) if fields else active.drop("payload")
    )


def as_of(history: DataFrame, instants: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each of ``instants``, in one table scan with no shuffle."""
    valid_instants = F.filter(F.array(*map(F.lit, instants)), is_valid_at)
    in_range = history.filter(
        (F.col("valid_from") <= max(instants))
        & (F.isnull("valid_to") | (F.col("valid_to") > min(instants)))
    )
    return in_range.select(
        F.explode(valid_instants).alias("as_of"), *VERSION_KEY, "entity_id", "payload"
    )


def net_changes(
    history: DataFrame, from_time: datetime, to_time: datetime
) -> DataFrame:
    """Return the entities whose state at ``to_time`` differs from their state at ``from_time``."""

    def get_hash_at(instant: datetime) -> Column:
        return F.max(
            F.when(is_valid_at(F.lit(instant)), F.struct(*VERSION_ORDER))
        ).row_hash

    states = (
        filter_with_entity_id(history)
        .filter(F.col("valid_from") <= max(from_time, to_time))
        .groupBy("entity_id", *FEED_KEY)
        .agg(
            get_hash_at(from_time).alias("old_hash"),
            get_hash_at(to_time).alias("new_hash"),
            F.count_if(F.col("valid_from") > from_time).alias("versions_between"),
        )
    )
    change_type = """
        CASE WHEN old_hash IS NULL THEN 'added'
             WHEN new_hash IS NULL THEN 'removed'
             ELSE 'changed' END AS change"""
    return states.filter("old_hash IS DISTINCT FROM new_hash").selectExpr(
        *ENTITY_KEY, change_type, "old_hash", "new_hash", "versions_between"
    )


def change_feed(history: DataFrame) -> DataFrame:
    """Convert validity intervals to CDC events: insert, update, delete and reinsert."""
    window_aggs = {
        "before": last_before(F.struct("valid_to")),
        "next_from": first_after(F.col("valid_from")),
    }
    versions = filter_with_entity_id(history).select(
        *VERSION_KEY, "entity_id", "valid_to"
    )
    content_key = (*ENTITY_KEY, "row_hash")
    recurring_hashes = (
        versions.groupBy(*content_key)
        .agg(F.min("valid_from").alias("first_from"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    versions = in_order(versions, ENTITY_KEY, VERSION_ORDER, window_aggs)
    versions = skew_join(versions, recurring_hashes, content_key, "left")
    operations = """
        array(CASE WHEN before IS NULL THEN 'insert'
                   WHEN before.valid_to < valid_from THEN 'reinsert'
                   ELSE 'update' END,
              if(valid_to IS NOT NULL AND coalesce(next_from > valid_to, true), 'delete', NULL))"""
    events = versions.withColumn("operation", F.explode(F.expr(operations)))
    return events.filter("operation IS NOT NULL").selectExpr(
        *VERSION_KEY,
        "operation",
        "entity_id",
        "if(operation = 'delete', valid_to, valid_from) AS changed_at",
        "operation != 'delete' AND (first_from < valid_from) IS TRUE AS is_revert",
    )


def with_changed_fields(history: DataFrame) -> DataFrame:
    """Return changed versions with a map of the ``fields`` that differ from the previous one."""
    versions = filter_with_entity_id(history).select(
        *VERSION_KEY, "entity_id", "payload"
    )
    with_previous = in_order(
        versions, ENTITY_KEY, VERSION_ORDER, {"before": last_before(F.col("payload"))}
    )
    parsed = with_previous.filter("before != payload").select(
        *VERSION_KEY,
        "entity_id",
        extract_object_members("before").alias("old"),
        extract_object_members("payload").alias("new"),
    )
    value_pairs = F.map_zip_with(
        "old",
        "new",
        lambda _, old, new: F.struct(old.alias("old_json"), new.alias("new_json")),
    )
    changed_fields = F.map_filter(
        value_pairs, lambda _, pair: ~pair.old_json.eqNullSafe(pair.new_json)
    )
    return parsed.select(*VERSION_KEY, "entity_id", changed_fields.alias("fields"))


def field_changes(history: DataFrame) -> DataFrame:
    """Return one row per top-level field that changed between consecutive versions."""
    change_type = """
        CASE WHEN value.old_json IS NULL THEN 'added'
             WHEN value.new_json IS NULL THEN 'removed'
             ELSE 'modified' END AS change"""
    fields = with_changed_fields(history).selectExpr(
        "*", "explode(fields) AS (column_name, value)"
    )
    return fields.selectExpr(
        *VERSION_KEY, "column_name", "entity_id", change_type, "value.*"
    )


def daily_counts(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count opened, closed and active versions per feed and UTC day, including days with no change.

    Each version emits three events regardless of its duration, and their running sum gives the
    active count. Events before the period are bucketed into the day before ``first_day``.
    """
    max_offset = (last_day - first_day).days

    def to_day_offset(instant: str) -> Column:
        offset = F.datediff(utc_day(instant), F.lit(first_day))
        return F.when(offset < 0, -1).otherwise(offset)

    intervals = history.select(
        *FEED_KEY,
        to_day_offset("valid_from").alias("start"),
        to_day_offset("valid_to").alias("end"),
    )
    events = intervals.selectExpr(
        *FEED_KEY,
        """stack(3, start, 1, 0, 1,
                    end, 0, 1, 0,
                    if(end < start, start, end), 0, 0, -1) AS (day_no, opened, closed, gained)""",
    ).filter(F.col("day_no") <= max_offset)
    measures = ("opened", "closed", "gained")
    date_spine = (
        history.select(*FEED_KEY)
        .distinct()
        .selectExpr(*FEED_KEY, f"explode(sequence(0, {max_offset})) AS day_no")
        .withColumns(dict.fromkeys(measures, F.lit(0)))
    )
    cumulative_window = Window.partitionBy(*FEED_KEY).orderBy("day_no")
    return (
        events.unionByName(date_spine)
        .groupBy(*FEED_KEY, "day_no")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("active_at_end", F.sum("gained").over(cumulative_window))
        .filter("day_no >= 0")
        .withColumn("day", F.date_add(F.lit(first_day), "day_no"))
        .select(*FEED_KEY, "day", "opened", "closed", "active_at_end")
    )
