"""Incremental loading: an ``updated_at`` cursor per feed decides which items are upserted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.conversions import validate_updated_at
from tallylake.operators.hot_keys import get_last_row_per_key, skew_join
from tallylake.operators.keys import ENTITY_KEY, FEED_KEY, SCAN_KEY
from tallylake.operators.scans import Scans


def _get_timestamped_items(scans: Scans) -> DataFrame:
    has_valid_timestamp = F.isnotnull(validate_updated_at(F.col("updated_at")))
    return scans.items("entity_id", "updated_at").filter(
        F.isnotnull("entity_id") & has_valid_timestamp
    )


def get_rows_after_cursor(scans: Scans, cursors: DataFrame) -> DataFrame:
    """Return the ``row_id`` of the last item updated after the cursor, per scan and entity.

    Any item newer than the cursor is accepted and advances it. A scan's starting cursor is thus the
    maximum timestamp seen before that scan, so scans need not be processed sequentially.
    """
    items = _get_timestamped_items(scans)
    preceding_window = Window.partitionBy(*FEED_KEY).orderBy("loaded_at")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    start_cursors = (
        items.groupBy(*SCAN_KEY)
        .agg(F.max("updated_at").alias("cursor"))
        .unionByName(cursors, allowMissingColumns=True)
        .withColumn("cursor", F.max("cursor").over(preceding_window))
    )
    new_items = skew_join(items, start_cursors, SCAN_KEY).filter(
        "cursor IS NULL OR updated_at > cursor"
    )
    deduplicated = new_items.groupBy("entity_id", *SCAN_KEY).agg(
        F.max_by("row_id", "item_no").alias("row_id")
    )
    return deduplicated.drop("entity_id")


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` that are newer than their ``target`` row, counting them in ``writes``."""
    last_write = target.selectExpr(*ENTITY_KEY, "loaded_at AS stored_at")
    new_rows = (
        updates.join(last_write, list(ENTITY_KEY), "left")
        .filter("stored_at IS NULL OR loaded_at > stored_at")
        .drop("stored_at")
    )
    combined = target.withColumnRenamed("writes", "weight").unionByName(
        new_rows.withColumn("weight", F.lit(1))
    )
    return get_last_row_per_key(
        combined, ENTITY_KEY, ["loaded_at"], writes=F.sum("weight")
    ).drop("weight")


def advance_cursors(cursors: DataFrame, scans: Scans) -> DataFrame:
    """Return each feed's cursor after processing ``scans``."""
    combined = cursors.unionByName(
        _get_timestamped_items(scans).selectExpr(*FEED_KEY, "updated_at AS cursor")
    )
    return combined.groupBy(*FEED_KEY).agg(F.max("cursor").alias("cursor"))
