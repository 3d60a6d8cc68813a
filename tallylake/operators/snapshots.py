"""Align each full snapshot of a feed with the previous one, for all snapshots in a single pass.

A load may contain many runs. To avoid looping over them, each row holds the load times of the
previous and next snapshots, so one join or aggregation compares them all. Stored state is treated
as an initial snapshot with a null ``loaded_at``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.operators.keys import FEED_KEY, SCAN_KEY


def build_snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    """Return the keys of already distinct ``snapshots`` with per-feed ``previous_at`` and ``next_at``."""
    feed_window = Window.partitionBy(*FEED_KEY).orderBy("loaded_at")
    return snapshots.select(
        *SCAN_KEY,
        F.lag("loaded_at").over(feed_window).alias("previous_at"),
        F.lead("loaded_at").over(feed_window).alias("next_at"),
    )


def with_stored_state(
    df: DataFrame, stored_state: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Union ``stored_state`` into ``df`` as the predecessor of each feed's first snapshot.

    ``snapshots`` is the output of ``build_snapshot_sequence``.
    """
    first_snapshots = snapshots.filter("previous_at IS NULL").selectExpr(
        *FEED_KEY, "loaded_at AS next_at"
    )
    return df.unionByName(
        skew_join(stored_state, first_snapshots, FEED_KEY), allowMissingColumns=True
    )


def align_with_previous_snapshot(
    df: DataFrame,
    key: str,
    current_expr: str,
    previous_expr: str,
    pick: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Return one row per snapshot and ``key`` present in that snapshot or the previous one.

    ``current_expr`` is evaluated on the snapshot's own rows and ``previous_expr`` on the previous
    snapshot's; each is null where the key is absent. The ``pick`` aggregate resolves duplicate keys.
    """
    current_struct = f"struct(loaded_at, {current_expr} AS current, NULL AS previous)"
    previous_struct = (
        f"struct(next_at AS loaded_at, NULL AS current, {previous_expr} AS previous)"
    )
    return (
        df.selectExpr(
            *FEED_KEY, key, f"inline(array({current_struct}, {previous_struct}))"
        )
        .filter("loaded_at IS NOT NULL")
        .groupBy(key, *SCAN_KEY)
        .agg(pick("current").alias("current"), pick("previous").alias("previous"))
    )
