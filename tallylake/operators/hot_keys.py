"""Skew-tolerant joins, deduplication and running aggregates that stay parallel on hot keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.sources.scratch import materialize

# Session config: a group with more rows than this is never sorted by a single task.
MAX_GROUP_ROWS_CONF = "spark.tallylake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed partitions Spark can split.

    Adaptive query execution splits a skewed join only if both sides come straight from a shuffle
    and no later step relies on the join's partitioning. That rules out the common case of joining
    rows to their own aggregate. Packing the join keys into one struct meets both conditions.
    """
    keys_sql = ", ".join(keys)
    packed = other.selectExpr(f"struct({keys_sql}) AS _key", f"* EXCEPT ({keys_sql})")
    return rows.join(packed, F.expr(f"struct({keys_sql}) = _key"), how).drop("_key")


def join_by_entity_id(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Run a left ``skew_join`` on ``keys`` that include ``entity_id``; null ids never match.

    Rows with a null id would all share one join key, so they are salted by hashing ``salt_cols``.
    """
    salted = rows.withColumn("_salt", F.when(F.isnull("entity_id"), F.hash(*salt_cols)))
    unsalted = other.withColumn("_salt", F.lit(None).cast("int"))
    return skew_join(salted, unsalted, (*keys, "_salt"), "left").drop("_salt")


def get_last_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus ``aggregates`` over all of its rows.

    Unlike a ranking window, this partially aggregates hot keys before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    aggregated = rows.groupBy(*keys).agg(
        F.expr(
            f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _last"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.selectExpr(*keys, "_last.*", *aggregates)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over the rows strictly before or after each row.

    ``over_frame`` computes it over a window frame. ``over_block`` aggregates a whole range
    partition, given each row's value and sort key. ``combine`` merges the result from a row's own
    partition with the result from the other partitions.
    """

    value: Column
    over_frame: Callable[[Column], Column]
    over_block: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.over_frame(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _running_sum(value: Column, looks_ahead: bool) -> RunningAggregate:
    def add(local_sum: Column, carry_sum: Column) -> Column:
        return F.coalesce(local_sum, F.lit(0)) + F.coalesce(carry_sum, F.lit(0))

    return RunningAggregate(
        value.cast("bigint"), F.sum, lambda v, _: F.sum(v), add, looks_ahead
    )


def _nearest_non_null(value: Column, looks_ahead: bool) -> RunningAggregate:
    def get_boundary_value(v: Column, sort_key: Column) -> Column:
        return (F.min_by if looks_ahead else F.max_by)(
            v, F.when(v.isNotNull(), sort_key)
        )

    return RunningAggregate(
        value,
        lambda v: F.last(v, ignorenulls=True),
        get_boundary_value,
        F.coalesce,
        looks_ahead,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Sum a number, or count a condition, over preceding rows; 0 if there are none."""
    return _running_sum(value, looks_ahead=False)


def sum_after(value: Column) -> RunningAggregate:
    """Sum a number, or count a condition, over following rows; 0 if there are none."""
    return _running_sum(value, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum value over preceding rows."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value among preceding rows."""
    return _nearest_non_null(value, looks_ahead=False)


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null value among following rows."""
    return _nearest_non_null(value, looks_ahead=True)


AggregationStep = Mapping[str, RunningAggregate]


def in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: AggregationStep,
    sized_like: DataFrame | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add running aggregates ordered by ``order_by``, which must be unique per group of ``keys``.

    Each step defines new columns and may reference those of earlier steps. Regular groups use a
    plain window. Skewed groups are range-partitioned with one window per partition, and only one
    summary row per partition goes through a window over the whole group.

    Hot keys are detected by counting rows per key, unless ``at_most``, an upper bound on group
    size, is within the configured limit. Pass ``sized_like`` to count it instead of ``rows`` if it
    has about as many rows per key and is cheaper to read.
    """
    max_group_rows = _get_max_group_rows(rows)
    if at_most is not None and at_most <= max_group_rows:
        return _aggregate_with_windows(rows, keys, order_by, steps)
    group_sizes = (rows if sized_like is None else sized_like).groupBy(*keys).count()
    hot_keys = group_sizes.filter(F.col("count") > max_group_rows).drop("count")
    if hot_keys.isEmpty():
        return _aggregate_with_windows(rows, keys, order_by, steps)
    hot_keys = materialize(hot_keys)
    regular_rows = _aggregate_with_windows(
        skew_join(rows, hot_keys, keys, "left_anti"), keys, order_by, steps
    )
    skewed_rows = materialize(skew_join(rows, hot_keys, keys, "left_semi"))
    return regular_rows.unionByName(
        _aggregate_with_range_partitions(skewed_rows, keys, order_by, steps)
    )


def with_preceding_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback: int,
) -> DataFrame:
    """Add ``recent``: an array of ``value_col`` from up to ``lookback`` preceding rows per group.

    Groups are split into blocks by row number, and each block's trailing rows are replicated into
    the next so that window frames are complete at block boundaries.
    """
    block_size = max(_get_max_group_rows(rows), lookback)
    numbered = in_order(rows, keys, order_by, {"_position": sum_before(F.lit(1))})
    block_ids = f"sequence(_position div {block_size}, (_position + {lookback}) div {block_size})"
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_position")
        .rowsBetween(-lookback, -1)
    )
    return (
        numbered.selectExpr("*", f"explode({block_ids}) AS _block")
        .withColumn("recent", F.collect_list(value_col).over(window))
        .filter(f"_block = _position div {block_size}")
        .drop("_position", "_block")
    )


def _get_max_group_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )


def _aggregate_with_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[AggregationStep],
) -> DataFrame:
    null_carry = F.lit(None)
    for step in steps:
        rows = rows.withColumns(
            {
                name: agg.combine(agg.over(agg.value, keys, order_by), null_carry)
                for name, agg in step.items()
            }
        )
    return rows


def _aggregate_with_range_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[AggregationStep],
) -> DataFrame:
    range_key = [*keys, "_range"]
    rows = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    for step in steps:
        # Range bounds are sampled. Materialize so that both reads below see the same partitions.
        rows = materialize(rows)
        summaries = rows.groupBy(*range_key).agg(
            *(
                agg.over_block(agg.value, F.struct(*order_by)).alias(name)
                for name, agg in step.items()
            )
        )
        carry_values = summaries.select(
            *range_key,
            *(
                agg.over(F.col(name), keys, ["_range"]).alias(f"_{name}")
                for name, agg in step.items()
            ),
        )
        combined_cols = {
            name: agg.combine(
                agg.over(agg.value, range_key, order_by), F.col(f"_{name}")
            )
            for name, agg in step.items()
        }
        rows = (
            skew_join(rows, carry_values, range_key)
            .withColumns(combined_cols)
            .select(*rows.columns, *step)
        )
    return rows.drop("_range")
