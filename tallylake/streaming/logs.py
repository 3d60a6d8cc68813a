"""Append-only streaming tables whose per-batch cost scales with batch size, not table size.

Rows may be duplicated or arrive arbitrarily late, so no watermark could bound a state store.
State and results are therefore stored in merge-on-read logs. Each batch appends its rows, readers
merge them, and accumulated parts are periodically compacted. Each row is rewritten a logarithmic
number of times.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import utc_day
from tallylake.operators.hot_keys import get_last_row_per_key, skew_join
from tallylake.sources.dataset import Dataset, Part, Table, Write

# Files are sorted by the key's hash bucket (the slot column) and use small Parquet pages, so a
# bucket filter reads about one page per file and bucket.
NUM_BUCKETS = 4096
PAGE_ROWS = 1000
# Number of parts in the same day and level that triggers compaction into the next level.
COMPACTION_THRESHOLD = 8

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def keep_latest_revision(*key_columns: str) -> Transform:
    """Return a merge function that keeps the row with the latest revision for each key."""
    return lambda rows: get_last_row_per_key(rows, key_columns, ["revision"])


@dataclass(frozen=True)
class Log:
    """An append-only table looked up by ``key``, partitioned by UTC day if ``dated_by`` is set.

    Each row also has the ``revision`` of the batch that wrote it. ``fold`` deduplicates or merges
    rows and must be correct for any subset of the parts. ``present`` transforms the merged rows
    into the view returned to readers.
    """

    name: str
    schema: str
    key: Sequence[str]
    fold: Transform = _identity
    present: Transform = _identity
    dated_by: str | None = None

    @property
    def table(self) -> Table:
        def build_partition_columns() -> dict[str, Column]:
            day = utc_day(self.dated_by) if self.dated_by else F.lit("all")
            # Spark may drop the sort within files if it detects constant partition columns.
            partition_exprs = {"day": day, "level": F.col("level")}
            return {
                name: F.when(F.col("slot") >= 0, expr)
                for name, expr in partition_exprs.items()
            }

        return Table(
            f"{self.name}_log",
            f"{self.schema}, revision bigint, slot bigint",
            build_partition_columns,
            rebalance=bool(self.dated_by),
            sorted_by=("slot",),
            options={"parquet.page.row.count.limit": str(PAGE_ROWS)},
        )

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(NUM_BUCKETS))

    def _write(
        self, rows: DataFrame, level: int, replaced_parts: Sequence[Part] = ()
    ) -> Write:
        bucketed_df = rows.withColumns({"slot": self._slot(), "level": F.lit(level)})
        return Write(self.table, bucketed_df, replaced_parts)

    def rows(self, dataset: Dataset, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the unmerged rows of the given parts, or of all parts by default."""
        return dataset.read(self.table, parts).drop("slot")

    def read(self, dataset: Dataset) -> DataFrame:
        """Return the merged view of the log."""
        return self.present(self.fold(self.rows(dataset))).drop("revision")

    def look_up(
        self,
        dataset: Dataset,
        lookup_df: DataFrame,
        day_filter: Callable[[str], bool] = bool,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return merged rows for the keys in ``lookup_df``, from days that pass ``day_filter``.

        Pass ``columns`` to prune all other columns before merging.
        """
        parts = [
            part
            for part in dataset.parts(self.table)
            if day_filter(part.folders["day"])
        ]
        if not parts:
            return self.rows(dataset, parts)
        keys_df = lookup_df.select(*self.key).distinct()
        buckets = [
            bucket for (bucket,) in lookup_df.select(self._slot()).distinct().collect()
        ]
        candidates_df = dataset.read(self.table, parts).filter(
            f"slot IN ({', '.join(map(str, [-1, *buckets]))})"
        )
        candidates_df = (
            candidates_df.select(*columns, "revision")
            if columns
            else candidates_df.drop("slot")
        )
        return self.fold(skew_join(candidates_df, keys_df, self.key, "left_semi"))

    def appending(self, dataset: Dataset, rows: DataFrame) -> Write:
        revision = F.lit(dataset.version + 1).cast("bigint")
        return self._write(rows.withColumn("revision", revision), level=0)

    def folding(self, dataset: Dataset) -> list[Write]:
        """Return the compaction write, if any, for the lowest level that reached the threshold."""
        partitions = defaultdict(list)
        for part in dataset.parts(self.table):
            partitions[int(part.folders["level"]), part.folders["day"]].append(part)
        eligible = [
            (level, group)
            for (level, _), group in partitions.items()
            if len(group) >= COMPACTION_THRESHOLD
        ]
        if not eligible:
            return []
        min_level = min(level for level, _ in eligible)
        parts = [
            part for level, group in eligible if level == min_level for part in group
        ]
        return [self._write(self.fold(self.rows(dataset, parts)), min_level + 1, parts)]
