"""Maintain one wide table per resource, with schema inference and additive schema evolution."""

import hashlib
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallylake.functions.json_columns import extract_object_cells
from tallylake.operators import wide_rows
from tallylake.operators.keys import ITEM_KEY, SCAN_KEY
from tallylake.operators.scans import read_scans
from tallylake.plans.history_store import HISTORY
from tallylake.plans.layout import by_resource
from tallylake.plans.pending import Backlog, make_ledger_table
from tallylake.sources.dataset import Dataset, StagedWrite, Table, Write
from tallylake.sources.scratch import scratch_path, scratch_scope
from tallylake.sources.tables import repartition_small_scan

# At this many columns or more, writing a row costs far more than reading its few populated cells.
WIDE_TABLE_THRESHOLD = 200
# Target number of cells, including nulls, per write task for tables that wide.
CELLS_PER_TASK = 1 << 22


@dataclass(frozen=True)
class WideTableFamily:
    """A group of per-resource wide tables, each named ``prefix`` plus the resource partition value.

    All share the ``fixed`` columns. ``order`` is the sort key that defines a column's first value.
    """

    prefix: str
    fixed: str
    typing: wide_rows.TypeInferenceStrategy
    order: Sequence[str] = ("unix_micros(loaded_at)", "tenant_id", "item_no")
    folders: Callable[[], Mapping[str, Column]] = dict

    def table(self, name: str, layout: Sequence[StructField] = ()) -> Table:
        fixed_schema = StructType.fromDDL(
            f"{self.fixed}, {wide_rows.NULL_NAMES_COLUMN} array<string>"
        )
        return Table(
            self.prefix + name,
            StructType([*fixed_schema, *layout]),
            self.folders,
            rebalance=False,
        )

    def tables(self, dataset: Dataset) -> dict[str, Table]:
        """Return the dataset's tables in this family, keyed by resource partition value."""
        family_tables = (
            table
            for table in dataset.tables().values()
            if table.name.startswith(self.prefix)
        )
        return {table.name.removeprefix(self.prefix): table for table in family_tables}

    def cells(self, dataset: Dataset) -> DataFrame:
        """Unpivot this family's tables with ``wide_rows.unpivot_cells`` and union the results."""
        tables = self.tables(dataset).values() or [self.table("")]
        unpivoted = (
            wide_rows.unpivot_cells(dataset.read(table), get_layout(table))
            for table in tables
        )
        return reduce(DataFrame.union, unpivoted)


_ITEM_SCHEMA = "tenant_id bigint, loaded_at timestamp, resource string, item_no bigint"
TEXT_TABLES = WideTableFamily("wide_", _ITEM_SCHEMA, wide_rows.ALL_TEXT)
TYPED_TABLES = WideTableFamily("typed_", _ITEM_SCHEMA, wide_rows.BY_MAJORITY)
# Each part of these tables mirrors one history part and is partitioned by that part's path hash.
HISTORY_TABLES = WideTableFamily(
    "versions_",
    """tenant_id bigint, resource string, entity_id string, row_hash string, extract_run_id string,
    valid_from timestamp, valid_to timestamp, load_id string""",
    wide_rows.BY_FIRST_VALUE,
    order=("unix_micros(valid_from)", "tenant_id", "row_hash"),
    folders=lambda: {"history_part": F.col("history_part")},
)


def get_layout(table: Table | None) -> list[StructField]:
    """Return the fields of a wide table that map to flattened source columns."""
    return (
        [field for field in table.struct if "source" in field.metadata] if table else []
    )


def _split_by_width(
    df: DataFrame, counts: wide_rows.KindCounts
) -> list[tuple[DataFrame, wide_rows.KindCounts]]:
    """Split ``df`` into subsets to write separately, each paired with the columns its files need.

    A table is often wide because of only a few rows. The remaining rows omit the sparse columns,
    which read as null when missing from a file.
    """
    dense_counts = wide_rows.drop_sparse_names(counts)
    if len(counts) < max(WIDE_TABLE_THRESHOLD, 2 * len(dense_counts)):
        return [(df, counts)]
    has_only_dense_columns = wide_rows.has_only_cells(dense_counts)
    return [
        (df.filter(~has_only_dense_columns), counts),
        (df.filter(has_only_dense_columns), dense_counts),
    ]


def _repartition_by_width(
    df: DataFrame, family: WideTableFamily, width: int
) -> DataFrame:
    """Repartition wide rows by output cell count, since input size does not reflect write cost."""
    if width < WIDE_TABLE_THRESHOLD:
        return df
    num_partitions = 1 + df.count() * width // CELLS_PER_TASK
    return df.repartitionByRange(
        num_partitions, *family.folders().values(), *map(F.expr, family.order)
    )


def _write_drafts(dataset: Dataset, writes: Iterable[Write]) -> list[StagedWrite]:
    """Stage ``writes`` and merge them per table. A table's first write sets the parts to replace."""
    staged_by_table = {}
    for staged in dataset.draft(*writes):
        staged_by_table.setdefault(
            staged.write.table.name, StagedWrite(staged.write, [])
        ).parts.extend(staged.parts)
    return list(staged_by_table.values())


def _prepare_wide_writes(
    dataset: Dataset, family: WideTableFamily, df: DataFrame, also: Collection[str]
) -> dict[str, list[Write]]:
    """Build wide-table writes for each resource in ``df``, plus those in ``also`` even if empty."""
    df = wide_rows.with_cells(df, family.typing)
    # Parse once and materialize partitioned by resource, so each table's job reads only its rows.
    scratch = Dataset(dataset.spark, scratch_path(dataset.spark))
    cells_table = Table("cells", df.schema, by_resource)
    scratch.commit(Write(cells_table, df))

    counts_by_resource = wide_rows.count_kinds(
        scratch.read(cells_table), by_resource()["table"], family.order
    )
    existing_tables = family.tables(dataset)
    reserved_columns = df.columns[:-1]
    writes = {}
    for name in sorted({*counts_by_resource, *also}):
        counts, layout = counts_by_resource.get(name, {}), get_layout(
            existing_tables.get(name)
        )
        layout = wide_rows.evolve_layout(
            layout, counts, family.typing, reserved_columns
        )
        resource_rows = scratch.read(
            cells_table, scratch.parts(cells_table, table={name})
        )
        table = family.table(name, layout)
        writes[name] = [
            Write(
                table,
                wide_rows.pivot_cells(
                    _repartition_by_width(subset, family, len(columns)), layout, columns
                ),
            )
            for subset, columns in _split_by_width(resource_rows, counts)
        ]
    return writes


def load_wide_tables(
    dataset: Dataset,
    pages: DataFrame,
    catalog: DataFrame,
    arrived: DataFrame | None = None,
    typed: bool = False,
) -> None:
    """Incrementally load the items of successful scans into their resources' wide tables.

    Columns are strings unless ``typed`` is set. A typed column takes the majority type of its
    initial values and never changes type. A scan with new responses replaces its existing rows.
    """
    family = TYPED_TABLES if typed else TEXT_TABLES
    ledger = make_ledger_table(f"scans_in_{family.prefix}tables")
    with scratch_scope(dataset.spark):
        pending = Backlog(dataset, ledger, pages, catalog, arrived).grown_scans()
        scans = read_scans(pending.pages, catalog, "text_cells")
        revised_scans = pending.reopened.filter("was_ok")
        revised_resources = [
            name
            for (name,) in revised_scans.select(*by_resource().values())
            .distinct()
            .collect()
        ]
        writes = _prepare_wide_writes(
            dataset,
            family,
            scans.items().select(*ITEM_KEY, "text_cells"),
            also=revised_resources,
        )
        for name in revised_resources:
            first_write = writes[name][0]
            upsert = dataset.renewal(
                first_write.table, first_write.rows, revised_scans, SCAN_KEY
            )
            empty_columns = wide_rows.empty_columns(get_layout(upsert.table))
            writes[name][0] = replace(upsert, rows=upsert.rows.drop(*empty_columns))
        ledger_write = dataset.renewal(
            ledger, scans.ledger_rows(), pending.reopened, SCAN_KEY
        )
        dataset.commit(*_write_drafts(dataset, chain(*writes.values(), [ledger_write])))


def publish_wide_history(dataset: Dataset) -> None:
    """Refresh each resource's typed version table, adding columns as needed.

    Reads only the history parts written since the last call. Copies of parts that are no longer in
    history are removed in the same commit.
    """
    family = HISTORY_TABLES
    new_parts = dataset.parts_since(HISTORY, dataset.mark(HISTORY_TABLES.prefix))
    history_part_hashes = {
        hashlib.md5(part.path.encode()).hexdigest() for part in dataset.parts(HISTORY)
    }
    stale_by_resource = {
        name: stale_parts
        for name, table in family.tables(dataset).items()
        if (
            stale_parts := [
                part
                for part in dataset.parts(table)
                if part.folders["history_part"] not in history_part_hashes
            ]
        )
    }
    if not new_parts and not stale_by_resource:
        return
    derived_columns = {
        "history_part": F.md5("_part"),
        "text_cells": extract_object_cells("payload"),
    }
    versions = (
        repartition_small_scan(dataset.read_by_part(HISTORY, new_parts))
        .withColumns(derived_columns)
        .drop("payload", "_part")
    )
    with scratch_scope(dataset.spark):
        writes = [
            replace(write, replacing=stale_by_resource.get(name, ()))
            for name, resource_writes in _prepare_wide_writes(
                dataset, family, versions, also=stale_by_resource
            ).items()
            for write in resource_writes
        ]
        dataset.commit(
            *_write_drafts(dataset, writes), marks={family.prefix: dataset.version}
        )


def read_columns(
    dataset: Dataset, resource: str, column_names: Collection[str]
) -> DataFrame:
    """Select flattened columns from a resource's text table. Unknown columns are all null."""
    table = TEXT_TABLES.tables(dataset).get(resource) or TEXT_TABLES.table(resource)
    fields = wide_rows.main_columns(get_layout(table))

    def resolve_column(name: str) -> Column:
        return (
            F.col(fields[name].name) if name in fields else F.lit(None).cast("string")
        ).alias(name)

    return dataset.read(table).select(
        "tenant_id", "loaded_at", "item_no", *map(resolve_column, column_names)
    )


def describe_typed_tables(dataset: Dataset) -> DataFrame:
    """List each column of the typed tables with its counts of typed values and type mismatches."""
    metadata_fields = ["table", "column_name", "table_column", "data_type"]
    metadata_rows = [
        dict(
            zip(
                metadata_fields,
                (resource, name, field.name, field.dataType.simpleString()),
            )
        )
        for resource, table in TYPED_TABLES.tables(dataset).items()
        for name, field in wide_rows.main_columns(get_layout(table)).items()
    ]
    metadata_table = pa.Table.from_pylist(
        metadata_rows, pa.schema(dict.fromkeys(metadata_fields, pa.string()))
    )
    value_counts = (
        TYPED_TABLES.cells(dataset)
        .groupBy("resource", "column_name")
        .agg(
            F.expr("count_if(NOT is_misfit) AS typed_values"),
            F.expr("count_if(is_misfit) AS misfit_values"),
        )
    )
    column_stats = value_counts.withColumns(by_resource()).join(
        dataset.spark.createDataFrame(metadata_table), metadata_fields[:2]
    )
    return column_stats.select(
        "resource", *metadata_fields[1:], "typed_values", "misfit_values"
    )
