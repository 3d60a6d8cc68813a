"""Pivot cells into wide rows with one column per flattened name, for any width or value size.

Input rows have ``cells``, an array of (name, kind, text) structs. A table's layout is a list of
fields whose metadata holds the flattened name and the kind. Schema evolution is additive, and a
column keeps the type inferred from its first values. An incompatible value goes to a *side column*
of its own type, named ``<column>__<kind>``. A name with only null values so far is an *empty*
column, which is not written to any file and so can still take any type.
"""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_type

from tallylake.functions.conversions import as_date, as_instant, parse_timestamp_ntz

# Lists a row's explicitly null names, since a column cannot distinguish null from missing.
NULL_NAMES_COLUMN = "_null_names"

# Column kind -> (Spark type, accepted value kinds). "any" accepts every kind, as text.
COLUMN_KINDS = {
    "boolean": (BooleanType(), {"boolean"}),
    "bigint": (LongType(), {"integer", "large_integer"}),
    "double": (DoubleType(), {"integer", "float"}),
    "amount": (DecimalType(18, 2), {"amount"}),
    "date": (DateType(), {"date"}),
    "local_time": (TimestampNTZType(), {"local_time"}),
    "instant": (TimestampType(), {"instant"}),
    "text": (StringType(), {"text"}),
    "json": (StringType(), {"json"}),
    "any": (StringType(), set()),
    "empty": (StringType(), set()),
}

_PLAIN_NAME_PATTERN = re.compile(
    rf"(?!.*__(?:[0-9a-f]{{12}}|{'|'.join(COLUMN_KINDS)})\Z)[a-z0-9_]{{1,200}}"
)
# Rows are pivoted in slices of about this many cells, including nulls.
_MAX_CELLS_PER_SLICE = 1 << 22
# A name is sparse if its table's most frequent name occurs over this many times as often.
_SPARSE_COLUMN_RATIO = 50
# Columns are unpivoted in chunks of this size, skipping chunks that are all null in a row.
_RUN_COLUMNS = 32
_VALUE_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "text": "string",
}


class KindStats(NamedTuple):
    """The value count for one name and kind, and the sort key of its first occurrence."""

    count: int
    first: tuple


# Flattened name -> value kind -> statistics, for one resource.
KindCounts = Mapping[str, Mapping[str, KindStats]]


@dataclass(frozen=True)
class TypeInferenceStrategy:
    """Rules for inferring a cell's kind, and a new column's kind from those of its values."""

    of_value: Callable[[Column], Column]
    of_column: Callable[[Mapping[str, KindStats]], str]


def _infer_json_kind(cell: Column) -> Column:
    """Infer the kind from the JSON type. Numbers that overflow bigint or double stay JSON text."""
    text, json_type = cell.value_text, cell.value_type
    number = text.try_cast("bigint")
    return (
        F.when(json_type.isin("boolean", "null"), json_type)
        .when(json_type == "string", "text")
        .when((json_type == "integer") & number.between(-(2**53), 2**53), "integer")
        .when((json_type == "integer") & number.isNotNull(), "large_integer")
        .when(
            (json_type == "float") & (F.abs(text.try_cast("double")) < np.inf), "float"
        )
        .otherwise("json")
    )


def _infer_narrowest_kind(cell: Column) -> Column:
    """Infer the narrowest kind that stores a value losslessly, parsing strings where possible."""
    text = cell.value_text
    return (
        F.when(
            (cell.value_type != "string") | ~text.rlike(r"\A[-\d]"),
            _infer_json_kind(cell),
        )
        .when(text.rlike(r"\A-?(0|[1-9]\d{0,14})\.\d\d\z"), "amount")
        .when(as_date(text).isNotNull(), "date")
        .when(parse_timestamp_ntz(text).isNotNull(), "local_time")
        .when(as_instant(text).isNotNull(), "instant")
        .otherwise("text")
    )


def _to_column_kind(value_kind: str) -> str:
    return next(
        kind for kind, (_, accepted) in COLUMN_KINDS.items() if value_kind in accepted
    )


def _first_value_kind(values: Mapping[str, KindStats]) -> str:
    return _to_column_kind(min(values, key=lambda kind: values[kind].first))


def _majority_kind(values: Mapping[str, KindStats]) -> str:
    """Return the narrowest kind that accepts the most values, or "any" if it has no majority."""
    match_counts = {
        kind: sum(values[value_kind].count for value_kind in accepted & values.keys())
        for kind, (data_type, accepted) in COLUMN_KINDS.items()
        if data_type != StringType()
    }
    best = max(match_counts, key=match_counts.get)
    return (
        best
        if 2 * match_counts[best] > sum(stats.count for stats in values.values())
        else "any"
    )


ALL_TEXT = TypeInferenceStrategy(
    lambda cell: F.when(cell.value_type == "null", "null").otherwise("text"),
    _first_value_kind,
)
BY_FIRST_VALUE = TypeInferenceStrategy(_infer_json_kind, _first_value_kind)
BY_MAJORITY = TypeInferenceStrategy(_infer_narrowest_kind, _majority_kind)


def sanitize_column_name(name: str, reserved: Collection[str]) -> str:
    """Return a safe column name for a flattened name.

    Spark and most warehouses are case-insensitive and handle spaces and dots poorly. Any name that
    is not plain lowercase gets a hash suffix, which depends only on the name and so is stable
    across loads.
    """
    if _PLAIN_NAME_PATTERN.fullmatch(name) and name not in {
        *reserved,
        NULL_NAMES_COLUMN,
    }:
        return name
    sanitized = re.sub(r"[^A-Za-z0-9_]", "_", name)[:100]
    return f"{sanitized}__{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def with_cells(df: DataFrame, strategy: TypeInferenceStrategy) -> DataFrame:
    """Replace ``text_cells`` with ``NULL_NAMES_COLUMN`` and, as the last column, ``cells``."""

    def with_kind(cell: Column) -> Column:
        name = cell.column_name.alias("name")
        text = cell.value_text.alias("text")
        return F.struct(name, strategy.of_value(cell).alias("kind"), text)

    null_names = F.expr(
        "filter(text_cells, cell -> cell.value_type = 'null').column_name"
    )
    new_columns = {
        NULL_NAMES_COLUMN: null_names,
        "cells": F.transform("text_cells", with_kind),
    }
    return df.withColumns(new_columns).drop("text_cells")


def count_kinds(
    df: DataFrame, table: Column, order_by: Sequence[str]
) -> dict[str, KindCounts]:
    """Count the values of each ``table`` by name and kind, most frequent first.

    The collected result is no larger than the table schemas, which the driver holds anyway.
    """
    sort_key = F.struct(
        *(F.expr(key).alias(f"key_{i}") for i, key in enumerate(order_by))
    )
    keyed = df.select(
        table.alias("table"), sort_key.alias("place"), "cells.name", "cells.kind"
    )

    # Spark uses a sort-based aggregate for the min of a struct, so pre-aggregate each batch.
    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_columns = pa.RecordBatch.from_struct_array(batch["place"])
            keys = [(key, "ascending") for key in sort_columns.schema.names]
            batch = batch.take(
                pc.sort_indices(sort_columns, keys, null_placement="at_start")
            )
            row_idx = pc.list_parent_indices(batch["name"])
            flattened = {key: batch[key].flatten() for key in ("name", "kind")}
            cells = pa.table(
                {"table": batch["table"].take(row_idx), "row": row_idx} | flattened
            )
            # Also count each row under a null name, so that tables without cells are included.
            placeholders = pa.table(
                {"table": batch["table"], "row": np.arange(len(batch))}
            )
            stats = (
                pa.concat_tables([cells, placeholders], promote_options="default")
                .group_by(["table", *flattened], use_threads=False)
                .aggregate([("row", "count"), ("row", "min")])
            )
            first = batch["place"].take(stats["row_min"].combine_chunks())
            stats = stats.select(["table", *flattened, "row_count"]).append_column(
                "place", first
            )
            yield from stats.to_batches()

    schema = StructType.fromDDL(
        "table string, name string, kind string, row_count bigint"
    )
    partial_counts = keyed.mapInArrow(
        pre_aggregate, schema.add(keyed.schema["place"]).toNullable()
    )
    by_kind = partial_counts.groupBy("table", "name", "kind")
    totals = by_kind.agg(F.sum("row_count"), F.min("place")).collect()
    counts = defaultdict(dict)
    for table_name, name, kind, *stats in sorted(
        totals, key=lambda row: (-row[3], row.name or "")
    ):
        table_counts = counts[table_name]
        if name is not None:
            table_counts.setdefault(name, {})[kind] = KindStats(*stats)
    return dict(counts)


def _make_field(
    column: str, source_name: str, kind: str, is_side: bool = False
) -> StructField:
    metadata = {"source": source_name, "kind": kind, "is_side": is_side}
    return StructField(column, COLUMN_KINDS[kind][0], metadata=metadata)


def _resolve_field(main: StructField, value_kind: str) -> StructField:
    """Return ``main`` if it accepts ``value_kind``, otherwise the side column for that kind."""
    kind = main.metadata["kind"]
    if kind == "any" or value_kind in COLUMN_KINDS[kind][1]:
        return main
    side_kind = _to_column_kind(value_kind)
    return _make_field(
        f"{main.name}__{side_kind}", main.metadata["source"], side_kind, is_side=True
    )


def main_columns(layout: Sequence[StructField]) -> dict[str, StructField]:
    """Map each flattened name to its field, excluding side columns."""
    return {
        field.metadata["source"]: field
        for field in layout
        if not field.metadata["is_side"]
    }


def empty_columns(layout: Sequence[StructField]) -> list[str]:
    return [field.name for field in layout if field.metadata["kind"] == "empty"]


def evolve_layout(
    layout: Sequence[StructField],
    counts: KindCounts,
    strategy: TypeInferenceStrategy,
    reserved: Collection[str],
) -> list[StructField]:
    """Extend ``layout`` with a column for each new name and incompatible kind in ``counts``."""
    fields = {field.name: field for field in layout}
    main_fields = main_columns(layout)
    for name, kinds in counts.items():
        values = {
            kind: stats for kind, stats in sorted(kinds.items()) if kind != "null"
        }
        main = main_fields.get(name)
        if main is None or main.metadata["kind"] == "empty":
            kind = strategy.of_column(values) if values else "empty"
            main = _make_field(sanitize_column_name(name, reserved), name, kind)
        fields.update(
            (f.name, f)
            for f in [main, *(_resolve_field(main, kind) for kind in values)]
        )
    return list(fields.values())


def drop_sparse_names(counts: KindCounts) -> KindCounts:
    """Return ``counts`` without the sparsely populated names."""
    totals = {
        name: sum(stats.count for stats in kinds.values())
        for name, kinds in counts.items()
    }
    max_total = max(totals.values(), default=0)
    return {
        name: counts[name]
        for name, total in totals.items()
        if total * _SPARSE_COLUMN_RATIO >= max_total
    }


def has_only_cells(names: Collection[str]) -> Column:
    """Return whether all of a row's ``cells`` have a name in ``names``."""
    return F.forall("cells.name", lambda name: name.isin(*names)).eqNullSafe(True)


def pivot_cells(
    df: DataFrame, layout: Sequence[StructField], counts: KindCounts
) -> DataFrame:
    """Pivot ``cells`` into the columns of ``layout`` that receive values.

    The cells of each Arrow batch are sorted by target column. The cost scales with the number of
    cells, whereas a lookup per column would multiply it by the table's width.
    """
    main_fields = main_columns(layout)
    targets = {
        f"{kind}:{name}": _resolve_field(main_fields[name], kind)
        for name, kinds in counts.items()
        for kind in kinds.keys() - {"null"}
    }
    # Parse instants in Spark, since Arrow does not support every offset and fraction format.
    types = {field.name: field.dataType for field in targets.values()}
    instant_columns = [
        name for name, data_type in types.items() if data_type == TimestampType()
    ]
    types |= dict.fromkeys(instant_columns, StringType())
    schema = StructType([*df.schema[:-1], *map(StructField, types, types.values())])

    ordinals = {name: i for i, name in enumerate(types)}
    keys = pa.array(list(targets), pa.string())
    key_to_column = pa.array(
        [ordinals[field.name] for field in targets.values()], pa.int32()
    )
    arrow_types = list(map(to_arrow_type, types.values()))
    names = schema.names

    def build_columns(cells: pa.ListArray) -> Iterator[pa.Array]:
        name, kind, text = cells.flatten().flatten()
        key_idx = pc.index_in(pc.binary_join_element_wise(kind, name, ":"), keys)
        column_idx = key_to_column.take(key_idx).fill_null(-1).to_numpy()
        order = np.argsort(column_idx)
        row_idx = cells.value_parent_indices().to_numpy()
        bounds = np.searchsorted(
            column_idx, np.arange(len(arrow_types) + 1), sorter=order
        )
        for arrow_type, start, end in zip(arrow_types, bounds, bounds[1:]):
            cell_idx = np.full(len(cells), -1)
            cell_idx[row_idx[order[start:end]]] = order[start:end]
            yield text.take(pa.array(cell_idx, mask=cell_idx < 0)).cast(arrow_type)

    def pivot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_per_slice = 1 + _MAX_CELLS_PER_SLICE // len(names)
        for batch in batches:
            for start in range(0, len(batch), rows_per_slice):
                *passthrough, cells = batch.slice(start, rows_per_slice).columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, *build_columns(cells)], names
                )

    wide_df = df.mapInArrow(pivot_batches, schema.toNullable())
    parsed_instants = {name: as_instant(wide_df[name]) for name in instant_columns}
    return wide_df.withColumns(parsed_instants) if parsed_instants else wide_df


def unpivot_cells(df: DataFrame, layout: Sequence[StructField]) -> DataFrame:
    """Reverse ``pivot_cells``, returning one row per cell with the other columns of ``df``.

    Each cell has its ``column_name``, that column's kind as ``column_type``, ``is_misfit``, and one
    of ``bigint_value``, ``double_value``, ``boolean_value`` and ``text_value``. An explicitly null
    cell has only its name.
    """
    main_fields = main_columns(layout)
    fields_by_type = defaultdict(list)
    for field in layout:
        kind = field.metadata["kind"]
        fields_by_type[kind if kind in _VALUE_TYPES else "text"].append(field)

    def build_chunk(start: str = "NULL", **arrays: str) -> str:
        """Build SQL for a struct with one array of values or null names, and the others empty."""
        array_exprs = (
            f"{arrays.get(value_type, f'cast(array() AS array<{data_type}>)')} AS {value_type}_value"
            for value_type, data_type in (_VALUE_TYPES | {"null": "string"}).items()
        )
        return f"struct(int({start}) AS start, {', '.join(array_exprs)})"

    chunks, ordered_fields = [build_chunk(null=NULL_NAMES_COLUMN)], []
    for value_type, fields in fields_by_type.items():
        for start in range(0, len(fields), _RUN_COLUMNS):
            chunk = fields[start : start + _RUN_COLUMNS]
            casts = ", ".join(
                f"{_VALUE_TYPES[value_type]}(`{field.name}`)" for field in chunk
            )
            chunk_sql = build_chunk(
                str(len(ordered_fields)), **{value_type: f"array({casts})"}
            )
            chunks.append(f"if(coalesce({casts}) IS NULL, NULL, {chunk_sql})")
            ordered_fields += chunk

    # Spark has no codegen for higher-order functions, so build cells with generators only.
    id_columns = [
        f.name
        for f in df.schema
        if "source" not in f.metadata and f.name != NULL_NAMES_COLUMN
    ]
    value_columns = [f"{value_type}_value" for value_type in _VALUE_TYPES]
    exploded = F.posexplode(F.arrays_zip("null_value", *value_columns)).alias(
        "offset", "cell"
    )
    cells = (
        df.select(*id_columns, F.inline(F.expr(f"array({', '.join(chunks)})")))
        .select(*id_columns, "start", exploded)
        .select(*id_columns, F.expr("start + offset AS number"), "cell.*")
        .where(
            " OR ".join(
                f"{name} IS NOT NULL" for name in ["null_value", *value_columns]
            )
        )
    )
    metadata = [
        f.metadata | {"kind": main_fields[f.metadata["source"]].metadata["kind"]}
        for f in ordered_fields
    ]
    metadata_schema = "array<struct<source string, kind string, is_side boolean>>"
    column_metadata = F.get(
        F.from_json(F.lit(json.dumps(metadata)), metadata_schema), "number"
    )
    return cells.select(
        *id_columns,
        F.coalesce("null_value", column_metadata.source).alias("column_name"),
        column_metadata.kind.alias("column_type"),
        column_metadata.is_side.alias("is_misfit"),
        *value_columns,
    )
