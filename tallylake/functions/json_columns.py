"""Column expressions that parse JSON page bodies, staged lines and stored payloads.

Each function parses its input once and returns only the requested fields, so a job that needs
just ids and hashes never shuffles payloads.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import repeat

from pyspark.sql import Column

from tallylake.functions import deep_json, json_values
from tallylake.functions.arrow import apply_batched_udf, register_pickle_by_value
from tallylake.functions.json_values import (
    LINEAGE_COLUMNS,
    INVALID_JSON,
    TYPE_NAMES,
    as_text,
    canonical,
    flat_row,
    iter_leaves,
    get_members,
    parse,
    row_hash,
)

register_pickle_by_value(__name__, json_values.__name__, deep_json.__name__)

TEXT_CELLS = "array<struct<column_name string, value_type string, value_text string>>"
JSON_CELLS = "array<struct<column_name string, value_type string, value_json string>>"
COLUMN_TYPES = "array<struct<column_name string, value_type string>>"
COLLISIONS = "array<struct<column_name string, values array<string>>>"

# Limits of Spark's built-in JSON parser: nesting depth, number length and field name length.
_SPARK_DEPTH = 1000
_SPARK_NUMBER = re.compile(r"(?<![0-9])[0-9]{500}")
_SPARK_NAME = 50_000


class _Page:
    """The items of one page, flattened and hashed lazily when a requested field requires it."""

    def __init__(
        self, items: list, lineage: dict, unhashed_columns: frozenset[str]
    ) -> None:
        self.items = items
        self.lineage = lineage
        self.unhashed = unhashed_columns

    @cached_property
    def rows(self) -> list[dict]:
        return [*map(flat_row, self.items)]

    @cached_property
    def payloads(self) -> list[str]:
        return [*map(canonical, self.rows)]

    @cached_property
    def hashes(self) -> list[str]:
        return [*map(row_hash, self.rows, self.payloads, repeat(self.unhashed))]

    def texts(self, key: str) -> list[str | None]:
        return [as_text(item.get(key)) for item in self.items]

    def enriched_rows(self) -> list[dict]:
        pairs = zip(self.rows, self.hashes)
        return [{**row, "row_hash": digest, **self.lineage} for row, digest in pairs]


def _collisions(item: dict) -> list[tuple]:
    by_name = defaultdict(list)
    for name, value in iter_leaves(item):
        by_name[name].append(value)
    return [
        (name, [*map(canonical, values)])
        for name, values in by_name.items()
        if len(values) > 1
    ]


def _build_cells(row: dict, serialize: Callable) -> list[tuple]:
    return [
        (name, TYPE_NAMES[type(value)], serialize(value)) for name, value in row.items()
    ]


def _column_types(row: dict) -> list[tuple]:
    return [(name, TYPE_NAMES[type(value)]) for name, value in row.items()]


# Item field name -> (Spark type, function that extracts its values for a whole page).
ITEM_FIELDS = {
    "entity_id": ("string", lambda page: page.texts("id")),
    "updated_at": ("string", lambda page: page.texts("updated_at")),
    "item_json": ("string", lambda page: map(canonical, page.items)),
    "payload": ("string", lambda page: page.payloads),
    "row_hash": ("string", lambda page: page.hashes),
    "row_json": ("string", lambda page: map(canonical, page.enriched_rows())),
    "text_cells": (
        TEXT_CELLS,
        lambda page: [_build_cells(row, as_text) for row in page.rows],
    ),
    "json_cells": (
        JSON_CELLS,
        lambda page: [_build_cells(row, canonical) for row in page.rows],
    ),
    "column_types": (COLUMN_TYPES, lambda page: map(_column_types, page.rows)),
    "collisions": (COLLISIONS, lambda page: map(_collisions, page.items)),
}

# Field extractors for the payload of a staged line. All fields are strings.
PAYLOAD_FIELDS = {
    "entity_id": lambda payload: as_text(get_members(payload).get("id")),
    "row_hash": lambda payload: as_text(get_members(payload).get("row_hash")),
    "payload_json": lambda payload: None if payload is None else canonical(payload),
    "computed_hash": lambda payload: (
        row_hash(payload) if type(payload) is dict else None
    ),
}


def parse_page_body(
    body: Column,
    loaded_at: Column,
    run_id: Column,
    fields: Sequence[str],
    raw: bool = False,
    ignored_columns: Iterable[str] = (),
) -> Column:
    """Parse a page body into a struct of ``problem``, ``item_count`` and one array per field.

    Items are read from a top-level array or an array under ``data``. Any other non-empty object is
    a single item, and a non-object element sets ``problem`` to ``bad_item``. With ``raw``, items
    are read only from arrays and may be of any type. ``loaded_at`` (a string) and ``run_id`` are
    written to ``row_json`` as lineage. Row hashes exclude ``ignored_columns``.
    """
    extractors = [ITEM_FIELDS[name][1] for name in fields]
    field_ddls = [f"{name} array<{ITEM_FIELDS[name][0]}>" for name in fields]
    null_fields = (None,) * len(fields)
    unhashed_columns = LINEAGE_COLUMNS.union(ignored_columns)

    def read_page(text: str | None, load_time: str, extract_run_id: str) -> tuple:
        document = parse(text)
        if document is INVALID_JSON:
            return "not_json", 0, *null_fields
        items = get_members(document).get("data", document)
        if type(items) is not list:
            items = [document] if get_members(document) and not raw else []
        if not raw and set(map(type, items)) - {dict}:
            return "bad_item", len(items), *null_fields
        lineage = {"_loaded_at": load_time} | (
            {"_extract_run_id": extract_run_id} if extract_run_id else {}
        )
        page = _Page(items, lineage, unhashed_columns)
        return None, len(items), *[list(extract(page)) for extract in extractors]

    return_type = ", ".join(["problem string", "item_count bigint", *field_ddls])
    return apply_batched_udf(read_page, return_type, body, loaded_at, run_id)


def _may_exceed_spark_limits(text: str) -> bool:
    return len(text) >= _SPARK_DEPTH and (
        len(text) >= _SPARK_NAME // 2
        or text.count("[") + text.count("{") >= _SPARK_DEPTH
        or _SPARK_NUMBER.search(text) is not None
    )


def parse_envelope(
    line: Column | str, fields: Sequence[str], with_fallback: bool = False
) -> Column:
    """Parse a staged line into a struct of ``problem``, envelope metadata and payload ``fields``.

    If ``with_fallback`` is set, an extra ``spare_cells`` field holds the top-level values of any
    payload that Spark may fail to parse.
    """
    extractors = [PAYLOAD_FIELDS[name] for name in fields]
    names = ["problem", "extract_run_id", "loaded_text", "resource_name", *fields]
    field_ddls = [f"{name} string" for name in names] + [
        f"spare_cells {TEXT_CELLS}"
    ] * with_fallback
    null_fields = (None,) * (len(field_ddls) - 1)

    def read_envelope(text: str) -> tuple:
        envelope = parse(text)
        if envelope is INVALID_JSON:
            return (
                "not_json" if (text or "").strip(" \t\r\n") else "blank"
            ), *null_fields
        if type(envelope) is not dict:
            return "not_object", *null_fields
        payload = envelope.get("payload")
        values = (
            None,
            as_text(envelope.get("_extract_run_id")),
            as_text(envelope.get("_loaded_at")),
            as_text(envelope.get("_resource")),
            *[extract(payload) for extract in extractors],
        )
        if not with_fallback:
            return values
        needs_fallback = type(payload) is dict and _may_exceed_spark_limits(text)
        return *values, _build_cells(payload, as_text) if needs_fallback else None

    return apply_batched_udf(read_envelope, ", ".join(field_ddls), line)


def extract_object_fields(payload: Column | str, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a struct of strings; missing fields are null."""

    def read_fields(text: str | None) -> tuple:
        row = get_members(parse(text))
        return tuple([as_text(row.get(name)) for name in names])

    return apply_batched_udf(
        read_fields, ", ".join(f"`{name}` string" for name in names), payload
    )


def extract_object_cells(payload: Column | str, prefix: str = "") -> Column:
    """Extract the name, type and string value for each top-level key starting with ``prefix``."""

    def read_cells(text: str | None) -> list[tuple]:
        row = get_members(parse(text))
        return _build_cells(
            {name: row[name] for name in row if name.startswith(prefix)}, as_text
        )

    return apply_batched_udf(read_cells, TEXT_CELLS, payload)


def extract_object_members(payload: Column | str) -> Column:
    """Map each top-level key to its value as canonical JSON; empty for non-object input."""

    def read_members(text: str | None) -> list[tuple]:
        return [
            (name, canonical(value)) for name, value in get_members(parse(text)).items()
        ]

    return apply_batched_udf(read_members, "map<string, string>", payload)


def serialize_object_members(payload: Column | str) -> Column:
    """Map each top-level key to its canonical ``"key": value`` JSON fragment."""

    def read_member_texts(text: str | None) -> list[tuple]:
        return [
            (key, canonical({key: value})[1:-1])
            for key, value in get_members(parse(text)).items()
        ]

    return apply_batched_udf(read_member_texts, "map<string, string>", payload)


def extract_array_elements(body: Column | str) -> Column:
    """Extract array elements as canonical JSON; empty for non-array JSON, null for invalid JSON."""

    def read_elements(text: str | None) -> list[str] | None:
        document = parse(text)
        if type(document) is list:
            return [*map(canonical, document)]
        return None if document is INVALID_JSON else []

    return apply_batched_udf(read_elements, "array<string>", body)


def extract_array_objects(
    payload: Column | str, key: str, names: Sequence[str]
) -> Column:
    """Like ``extract_object_fields`` for each array element under ``key``; null if not an array."""

    def read_objects(text: str | None) -> list[tuple] | None:
        elements = get_members(parse(text)).get(key)
        if type(elements) is not list:
            return None
        return [
            tuple(as_text(get_members(element).get(name)) for name in names)
            for element in elements
        ]

    fields = ", ".join(f"{name} string" for name in names)
    return apply_batched_udf(read_objects, f"array<struct<{fields}>>", payload)


def parse_string_map(content: Column | str) -> Column:
    """Map each top-level key to its string value (``"null"`` for nulls); null for invalid JSON."""

    def read_string_map(text: str | None) -> list[tuple] | None:
        document = parse(text)
        if document is INVALID_JSON:
            return None
        pairs = get_members(document).items()
        return [
            (name, "null" if value is None else as_text(value)) for name, value in pairs
        ]

    return apply_batched_udf(read_string_map, "map<string, string>", content)


def object_hash(payload: Column | str, ignored_columns: Iterable[str] = ()) -> Column:
    """Compute the row hash of an already flattened object; null for non-object input.

    Lineage columns and ``ignored_columns`` are excluded from the hash.
    """
    unhashed_columns = LINEAGE_COLUMNS.union(ignored_columns)

    def hash_object(text: str | None) -> str | None:
        row = parse(text)
        return row_hash(row, ignored=unhashed_columns) if type(row) is dict else None

    return apply_batched_udf(hash_object, "string", payload)
