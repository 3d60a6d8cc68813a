"""Exact JSON semantics for a single value: parsing, canonicalization, flattening and row hashing.

Stored hashes depend on details that Spark's JSON functions discard: key order in the document, the
difference between ``1``, ``1.0`` and ``"1"``, and the shortest representation of a double. Those
functions also accept trailing garbage. This logic therefore runs in Python, on Arrow batches.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from tallylake.functions.deep_json import decode_nested, encode_nested

# Load metadata columns, excluded from the row hash.
LINEAGE_COLUMNS = frozenset({"row_hash", "_loaded_at", "_extract_run_id"})


@dataclass(frozen=True)
class LongInteger:
    """The source text of an integer that exceeds the interpreter's digit limit for conversion."""

    text: str


@dataclass(frozen=True)
class OverflowFloat:
    """The source text of a number that overflows a double."""

    text: str


TYPE_NAMES = {
    str: "string",
    int: "integer",
    LongInteger: "integer",
    float: "float",
    OverflowFloat: "float",
    bool: "boolean",
    type(None): "null",
    list: "list",
    dict: "object",
}
_CONTAINER_TYPES = frozenset({dict, list})


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _float(text: str) -> float | OverflowFloat:
    number = float(text)
    return OverflowFloat(text) if math.isinf(number) else number


def _any_integer(text: str) -> int | LongInteger:
    try:
        return int(text)
    except ValueError:
        return LongInteger(text)


class _StrictDecoder(json.JSONDecoder):
    """A JSON decoder that rejects NaN and Infinity and can be pickled for Spark tasks."""

    def __init__(self, parse_int=int) -> None:
        super().__init__(
            parse_constant=_reject_constant, parse_float=_float, parse_int=parse_int
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.parse_int,)


_DECODER = _StrictDecoder()
_UNLIMITED_DECODER = _StrictDecoder(_any_integer)
_CANONICAL_ENCODER = json.JSONEncoder(
    ensure_ascii=False, sort_keys=True, check_circular=False
)

INVALID_JSON = object()


def parse(text: str | None) -> Any:
    """Parse ``text`` as exactly one JSON value of any depth or size, or return ``INVALID_JSON``."""
    try:
        return _DECODER.decode(text or "")
    except json.JSONDecodeError:
        return INVALID_JSON
    except (ValueError, RecursionError):
        return _parse_without_limits(text)


def _parse_without_limits(text: str) -> Any:
    try:
        return decode_nested(text, _UNLIMITED_DECODER.raw_decode)
    except ValueError:
        return INVALID_JSON


def get_members(value: Any) -> dict:
    """Return the members of a JSON object, or an empty dict for any other value."""
    return value if type(value) is dict else {}


def canonical(value: Any) -> str:
    """Serialize to JSON with sorted keys, a space after separators and non-ASCII text unescaped."""
    if type(value) is int:
        return str(value)
    try:
        return "null" if value is None else _CANONICAL_ENCODER.encode(value)
    except (TypeError, RecursionError):
        return encode_nested(value, _encode_scalar)


def _encode_scalar(value: Any) -> str:
    return (
        value.text
        if type(value) in (LongInteger, OverflowFloat)
        else _CANONICAL_ENCODER.encode(value)
    )


def as_text(value: Any) -> str | None:
    """Return strings and None as is and other values as canonical JSON, so 10 matches "10"."""
    return value if value is None or type(value) is str else canonical(value)


def iter_leaves(item: dict) -> Iterator[tuple[str, Any]]:
    """Yield ``(column name, value)`` for each leaf of an item, in document order.

    Column names are paths joined by underscores. A list containing only objects is treated as an
    object keyed by index. Other lists, and any value under an ``id`` key, are not flattened.
    """
    prefix, stack = "", [(0, iter(item.items()))]
    while stack:
        prefix_length, entries = stack[-1]
        prefix = prefix[:prefix_length]
        for key, value in entries:
            name, value_type = prefix + key, type(value)
            if value_type is dict and key != "id":
                prefix = name and name + "_"
                stack.append((len(prefix), iter(value.items())))
                break
            if value_type is list and key != "id" and set(map(type, value)) <= {dict}:
                prefix = name + "_"
                stack.append((len(prefix), zip(map(str, range(len(value))), value)))
                break
            yield name, value
        else:
            stack.pop()


def flat_row(item: dict) -> dict:
    """Flatten an item into a dict with ``iter_leaves``. If names collide, the last value wins."""
    return (
        item
        if _CONTAINER_TYPES.isdisjoint(map(type, item.values()))
        else dict(iter_leaves(item))
    )


def row_hash(
    row: dict, text: str | None = None, ignored: frozenset[str] = LINEAGE_COLUMNS
) -> str:
    """Return the hex SHA-256 of a flat row's canonical JSON, excluding the ``ignored`` columns.

    If the full row's canonical JSON is available, pass it as ``text`` to avoid reserializing.
    """
    if not ignored.isdisjoint(row):
        text = canonical(
            {name: value for name, value in row.items() if name not in ignored}
        )
    return hashlib.sha256(
        (text or canonical(row)).encode("utf-8", "backslashreplace")
    ).hexdigest()
