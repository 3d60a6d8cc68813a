"""Plain Python helpers for parsing, serializing, hashing and converting values."""

import hashlib
import json
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from operator import attrgetter

INVALID_JSON = object()
ESCAPES = {char: f"\\{escape}" for char, escape in zip('"\\\b\f\n\r\t', '"\\bfnrt')}


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*keys)(row)].append(row)
    return dict(groups)


def order_by(rows, *keys):
    return sorted(rows, key=attrgetter(*keys))


def deduplicate(rows, *keys):
    return [group[0] for group in group_by(rows, *keys).values()]


def loads(json_text):
    try:
        return json.loads(json_text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def parse_json_object(json_text):
    value = loads(json_text)
    return value if isinstance(value, dict) else {}


def dumps(value):
    match value:
        case None:
            return "null"
        case bool():
            return str(value).lower()
        case int() | float():
            return repr(value)
        case str():
            escaped_chars = (
                ESCAPES.get(c, f"\\u{ord(c):04x}" if c < " " else c) for c in value
            )
            return '"' + "".join(escaped_chars) + '"'
        case list():
            return "[" + ", ".join(map(dumps, value)) + "]"
    return (
        "{"
        + ", ".join(f"{dumps(key)}: {dumps(value[key])}" for key in sorted(value))
        + "}"
    )


def text(value):
    return value if value is None or isinstance(value, str) else dumps(value)


def type_name(value):
    aliases = {"str": "string", "int": "integer", "bool": "boolean", "dict": "object"}
    return (
        "null"
        if value is None
        else aliases.get(type(value).__name__, type(value).__name__)
    )


def leaf_paths(value, path=()):
    if path[-1:] == ("id",):
        children = None
    elif isinstance(value, dict):
        children = value.items()
    elif isinstance(value, list) and not [
        item for item in value if type_name(item) != "object"
    ]:
        children = enumerate(value)
    else:
        children = None
    if children is None:
        return [("_".join(path), value)]
    if isinstance(value, dict) and path == ("",):
        path = ()
    return [
        leaf for key, child in children for leaf in leaf_paths(child, (*path, str(key)))
    ]


def compute_row_hash(row, *excluded_columns):
    business_fields = dict(row)
    for name in ("row_hash", "_loaded_at", "_extract_run_id", *excluded_columns):
        business_fields.pop(name, None)
    return hashlib.sha256(dumps(business_fields).encode()).hexdigest()


def matches(pattern, value):
    return isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)


def timestamp_or_none(value):
    return value if matches(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value) else None


def amount(value):
    if matches(r"-?\d{1,15}(\.\d+)?", value):
        return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def day(value):
    try:
        return date.fromisoformat(value) if matches(r"\d{4}-\d\d-\d\d", value) else None
    except ValueError:
        return None


def classify_difference(old, new, changed_label):
    return "added" if old is None else "removed" if new is None else changed_label
