"""Reference implementations of staged line ingestion and the downstream landing queries."""

import re
from datetime import UTC, datetime
from functools import cache
from itertools import groupby
from types import SimpleNamespace as Row

from tests.plain.loads import (
    change_times,
    count_changes,
    build_fingerprint,
    new_version,
    stored_versions,
)
from tests.plain.values import (
    INVALID_JSON,
    amount,
    day,
    compute_row_hash,
    dumps,
    group_by,
    loads,
    matches,
    deduplicate,
    order_by,
    text,
)


def instant(value):
    if not matches(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)", value
    ):
        return None
    try:
        return datetime.fromisoformat(value).astimezone(UTC)
    except ValueError:
        return None


def get_reject_reason(line_text):
    envelope = loads(line_text)
    if set(line_text) <= set(" \t\r\n"):
        return "blank"
    if not isinstance(envelope, dict):
        return "not_json" if envelope is INVALID_JSON else "not_object"
    if envelope.get("_loaded_at") is not None and not instant(envelope["_loaded_at"]):
        return "bad_time"
    return None


@cache
def lines(tables):
    parsed_lines = []
    for row in deduplicate(tables.staged_lines, "tenant_id", "file_path", "line_no"):
        line = Row(**vars(row), key=(row.tenant_id, row.file_path, row.line_no))
        line.reason = get_reject_reason(row.line_text)
        envelope = {} if line.reason else loads(row.line_text)
        line.run_id = text(envelope.get("_extract_run_id"))
        line.resource = text(envelope.get("_resource"))
        line.loaded_at = instant(envelope.get("_loaded_at"))
        line.payload = envelope.get("payload")
        line.fields = line.payload if isinstance(line.payload, dict) else {}
        line.entity_id, line.row_hash = (
            text(line.fields.get(k)) for k in ("id", "row_hash")
        )
        parsed_lines.append(line)
    return parsed_lines


def entity_lines(tables):
    valid_lines = [
        line
        for line in lines(tables)
        if None not in (line.resource, line.loaded_at, line.row_hash)
    ]
    return order_by(valid_lines, "loaded_at", "file_path", "line_no")


def extracts_by_feed(tables):
    lines_by_feed = group_by(entity_lines(tables), "tenant_id", "resource")
    return {
        feed_key: group_by(feed_lines, "loaded_at")
        for feed_key, feed_lines in lines_by_feed.items()
    }


def lines_by_entity(tables):
    lines_with_id = [
        line for line in entity_lines(tables) if line.entity_id is not None
    ]
    return group_by(lines_with_id, "tenant_id", "resource", "entity_id")


def latest_invoices(tables):
    return [
        records[-1]
        for key, records in lines_by_entity(tables).items()
        if key[1] == "invoices"
    ]


def landing_ingest(tables):
    for line in lines(tables):
        if not line.reason:
            payload = None if line.payload is None else dumps(line.payload)
            yield *line.key, line.run_id, line.loaded_at, line.resource, line.entity_id, line.row_hash, payload


def stream_landing(tables):
    return landing_ingest(tables)


def landing_rejects(tables):
    return [
        (*line.key, line.reason, line.line_text)
        for line in lines(tables)
        if line.reason
    ]


def landing_hash_audit(tables):
    for line in lines(tables):
        if isinstance(line.payload, dict) and line.row_hash != compute_row_hash(
            line.payload
        ):
            problem = "missing" if line.row_hash is None else "mismatch"
            yield *line.key, problem, line.row_hash, compute_row_hash(line.payload)


def landing_file_log(tables):
    raw_rows_by_file = group_by(tables.staged_lines, "tenant_id", "file_path")
    for file_key, file_lines in group_by(
        lines(tables), "tenant_id", "file_path"
    ).items():
        loaded_count = sum(not line.reason for line in file_lines)
        status = {len(file_lines): "loaded", 0: "load_failed"}.get(
            loaded_count, "partially_loaded"
        )
        staged_at = min(row.staged_at for row in raw_rows_by_file[file_key])
        loaded_at = min(
            (line.loaded_at for line in file_lines if line.loaded_at), default=None
        )
        delay_seconds = (staged_at - loaded_at).total_seconds() if loaded_at else None
        counts = (
            len(file_lines),
            len(raw_rows_by_file[file_key]) - len(file_lines),
            loaded_count,
        )
        yield *file_key, *counts, status, staged_at, loaded_at, delay_seconds, (
            delay_seconds or 0
        ) > 86400


def envelope_counts(tables):
    catalog_resources = {row.resource for row in tables.resource_catalog}
    for run_key, run_lines in group_by(
        entity_lines(tables), "tenant_id", "loaded_at"
    ).items():
        for resource in catalog_resources | {line.resource for line in run_lines}:
            resource_lines = [line for line in run_lines if line.resource == resource]
            status = (
                "unlisted"
                if resource not in catalog_resources
                else "landed" if resource_lines else "absent"
            )
            counts = (
                len(resource_lines),
                len(deduplicate(resource_lines, "file_path")),
                len(build_fingerprint(resource_lines)),
            )
            yield *run_key, resource, *counts, status


def landing_current(tables):
    extracts = extracts_by_feed(tables)
    for entity_key, records in lines_by_entity(tables).items():
        latest = records[-1]
        presence = records[0].loaded_at, latest.loaded_at == max(
            extracts[entity_key[:2]]
        )
        yield *entity_key, latest.loaded_at, latest.run_id, latest.row_hash, *presence, dumps(
            latest.payload
        )


def stream_current_upsert(tables):
    for entity_key, (*_, latest) in lines_by_entity(tables).items():
        yield *entity_key, latest.loaded_at, latest.file_path, latest.line_no, latest.row_hash, dumps(
            latest.payload
        )


def landing_to_history(tables):
    for feed_key, extracts in extracts_by_feed(tables).items():
        open_versions = {}
        for loaded_at, extract_lines in [*extracts.items(), (None, [])]:
            first_line_by_hash = {
                line.row_hash: line for line in reversed(extract_lines)
            }
            for row_hash in open_versions.keys() - first_line_by_hash.keys():
                line = open_versions.pop(row_hash)
                yield *feed_key, row_hash, line.loaded_at, loaded_at, line.entity_id, line.run_id
            open_versions = first_line_by_hash | open_versions


def history_merge_partial(tables):
    history = stored_versions(tables)
    for feed_key, extracts in extracts_by_feed(tables).items():
        stored_times, versions_by_id = change_times(history[feed_key]), group_by(
            history[feed_key], "entity_id"
        )
        for loaded_at, extract_lines in extracts.items():
            if any(loaded_at <= changed_at for changed_at in stored_times):
                continue
            for line in {
                x.entity_id: x for x in extract_lines if x.entity_id is not None
            }.values():
                versions = versions_by_id.setdefault(line.entity_id, [])
                for version in versions:
                    if version.valid_to is None and version.row_hash != line.row_hash:
                        version.valid_to = loaded_at
                if all(version.valid_to for version in versions):
                    versions.append(new_version(feed_key, line, loaded_at))
                    history[feed_key].append(versions[-1])
    for feed_key, versions in history.items():
        for v in versions:
            yield *feed_key, v.entity_id, v.row_hash, v.valid_from, v.valid_to


def landing_dedupe(tables):
    duplicate_groups = [
        [line] for line in entity_lines(tables) if line.entity_id is None
    ]
    for records in lines_by_entity(tables).values():
        duplicate_groups += [
            list(group) for _, group in groupby(records, lambda line: line.row_hash)
        ]
    for group in duplicate_groups:
        first, last = group[0], group[-1]
        yield *first.key, first.resource, first.entity_id, first.row_hash, first.loaded_at, last.loaded_at, len(
            group
        )


def landing_invoices_view(tables):
    for line in latest_invoices(tables):
        field_names = (
            "document_nr contact_id status currency issue_date due_date total".split()
        )
        raw_values = [text(line.fields.get(name)) for name in field_names]
        parsed_values = [day(raw_values[4]), day(raw_values[5]), amount(raw_values[6])]
        parse_error_count = parsed_values.count(None) - raw_values[4:].count(None)
        yield line.tenant_id, line.entity_id, *raw_values[
            :4
        ], *parsed_values, parse_error_count


def landing_invoice_positions(tables):
    for line in latest_invoices(tables):
        position_matches = (
            re.match(r"positions_(0|[1-9][0-9]{0,8})_", key) for key in line.fields
        )
        for index in {int(match[1]) for match in position_matches if match}:
            field_names = ("id", "text", "quantity", "unit_price")
            raw_values = [
                text(line.fields.get(f"positions_{index}_{name}"))
                for name in field_names
            ]
            yield line.tenant_id, line.entity_id, index, *raw_values[:2], *map(
                amount, raw_values[2:]
            )


def stream_change_counts(tables):
    for feed_key, extracts in extracts_by_feed(tables).items():
        previous_fingerprint = {}
        for loaded_at, extract_lines in extracts.items():
            yield *feed_key, loaded_at, *count_changes(
                extract_lines, previous_fingerprint
            )
            previous_fingerprint = build_fingerprint(extract_lines)


def stream_history_merge(tables):
    for entity_key, records in lines_by_entity(tables).items():
        hash_by_time = {line.loaded_at: line.row_hash for line in records}
        starts = [next(times) for _, times in groupby(hash_by_time, hash_by_time.get)]
        for start, end in zip(starts, [*starts[1:], None]):
            yield *entity_key, start, end, hash_by_time[start]
