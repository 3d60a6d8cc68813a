"""Reference implementations of the queries on API scans, items and requests."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import count, pairwise
from types import SimpleNamespace as Row

from tests.plain.values import (
    INVALID_JSON,
    compute_row_hash,
    dumps,
    group_by,
    loads,
    deduplicate,
    order_by,
    leaf_paths,
    text,
    type_name,
)

SCAN_KEY = ("tenant_id", "loaded_at", "resource")


def is_bad(request):
    return request.http_status is None or request.http_status >= 400


def extract_elements(document, raw=False):
    match document:
        case list():
            return document
        case {"data": list() as elements}:
            return elements
        case dict() if document and not raw:
            return [document]
    return []


def fault(page, raw):
    if page is None:
        return "missing_page"
    if is_bad(page):
        return "no_response" if page.http_status is None else "http_error"
    if loads(page.body) is INVALID_JSON:
        return "not_json"
    if not raw and any(
        type_name(item) != "object" for item in extract_elements(loads(page.body))
    ):
        return "bad_item"
    return None


@cache
def scans(tables, raw=False):
    page_limits = {
        r.resource: max(r.page_limit or 0, 0) or 2000 for r in tables.resource_catalog
    }
    results = []
    for key, rows in sorted(group_by(tables.api_pages, *SCAN_KEY).items()):
        if key[2] not in page_limits:
            continue
        pages = {page.page_offset: page for page in order_by(rows, "attempt")}
        scan = Row(
            **dict(zip(SCAN_KEY, key)), key=key, pages=pages, items=[], page_count=0
        )
        for scan.offset in count(0, page_limits[key[2]]):
            scan.last = pages.get(scan.offset)
            scan.fault = fault(scan.last, raw)
            if scan.fault:
                break
            values = extract_elements(loads(scan.last.body), raw)
            scan.items += [Row(value=value, page=scan.last) for value in values]
            scan.page_count += 1
            if len(values) < page_limits[key[2]]:
                break
        skip_statuses = {403: "skipped_forbidden", 404: "skipped_not_found"}
        http_status = scan.last and scan.last.http_status
        scan.status = skip_statuses.get(http_status, "failed") if scan.fault else "ok"
        for item_no, item in enumerate(scan.items, start=1):
            item.no, item.key = item_no, (*key, item_no)
            if not raw:
                item.flat = dict(leaf_paths(item.value))
                item.entity_id, item.row_hash = text(
                    item.value.get("id")
                ), compute_row_hash(item.flat)
        results.append(scan)
    return results


def ok_scans(tables, raw=False):
    return [scan for scan in scans(tables, raw) if scan.status == "ok"]


def ok_scans_by_feed(tables):
    return group_by(ok_scans(tables), "tenant_id", "resource")


def items(tables, raw=False):
    return [item for scan in ok_scans(tables, raw) for item in scan.items]


def with_lineage(item):
    run_metadata = {"_extract_run_id": item.page.run_id} if item.page.run_id else {}
    return (
        item.flat
        | {"row_hash": item.row_hash, "_loaded_at": item.key[1].isoformat()}
        | run_metadata
    )


def requests(tables):
    return deduplicate(tables.api_pages, *SCAN_KEY, "page_offset", "attempt")


def scan_outcomes(tables):
    for scan in scans(tables):
        counts = (
            (scan.page_count, len(scan.items)) if scan.status == "ok" else (None, None)
        )
        yield *scan.key, scan.status, *counts


def stream_scan_completion(tables):
    for scan in scans(tables):
        state = "waiting" if scan.fault == "missing_page" else scan.status
        yield *scan.key, state, scan.offset, len(scan.items)


def page_items(tables):
    for item in items(tables):
        yield *item.key, item.page.page_offset, item.entity_id, dumps(item.value)


def raw_page_items(tables):
    for item in items(tables, raw=True):
        yield *item.key, dumps(item.value)


def page_rejects(tables):
    for scan in scans(tables):
        if scan.fault:
            page = scan.last or Row(attempt=None, http_status=None, body=None)
            response = page.attempt, page.http_status, page.body
            yield *scan.key, scan.offset, scan.fault, *response, len(scan.items)


def truncated_scans(tables):
    for feed_scans in ok_scans_by_feed(tables).values():
        prev_count = None
        for scan in feed_scans:
            later_pages = [
                page for offset, page in scan.pages.items() if offset > scan.offset
            ]
            unread_count = sum(
                len(extract_elements(loads(page.body)))
                for page in later_pages
                if not is_bad(page)
            )
            if unread_count or (
                prev_count is not None and len(scan.items) < prev_count / 2
            ):
                yield *scan.key, len(scan.items), unread_count, prev_count
            prev_count = len(scan.items)


def duplicate_ids(tables):
    for scan in ok_scans(tables):
        for entity_id, group in group_by(scan.items, "entity_id").items():
            if entity_id is not None and len(group) > 1:
                hash_count = len(deduplicate(group, "row_hash"))
                page_count = len(deduplicate(group, "page.page_offset"))
                yield *scan.key, entity_id, len(group), hash_count, group[0].no, group[
                    -1
                ].no, page_count


def request_retry_stats(tables):
    for key, rows in group_by(requests(tables), "loaded_at", "resource").items():
        pages = group_by(order_by(rows, "attempt"), "tenant_id", "page_offset").values()
        yield (
            *key,
            len(rows),
            len(pages),
            sum(
                any(map(is_bad, attempts)) and not is_bad(attempts[-1])
                for attempts in pages
            ),
            sum(is_bad(attempts[-1]) for attempts in pages),
            sum(row.http_status == 429 for row in rows),
            sum(row.http_status in range(500, 600) for row in rows),
            sum(row.http_status is None for row in rows),
            sum({1: 1, 2: 2}.get(row.attempt, 0) for row in rows if is_bad(row)),
        )


def stream_request_health(tables):
    windows = defaultdict(list)
    for row in requests(tables):
        minute = row.requested_at.replace(second=0, microsecond=0)
        windows[row.resource, minute - timedelta(minutes=minute.minute % 15)].append(
            row
        )
    for key, rows in windows.items():
        yield (
            *key,
            len(rows),
            sum(row.attempt > 1 for row in rows),
            sum(map(is_bad, rows)),
            sum(row.http_status == 429 for row in rows),
            max(
                (row.elapsed_ms for row in rows if row.elapsed_ms is not None),
                default=None,
            ),
        )


def flatten_long(tables):
    for item in items(tables):
        for name, value in item.flat.items():
            yield *item.key, name, type_name(value), dumps(value)


def flatten_wide(tables):
    columns = """id name_1 name_2 mail fax address_street address_postcode address_city
        address_country_id group_ids remarks updated_at""".split()
    for item in items(tables):
        if item.page.resource == "contacts":
            yield *item.key[:2], item.no, *(
                text(item.flat.get(name)) for name in columns
            )


def flatten_collisions(tables):
    for item in items(tables):
        leaves = leaf_paths(item.value)
        for name, occurrences in Counter(name for name, _ in leaves).items():
            if occurrences > 1:
                values = [
                    dumps(value) for leaf_name, value in leaves if leaf_name == name
                ]
                yield *item.key, name, occurrences, len(set(values)), values[-1]


def row_hashes(tables):
    for item in items(tables):
        yield *item.key, item.row_hash


def lineage_rows(tables):
    for item in items(tables):
        yield *item.key, item.page.run_id or None, dumps(with_lineage(item))


def types_by_column(scan_items):
    column_types = defaultdict(list)
    for item in scan_items:
        for name, value in item.flat.items():
            column_types[name].append(
                Row(word=type_name(value), tenant_id=item.page.tenant_id)
            )
    return column_types


def format_types(cells):
    return ",".join(sorted({cell.word for cell in cells} - {"null"}))


def schema_profile(tables):
    type_hints = [
        ("unknown", set()),
        ("bigint", {"integer"}),
        ("double", {"integer", "float"}),
        ("boolean", {"boolean"}),
        ("json", {"list", "object"}),
    ]
    for resource, resource_items in group_by(items(tables), "page.resource").items():
        for name, cells in types_by_column(resource_items).items():
            observed_types = {cell.word for cell in cells} - {"null"}
            hint = next(
                (hint for hint, allowed in type_hints if observed_types <= allowed),
                "text",
            )
            null_count = sum(c.word == "null" for c in cells)
            tenant_count = len(deduplicate(cells, "tenant_id"))
            yield resource, name, len(resource_items), len(
                cells
            ), null_count, tenant_count, format_types(cells), hint


def schema_drift(tables):
    for feed_scans in ok_scans_by_feed(tables).values():
        for previous, current in pairwise(scan for scan in feed_scans if scan.items):
            old_schema, new_schema = (
                {
                    name: format_types(cells)
                    for name, cells in types_by_column(scan.items).items()
                }
                for scan in (previous, current)
            )
            for name in old_schema.keys() | new_schema.keys():
                if name not in old_schema:
                    yield *current.key, name, "added", None, new_schema[name]
                elif name not in new_schema:
                    yield *current.key, name, "dropped", old_schema[name], None
                elif (
                    old_schema[name]
                    and new_schema[name]
                    and old_schema[name] != new_schema[name]
                ):
                    yield *current.key, name, "retyped", old_schema[name], new_schema[
                        name
                    ]
