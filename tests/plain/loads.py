"""Reference implementations of loads and change detection that apply scans sequentially."""

from collections import Counter, defaultdict
from types import SimpleNamespace as Row

from tests.plain.pages import with_lineage, items, ok_scans_by_feed, scans
from tests.plain.values import (
    dumps,
    group_by,
    parse_json_object,
    deduplicate,
    order_by,
    timestamp_or_none,
    text,
)


def stored_versions(tables):
    """Return mutable copies of the stored versions, grouped by feed (tenant and resource)."""
    copies = [
        Row(**vars(row), columns=parse_json_object(row.payload), is_stored=True)
        for row in tables.entity_history
    ]
    return defaultdict(list, group_by(copies, "tenant_id", "resource"))


def change_times(versions):
    return [time for v in versions for time in (v.valid_from, v.valid_to) if time]


def new_version(feed, row, loaded_at, columns=None):
    content = {"entity_id": row.entity_id, "row_hash": row.row_hash, "columns": columns}
    validity = {"valid_from": loaded_at, "valid_to": None, "is_stored": False}
    return Row(tenant_id=feed[0], resource=feed[1], **content, **validity)


def loaded_history(tables):
    history = stored_versions(tables)
    for feed, feed_scans in ok_scans_by_feed(tables).items():
        versions, stored_times = history[feed], change_times(history[feed])
        for scan in feed_scans:
            if not scan.items or any(scan.loaded_at <= time for time in stored_times):
                continue
            incoming_hashes = {item.row_hash for item in scan.items}
            for version in versions:
                if version.valid_to is None and version.row_hash not in incoming_hashes:
                    version.valid_to = scan.loaded_at
            active_hashes = {
                version.row_hash for version in versions if version.valid_to is None
            }
            for item in deduplicate(scan.items, "row_hash"):
                if item.row_hash not in active_hashes:
                    versions.append(new_version(feed, item, scan.loaded_at, item.flat))
    return [version for versions in history.values() for version in versions]


def history_load(tables):
    for v in loaded_history(tables):
        yield v.tenant_id, v.resource, v.row_hash, v.valid_from, v.entity_id, v.valid_to


def load_summary(tables):
    new_versions = (v for v in loaded_history(tables) if not v.is_stored)
    insert_counts = Counter(
        (v.tenant_id, v.valid_from, v.resource) for v in new_versions
    )
    for run in group_by(scans(tables), "tenant_id", "loaded_at").values():
        totals = [
            sum(s.status.startswith(prefix) for s in run)
            for prefix in ("ok", "skipped", "failed")
        ]
        for s in run:
            parts = filter(
                None, [s.fault, s.last and s.last.http_status, f"at offset {s.offset}"]
            )
            error = " ".join(map(str, parts)) if s.status == "failed" else None
            load = (
                f"{s.loaded_at.isoformat()}/{s.tenant_id}/{s.resource}",
                insert_counts[s.key],
            )
            yield *s.key, s.status, error, *(
                load if s.status == "ok" else [None] * 2
            ), *totals


def column_type(value):
    if type(value) is int and -(2**63) <= value < 2**63:
        return "bigint"
    return {float: "double", bool: "boolean", str: "text"}.get(type(value), "json")


def typed_history_tables(tables):
    column_types = {}
    versions = order_by(loaded_history(tables), "valid_from", "tenant_id", "row_hash")
    for v in sorted(versions, key=lambda version: not version.is_stored):
        for name, value in v.columns.items():
            if value is None or name in ("row_hash", "_loaded_at", "_extract_run_id"):
                continue
            value_type = column_type(value)
            target_type = column_types.setdefault((v.resource, name), value_type)
            if (target_type, value_type) == ("double", "bigint") and abs(
                value
            ) <= 2**53:
                value_type = target_type
            values = [
                value if value_type == t else None
                for t in ("bigint", "double", "boolean")
            ]
            values.append(text(value) if value_type in ("text", "json") else None)
            key = v.tenant_id, v.resource, v.row_hash, v.valid_from, name
            yield *key, v.valid_to, target_type, value_type != target_type, *values


def history_load_resume(tables):
    history = group_by(loaded_history(tables), "tenant_id", "resource")
    id_counts = Counter(row[:2] for row in fingerprint_replace(tables))
    run_logs = defaultdict(list)
    for tenant, _, resource, _, _, new, updated, *_ in change_counts(tables):
        run_logs[tenant, resource].append(Row(new=new or 0, updated=updated or 0))
    for feed in history.keys() | run_logs.keys():
        versions, log = history.get(feed, []), run_logs[feed]
        counts = (
            len(versions),
            sum(v.valid_to is None for v in versions),
            id_counts[feed],
            len(log),
        )
        yield *feed, *counts, sum(row.new for row in log), sum(
            row.updated for row in log
        )


def history_schema_evolution(tables):
    versions_by_column = defaultdict(list)
    for version in loaded_history(tables):
        for name in version.columns:
            versions_by_column[version.resource, name].append(version)
    for (resource, name), versions in versions_by_column.items():
        non_null = [v for v in versions if v.columns[name] is not None]
        counts = len(non_null), sum(v.valid_to is None for v in non_null)
        is_new = not any(v.is_stored for v in versions)
        yield resource, name, min(v.valid_from for v in versions), *counts, is_new


def incremental_upsert(tables):
    for feed, feed_scans in ok_scans_by_feed(tables).items():
        cursor, target, write_counts = "", {}, Counter()
        for scan in feed_scans:
            timestamped = [
                (timestamp_or_none(item.value.get("updated_at")), item)
                for item in scan.items
            ]
            with_id = [
                (ts, item) for ts, item in timestamped if item.entity_id is not None
            ]
            upserts = [(ts, item) for ts, item in with_id if (ts or "") > cursor]
            target |= {
                item.entity_id: (ts, item.row_hash, scan.loaded_at)
                for ts, item in upserts
            }
            write_counts.update({item.entity_id for _, item in upserts})
            cursor = max([cursor, *(ts for ts, _ in upserts)])
        for entity_id, row in target.items():
            yield *feed, entity_id, *row, write_counts[entity_id]


def stage_export(tables):
    for scan in scans(tables):
        if scan.status == "ok" and scan.items:
            yield *scan.key, "queued", len(scan.items), len(
                deduplicate(scan.items, "row_hash")
            )
        else:
            yield *scan.key, "empty_skip" if scan.status == "ok" else scan.status, 0, 0


def export_and_land(tables):
    for item in items(tables):
        yield *item.key, item.page.run_id, item.entity_id, item.row_hash, len(
            with_lineage(item)
        )


def fingerprint_read(tables):
    for file in tables.fingerprint_files:
        for key, value in parse_json_object(file.content).items():
            yield file.tenant_id, file.resource, key, (
                value if type(value) is str else dumps(value)
            )


def stored_fingerprints(tables):
    fingerprints = defaultdict(dict)
    for tenant, resource, entity_id, row_hash in fingerprint_read(tables):
        fingerprints[tenant, resource][entity_id] = row_hash
    return fingerprints


def build_fingerprint(rows):
    return {row.entity_id: row.row_hash for row in rows if row.entity_id is not None}


def classify_row(row, baseline):
    if row.entity_id not in baseline:
        return "no_id" if row.entity_id is None else "new"
    return "unchanged" if baseline[row.entity_id] == row.row_hash else "updated"


def count_changes(rows, baseline):
    counts = Counter(classify_row(row, baseline) for row in rows)
    return (
        len(rows),
        counts["new"],
        counts["updated"],
        counts["unchanged"],
        counts["no_id"],
    )


def scan_comparisons(tables):
    """Yield each successful scan, its baseline fingerprint and its feed's later successful scans."""
    stored = stored_fingerprints(tables)
    for feed, feed_scans in ok_scans_by_feed(tables).items():
        for i, scan in enumerate(feed_scans):
            yield scan, (
                build_fingerprint(feed_scans[i - 1].items) if i else stored[feed]
            ), feed_scans[i + 1 :]


def classify_changes(tables):
    for scan, baseline, _ in scan_comparisons(tables):
        for item in scan.items:
            yield *item.key, item.entity_id, classify_row(item, baseline), baseline.get(
                item.entity_id
            )


def change_counts(tables):
    counts = {
        scan.key: count_changes(scan.items, baseline)
        for scan, baseline, _ in scan_comparisons(tables)
    }
    for scan in scans(tables):
        yield *scan.key, scan.status, *counts.get(scan.key, [None] * 5)


def fingerprint_replace(tables):
    store = {
        feed: (hashes, None) for feed, hashes in stored_fingerprints(tables).items()
    }
    for feed, feed_scans in ok_scans_by_feed(tables).items():
        store[feed] = build_fingerprint(feed_scans[-1].items), feed_scans[-1].loaded_at
    for feed, (hashes, loaded_at) in store.items():
        for entry in hashes.items():
            yield *feed, *entry, loaded_at


def deleted_ids(tables):
    for scan, baseline, later_scans in scan_comparisons(tables):
        for entity_id in baseline.keys() - build_fingerprint(scan.items).keys():
            reappearances = [
                s.loaded_at
                for s in later_scans
                if entity_id in build_fingerprint(s.items)
            ]
            yield *scan.key, entity_id, baseline[entity_id], not scan.items, min(
                reappearances, default=None
            )


def fingerprint_drift(tables):
    tenants = {file.tenant_id for file in tables.fingerprint_files}
    hashes = {row[:3]: row[3] for row in fingerprint_read(tables)}
    versions = [
        v
        for v in order_by(tables.entity_history, "valid_from", "row_hash")
        if v.valid_to is None and v.entity_id is not None and v.tenant_id in tenants
    ]
    active = group_by(versions, "tenant_id", "resource", "entity_id")
    for key in hashes.keys() | active.keys():
        if key not in hashes:
            yield *key, "missing_in_fingerprint", None, active[key][-1].row_hash
        elif key not in active:
            yield *key, "missing_in_history", hashes[key], None
        elif all(version.row_hash != hashes[key] for version in active[key]):
            yield *key, "hash_differs", hashes[key], active[key][-1].row_hash


def fingerprint_rebuild(tables):
    versions = order_by(tables.entity_history, "valid_from", "row_hash")
    active = [v for v in versions if v.valid_to is None and v.entity_id is not None]
    for key, entity_versions in group_by(
        active, "tenant_id", "resource", "entity_id"
    ).items():
        yield *key, entity_versions[-1].row_hash, entity_versions[-1].valid_from


def history_load_preview(tables):
    history = stored_versions(tables)
    for (tenant, resource), feed_scans in ok_scans_by_feed(tables).items():
        versions = history[tenant, resource]
        active = {version.row_hash for version in versions if version.valid_to is None}
        for scan in feed_scans:
            if scan.items and all(
                scan.loaded_at > time for time in change_times(versions)
            ):
                previous, active = active, {item.row_hash for item in scan.items}
                counts = [
                    len(hashes)
                    for hashes in (
                        previous,
                        active - previous,
                        previous - active,
                        active,
                    )
                ]
                yield tenant, scan.loaded_at, resource, *counts, len(active) < len(
                    previous
                ) / 2
