"""Reference implementations of the SCD Type 2 history views, audits and maintenance queries."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from tests.plain.values import (
    classify_difference,
    compute_row_hash,
    dumps,
    group_by,
    parse_json_object,
    loads,
    order_by,
    timestamp_or_none,
)


def march(day):
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(days=day - 1)


def key(version):
    return version.tenant_id, version.resource, version.row_hash, version.valid_from


def is_valid_at(version, as_of):
    return version.valid_from <= as_of and (
        version.valid_to is None or version.valid_to > as_of
    )


def entities(tables):
    versions_with_id = [v for v in tables.entity_history if v.entity_id is not None]
    sorted_versions = order_by(versions_with_id, "valid_from", "row_hash")
    return group_by(sorted_versions, "tenant_id", "resource", "entity_id")


def versions_by_entity(tables):
    """Return sorted versions grouped by entity. Each version with a null id forms its own group."""
    null_id_groups = [
        [version] for version in tables.entity_history if version.entity_id is None
    ]
    return [*entities(tables).values(), *null_id_groups]


def history_current(tables):
    for versions in versions_by_entity(tables):
        active = [v for v in versions if v.valid_to is None]
        for v in active:
            yield *key(v), v.entity_id, v.payload, v is active[-1]


def history_as_of(tables):
    for as_of in map(march, (8, 15, 22)):
        for v in tables.entity_history:
            if is_valid_at(v, as_of):
                yield as_of, *key(v), v.entity_id, v.payload


def history_diff(tables):
    for entity_key, versions in entities(tables).items():
        old_hash, new_hash = (
            [None, *(v.row_hash for v in versions if is_valid_at(v, march(day)))][-1]
            for day in (8, 22)
        )
        if old_hash != new_hash:
            opened_count = sum(march(8) < v.valid_from <= march(22) for v in versions)
            yield *entity_key, classify_difference(
                old_hash, new_hash, "changed"
            ), old_hash, new_hash, opened_count


def history_change_feed(tables):
    for versions in entities(tables).values():
        for i, v in enumerate(versions):
            previous_valid_to = versions[i - 1].valid_to
            change_type = (
                "reinsert"
                if previous_valid_to and previous_valid_to < v.valid_from
                else "update"
            )
            is_revert = any(earlier.row_hash == v.row_hash for earlier in versions[:i])
            yield *key(v), (
                change_type if i else "insert"
            ), v.entity_id, v.valid_from, is_revert
            if v.valid_to and (
                v is versions[-1] or versions[i + 1].valid_from > v.valid_to
            ):
                yield *key(v), "delete", v.entity_id, v.valid_to, False


def history_field_changes(tables):
    for versions in entities(tables).values():
        for previous, v in pairwise(versions):
            old, new = (
                {k: dumps(x) for k, x in parse_json_object(r.payload).items()}
                for r in (previous, v)
            )
            for name in old.keys() | new.keys():
                values = old.get(name), new.get(name)
                if values[0] != values[1]:
                    yield *key(v), name, v.entity_id, classify_difference(
                        *values, "modified"
                    ), *values


def volatile_columns(tables):
    changes = list(history_field_changes(tables))
    changes_per_version = Counter(change[:4] for change in changes)
    counts_by_column = defaultdict(list)
    for change in changes:
        counts_by_column[change[1], change[4]].append(changes_per_version[change[:4]])
    return [
        (*column, len(counts), counts.count(1))
        for column, counts in counts_by_column.items()
    ]


def history_daily_counts(tables):
    for feed_key, versions in group_by(
        tables.entity_history, "tenant_id", "resource"
    ).items():
        for start, end in pairwise(map(march, range(1, 33))):
            yield (
                *feed_key,
                start.date(),
                sum(start <= v.valid_from < end for v in versions),
                sum(start <= v.valid_to < end for v in versions if v.valid_to),
                sum(v.valid_from < end <= (v.valid_to or end) for v in versions),
            )


def history_integrity_audit(tables):
    for versions in versions_by_entity(tables):
        active_count = sum(v.valid_to is None for v in versions)
        for i, v in enumerate(versions):
            payload = loads(v.payload)
            checks = {
                "bad_interval": v.valid_to and v.valid_to <= v.valid_from,
                "overlap": any(
                    not e.valid_to or e.valid_to > v.valid_from for e in versions[:i]
                ),
                "multiple_active": v.valid_to is None and active_count > 1,
                "bad_payload": not isinstance(payload, dict),
                "hash_mismatch": isinstance(payload, dict)
                and compute_row_hash(payload) != v.row_hash,
            }
            yield from (
                (*key(v), name, v.entity_id)
                for name, failed in checks.items()
                if failed
            )


def reconcile_counts(tables):
    opened = group_by(tables.entity_history, "tenant_id", "valid_from", "resource")
    closed = group_by(tables.entity_history, "tenant_id", "valid_to", "resource")
    for row in tables.resource_runs:
        if row.status == "ok":
            scan_key = row.tenant_id, row.loaded_at, row.resource
            reported_count, new_versions = (row.rows_new or 0) + (
                row.rows_updated or 0
            ), opened.get(scan_key, [])
            null_id_count = sum(v.entity_id is None for v in new_versions)
            counts = len(new_versions), null_id_count, len(closed.get(scan_key, []))
            yield *scan_key, reported_count, *counts, reported_count - len(
                new_versions
            ) + null_id_count


def incremental_miss_audit(tables):
    counts_by_resource = defaultdict(Counter)
    for (_, resource, _), versions in entities(tables).items():
        for pair in pairwise(versions):
            if pair[0].row_hash != pair[1].row_hash:
                old_ts, new_ts = (
                    timestamp_or_none(parse_json_object(v.payload).get("updated_at"))
                    for v in pair
                )
                category = (
                    "unstamped"
                    if None in (old_ts, new_ts)
                    else "advanced" if new_ts > old_ts else "silent"
                )
                counts_by_resource[resource][category] += 1
    for resource, counts in counts_by_resource.items():
        miss_rate = (counts["unstamped"] + counts["silent"]) / counts.total()
        yield resource, counts.total(), counts["unstamped"], counts["advanced"], counts[
            "silent"
        ], miss_rate


def history_retention(tables):
    max_valid_from = max((v.valid_from for v in tables.entity_history), default=None)
    for versions in versions_by_entity(tables):
        for v in versions:
            is_latest_version = v.entity_id is not None and v is versions[-1]
            is_past_retention = v.valid_to and v.valid_to <= max_valid_from - timedelta(
                days=14
            )
            yield *key(v), (
                "archived" if is_past_retention and not is_latest_version else "kept"
            )


def history_compaction(tables):
    def recompute_hash(version):
        payload = loads(version.payload)
        return (
            compute_row_hash(payload, "updated_at")
            if isinstance(payload, dict)
            else version.row_hash
        )

    for versions in versions_by_entity(tables):
        merge_groups = [versions[:1]]
        for previous, v in pairwise(versions):
            if (
                recompute_hash(previous) != recompute_hash(v)
                or previous.valid_to != v.valid_from
            ):
                merge_groups.append([])
            merge_groups[-1].append(v)
        for group in merge_groups:
            first = group[0]
            yield *key(first), first.entity_id, recompute_hash(first), group[
                -1
            ].valid_to, len(group)
