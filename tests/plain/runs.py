"""Reference implementations of the run log reports."""

from itertools import groupby
from statistics import median

from tests.plain.values import group_by, order_by

COUNT_COLUMNS = (
    "extracted_rows",
    "rows_new",
    "rows_updated",
    "rows_unchanged",
    "rows_without_id",
)


def runs_by_feed(tables):
    return group_by(
        order_by(tables.resource_runs, "loaded_at"), "tenant_id", "resource"
    )


def last_load_times(tables):
    sorted_runs = order_by(tables.resource_runs, "finished_at", "loaded_at")
    return {row.tenant_id: row.loaded_at for row in sorted_runs}


def run_report(tables):
    last_load_by_tenant = last_load_times(tables)
    for run_key, rows in group_by(
        tables.resource_runs, "tenant_id", "loaded_at"
    ).items():
        ok_rows = [row for row in rows if row.status == "ok"]
        skip_count = sum(
            row.status in ("skipped_forbidden", "skipped_not_found") for row in rows
        )
        yield (
            *run_key,
            max(row.run_id for row in rows),
            min(row.started_at for row in rows),
            max(row.finished_at for row in rows),
            len(ok_rows),
            skip_count,
            len(rows) - len(ok_rows) - skip_count,
            *(
                sum(getattr(row, name) or 0 for row in ok_rows)
                for name in COUNT_COLUMNS
            ),
            last_load_by_tenant[run_key[0]] == run_key[1],
        )


def last_run(tables):
    runs = group_by(tables.resource_runs, "tenant_id", "loaded_at")
    for tenant, loaded_at in last_load_times(tables).items():
        runs_by_resource = {row.resource: row for row in runs[tenant, loaded_at]}
        for resource, row in runs_by_resource.items():
            row_count = row.extracted_rows if row.status == "ok" else None
            error = row.error if row.status == "failed" else None
            yield tenant, resource, loaded_at, row.status, row_count, error
        for resource in {
            row.resource for row in tables.resource_catalog
        } - runs_by_resource.keys():
            yield tenant, resource, loaded_at, "not_run", None, None


def resource_freshness(tables):
    max_loaded_at = max((row.loaded_at for row in tables.resource_runs), default=None)
    for feed, rows in runs_by_feed(tables).items():
        ok_rows = [row for row in rows if row.status == "ok"]
        changed = [
            row
            for row in ok_rows
            if (row.rows_new or 0) > 0 or (row.rows_updated or 0) > 0
        ]
        last_ok_at, last_change_at = (
            runs[-1].loaded_at if runs else None for runs in (ok_rows, changed)
        )
        runs_since_ok = sum(
            not last_ok_at or row.loaded_at > last_ok_at for row in rows
        )
        is_stale = (
            not last_ok_at or (max_loaded_at - last_ok_at).total_seconds() > 36 * 3600
        )
        yield *feed, rows[
            -1
        ].status, last_ok_at, last_change_at, runs_since_ok, is_stale


def failure_streaks(tables):
    for feed, rows in runs_by_feed(tables).items():
        for status, streak in groupby(rows, lambda row: row.status):
            streak = list(streak)
            start, end = streak[0].loaded_at, streak[-1].loaded_at
            later_ok_times = [
                row.loaded_at
                for row in rows
                if row.status == "ok" and row.loaded_at > end
            ]
            if status == "failed":
                yield *feed, start, end, len(streak), streak[-1].error, min(
                    later_ok_times, default=None
                )


def volume_anomalies(tables):
    for feed, rows in runs_by_feed(tables).items():
        rows = [
            row for row in rows if row.status == "ok" and row.extracted_rows is not None
        ]
        for i, row in list(enumerate(rows))[3:]:
            volume = row.extracted_rows
            baseline = median(r.extracted_rows for r in rows[:i][-7:])
            if baseline >= 5 and not baseline / 2 <= volume <= baseline * 1.5:
                yield *feed, row.loaded_at, volume, baseline, (
                    "drop" if volume < baseline else "spike"
                )
