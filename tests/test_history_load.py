"""Tests for the stored state and idempotency of the history load and related jobs."""

import json
from contextlib import suppress
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallylake.operators.changes import COUNT_COLUMNS
from tallylake.operators.history_views import as_of
from tallylake.operators.key_filter import MAX_BROADCAST_ROWS_CONF
from tallylake.plans import history_upkeep
from tallylake.plans.history_load import REJECTED_PAGES, RUN_LOG, load_history
from tallylake.plans.history_store import (
    CORRUPT_FINGERPRINTS,
    FINGERPRINTS,
    HISTORY,
    import_state,
)
from tallylake.plans.incremental_load import CURSORS, ENTITIES, load_incrementally
from tallylake.plans.landing import land_lines
from tallylake.plans.load import LoadSettings, run_load
from tallylake.plans.pending import Backlog
from tallylake.plans.run_archive import RUN_ARCHIVE, publish_loaded_runs
from tallylake.queries.history import history_integrity_audit
from tallylake.queries.inputs import (
    read_input_history,
    read_line_headers,
    read_pages_and_catalog,
)
from tallylake.sources.dataset import Dataset
from tallylake.sources.tables import read_table
from tests.plain import landing as plain
from tests.plain.values import compute_row_hash
from tests.support import (
    SimulatedCrash,
    CrashingDataset,
    assert_same_rows,
    at,
    catalog,
    file_scans,
    make_dataframe,
    page,
    get_physical_plan,
    collect_rows,
    staged_line,
    tables_in,
)

A = {"id": 1, "name": "a"}
B = {"id": 1, "name": "b"}
C = {"id": 2, "name": "c"}
STATE_TABLES = (HISTORY, FINGERPRINTS, RUN_LOG, REJECTED_PAGES)


def load(dataset, *pages):
    catalog_df = make_dataframe(
        dataset.spark, "resource_catalog", catalog(contacts=5, task=5)
    )
    load_history(dataset, make_dataframe(dataset.spark, "api_pages", pages), catalog_df)


def versions(dataset):
    rows = collect_rows(dataset.read(HISTORY), "payload", "valid_from", "valid_to")
    intervals = [
        (json.loads(payload)["name"], start.day, end and end.day)
        for payload, start, end in rows
    ]
    return sorted(intervals)


def seed_dataset(spark, folder, root):
    dataset = Dataset(spark, str(root))
    import_state(
        dataset,
        read_input_history(spark, folder),
        read_table(spark, folder, "fingerprint_files"),
    )
    return dataset


@pytest.fixture(scope="module")
def unbroken(spark, odd_folder, tmp_path_factory):
    dataset = seed_dataset(spark, odd_folder, tmp_path_factory.mktemp("unbroken"))
    load_history(dataset, *read_pages_and_catalog(spark, odd_folder))
    return dataset


def test_versions_track_content_changes_and_ignore_lineage(dataset):
    load(
        dataset,
        page(1, [A, C]),
        page(2, [A, A, C]),
        page(3, [B]),
        page(4, []),
        page(5, [A]),
    )
    assert versions(dataset) == [("a", 1, 3), ("a", 5, None), ("b", 3, 5), ("c", 1, 3)]
    active_df = dataset.read(HISTORY).filter("valid_to IS NULL")
    active_rows = collect_rows(active_df, "entity_id", "payload", "extract_run_id")
    assert active_rows == [("1", json.dumps(A), "run-5")]


def test_failed_resource_keeps_its_state_and_does_not_block_others(dataset):
    load(dataset, page(1, [A]), page(1, [C], resource="task"))
    task_parts = dataset.parts(HISTORY, table={"task"}), dataset.parts(
        FINGERPRINTS, table={"task"}
    )
    load(dataset, page(2, [B]), page(2, "", resource="task", http_status=500))
    assert versions(dataset) == [("a", 1, 2), ("b", 2, None), ("c", 1, None)]
    assert task_parts == tuple(
        dataset.parts(t, table={"task"}) for t in (HISTORY, FINGERPRINTS)
    )
    assert_same_rows(
        dataset.read(RUN_LOG)
        .filter("run_id = 'run-2'")
        .select("status", "rows_updated", "error"),
        [("ok", 1, None), ("failed", None, "http_error 500 at offset 0")],
    )


def test_empty_scan_clears_fingerprints_but_preserves_history(dataset):
    load(dataset, page(1, [A]))
    load(dataset, page(2, []))
    assert (versions(dataset), collect_rows(dataset.read(FINGERPRINTS))) == (
        [("a", 1, None)],
        [],
    )


@pytest.mark.parametrize("broadcast_rows", ["1", "1000"])
def test_counts_duplicate_and_null_id_items_but_not_discarded_pages(
    dataset, configure, broadcast_rows
):
    configure({MAX_BROADCAST_ROWS_CONF: broadcast_rows})
    null_id_item = {"id": None, "name": "n"}
    full_page = page(1, [B, A, A, null_id_item, null_id_item])
    first_scan = [
        full_page,
        full_page,
        page(1, [], page_offset=5),
        page(1, [C], page_offset=10),
    ]
    retried_scan = [page(2, [C]), page(2, [A, B], attempt=2)]
    failed_scan = [page(3, [C] * 5), page(3, None, page_offset=5)]
    load(dataset, *first_scan, *retried_scan, *failed_scan)
    assert versions(dataset) == [("a", 1, None), ("b", 1, None), ("n", 1, 2)]
    assert collect_rows(dataset.read(FINGERPRINTS), "entity_id", "row_hash") == [
        ("1", compute_row_hash(B))
    ]
    assert_same_rows(
        dataset.read(RUN_LOG).select("run_id", *COUNT_COLUMNS),
        [("run-1", 5, 3, 0, 0, 2), ("run-2", 2, 0, 1, 1, 0), ("run-3", *[None] * 5)],
    )


def test_scan_is_loaded_only_after_last_page_arrives(dataset):
    first = page(1, [A] * 5)
    last = page(1, [C], page_offset=5)
    for pages, status, rejected_count in [
        ([first], "failed", 1),
        ([first, last], "ok", 0),
    ]:
        load(dataset, *pages)
        publish_loaded_runs(dataset)
        assert collect_rows(dataset.read(RUN_ARCHIVE), "resources.status") == [
            ([status],)
        ]
        assert dataset.read(REJECTED_PAGES).count() == rejected_count
    assert versions(dataset) == [("a", 1, None), ("c", 1, None)]


def test_late_scan_does_not_roll_back_runs_missing_from_page_log(dataset):
    load(dataset, page(1, [A]), page(3, [C]))
    load(dataset, page(2, [B]))
    assert versions(dataset) == [("a", 1, 3), ("c", 3, None)]
    assert collect_rows(dataset.read(FINGERPRINTS), "loaded_at") == [(at(3),)]
    assert collect_rows(dataset.read(RUN_LOG), "status") == [("ok",)] * 3


def test_load_prunes_closed_partitions_and_rewrites_only_changed_parts(
    dataset, monkeypatch
):
    def make_tenant_pages(day, items):
        return [page(day, items, tenant_id=tenant) for tenant in range(2, 22)]

    load(dataset, *make_tenant_pages(1, [B]), *make_tenant_pages(2, [A]), page(2, [A]))
    snapshot = Dataset(dataset.spark, dataset.root)
    parts_read = []
    original_read = Dataset.read

    def spy_read(self, table, parts=None):
        parts_read.extend(self.parts(table) if parts is None else parts)
        return original_read(self, table, parts)

    def count_replaced(table):
        return len(
            [part for part in snapshot.parts(table) if part not in dataset.parts(table)]
        )

    monkeypatch.setattr(Dataset, "read", spy_read)
    load(dataset, page(3, [B]))
    assert (
        len(snapshot.parts(FINGERPRINTS)),
        count_replaced(FINGERPRINTS),
        count_replaced(HISTORY),
    ) == (4, 1, 1)
    load(dataset, *make_tenant_pages(4, [A]))
    assert count_replaced(HISTORY) == 1
    assert not [part for part in parts_read if part.folders.get("state") == "closed"]


def test_loading_new_runs_scans_run_log_keys_once(spark, dataset, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    pages = [page(1, [A]), page(1, None, resource="task")]
    load(dataset, *pages)
    with file_scans(spark) as scans:
        load(dataset, *pages, page(2, [B]))
    assert (
        sum(f"/{RUN_LOG.name}/" in scan and "tenant_id" in scan for scan in scans) == 1
    )
    assert versions(dataset) == [("a", 1, 2), ("b", 2, None)]
    assert (dataset.read(RUN_LOG).count(), dataset.read(REJECTED_PAGES).count()) == (
        3,
        1,
    )


def test_runs_are_new_only_if_later_than_all_logged_scans(spark, dataset):
    def has_only_new_runs(*pages):
        catalog_df = make_dataframe(
            spark, "resource_catalog", catalog(contacts=5, task=5)
        )
        backlog = Backlog(
            dataset, RUN_LOG, make_dataframe(spark, "api_pages", pages), catalog_df
        )
        return backlog.in_order().only_new_runs

    load(dataset)
    assert has_only_new_runs(page(1, [A]))
    load(dataset, page(2, None))
    assert has_only_new_runs() and has_only_new_runs(
        page(2, None), page(3, [A]), page(3, [A])
    )
    assert not has_only_new_runs(page(1, [A]), page(3, [A]))
    assert not has_only_new_runs(page(2, [A], resource="task"))
    assert not has_only_new_runs(page(2, [A], tenant_id=None))


def test_loaded_runs_are_skipped_by_predicate_pushdown(spark, odd_folder, dataset):
    pages_df = read_table(spark, odd_folder, "api_pages")
    catalog_df = read_table(spark, odd_folder, "resource_catalog")
    load_history(dataset, pages_df.filter(F.col("loaded_at") < at(25)), catalog_df)
    pending_df = Backlog(dataset, RUN_LOG, pages_df, catalog_df).in_order().pages
    assert {
        loaded_at.day for (loaded_at,) in collect_rows(pending_df, "loaded_at")
    } == {25, 26}
    assert "GreaterThanOrEqual(loaded_at" in get_physical_plan(pending_df)


def test_rebuilt_fingerprints_prevent_existing_rows_from_counting_as_new(dataset):
    load(dataset, page(1, [A, C]))
    dataset.commit(
        dataset.replacement(FINGERPRINTS, dataset.read(FINGERPRINTS).limit(0))
    )
    history_upkeep.rebuild_fingerprints(dataset, dataset.read(HISTORY))
    load(dataset, page(2, [B, C]))
    second_run_df = dataset.read(RUN_LOG).filter("run_id = 'run-2'")
    assert collect_rows(
        second_run_df, "rows_new", "rows_updated", "rows_unchanged"
    ) == [(0, 1, 1)]


def test_rollback_restores_previous_state(spark, dataset, tmp_path):
    load(dataset, page(1, [A, C]), page(2, [B, C]))
    snapshot = Dataset(spark, dataset.root)
    load(dataset, page(3, [A]))
    restored = Dataset(spark, str(tmp_path / "restored"))
    history_upkeep.roll_back_into(restored, dataset.read(HISTORY), since=at(3))
    for table in (HISTORY, FINGERPRINTS):
        assert_same_rows(
            *(d.read(table).drop("loaded_at") for d in (restored, snapshot))
        )


@pytest.mark.parametrize("complete", [True, False])
def test_extract_split_across_batches_is_fully_merged(spark, dataset, complete):
    def make_line(day, row):
        return staged_line(day, row["id"], row | {"row_hash": row["name"]})

    new_row = {"id": 3, "name": "d"}
    for batch in [
        [make_line(1, A), make_line(1, C), make_line(2, A)],
        [make_line(2, C), make_line(2, new_row)],
    ]:
        land_lines(dataset, make_dataframe(spark, "staged_lines", batch))
        history_upkeep.merge_landing(dataset, complete=complete)
    assert versions(dataset) == [("a", 1, None), ("c", 1, None), ("d", 2, None)]


@pytest.mark.parametrize("complete", [True, False])
def test_merging_random_batches_matches_single_merge(
    spark, odd_folder, dataset, complete
):
    if not complete:
        import_state(dataset, read_input_history(spark, odd_folder))
    staged_df = read_table(spark, odd_folder, "staged_lines")
    batch_col = F.when(staged_df.file_path.contains("/24/"), 2).otherwise(
        F.abs(F.hash("*") % 2)
    )
    for batch_id in range(4):
        land_lines(dataset, staged_df.filter(batch_col == batch_id))
        history_upkeep.merge_landing(dataset, complete=complete)
    columns = ["row_hash", "valid_from", "valid_to"]
    columns = (
        [*columns, "entity_id", "extract_run_id"]
        if complete
        else ["entity_id", *columns]
    )
    reference_merge = (
        plain.landing_to_history if complete else plain.history_merge_partial
    )
    merged_df = dataset.read(HISTORY).select("tenant_id", "resource", *columns)
    assert_same_rows(merged_df, reference_merge(tables_in(odd_folder)))


def test_batched_and_repeated_loads_match_single_load(
    spark, odd_folder, unbroken, tmp_path
):
    dataset = seed_dataset(spark, odd_folder, tmp_path)
    closed_parts = dataset.parts(HISTORY, state={"closed"})
    pages_df, catalog_df = read_pages_and_catalog(spark, odd_folder)
    for day in (23, 25, 31, 31):
        load_history(dataset, pages_df.filter(F.col("loaded_at") < at(day)), catalog_df)
    for table in STATE_TABLES:
        assert_same_rows(dataset.read(table), unbroken.read(table))
    assert all(part in dataset.parts(HISTORY) for part in closed_parts)


def page_log_prefixes(spark, folder):
    """Return growing prefixes of the randomly ordered page log, with one run arriving last."""
    pages = sorted(
        map(vars, tables_in(folder).api_pages), key=lambda p: p["loaded_at"] == at(24)
    )
    return [
        make_dataframe(spark, "api_pages", pages[: len(pages) * tenths // 10])
        for tenths in (5, 9, 10)
    ]


def test_loading_out_of_order_pages_matches_single_load(
    spark, odd_folder, unbroken, tmp_path
):
    dataset = seed_dataset(spark, odd_folder, tmp_path)
    for pages_df in page_log_prefixes(spark, odd_folder):
        load_history(
            dataset, pages_df, read_table(spark, odd_folder, "resource_catalog")
        )
    for table in STATE_TABLES:
        assert_same_rows(dataset.read(table), unbroken.read(table))


@pytest.mark.parametrize("commits", [0, 1])
def test_load_recovers_after_crash(spark, odd_folder, unbroken, tmp_path, commits):
    seeded = seed_dataset(spark, odd_folder, tmp_path)
    with pytest.raises(SimulatedCrash):
        load_history(
            CrashingDataset(seeded, commits), *read_pages_and_catalog(spark, odd_folder)
        )
    restarted = Dataset(spark, seeded.root)
    assert restarted.parts(FINGERPRINTS) == seeded.parts(FINGERPRINTS)
    load_history(restarted, *read_pages_and_catalog(spark, odd_folder))
    for table in STATE_TABLES:
        assert_same_rows(restarted.read(table), unbroken.read(table))


@pytest.mark.parametrize(
    "invalid",
    [
        {"mode": "other"},
        {"dataset": "../x"},
        {"mode": "staging"},
        {"source": "/nowhere"},
    ],
)
def test_invalid_settings_raise_before_writing(spark, odd_folder, tmp_path, invalid):
    with pytest.raises(ValueError):
        paths = {"source": odd_folder, "warehouse": str(tmp_path)}
        run_load(spark, LoadSettings(**paths | invalid))
    assert not list(tmp_path.iterdir())


def test_fingerprint_files_with_malformed_json_are_reported(spark, dataset, caplog):
    # The truncated file is synthetic test data.
    contents = {"cut": '{"1": "a', "list": "[]", "fine": '{"ü": "h"}'}
    files = [
        {"tenant_id": 4, "resource": name, "content": contents[name]}
        for name in contents
    ]
    import_state(
        dataset, fingerprint_files=make_dataframe(spark, "fingerprint_files", files)
    )
    assert collect_rows(dataset.read(FINGERPRINTS)) == [(4, "fine", "ü", "h", None)]
    assert collect_rows(dataset.read(CORRUPT_FINGERPRINTS)) == [(4, "cut")]
    assert "4/cut" in caplog.text and "4/list" not in caplog.text


def test_upsert_handles_late_pages_and_recovers_after_crash(
    spark, odd_folder, dataset, tmp_path
):
    pages_df, catalog_df = read_pages_and_catalog(spark, odd_folder)
    baseline = Dataset(spark, str(tmp_path / "whole"))
    load_incrementally(baseline, pages_df, catalog_df)

    for partial_pages_df in page_log_prefixes(spark, odd_folder)[:-1]:
        load_incrementally(dataset, partial_pages_df, catalog_df)
    with pytest.raises(SimulatedCrash):
        load_incrementally(CrashingDataset(dataset, commits=1), pages_df, catalog_df)
    restarted = Dataset(spark, dataset.root)
    assert restarted.parts(CURSORS) == dataset.parts(CURSORS)
    load_incrementally(restarted, pages_df, catalog_df)
    for table in (ENTITIES, CURSORS):
        assert_same_rows(restarted.read(table), baseline.read(table))


@pytest.mark.parametrize("complete", [True, False])
def test_merge_lines_is_idempotent(spark, odd_folder, dataset, complete):
    import_state(dataset, read_input_history(spark, odd_folder))
    lines_df = read_line_headers(spark, odd_folder)
    history_upkeep.merge_lines(dataset, lines_df, complete=complete)
    merged_df = dataset.read(HISTORY)
    history_upkeep.merge_lines(dataset, lines_df, complete=complete)
    assert_same_rows(dataset.read(HISTORY), merged_df)
    assert merged_df.filter("payload IS NULL").isEmpty()


def test_archiving_does_not_lose_or_duplicate_rows(spark, odd_folder, dataset):
    history_df = read_input_history(spark, odd_folder)
    retention = timedelta(days=7)
    import_state(dataset, history_df)
    with suppress(SimulatedCrash):
        history_upkeep.archive_old_versions(
            CrashingDataset(dataset, commits=1), retention
        )
    restarted = Dataset(spark, dataset.root)
    assert_same_rows(restarted.read(HISTORY).drop("load_id"), history_df)
    for _ in range(2):
        history_upkeep.archive_old_versions(restarted, retention)
    retained_df = restarted.read(HISTORY)
    archived_df = restarted.read(history_upkeep.ARCHIVE)
    assert not archived_df.isEmpty()
    assert_same_rows(retained_df.union(archived_df).drop("load_id"), history_df)
    assert_same_rows(
        as_of(retained_df, [at(15), at(20)]), as_of(history_df, [at(15), at(20)])
    )


def test_compacted_history_supports_subsequent_loads(spark, dataset, tmp_path):
    pages = [page(day, [A | {"updated_at": day}]) for day in (1, 2, 3)]
    load(dataset, *pages[:2])
    compacted = Dataset(spark, str(tmp_path / "compacted"))
    history_upkeep.compact_into(compacted, dataset.read(HISTORY), ["updated_at"])
    load(compacted, pages[2])
    assert versions(compacted) == [("a", 1, None)]
    assert collect_rows(compacted.read(RUN_LOG), "rows_unchanged") == [(1,)]
    assert history_integrity_audit(spark, compacted.root).isEmpty()


def test_compaction_rejects_target_with_existing_history(spark, odd_folder, dataset):
    import_state(dataset, read_input_history(spark, odd_folder))
    with pytest.raises(ValueError, match="new dataset"):
        history_upkeep.compact_into(dataset, dataset.read(HISTORY), ["updated_at"])
