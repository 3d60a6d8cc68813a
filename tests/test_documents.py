"""Tests for published JSON documents: run summaries and file manifests."""

import json
from operator import itemgetter
from pathlib import Path

import pytest

from tallylake.operators.attachments import Bookings
from tallylake.operators.downloads import match_by_prefix
from tallylake.plans import file_sync
from tallylake.plans.load import MODES, LoadSettings, run_load
from tallylake.plans.run_archive import publish_runs
from tests.support import at, catalog, make_dataframe, page, write_tables


def read_documents(dataset, table_name):
    root = Path(dataset.root.removeprefix("file:"))
    parts = dataset.parts(dataset.tables()[table_name])
    files = [file for part in parts for file in (root / part.path).glob("part-*")]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def make_run_log_row(day, resource, status, **counts):
    timestamps = {
        "loaded_at": at(day),
        "started_at": at(day),
        "finished_at": at(day, 1),
    }
    scan = {"tenant_id": 1, "run_id": f"r{day}", "resource": resource, "status": status}
    return scan | timestamps | counts


def test_archived_runs_are_not_overwritten_or_duplicated(spark, dataset):
    initial_rows = [
        make_run_log_row(1, "a", "ok", extracted_rows=3),
        make_run_log_row(1, "b", "failed", extracted_rows=9),
    ]
    publish_runs(dataset, make_dataframe(spark, "resource_runs", initial_rows))
    [document] = read_documents(dataset, "run_archive")
    assert (document["schema_version"], document["totals"]["extracted_rows"]) == (1, 3)
    assert document["finished_at"] == "2026-03-01T01:00:00.000000+00:00"
    assert [entry["status"] for entry in document["resources"]] == ["ok", "failed"]

    updated_rows = [
        make_run_log_row(1, "a", "ok", extracted_rows=4),
        make_run_log_row(2, "a", "ok"),
    ]
    publish_runs(dataset, make_dataframe(spark, "resource_runs", updated_rows))
    old_run, new_run = read_documents(dataset, "run_archive")
    assert old_run == document and read_documents(dataset, "latest_runs") == [new_run]


@pytest.mark.parametrize("mode", MODES)
def test_run_is_reported_when_all_resources_fail(spark, tmp_path, caplog, mode):
    pages = [page(1, "", http_status=500), page(1, "[", resource="task")]
    source = write_tables(
        tmp_path / "in", api_pages=pages, resource_catalog=catalog(contacts=2, task=2)
    )
    dataset = run_load(
        spark, LoadSettings(source, str(tmp_path), mode=mode, stage=f"{tmp_path}/stage")
    )
    assert (
        "contacts: failed for 1" in caplog.text and "task: failed for 1" in caplog.text
    )
    if mode == "history":
        [document] = read_documents(dataset, "latest_runs")
        assert document["totals"]["resources_failed"] == 2


def make_bookings(spark, attachment_ids_per_bill):
    bills = [
        {"bill_seq": n, "tenant_id": 1, "bill_id": f"b{n}", "attachment_ids": ids}
        for n, ids in enumerate(attachment_ids_per_bill)
    ]
    entry = {"tenant_id": 1, "manual_entry_id": 5}
    return Bookings(
        make_dataframe(spark, "purchase_bills", bills),
        make_dataframe(spark, "manual_entries", [entry | {"entry_seq": -1}]),
        make_dataframe(
            spark,
            "entry_files",
            [entry | {"file_seq": 1, "file_uuid": "u1", "name": "scan"}],
        ),
    )


def make_response(**overrides):
    return {
        "response_seq": 1,
        "tenant_id": 1,
        "http_status": 200,
        "body_bytes": 4,
    } | overrides


def test_manifest_has_one_entry_per_file_with_ordered_sources(spark, dataset):
    bookings = make_bookings(spark, ["u1", "['u1', 'u2']", *["u1"] * 2497])
    responses_df = make_dataframe(
        spark, "download_responses", [make_response(file_uuid="u1")]
    )
    file_sync.sync_attachments(
        dataset, bookings, responses_df, make_dataframe(spark, "stored_files", [])
    )
    entries = sorted(
        read_documents(dataset, "attachments_manifest"), key=itemgetter("file_uuid")
    )
    assert [entry["source_count"] for entry in entries] == [2500, 1]
    sources = sorted(
        read_documents(dataset, "attachments_sources"),
        key=itemgetter("file_uuid", "source_no"),
    )
    expected = [*(f"b{n}" for n in range(2499)), "entry", "b1"]
    assert [source.get("bill_id", "entry") for source in sources] == expected
    assert entries[0]["local_path"] == "mixed/u1_scan.pdf"
    assert entries[0]["file_meta"] == {"name": "scan"}
    assert entries[1]["status"] == "failed" and "file_meta" not in entries[1]
    [summary] = read_documents(dataset, "attachments_summary")
    expected_counts = {
        "total": 2,
        "from_bills": 2,
        "from_manual_entries": 1,
        "failed": 1,
    }
    assert expected_counts.items() <= summary.items()


def test_only_prefix_matching_skips_file_named_by_content_disposition(spark, dataset):
    bookings = make_bookings(spark, [])
    store_df = make_dataframe(spark, "stored_files", [])
    response = make_response(file_uuid="u1", content_disposition="filename=other.pdf")
    responses_df = make_dataframe(spark, "download_responses", [response])
    results = []
    for options in ({"store": store_df}, {}, {"match": match_by_prefix}):
        file_sync.sync_attachments(dataset, bookings, responses_df, **options)
        [entry] = read_documents(dataset, "attachments_manifest")
        results.append((entry["status"], entry["local_path"]))
    assert [status for status, _ in results] == [
        "downloaded",
        "downloaded",
        "skipped_existing",
    ]
    assert {path for _, path in results} == {"manual_entries/u1_other.pdf"}


def test_inbox_manifest_includes_all_listing_rows_and_columns(spark, dataset):
    inbox_row = {
        "inbox_seq": 1,
        "tenant_id": 1,
        "file_id": 7,
        "name": "Größe",
        "extension": "PDF",
    }
    inbox_df = make_dataframe(
        spark, "inbox_files", [inbox_row, inbox_row | {"inbox_seq": 2}]
    )
    responses_df = make_dataframe(
        spark, "download_responses", [make_response(file_id=7)]
    )
    file_sync.sync_inbox(
        dataset, inbox_df, responses_df, make_dataframe(spark, "stored_files", [])
    )
    first, second = sorted(
        read_documents(dataset, "inbox_manifest"), key=lambda e: e["inbox_seq"]
    )
    assert set(inbox_df.columns) <= first.keys() and inbox_row.items() <= first.items()
    assert (first["status"], second["status"]) == ("downloaded", "skipped_existing")
    assert first["local_path"] == second["local_path"] == "inbox/7_Größe.pdf"
    assert read_documents(dataset, "inbox_summary")[0]["bytes_downloaded"] == 4
