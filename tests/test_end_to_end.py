"""End-to-end CLI tests, from API extraction to reports and downloaded files.

The service, its URL and its responses are fakes; no port is opened.
"""

import json
from urllib.parse import parse_qs

import pytest

from tallylake import commands
from tallylake.cli import main
from tallylake.functions.arrow import register_pickle_by_value
from tallylake.queries import loads, runs
from tallylake.sources.dataset import Dataset
from tallylake.sources.service import Response, Service
from tallylake.sources.standard_catalog import STANDARD_RESOURCES
from tests.support import assert_same_rows, collect_rows

register_pickle_by_value(__name__)

SERVICE_ARGS = "--url https://books.example --tokens unused"
COLLECTIONS = {
    "2.0/contact": [
        {"id": n, "address": {"city": f"Town {n % 2}"}} for n in range(2001)
    ],
    "3.0/accounting/journal": [
        {"id": 1, "date": "2026-01-05", "amount": 12.5, "debit_account_id": 7},
    ],
    "4.0/purchase/bills": [
        {"id": "b1", "attachment_ids": ["shared", "billed"]},
        {"id": "b2", "attachment_ids": []},
    ],
    "2.0/task": ["not a task"],
    "3.0/accounting/manual_entries": [
        {"id": 5, "date": "2026-01-06", "entries": [{"id": "a b"}, {"id": 2}, {}]},
        {"id": None},
    ],
    "3.0/files": [
        {"id": 9, "name": "Letter", "extension": "PDF", "created_at": "soon"}
    ],
}
FILE_LISTS = {
    "3.0/accounting/manual_entries/5/files": [
        {"uuid": "shared", "name": "scan", "size_bytes": 6}
    ],
    "3.0/accounting/manual_entries/5/entries/a%20b/files": [
        {"uuid": "line", "extension": "png"}
    ],
    "3.0/accounting/manual_entries/5/entries/2/files": [],
}


class FakeCompanyService(Service):
    def send(self, request, attempt):
        path, _, query = request["path"].partition("?")
        if path.startswith("3.0/files/"):
            return Response(200, path.split("/")[2].encode())
        if path in FILE_LISTS:
            return Response(200, json.dumps(FILE_LISTS[path]).encode())
        if path not in COLLECTIONS:
            return Response(404)
        limit, offset = (int(parse_qs(query)[name][0]) for name in ("limit", "offset"))
        return Response(
            200, json.dumps(COLLECTIONS[path][offset : offset + limit]).encode()
        )

    def pause(self, seconds):
        pass


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    return tmp_path_factory.mktemp("lake")


@pytest.fixture(scope="module")
def run(spark, lake):
    """Extract from the fake service into ``{lake}/raw``, then yield a CLI command runner."""

    def run_command(command, *extra_args):
        main([*(arg.format(lake=lake) for arg in command.split()), *extra_args], spark)

    (lake / "tenants.txt").write_text("3\n")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(commands, "HttpService", lambda url, tokens: FakeCompanyService())
        run_command(
            "extract {lake}/raw --tenants {lake}/tenants.txt --run-id r1 "
            + SERVICE_ARGS
        )
        yield run_command


def test_extracted_data_can_be_loaded_and_queried(spark, lake, run):
    run("preview {lake}/raw {lake}/books --save {lake}/preview")
    run("load {lake}/raw {lake}")
    preview_df = spark.read.parquet(f"{lake}/preview").select("resource", "to_open")
    history_df = Dataset(spark, f"{lake}/books").read("entity_history")
    assert_same_rows(history_df.groupBy("resource").count(), preview_df)

    [(totals,)] = collect_rows(
        Dataset(spark, f"{lake}/books").read("latest_runs"), "totals"
    )
    status_counts = {"resources_ok": 5, "resources_failed": 1, "resources_skipped": 28}
    assert (
        status_counts | {"rows_new": 2006, "rows_without_id": 1}
    ).items() <= totals.items()

    run("query {lake}/books trial_balance --save {lake}/balance")
    assert collect_rows(
        spark.read.parquet(f"{lake}/balance"), "account_id", "balance"
    ) == [("7", 12.5)]

    assert runs.last_run(spark, f"{lake}/books").count() == len(STANDARD_RESOURCES)
    assert loads.fingerprint_drift(spark, f"{lake}/books").isEmpty()

    by_city_sql = (
        "SELECT address_city, count(*) AS contacts FROM versions_contacts GROUP BY 1"
    )
    run("sql {lake}/books", by_city_sql, "--save", f"{lake}/cities")
    assert_same_rows(
        spark.read.parquet(f"{lake}/cities"), [("Town 0", 1001), ("Town 1", 1000)]
    )


def test_listed_files_are_downloaded_once(spark, lake, run):
    run("list-files {lake}/raw {lake}/files " + SERVICE_ARGS)
    assert Dataset(spark, f"{lake}/files").read("failed_listings").isEmpty()

    for status in ("downloaded", "skipped_existing"):
        run("download {lake}/files {lake}/files {lake}/store " + SERVICE_ARGS)
        output = Dataset(spark, f"{lake}/files")
        assert (
            collect_rows(output.read("attachments_manifest"), "status")
            == [(status,)] * 3
        )
        assert collect_rows(output.read("inbox_manifest"), "status") == [(status,)]

    store = lake / "store" / "3"
    assert {
        str(file.relative_to(store)): file.read_text() for file in store.glob("*/*")
    } == {
        "mixed/shared_scan.pdf": "shared",
        "purchase_bills/billed_billed.pdf": "billed",
        "manual_entries/line_line.png": "line",
        "inbox/9_Letter.pdf": "9",
    }
