"""Tests for fetching pages and files. Services, URLs and tokens are fakes; no port is opened."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from datetime import datetime
from urllib.parse import parse_qs, unquote

import pytest

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.operators.attachments import Bookings
from tallylake.operators.scans import read_scans
from tallylake.plans.extraction import PAGE_LOG, extract_pages
from tallylake.plans.file_download import (
    DOWNLOAD_LOG,
    download_files,
    find_missing_files,
)
from tallylake.plans.file_sync import sync_attachments
from tallylake.plans.listings import TABLES, list_files
from tallylake.queries import files
from tallylake.sources.file_store import list_store
from tallylake.sources.service import (
    Response,
    HttpService,
    Service,
    TokenFiles,
    send_with_retries,
)
from tests.plain import files as plain
from tests.plain.values import group_by, order_by
from tests.support import (
    assert_same_rows,
    at,
    catalog,
    make_dataframe,
    page,
    collect_rows,
    tables_in,
)

register_pickle_by_value(__name__)


class FakeAccountingService(Service):
    """Serve n contacts for tenant n, rate-limit first attempts and return 403 for tasks."""

    def send(self, request, attempt):
        path, query = request["path"].split("?")
        if path == "v1/task" or attempt == 1:
            return Response(403 if path == "v1/task" else 429)
        limit, offset = (int(parse_qs(query)[name][0]) for name in ("limit", "offset"))
        ids = range(request["tenant_id"])[offset : offset + limit]
        return Response(200, json.dumps([{"id": n} for n in ids]).encode())

    def pause(self, seconds):
        pass


class FakeOutageService(FakeAccountingService):
    def send(self, request, attempt):
        return (
            Response(503) if request["page_offset"] else super().send(request, attempt)
        )


class FakeFileService(FakeAccountingService):
    def send(self, request, attempt):
        file_id = request["path"].split("/")[1]
        if file_id == "gone" or attempt == 1:
            return Response(None, error="timed out")
        return Response(
            200, file_id.encode(), "filename=scan.gz" if file_id == "named" else None
        )


class FakeFileListService(FakeAccountingService):
    def __init__(self, files_by_holder):
        self.files_by_holder = files_by_holder

    def send(self, request, attempt):
        _, _, entry_id, *line_segments, _ = request["path"].split("/")
        key = (
            request["tenant_id"],
            int(entry_id),
            unquote(line_segments[1]) if line_segments else None,
        )
        return Response(200, json.dumps(self.files_by_holder.get(key, [])).encode())


def as_items(rows, **aliases):
    """Convert listing rows to API items, adding field ``aliases`` and dropping null fields."""
    items = (
        vars(row) | {key: getattr(row, name) for key, name in aliases.items()}
        for row in rows
    )
    return [
        {key: value for key, value in item.items() if value is not None}
        for item in items
    ]


def as_pages(resource, rows, limit, **aliases):
    for tenant_id, tenant_rows in group_by(rows, "tenant_id").items():
        for offset in range(0, len(tenant_rows) + 1, limit):
            items = as_items(tenant_rows[offset : offset + limit], **aliases)
            body = json.dumps(items, default=datetime.isoformat)
            yield page(
                2, body, tenant_id=tenant_id, resource=resource, page_offset=offset
            )


def test_request_is_attempted_three_times_with_backoff():
    service, delays = FakeAccountingService(), []
    service.pause = delays.append
    attempts = list(send_with_retries(service, {"path": "v1/task?"}))
    assert ([entry["attempt"] for entry in attempts], delays) == ([1, 2, 3], [1, 2])


def test_rate_limited_request_respects_retry_after():
    service, delays = FakeAccountingService(), []
    service.send = lambda request, attempt: Response(429, retry_after=10**attempt)
    service.pause = delays.append
    assert len(list(send_with_retries(service, {}))) == 3 and delays == [10, 100]


def test_extracts_each_item_once_and_resumes_failed_scans(spark, dataset):
    tenants = [0, 1, 2, 6, 17]
    columns = ["tenant_id", "loaded_at", "run_id"]
    runs_df = spark.createDataFrame([(n, at(1), "r") for n in tenants], columns)
    catalog_df = make_dataframe(
        spark, "resource_catalog", catalog(contacts=2, task=None)
    )
    extract_pages(dataset, runs_df, catalog_df, FakeOutageService())
    extract_pages(dataset, runs_df, catalog_df, FakeAccountingService())
    completed_version = dataset.version
    extract_pages(dataset, runs_df, catalog_df, FakeAccountingService())
    assert dataset.version == completed_version

    scans = read_scans(dataset.read(PAGE_LOG), catalog_df, "entity_id")
    expected = [(tenant, n + 1, str(n)) for tenant in tenants for n in range(tenant)]
    assert_same_rows(
        scans.items().select("tenant_id", "item_no", "entity_id"), expected
    )
    assert set(collect_rows(scans.outcomes(), "resource", "status")) == {
        ("contacts", "ok"),
        ("task", "skipped_forbidden"),
    }
    min_page_count = sum(tenant // 2 + 1 for tenant in tenants)
    assert (
        dataset.read(PAGE_LOG).filter("http_status = 200").count() < 2 * min_page_count
    )


def test_listings_round_trip_through_service(spark, sample_folder, dataset):
    tables, limit = tables_in(sample_folder), 7
    bills = order_by(tables.purchase_bills, "bill_seq")
    entries = order_by(tables.manual_entries, "entry_seq")
    pages = [
        page(1, [{"id": "outdated", "attachment_ids": ["outdated"]}], resource="bills"),
        *as_pages("bills", bills, limit, id="bill_id"),
        *as_pages(
            "manual_entries", entries, limit, id="manual_entry_id", date="entry_date"
        ),
        *as_pages("files", tables.inbox_files, limit, id="file_id", uuid="file_uuid"),
    ]
    entry_files = order_by(tables.entry_files, "file_seq")
    files_by_entry = group_by(entry_files, "tenant_id", "manual_entry_id", "entry_id")
    service = FakeFileListService(
        {key: as_items(rows, uuid="file_uuid") for key, rows in files_by_entry.items()}
    )
    catalog_rows = catalog(bills=limit, manual_entries=limit, files=limit)
    input_dfs = make_dataframe(spark, "api_pages", pages), make_dataframe(
        spark, "resource_catalog", catalog_rows
    )
    list_files(dataset, *input_dfs, service)

    for name in ("attachment_plan", "attachment_sources"):
        assert_same_rows(
            getattr(files, name)(spark, dataset.root), getattr(plain, name)(tables)
        )
    expected_inbox = [tuple(vars(row).values())[1:] for row in tables.inbox_files]
    assert_same_rows(
        dataset.read("inbox_files").drop("inbox_seq", "item_no", "item_json"),
        expected_inbox,
    )
    for name in TABLES.values():
        sequence_numbers = [row[0] for row in collect_rows(dataset.read(name))]
        assert sorted(sequence_numbers) == list(range(1, len(sequence_numbers) + 1))


def test_failed_downloads_do_not_block_other_files(spark, dataset, tmp_path):
    ids = ["plain", "named", "gone", "../../escape", "x" * 300]
    bill = {"bill_seq": 1, "tenant_id": 3, "attachment_ids": repr(ids)}
    bills_df = make_dataframe(spark, "purchase_bills", [bill])
    bookings = Bookings(
        bills_df,
        make_dataframe(spark, "manual_entries", []),
        make_dataframe(spark, "entry_files", []),
    )
    inbox_df = make_dataframe(
        spark, "inbox_files", [{"tenant_id": 3, "file_id": 7, "name": "a b 100%"}] * 2
    )
    root = tmp_path / "my store"
    store_before_df = list_store(spark, str(root))
    download_files(
        dataset,
        find_missing_files(bookings, inbox_df, store_before_df),
        FakeFileService(),
        str(root),
    )

    stored_files = {
        str(f.relative_to(root)): f.read_text() for f in root.rglob("*") if f.is_file()
    }
    assert stored_files == {
        "3/purchase_bills/plain_plain.pdf": "plain",
        "3/purchase_bills/named_scan.gz": "named",
        "3/inbox/7_a b 100%": "7",
    }
    store_after_df = list_store(spark, str(root))
    expected_listing = [
        (3, path[2:], len(content)) for path, content in stored_files.items()
    ]
    assert_same_rows(store_after_df.drop("modified_at"), expected_listing)
    assert_same_rows(
        find_missing_files(bookings, inbox_df, store_after_df).select("file_uuid"),
        zip(ids[1:]),
    )
    manifest_df = sync_attachments(
        dataset, bookings, dataset.read(DOWNLOAD_LOG), store_before_df
    )
    expected_statuses = ["downloaded"] * 2 + ["failed"] * 3
    assert_same_rows(
        manifest_df.select("file_uuid", "status"), zip(ids, expected_statuses)
    )


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (None, 200),
        (TimeoutError(), None),
        (urllib.error.HTTPError("", 429, "", {}, None), 429),
    ],
)
def test_http_client_returns_errors_as_responses(monkeypatch, failure, status):
    def fake_urlopen(request, timeout):
        assert request.full_url == "https://books.example/v1/task"
        assert request.unredirected_hdrs == {"Authorization": "Bearer token-of-4"}
        if failure:
            raise failure
        return urllib.response.addinfourl(
            io.BytesIO(b"[]"), {"Content-Disposition": None}, "", 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    service = HttpService("https://books.example/", "token-of-{}".format)
    response = service.send({"tenant_id": 4, "path": "v1/task"}, attempt=1)
    assert (response.http_status, response.content) == (
        status,
        None if failure else b"[]",
    )


def test_missing_token_fails_request_without_raising(tmp_path):
    (tmp_path / "4").write_text("token-of-4\n")
    tokens = TokenFiles(str(tmp_path))
    response = HttpService("https://books.example", tokens).send(
        {"tenant_id": 5, "path": "x"}, 1
    )
    assert tokens(4) == "token-of-4"
    assert response.http_status is None and "FileNotFoundError" in response.error


def test_http_client_rejects_non_https_url():
    with pytest.raises(ValueError):
        HttpService("http://books.example", str)
