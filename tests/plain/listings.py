"""Reference implementations of the file jobs' listings and the manifests derived from them."""

from collections import defaultdict
from functools import cache
from types import SimpleNamespace as Row

from tests.plain import files
from tests.plain.pages import scans
from tests.plain.values import INVALID_JSON, dumps, loads, matches, order_by, text

PAGE_LIMITS = {"bills": 500, "manual_entries": 2000, "files": 2000}


class PageLog:
    """Adapter that exposes listing pages as ``api_pages`` and ``resource_catalog`` tables."""

    def __init__(self, tables):
        self.resource_catalog = [
            Row(resource=name, page_limit=PAGE_LIMITS[name]) for name in PAGE_LIMITS
        ]
        self.api_pages = [
            Row(**vars(page), resource=page.listing, loaded_at=0)
            for page in tables.listing_pages
        ]


def requested_paths(entries):
    for entry in entries:
        if entry.get("id") is not None:
            path = f"manual_entries/{text(entry['id'])}"
            yield f"{path}/files"
            for line in (
                entry["entries"] if isinstance(entry.get("entries"), list) else []
            ):
                if isinstance(line, dict) and line.get("id") is not None:
                    yield f"{path}/entries/{text(line['id'])}/files"


@cache
def listings(tables):
    """Map each (tenant, listing) to its (request path, item) pairs, or to None if it failed."""
    page_log, results = PageLog(tables), {}
    for scan in scans(page_log):
        items = [(None, item.flat) for item in scan.items]
        results[scan.tenant_id, scan.resource] = items if scan.status == "ok" else None
    latest_responses = {
        (r.tenant_id, r.request_path): r
        for r in order_by(tables.entry_file_lists, "attempt")
    }
    for scan in (
        scan for scan in scans(page_log, raw=True) if scan.resource == "manual_entries"
    ):
        entries, results[scan.tenant_id, scan.resource] = [
            item.value for item in scan.items
        ], None
        if scan.status != "ok" or not all(isinstance(entry, dict) for entry in entries):
            continue
        results[scan.tenant_id, scan.resource], entry_files = [
            (None, entry) for entry in entries
        ], []
        for path in requested_paths(entries):
            response = latest_responses.get((scan.tenant_id, path))
            body = (
                loads(response.body)
                if response and response.http_status < 400
                else INVALID_JSON
            )
            entry_files += [
                (path, file)
                for file in (
                    body if isinstance(body, list) else [body] * (body is INVALID_JSON)
                )
            ]
        is_complete = all(isinstance(file, dict) for _, file in entry_files)
        results[scan.tenant_id, "entry_files"] = entry_files if is_complete else None
    return results


def file_listings(tables):
    for key, items in listings(tables).items():
        for item_no, (path, item) in enumerate(items or [], start=1):
            yield *key, item_no, path, dumps(item)


def attachment_entries(tables, tenant, store, responses):
    tenant_listings = [
        listings(tables).get((tenant, name), [])
        for name in ("bills", "entry_files", "manual_entries")
    ]
    if None in tenant_listings:
        return
    bill_uuids = {
        i
        for _, bill in tenant_listings[0]
        for i in files.listed_ids(text(bill.get("attachment_ids")))
    }
    entry_files = defaultdict(dict)
    for _, file in tenant_listings[1]:
        if text(file.get("uuid")):
            entry_files[text(file["uuid"])] |= file
    for uuid in bill_uuids | entry_files.keys():
        source_folder = "purchase_bills" if uuid in bill_uuids else "manual_entries"
        folder = (
            "mixed" if uuid in bill_uuids and uuid in entry_files else source_folder
        )
        meta = entry_files.get(uuid, {})
        stem = files.sanitize_stem(text(meta.get("name")) or uuid) or uuid[:8]
        name = f"{uuid}_{stem}.{(text(meta.get('extension')) or 'pdf').lstrip('.')}"
        is_present = store.get((tenant, f"{folder}/{name}"), 0) > 0
        response = responses.get((tenant, uuid))
        status, path, *_ = files.outcome(is_present, response, folder, name, uuid, uuid)
        meta_json = dumps(meta) if status == "downloaded" else None
        yield tenant, "attachments", uuid, status, path, meta_json


def manifest_metadata(tables):
    store = files.stored_sizes(tables)
    responses = files.last_responses(tables, "file_uuid")
    documents = {}
    for tenant in {tenant for tenant, _ in listings(tables)}:
        yield from attachment_entries(tables, tenant, store, responses)
        for seq, (_, item) in enumerate(
            listings(tables).get((tenant, "files")) or [], start=1
        ):
            fields = {
                name: text(item.get(name)) for name in ("id", "name", "extension")
            }
            if (
                matches(r"-?\d+", fields["id"])
                and -(2**63) <= int(fields["id"]) < 2**63
            ):
                key_fields = {
                    "tenant_id": tenant,
                    "inbox_seq": seq,
                    "file_id": int(fields["id"]),
                }
                documents[seq, tenant] = Row(**fields, **key_fields, meta=dumps(item))
    inbox_tables = Row(**vars(tables) | {"inbox_files": documents.values()})
    for seq, tenant, _, status, path, *_ in files.inbox_sync(inbox_tables):
        yield tenant, "inbox", str(seq), status, path, documents[seq, tenant].meta
