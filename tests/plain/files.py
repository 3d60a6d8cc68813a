"""Reference implementations of the attachment, inbox and file store queries."""

import ast
import re
import warnings
from collections import Counter
from functools import cache
from types import SimpleNamespace as Row
from urllib.parse import unquote_to_bytes

from tests.plain.values import group_by, order_by

METADATA = ("name", "extension", "mime_type", "size_bytes")


def listed_ids(listing):
    listing = (listing or "").strip()
    try:
        with warnings.catch_warnings(action="ignore"):
            tree = ast.parse(listing, mode="eval").body
        elements = [
            e for e in getattr(tree, "elts", [tree]) if ast.unparse(e) != "null"
        ]
        values = list(map(ast.literal_eval, elements))
    except (SyntaxError, ValueError):
        return [listing] if listing else []
    types = set(map(type, values))
    is_list = isinstance(tree, ast.List) and types <= {str, int, type(None)}
    is_string = isinstance(tree, ast.Constant) and types == {str}
    return list(map(str, filter(None, values))) if is_list or is_string else [listing]


def replace_invalid_chars(name):
    return "".join("_" if char < " " or char in '<>:"/\\|?*' else char for char in name)


def sanitize_stem(name):
    return replace_invalid_chars(name.strip()).strip(" .")


def header_name(header):
    names = re.findall(r"""(?i)filename\*?=(?:UTF-8'')?"?([^";]+)""", header or "")
    return (
        replace_invalid_chars(
            unquote_to_bytes(names[0].strip()).decode(errors="replace")
        )
        if names
        else None
    )


def bill_attachment_refs(tables):
    for b in order_by(tables.purchase_bills, "bill_seq"):
        details = (
            b.bill_id,
            b.document_no or b.bill_id,
            b.title,
            b.status,
            b.bill_date,
            b.vendor,
        )
        for position, file_uuid in enumerate(listed_ids(b.attachment_ids), start=1):
            yield b.bill_seq, position, b.tenant_id, file_uuid, *details


def manual_entry_refs(tables):
    files_by_entry = group_by(
        order_by(tables.entry_files, "file_seq"), "tenant_id", "manual_entry_id"
    )
    for e in order_by(tables.manual_entries, "entry_seq"):
        scopes = [(0, "compound", None, None)] + [
            (line_no, "line", line["id"], line["description"])
            for line_no, line in enumerate(e.entries or [], start=1)
            if line and line["id"] is not None
        ]
        entry_fields = e.manual_entry_id, e.reference_nr, e.entry_date, e.booking_type
        for line_no, *scope in scopes:
            for f in files_by_entry.get((e.tenant_id, e.manual_entry_id), []):
                if f.file_uuid and f.entry_id == scope[1]:
                    yield e.entry_seq, line_no, f.file_seq, e.tenant_id, f.file_uuid, *entry_fields, *scope


@cache
def references(tables):
    """Return attachment references grouped by file, in manifest order."""
    files_by_seq = {row.file_seq: row for row in tables.entry_files}
    refs = [
        Row(file=r[2:4], source=("purchase_bill", r[4], r[5], r[8], None), listing=None)
        for r in bill_attachment_refs(tables)
    ] + [
        Row(
            file=r[3:5],
            source=("manual_entry", str(r[5]), r[6], r[7], r[9]),
            listing=files_by_seq[r[2]],
        )
        for r in manual_entry_refs(tables)
    ]
    return group_by(refs, "file")


def attachment_sources(tables):
    for file_key, refs in references(tables).items():
        for position, ref in enumerate(refs, start=1):
            yield *file_key, position, *ref.source


def attachment_plan(tables):
    for (tenant, file_uuid), refs in references(tables).items():
        listings = [vars(ref.listing) for ref in refs if ref.listing]
        folder = {0: "purchase_bills", len(refs): "manual_entries"}.get(
            len(listings), "mixed"
        )
        metadata = [
            [None, *(x[m] for x in listings if x[m] is not None)][-1] for m in METADATA
        ]
        stem = sanitize_stem(metadata[0] or file_uuid) or file_uuid[:8]
        fallback_name = (
            file_uuid + "_" + stem + "." + (metadata[1] or "pdf").lstrip(".")
        )
        yield tenant, file_uuid, folder, len(refs), *metadata, fallback_name


def stored_sizes(tables):
    return {
        (row.tenant_id, row.file_path): row.size_bytes for row in tables.stored_files
    }


def inbox_plan(tables):
    store = stored_sizes(tables)
    for row in order_by(tables.inbox_files, "inbox_seq"):
        if row.file_id is not None:
            name = sanitize_stem(row.name or "") or f"file_{row.file_id}"
            suffix = "." + (row.extension or "").lstrip(".").lower()
            skip_suffix = suffix == "." or name.lower().endswith(suffix)
            name = f"{row.file_id}_{name}{'' if skip_suffix else suffix}"
            needs_download = store.get((row.tenant_id, f"inbox/{name}"), 0) <= 0
            yield row.inbox_seq, row.tenant_id, row.file_id, name, needs_download


def download_names(tables):
    return [
        (r.response_seq, header_name(r.content_disposition))
        for r in tables.download_responses
    ]


def last_responses(tables, id_column):
    sorted_responses = order_by(tables.download_responses, "response_seq")
    return {(row.tenant_id, getattr(row, id_column)): row for row in sorted_responses}


def outcome(file_exists, response, folder, fallback_name, owner, prefix):
    if file_exists:
        return "skipped_existing", f"{folder}/{fallback_name}", None, None
    if response is None or response.http_status is None or response.http_status >= 400:
        return "failed", None, None, response and response.error
    name = header_name(response.content_disposition)
    name = fallback_name if name is None else name
    added_prefix = "" if name.startswith(prefix) else f"{owner}_"
    return "downloaded", f"{folder}/{added_prefix}{name}", response.body_bytes, None


def booking_attachments_sync(tables, store=None):
    store = store or stored_sizes(tables)
    responses = last_responses(tables, "file_uuid")
    for tenant, file_uuid, folder, source_count, *_, name in attachment_plan(tables):
        file_exists = store.get((tenant, f"{folder}/{name}"), 0) > 0
        result = outcome(
            file_exists,
            responses.get((tenant, file_uuid)),
            folder,
            name,
            file_uuid,
            file_uuid,
        )
        yield tenant, file_uuid, folder, source_count, *result


def inbox_sync(tables):
    responses = last_responses(tables, "file_id")
    downloaded = set()
    for seq, tenant, file_id, name, needs_download in inbox_plan(tables):
        file_exists = (
            not needs_download or (tenant, file_id, f"inbox/{name}") in downloaded
        )
        response = responses.get((tenant, file_id))
        status, path, size, error = outcome(
            file_exists, response, "inbox", name, file_id, f"{file_id}_"
        )
        if (size or 0) > 0:
            downloaded.add((tenant, file_id, path))
        yield seq, tenant, file_id, status, path, size, error


def file_sync_rerun(tables):
    store = stored_sizes(tables)
    first_run_statuses = {}
    for tenant, file_uuid, _, _, status, path, size, _ in booking_attachments_sync(
        tables
    ):
        first_run_statuses[tenant, file_uuid] = status
        if status == "downloaded":
            store[tenant, path] = size or 0
    nonempty_files = [
        Row(tenant=tenant, path=path)
        for (tenant, path), size in store.items()
        if size > 0
    ]
    files_by_tenant = group_by(nonempty_files, "tenant")
    for tenant, file_uuid, folder, _, status, *_ in booking_attachments_sync(
        tables, store
    ):
        has_prefix_match = any(
            f.path.startswith(f"{folder}/{file_uuid}")
            for f in files_by_tenant.get(tenant, [])
        )
        status_by_prefix = "skipped_existing" if has_prefix_match else status
        yield tenant, file_uuid, first_run_statuses[
            tenant, file_uuid
        ], status, status_by_prefix


def manifest_summary(tables):
    entries = [
        Row(key=(r[0], "attachments"), folder=r[2], status=r[4], size=r[6])
        for r in booking_attachments_sync(tables)
    ] + [
        Row(key=(r[1], "inbox"), folder="", status=r[3], size=r[5])
        for r in inbox_sync(tables)
    ]
    for key, group in group_by(entries, "key").items():
        counts = Counter(
            label for entry in group for label in (entry.folder, entry.status)
        )
        source_counts = (
            counts["purchase_bills"] + counts["mixed"],
            counts["manual_entries"] + counts["mixed"],
        )
        source_counts = (None, None) if key[1] == "inbox" else source_counts
        status_counts = (
            counts["downloaded"],
            counts["skipped_existing"],
            counts["failed"],
        )
        yield *key, len(group), *source_counts, *status_counts, sum(
            entry.size or 0 for entry in group
        )


def stored_file_audit(tables):
    attachment_targets = [(r[0], r[2], r[1], r[-1]) for r in attachment_plan(tables)]
    targets = attachment_targets + [
        (r[1], "inbox", str(r[2]), r[3]) for r in inbox_plan(tables)
    ]
    planned_paths = {
        (tenant, f"{folder}/{name}") for tenant, folder, _, name in targets
    }
    planned_keys = {target[:3] for target in targets}
    for (tenant, path), size in stored_sizes(tables).items():
        folder, _, name = path.partition("/")
        file_id = name.partition("_")[0] if "_" in name else None
        status_checks = {
            "empty": size <= 0,
            "planned": (tenant, path) in planned_paths,
            "renamed": (tenant, folder, file_id) in planned_keys,
            "misplaced": folder != "inbox" and (tenant, file_id) in references(tables),
        }
        yield tenant, path, next(filter(status_checks.get, status_checks), "orphan")


def stored_size_mismatches(tables):
    documents = [
        d for d in order_by(tables.inbox_files, "inbox_seq") if d.file_id is not None
    ]
    sizes = [((r[0], r[2], r[1]), r[-2]) for r in attachment_plan(tables)]
    sizes += [((d.tenant_id, "inbox", str(d.file_id)), d.size_bytes) for d in documents]
    expected_sizes = {file_key: size for file_key, size in sizes if size is not None}
    for (tenant, path), size in stored_sizes(tables).items():
        folder, _, name = path.partition("/")
        file_key = tenant, folder, name.partition("_")[0]
        if "_" in name and size > 0 and expected_sizes.get(file_key, size) != size:
            yield tenant, path, size, expected_sizes[file_key]


def bookings_without_files(tables):
    bookings = {
        (b.tenant_id, "purchase_bill", b.bill_id): (b.document_no, b.bill_date)
        for b in order_by(tables.purchase_bills, "bill_seq")
        if b.bill_id is not None
    } | {
        (e.tenant_id, "manual_entry", str(e.manual_entry_id)): (
            e.reference_nr,
            e.entry_date,
        )
        for e in order_by(tables.manual_entries, "entry_seq")
        if e.manual_entry_id is not None
    }
    keys_with_files = {
        (r.file[0], *r.source[:2]) for refs in references(tables).values() for r in refs
    }
    return [
        (*key, *details)
        for key, details in bookings.items()
        if key not in keys_with_files
    ]


def unlinked_inbox_files(tables):
    documents = {
        (d.tenant_id, d.file_id): d for d in order_by(tables.inbox_files, "inbox_seq")
    }
    for key, d in documents.items():
        if d.file_id is not None and (d.tenant_id, d.file_uuid) not in references(
            tables
        ):
            yield *key, d.file_uuid, d.name, d.size_bytes, d.created_at
