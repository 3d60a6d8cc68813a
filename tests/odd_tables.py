"""Small, randomly generated input tables with far more edge cases than real data.

All data is synthetic, including the malformed strings. Values are drawn from small pools to produce
duplicate ids, tied timestamps, name collisions, and both matching and near-miss foreign keys.
"""

import json
import random
from datetime import timedelta, timezone
from itertools import product

from tests.plain.values import compute_row_hash, leaf_paths, text
from tests.support import at, catalog

TENANTS = [1, 1, 2, -3]
IDS = [
    1,
    2,
    3,
    4,
    5,
    6,
    9,
    10,
    "10",
    0,
    "",
    None,
    1.5,
    True,
    "ü",
    "😀",
    "ｚ",
    {"b": 1, "a": [2]},
]
TEXTS = [
    "",
    "a",
    "A",
    'q"\\',
    "line\nbreak\r\u2028",
    "\x00\x1f\x7f",
    "Größe 😀",
    "1",
    "null",
]
NUMBERS = [0, -1, 1, 1.0, -0.0, 10.5, 1e2, 1e-5, 1e16, 2e23, 5e-324, 2**63, 10**40]
JSON_SHAPES = [
    None,
    True,
    [],
    {},
    [None],
    [[1]],
    [{}],
    [{"x": 1}, None],
    [{"z": 1, "a": {"id": {}}}],
]
KEYS = ["a", "A", "a_b", "b", "x y.z", "ü", "`", "tenant_id", "row_hash", "_loaded_at"]
KEYS += ["_extract_run_id", "_null_names", "name_1", "Name_1", "group_ids"]
TIMESTAMPS = [f"2026-03-0{n} 10:00:00" for n in range(1, 8)] + [
    "2026-03-09 10:00:00\n",
    "now",
    None,
    5,
]
DATES = [
    "2026-01-31",
    "2026-02-01",
    "2025-12-05",
    "2026-04-30",
    "2026-02-30",
    "2026-1-5",
    "",
    None,
]
DATES += ["0000-01-01", "2026-01-31 ", 20260131]
AMOUNTS = [
    "10",
    "10.005",
    "-0.005",
    "99.994999",
    7.5,
    250,
    "1" * 15 + "." + "9" * 50,
    "1" * 16,
]
AMOUNTS += [1e16, "1,5", ".5", "5.", "+5", "5\n", "٥", "", None]
CATALOG = catalog(
    contacts=2, invoices=1, journal=3, task=None, Task=0, **{"a/b=ü %": -1}
)
INVALID_JSON_OBJECTS = [
    "",
    " \t\r\n",
    "\x0c",
    "null",
    "0",
    '"a"',
    "[]",
    '{"id": 1',
    "{} {}",
    '{"a": NaN}',
]
INVALID_JSON_OBJECTS += ["{'a': 1}", '{"a": 1,}', "\ufeff{}", "<html>"]
FILE_IDS = ["u1", "U1", "u12", "u_1", "1", "12", "a-long-file-id", "...", "ü😀", "u/3"]
FILE_NAMES = [
    None,
    "",
    " . ",
    "a",
    "a.PDF",
    "a.pdf",
    "\u00a0b<c>\t",
    "İ.ǅ",
    "x/y\\z",
    "\u2003.c.",
]
EXTENSIONS = [None, "", ".", "pdf", "PDF", "..pdf", "ǅ"]
HEADERS = [
    None,
    "",
    "inline",
    "filename=",
    'filename=""',
    "filename= ",
    'FILENAME="a.pdf"',
]
HEADERS += [
    "filename*=utf-8''%C3%BC+%zz%2F%e2%82%2541%",
    "filename=1_a.pdf",
    "filename=u1_a.pdf",
]
HEADERS += ["filename=%ED%A0%80%F0%9F%98ü; filename=b", "filename=u12"]


class EdgeCaseTables(random.Random):
    def tables(self):
        return {
            "resource_catalog": CATALOG,
            "api_pages": self.with_copies(self.api_pages()),
            "staged_lines": self.with_copies(self.staged_lines()),
            "entity_history": self.entity_history(),
            "fingerprint_files": self.fingerprint_files(),
            "resource_runs": self.resource_runs(),
            **self.file_tables(),
            **self.listing_answers(),
        }

    def rarely(self, edge_cases, default, probability=0.15):
        return self.choice(edge_cases) if self.random() < probability else default

    def row(self, **pools):
        return {name: self.choice(pool) for name, pool in pools.items()}

    def distinct(self, count, key_columns, make_row):
        rows = [make_row() for _ in range(count)]
        return list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )

    def numbered(self, column, count, **pools):
        sequence_numbers = self.sample(range(-5, 3 * count), count)
        return [
            {column: n} | self.row(tenant_id=TENANTS, **pools) for n in sequence_numbers
        ]

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def dump(self, value):
        return json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def item(self):
        item = {
            "id": self.choice(IDS),
            "updated_at": self.rarely(TIMESTAMPS, TIMESTAMPS[0], 0.5),
        }
        for key in self.sample(KEYS, self.choice([0, 0, 0, 2, 5])):
            value = self.choice(TEXTS + NUMBERS + JSON_SHAPES)
            item[key] = self.rarely(
                [{"b": value}, [{"b": value}, {"id": value}]], value, 0.4
            )
        if self.random() < 0.1:
            item |= self.sample(
                [("a_b", 9), ("a", {"b": self.choice([8, 9, None])})], 2
            )
        return self.rarely(
            [{}, {"id": 7, "updated": {"at": TIMESTAMPS[6]}}], item, 0.05
        )

    def body(self, page_size):
        items = [self.item() for _ in range(self.rarely([0, 1, 4], page_size, 0.35))]
        edge_cases = [
            {"data": {"id": 1}},
            {"data": None},
            self.item(),
            [*items, 1],
            [None] * page_size,
        ]
        document = self.rarely(
            edge_cases, self.choice([items, {"data": items, "total": 3}]), 0.08
        )
        return self.rarely([None, *INVALID_JSON_OBJECTS], self.dump(document), 0.05)

    def api_pages(self):
        page_sizes = {"contacts": 2, "invoices": 1, "journal": 3, "unlisted": 2}
        scans = [
            {"tenant_id": tenant, "resource": resource, "loaded_at": loaded_at}
            for tenant in sorted(set(TENANTS))
            for resource in ["unlisted", *(entry["resource"] for entry in CATALOG)]
            for loaded_at in (
                at(8, 2.5),
                at(22),
                at(23, 1 / 30000),
                at(24),
                at(25),
                at(26, 0.1),
            )
        ]
        return [
            scan
            | {"page_offset": offset, "attempt": attempt}
            | {"body": self.body(page_sizes.get(scan["resource"], 6))}
            | {
                "http_status": self.rarely(
                    [None, 204, 399, 400, 403, 404, 429, 500, 600], 200, 0.1
                )
            }
            | {
                "requested_at": scan["loaded_at"]
                + timedelta(minutes=self.choice([-1, 0, 15, 29]))
            }
            | self.row(
                run_id=["r", "r", "", "../ü }"],
                elapsed_ms=[None, -1, 0, 5, 70, 2**31 - 1],
            )
            for scan in scans
            for offset in [
                *range(-1, 10 if scan["resource"] in page_sizes else 1),
                2000,
                2**63 - 1,
            ]
            for attempt in self.rarely([[], [1, 2], [0, 3], [1, 2, 3, 4]], [1])
        ]

    def payload(self, resource):
        foreign_keys = [*IDS[:12], 99]
        field_pools = {
            "contacts": {
                "name_1": TEXTS + NUMBERS,
                "address_city": TEXTS + JSON_SHAPES,
            },
            "contact_relation": {
                "contact_id": foreign_keys,
                "contact_sub_id": foreign_keys,
            },
            "accounts": {
                "account_no": ["1000", 2000, None],
                "account_group_id": foreign_keys,
            },
            "account_groups": {"parent_id": foreign_keys},
            "expenses": {"supplier_id": foreign_keys},
            "payments": {"invoice_id": foreign_keys, "amount": AMOUNTS},
            "invoices": {
                "contact_id": foreign_keys,
                "status": ["open", "reminded", "Open", None],
            }
            | {
                "total": AMOUNTS,
                "issue_date": DATES,
                "due_date": DATES,
                "currency": ["CHF", None],
            },
            "journal": {
                "debit_account_id": foreign_keys,
                "credit_account_id": foreign_keys[:3],
            }
            | {"amount": AMOUNTS[:9], "date": DATES[:6], "currency": ["CHF", "", None]}
            | {
                "description": [
                    "Rent",
                    "RENT",
                    "Straße fuel",
                    "STRASSE FUEL",
                    "?",
                    "",
                    None,
                    5,
                ]
            },
        }
        if resource not in field_pools or self.random() < 0.2:
            return dict(leaf_paths(self.item()))
        return self.row(id=IDS, updated_at=TIMESTAMPS, **field_pools[resource])

    def line_text(self, loaded_at, resource):
        payload = self.payload(resource)
        if resource == "invoices":
            for index in self.sample(
                ["0", "1", "01", "12", "1234567890", "-1", "x", "3\n"], 3
            ):
                suffix = self.choice(
                    ["", "_", "_id", "_text", "_quantity", "_unit_price", "_id_x"]
                )
                payload[f"positions_{index}{suffix}"] = self.choice(AMOUNTS)
        invalid_hashes = ["h1", "h2", "h1", "h2", "", 7, None]
        payload["row_hash"] = self.rarely(
            invalid_hashes, compute_row_hash(payload), 0.6
        )
        tz = timezone(
            timedelta(minutes=self.choice([0, -300, 330, 23 * 60 + 59, -19 * 60]))
        )
        timestamps = [
            None,
            "",
            5,
            "2026-03-25T00:00:00Z",
            "2026-03-25T00:00:00.0000009999Z",
        ]
        timestamps += [
            "2026-02-30T00:00:00Z",
            "2026-03-25 00:00:00Z",
            "2026-03-25T00:00:60Z",
        ]
        timestamps += [
            "2026-03-25T00:00:00",
            "2026-03-25T00:00:00+24:00",
            "2026-03-25T00:00:00Z\n",
        ]
        envelope = {
            "_extract_run_id": self.choice(["r", "s", "", None, 1.50]),
            "_loaded_at": self.rarely(timestamps, loaded_at.astimezone(tz).isoformat()),
            "_resource": self.rarely(["", None, ["a"], "x" * 300], resource, 0.05),
            "payload": self.rarely([None, "text", [1], {}], payload, 0.05),
        }
        envelope.pop(self.rarely(list(envelope), None, 0.05), None)
        return self.rarely(INVALID_JSON_OBJECTS, self.dump(envelope), 0.08)

    def staged_lines(self):
        def make_staged_line():
            loaded_at = at(self.choice([8, 22, 23, 24, 25, 26]), self.rarely([12], 0))
            resource = self.choice(
                ["contacts", "invoices", "invoices", "a/b=ü %", "unlisted"]
            )
            path = (
                f"{self.choice(['run', 'ｚ', '😀'])}/{loaded_at.day}/{resource}.ndjson"
            )
            return self.row(tenant_id=TENANTS, line_no=range(-2, 30)) | {
                "file_path": path,
                "staged_at": loaded_at
                + timedelta(hours=self.choice([-1, 24, 24, 24.001, 70])),
                "line_text": self.line_text(loaded_at, resource),
            }

        return self.distinct(
            1100, ["tenant_id", "file_path", "line_no"], make_staged_line
        )

    def entity_history(self):
        timestamps = [at(-40), at(1), at(7, 23.9), at(8), at(9, 5), at(15), at(22)]
        resources = [
            "contacts",
            "contact_relation",
            "accounts",
            "account_groups",
            "expenses",
        ]
        resources += ["payments", "invoices", "journal", "journal", "task", "Task", ""]
        versions = {}
        for _ in range(900):
            tenant = self.choice(TENANTS)
            resource = self.choice(resources)
            payload = self.payload(resource)
            start_index = self.randrange(len(timestamps))
            starts = timestamps[start_index : start_index + self.choice([1, 1, 1, 3])]
            last_end = self.rarely(
                [at(24), at(45)], self.rarely(timestamps, None, 0.6), 0.003
            )
            for start, end in zip(starts, [*starts[1:], last_end]):
                payload = payload | self.row(updated_at=TIMESTAMPS)
                row_hash = self.rarely(
                    ["h1", "h2", "", "😀", "ｚ"], compute_row_hash(payload), 0.1
                )
                versions[tenant, resource, row_hash, start] = {
                    "entity_id": text(payload.get("id")),
                    "payload": self.rarely(
                        INVALID_JSON_OBJECTS, self.dump(payload), 0.04
                    ),
                    "valid_to": end,
                }
        key_columns = ("tenant_id", "resource", "row_hash", "valid_from")
        return [
            dict(zip(key_columns, key)) | attributes
            for key, attributes in versions.items()
        ]

    def fingerprint_files(self):
        def make_fingerprint_file():
            pairs = [
                (
                    text(key),
                    self.rarely(
                        ["h1", *NUMBERS, *JSON_SHAPES], compute_row_hash(unchanged), 0.4
                    ),
                )
                for key in self.choices([key for key in IDS if key is not None], k=12)
                for unchanged in [{"id": key, "updated_at": TIMESTAMPS[0]}]
            ]
            content = (
                "{" + ",".join(f"{self.dump(k)}:{self.dump(v)}" for k, v in pairs) + "}"
            )
            resources = [*(entry["resource"] for entry in CATALOG), "old"]
            feed_key = self.row(tenant_id=[1, 2, 7], resource=resources)
            return feed_key | {
                "content": self.rarely(INVALID_JSON_OBJECTS, content, 0.25)
            }

        return self.distinct(25, ["tenant_id", "resource"], make_fingerprint_file)

    def resource_runs(self):
        statuses = (
            ["ok"] * 9
            + ["failed"] * 4
            + ["OK", "skipped_forbidden", "skipped_not_found"]
        )
        counts = [None, 0, 0, 1, -1, 4]

        def make_resource_run():
            return self.row(
                tenant_id=TENANTS,
                resource=["contacts", "journal", "Task", "old"],
                loaded_at=[at(day, hours) for day in range(8, 24) for hours in (0, 12)],
                run_id=["", "r", "ｚ", "😀"],
                status=statuses,
                extracted_rows=[None, 0, 4, 5, 9, 10, 10, 10, 11, 15, 16, 100],
                rows_new=counts,
                rows_updated=counts,
                rows_unchanged=counts,
                rows_without_id=counts,
                error=[None, "", "timeout"],
                started_at=[at(20), at(20, 0.001)],
                finished_at=[at(20, hours) for hours in (-1, 0.5, 0.5, 1 / 7)],
            )

        return self.distinct(
            350, ["tenant_id", "loaded_at", "resource"], make_resource_run
        )

    def sent_file(self):
        ids = [None, 0, 1, "2", 12, -4, 1.5, "x", 2**63]
        fields = self.row(
            id=ids,
            uuid=[None, "", 12, *FILE_IDS],
            name=[*FILE_NAMES, 5],
            extension=EXTENSIONS,
        )
        fields |= self.row(
            status=TEXTS, Name=NUMBERS, tags=JSON_SHAPES, **{'q" ü': NUMBERS}
        )
        return dict(self.sample(list(fields.items()), 6))

    def listing_answers(self):
        """Generate complete listing responses for TENANTS, plus extra tenants with one fault each."""
        entry_lines = [
            None,
            5,
            [],
            [{"id": 1}, None, {"id": "a b"}, {"id": 1}, {"id": None}],
            [{"id": ""}],
        ]
        attachment_ids = [
            None,
            [],
            "['u1']",
            *(self.choices(FILE_IDS, k=2) for _ in range(3)),
        ]
        item_factories = {
            "bills": lambda: self.row(
                id=IDS, attachment_ids=attachment_ids, terms=JSON_SHAPES
            ),
            "manual_entries": lambda: self.row(
                id=[None, 1, "1", 2, "x"], entries=entry_lines
            ),
            "files": self.sent_file,
            "other": dict,
        }
        faults = [
            {"http_status": 500},
            {"body": "[{"},
            {"body": "[{}, 1]"},
            {"tenant_id": 99},
        ]
        fault_cases = list(
            product(
                ["bills", "manual_entries", "files", "manual_entries/1/files"], faults
            )
        )
        pages, file_list_responses = [], []
        for tenant, (faulty_endpoint, fault) in [
            *product(sorted(set(TENANTS)), [("", {})]),
            *enumerate(fault_cases, 10),
        ]:

            def make_attempts(endpoint, document, **request_fields):
                last_attempt = {
                    "tenant_id": tenant,
                    "attempt": 3,
                    "http_status": 200,
                    "body": self.dump(document),
                }
                throttled = [
                    last_attempt | {"attempt": 1, "http_status": 429}
                ] * self.choice([0, 1])
                return [
                    request_fields | response
                    for response in [
                        *throttled,
                        last_attempt | (fault if endpoint == faulty_endpoint else {}),
                    ]
                ]

            for listing, make_item in item_factories.items():
                items = [
                    {"id": 1},
                    *(
                        make_item()
                        for _ in range(503 if (tenant, listing) == (1, "bills") else 9)
                    ),
                ]
                for offset in range(0, len(items), 500):
                    page = self.choice(
                        [items[offset : offset + 500], {"data": items[offset:][:500]}]
                    )
                    pages += make_attempts(
                        listing, page, listing=listing, page_offset=offset
                    )
            for entry_id, line_path in product(
                "12x", ["", "/entries/1", "/entries/a b", "/entries/"]
            ):
                path = f"manual_entries/{entry_id}{line_path}/files"
                files = [self.sent_file(), self.sent_file()]
                file_list_responses += make_attempts(
                    path,
                    self.choice([[], files, files[:1], {"data": files}, 7]),
                    request_path=path,
                )
        return {
            "listing_pages": self.with_copies(pages),
            "entry_file_lists": self.with_copies(file_list_responses),
        }

    def file_tables(self):
        attachment_ids = [
            None,
            " ",
            "[]",
            "[ ]",
            "''",
            "0",
            "None",
            "12",
            "'u1'",
            '"u1',
            "[u1]",
            "[,]",
        ]
        attachment_ids += [
            "['u1' ",
            "[1, -2, 0, '0', '', None, null,]",
            "[1.5]",
            "[True]",
            "[['u1']]",
        ]
        attachment_ids += [r"""['it\'s', "a\"b,]", '\u00fc\x41\101\n\\n\d']"""]
        attachment_ids += ["[007]", "\u00a0['u12']\n"]
        for _ in range(15):
            ids = self.choices(FILE_IDS[:7], k=self.randint(1, 3))
            attachment_ids += [self.choice([repr, json.dumps])(ids)]
        entry_lines = [
            None,
            {"id": None},
            {"id": "a", "description": "x"},
            {"id": "a"},
            {"id": ""},
        ]
        metadata = {
            "name": FILE_NAMES,
            "extension": EXTENSIONS,
            "mime_type": [None, "", "text/plain"],
        }
        metadata |= {"size_bytes": [None, 0, 7], "file_uuid": [None, "", *FILE_IDS[3:]]}
        folders = ["inbox/", "mixed/", "purchase_bills/", "manual_entries/", "", "a_b/"]

        def make_stored_file():
            file_id = self.choice([*FILE_IDS, "2", "-4", ""])
            suffix = self.choice(
                ["_a.pdf", "_a", f"_{file_id}.pdf", f"_file_{file_id}", "", "x"]
            )
            path = self.choice(folders) + file_id + suffix
            row = self.row(tenant_id=TENANTS, size_bytes=[-1, 0, 3, 3, 3])
            return row | {"file_path": path, "modified_at": at(1)}

        return {
            "purchase_bills": self.numbered(
                "bill_seq",
                70,
                bill_id=[None, "", *"abcdefghijklmnop"],
                document_no=[None, "", " ", "D1"],
                title=TEXTS,
                bill_date=DATES[:8],
                attachment_ids=attachment_ids,
            ),
            "manual_entries": self.numbered(
                "entry_seq",
                40,
                manual_entry_id=[None, *range(9)],
                reference_nr=[None, "", "R"],
                entry_date=DATES[:8],
                entries=[None, [], *(self.choices(entry_lines, k=3) for _ in range(9))],
            ),
            "entry_files": self.numbered(
                "file_seq",
                80,
                manual_entry_id=range(7),
                entry_id=[None, "", "a", "A"],
                **metadata,
            ),
            "inbox_files": self.numbered(
                "inbox_seq",
                200,
                file_id=[None, 0, 1, 2, 12, -4],
                created_at=[None, at(1)],
                **metadata,
            ),
            "download_responses": self.numbered(
                "response_seq",
                60,
                file_uuid=[None, *FILE_IDS],
                file_id=[None, 0, 1, 2, 12],
                http_status=[None, 200, 200, 200, 200, 399, 400],
                content_disposition=HEADERS,
                body_bytes=[None, 0, 5, 5, 5],
                error=[None, "", "refused"],
            ),
            "stored_files": self.distinct(
                250, ["tenant_id", "file_path"], make_stored_file
            ),
        }
