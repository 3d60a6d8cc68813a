"""Reference implementations of the accounting models built on current records."""

from collections import Counter, defaultdict
from datetime import date
from functools import cache

from tests.plain.history import entities, key, versions_by_entity, is_valid_at
from tests.plain.values import amount, day, parse_json_object, text

REFERENCES = [
    ("invoices", "contact_id", "contacts"),
    ("contact_relation", "contact_id", "contacts"),
    ("contact_relation", "contact_sub_id", "contacts"),
    ("expenses", "supplier_id", "contacts"),
    ("payments", "invoice_id", "invoices"),
    ("journal", "debit_account_id", "accounts"),
    ("journal", "credit_account_id", "accounts"),
    ("accounts", "account_group_id", "account_groups"),
    ("account_groups", "parent_id", "account_groups"),
]


def field(version, name):
    return text(parse_json_object(version.payload).get(name)) if version else None


@cache
def current(tables, resource):
    active = (
        [v for v in versions if v.valid_to is None]
        for versions in versions_by_entity(tables)
    )
    return [
        versions[-1]
        for versions in active
        if versions and versions[0].resource == resource
    ]


@cache
def by_id(tables, resource):
    rows = current(tables, resource)
    return {(v.tenant_id, v.entity_id): v for v in rows if v.entity_id is not None}


def invoice_contact_as_of(tables):
    entity_versions = entities(tables)
    for v in tables.entity_history:
        if v.resource == "invoices":
            versions = entity_versions.get(
                (v.tenant_id, "contacts", field(v, "contact_id")), []
            )
            contact = [None, *(c for c in versions if is_valid_at(c, v.valid_from))][-1]
            contact_fields = (
                contact and contact.row_hash,
                field(contact, "name_1"),
                field(contact, "address_city"),
            )
            invoice_fields = v.tenant_id, v.row_hash, v.valid_from, v.entity_id
            yield *invoice_fields, field(v, "contact_id"), *contact_fields


def dangling_references(tables):
    entity_versions = entities(tables)
    for resource, fk_column, target in REFERENCES:
        for v in current(tables, resource):
            target_id = field(v, fk_column)
            if target_id is not None and (v.tenant_id, target_id) not in by_id(
                tables, target
            ):
                problem = (
                    "retired"
                    if (v.tenant_id, target, target_id) in entity_versions
                    else "unknown"
                )
                yield *key(v), fk_column, v.entity_id, target_id, problem


def trial_balance(tables):
    ledgers = defaultdict(lambda: defaultdict(Counter))
    for v in current(tables, "journal"):
        entry_amount = amount(field(v, "amount"))
        booking_date = day(field(v, "date"))
        for side in ("debit", "credit"):
            account_id = field(v, f"{side}_account_id")
            if None not in (entry_amount, booking_date, account_id):
                ledger = ledgers[v.tenant_id, account_id, field(v, "currency") or ""]
                ledger[booking_date.replace(day=1)][side] += entry_amount
    for ledger, monthly_totals in ledgers.items():
        account_no = field(by_id(tables, "accounts").get(ledger[:2]), "account_no")
        balance = 0
        for month, totals in sorted(monthly_totals.items()):
            balance += totals["debit"] - totals["credit"]
            yield *ledger, month, account_no, totals["debit"], totals["credit"], balance


def open_receivables(tables):
    paid_amounts = Counter()
    for v in current(tables, "payments"):
        paid_amounts[v.tenant_id, field(v, "invoice_id")] += (
            amount(field(v, "amount")) or 0
        )
    for invoice_key, v in by_id(tables, "invoices").items():
        total = amount(field(v, "total"))
        due_date = day(field(v, "due_date"))
        is_unsettled = field(v, "status") in ("open", "reminded")
        if is_unsettled and total is not None and total > paid_amounts[invoice_key]:
            days_overdue = due_date and (date(2026, 3, 24) - due_date).days
            amounts = (
                total,
                paid_amounts[invoice_key],
                total - paid_amounts[invoice_key],
            )
            yield *invoice_key, field(v, "contact_id"), field(
                v, "currency"
            ), *amounts, days_overdue


def account_group_rollup(tables):
    groups = by_id(tables, "account_groups")
    direct_counts = Counter(
        (v.tenant_id, field(v, "account_group_id")) for v in current(tables, "accounts")
    )
    subtree_sizes = Counter()
    rollup_counts = Counter()
    root_and_depth = {}
    for group in groups:
        path, node = [], group
        while node in groups and node not in path:
            path.append(node)
            subtree_sizes[node] += 1
            rollup_counts[node] += direct_counts[group]
            node = node[0], field(groups[node], "parent_id")
        root_and_depth[group] = (
            (None, None) if node in path else (path[-1][1], len(path) - 1)
        )
    return [
        (*group, *root_and_depth[group], subtree_sizes[group], rollup_counts[group])
        for group in groups
    ]


def contact_networks(tables):
    components = {contact: {contact} for contact in by_id(tables, "contacts")}
    for v in current(tables, "contact_relation"):
        src, dst = (
            (v.tenant_id, field(v, name)) for name in ("contact_id", "contact_sub_id")
        )
        if src in components and dst in components:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return [
        (*contact, min(component)[1], len(component))
        for contact, component in components.items()
    ]
