"""Tests hierarchy, network and contact matching edge cases that small random tables don't cover."""

import random
from collections import Counter
from copy import copy

import pytest

from tallylake.operators.relationships import match_contacts
from tallylake.queries import books
from tests.plain import books as plain
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    tables_in,
    version,
    write_tables,
)


def chain(prefix, length, end=None):
    """Return edges linking each node to the next, and the last node to ``end``."""
    nodes = [f"{prefix}{n}" for n in range(length)]
    return list(zip(nodes, [*nodes[1:], end]))


GRAPH_SHAPES = {
    "deep": chain("deep", 140) + [(f"leaf{n}", "deep70") for n in range(50)],
    "loops": chain("self", 1, "self0")
    + chain("even", 8, "even0")
    + chain("odd", 21, "odd0"),
    "tails": chain("ring", 6, "ring0")
    + chain("tail", 37, "ring3")
    + chain("lost", 5, "missing"),
    "random": [(n, random.Random(n).randrange(330)) for n in range(300)],
}


@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_graph_queries_handle_deep_and_cyclic_graphs(spark, tmp_path, shape):
    history = []
    for account_id, (node, target) in enumerate(GRAPH_SHAPES[shape]):
        history += [
            version("account_groups", {"id": node, "parent_id": target}),
            version("accounts", {"id": account_id, "account_group_id": target}),
            version("contacts", {"id": node}),
            version("contact_relation", {"contact_id": node, "contact_sub_id": target}),
        ]
    folder = write_tables(tmp_path, entity_history=history)
    for name in ("account_group_rollup", "contact_networks"):
        expected = getattr(plain, name)(tables_in(folder))
        assert_same_rows(getattr(books, name)(spark, folder), expected)


# All names, email addresses and streets below are synthetic test data.
def make_contact(entity_id, name, mail=None, street=None, name_2=None, **columns):
    fields = {
        "name_1": name,
        "mail": mail,
        "address_street": street,
        "address_postcode": "0100",
    }
    return version("contacts", {"id": entity_id, "name_2": name_2} | fields, **columns)


def test_matching_rules_group_duplicate_contacts(spark):
    contacts = [
        make_contact("a1", "Zälo Bakery", "post@zalo.example"),
        make_contact("a2", "BAKREY Zalo", " Post@Zalo.example", "Mill Lane 1"),
        make_contact("a3", "Zalo Bakery", None, "mill lane, 1"),
        make_contact("b1", "Old Name", "b@b.example", "Hill 2"),
        make_contact("b2", "Quite Another", "b@b.example", "Hill 2"),
        make_contact("c1", "Fenor Works", "c@c.example"),
        make_contact("c2", "Fenor Works", None, "Dale 3"),
        make_contact("d1", "Quinor Trading Ltd", "one@q.example", "Harbour Road 8"),
        make_contact(
            "d2", "Trading", "two@q.example", "Harbuor Road 8", name_2="Quinor & Co"
        ),
        make_contact("namesake", "Torin Print", "one@t.example", "East 1"),
        make_contact("other namesake", "Torin Print", "two@t.example", "West 1"),
        make_contact("neighbour", "Someone Else", None, "Mill Lane 1"),
        make_contact("retired", "Zälo Bakery", "post@zalo.example", until=2),
        make_contact("other tenant", "Zälo Bakery", "post@zalo.example", tenant_id=2),
        make_contact("blank", " - ", "n/a"),
        make_contact("other blank", "", "n/a"),
    ]
    matches_df = match_contacts(make_dataframe(spark, "entity_history", contacts))
    assert_same_rows(
        matches_df.filter("match_size > 1").select(
            "contact_id", "match_id", "match_size", "matched_on"
        ),
        [
            ("a1", "a1", 3, "name alone; name and mail"),
            ("a2", "a1", 3, "name and address; name and mail"),
            ("a3", "a1", 3, "name alone; name and address"),
            ("b1", "b1", 2, "mail and address"),
            ("b2", "b1", 2, "mail and address"),
            ("c1", "c1", 2, "name alone"),
            ("c2", "c1", 2, "name alone"),
            ("d1", "d1", 2, "name and address"),
            ("d2", "d1", 2, "name and address"),
        ],
    )


def test_detects_duplicate_contacts_with_typos(spark, sample_folder):
    originals = plain.by_id(tables_in(sample_folder), "contacts")
    duplicates = []
    for (tenant, entity_id), row in originals.items():
        name = plain.field(row, "name_1")
        mail = plain.field(row, "mail")
        if name and mail and name[:4].isalpha():
            mistyped = name[:2] + name[3:]
            duplicates.append(
                make_contact(f"~{entity_id}", mistyped, mail.upper(), tenant_id=tenant)
            )
    history_df = make_dataframe(
        spark, "entity_history", [*map(vars, originals.values()), *duplicates]
    )
    matches_df = match_contacts(history_df).filter("match_size > 1")
    actual = set(collect_rows(matches_df, "tenant_id", "contact_id", "match_id"))
    expected = {
        (row["tenant_id"], row["entity_id"], row["entity_id"][1:]) for row in duplicates
    }
    assert len(expected) > 50 and expected <= actual
    assert len(actual) <= 2.05 * len(expected)


def test_many_identical_contacts_form_one_group(spark):
    duplicates = [
        make_contact(n, "Walk-in Customer", "till@shop.example") for n in range(3000)
    ]
    matches_df = match_contacts(make_dataframe(spark, "entity_history", duplicates))
    assert collect_rows(matches_df, "match_id", "match_size") == [("0", 3000)] * 3000


def test_every_current_contact_is_in_exactly_one_group(spark, folder):
    matches_df = books.contact_matching(spark, folder)
    rows = collect_rows(
        matches_df, "tenant_id", "contact_id", "match_id", "match_size", "matched_on"
    )
    combined = copy(tables_in(folder))
    combined.entity_history = combined.entity_history + combined.contact_history
    assert_same_rows([row[:2] for row in rows], plain.by_id(combined, "contacts"))
    group_sizes = Counter((tenant, match_id) for tenant, _, match_id, *_ in rows)
    for tenant, _, match_id, size, rules in rows:
        assert size == group_sizes[tenant, match_id] and (size > 1) == (
            rules is not None
        )
