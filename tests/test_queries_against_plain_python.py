"""Tests every non-approximate query against its pure Python reference implementation."""

import pytest

from tallylake.queries.index import get_named_queries
from tests.plain import books, files, history, landing, listings, loads, pages, runs
from tests.support import assert_same_rows, tables_in

QUERIES = get_named_queries()
REFERENCE_QUERIES = {
    name: getattr(module, name)
    for module in (pages, loads, history, landing, runs, files, listings, books)
    for name in QUERIES
    if hasattr(module, name)
}
LARGE_GROUP_SORT_QUERIES = [
    "page_items",
    "page_rejects",
    "history_change_feed",
    "history_field_changes",
    "history_integrity_audit",
    "history_compaction",
    "incremental_miss_audit",
    "landing_dedupe",
    "attachment_sources",
    "invoice_contact_as_of",
    "failure_streaks",
    "volume_anomalies",
]


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference(folder, name, result):
    assert_same_rows(result, REFERENCE_QUERIES[name](tables_in(folder)))


@pytest.mark.parametrize("name", LARGE_GROUP_SORT_QUERIES)
def test_matches_reference_with_range_partitioned_groups(
    spark, odd_folder, tiny_groups, name
):
    assert_same_rows(
        QUERIES[name](spark, odd_folder), REFERENCE_QUERIES[name](tables_in(odd_folder))
    )


@pytest.mark.parametrize("name", ["flatten_long", "history_load", "landing_current"])
def test_matches_reference_with_broadcasts_disabled(
    spark, odd_folder, no_broadcasts, name
):
    assert_same_rows(
        QUERIES[name](spark, odd_folder), REFERENCE_QUERIES[name](tables_in(odd_folder))
    )


def test_every_reference_query_returns_rows_for_edge_case_tables(odd_folder):
    assert not [
        name
        for name, query in REFERENCE_QUERIES.items()
        if not list(query(tables_in(odd_folder)))
    ]
