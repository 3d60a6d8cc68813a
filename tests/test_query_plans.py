"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from tallylake.operators.scans import decode_responses, read_scans
from tallylake.plans.history_load import PendingScans
from tallylake.plans.history_store import import_state
from tallylake.queries.index import get_named_queries
from tallylake.queries.inputs import (
    read_input_history,
    read_line_headers,
    read_pages_and_catalog,
)
from tallylake.sources import scratch
from tallylake.sources.tables import read_table
from tests.support import (
    catalog,
    make_dataframe,
    page,
    get_physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
)


def get_query_plan(spark, folder, name):
    return get_physical_plan(get_named_queries()[name](spark, folder))


def columns_read(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("request_retry_stats", "body"),
        ("approx_request_latency", "body"),
        ("history_diff", "payload"),
        ("history_change_feed", "payload"),
        ("history_daily_counts", "payload"),
        ("reconcile_counts", "payload"),
        ("fingerprint_drift", "payload"),
        ("attachment_plan", "title"),
    ],
)
def test_unused_large_columns_are_pruned(spark, odd_folder, name, column):
    scanned_columns = columns_read(get_query_plan(spark, odd_folder, name))
    assert "tenant_id" in scanned_columns and column not in scanned_columns


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("history_current", "IsNull(valid_to)"),
        ("history_as_of", "LessThanOrEqual(valid_from"),
        ("trial_balance", "EqualTo(resource,journal)"),
        ("open_receivables", "EqualTo(resource,payments)"),
        ("landing_invoices_view", "StringContains(line_text,invoices)"),
    ],
)
def test_predicates_are_pushed_down(spark, odd_folder, name, condition):
    assert condition in get_query_plan(spark, odd_folder, name)


@pytest.mark.parametrize(
    "name", ["history_as_of", "bill_attachment_refs", "download_names"]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, odd_folder, name):
    assert not re.search("Exchange|Python", get_query_plan(spark, odd_folder, name))


def test_response_bodies_are_parsed_once_without_shuffle(spark, odd_folder):
    tables = [
        read_table(spark, odd_folder, name)
        for name in ("api_pages", "resource_catalog")
    ]
    plan = get_physical_plan(
        decode_responses(*tables, ["row_hash"]).filter("ending IS NULL")
    )
    assert (
        len(re.findall(r"\d\) ArrowEvalPython", plan)) == 1 and "Exchange" not in plan
    )


def test_snapshot_comparison_does_not_read_payloads(
    spark, odd_folder, dataset, monkeypatch
):
    plans, materialize = [], scratch.materialize

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    import_state(dataset, read_input_history(spark, odd_folder))
    pending = PendingScans(
        dataset, *read_pages_and_catalog(spark, odd_folder), "payload"
    )
    monkeypatch.setattr(scratch, "materialize", capture_plan)
    pending.history()
    plans += [
        get_physical_plan(pending.fingerprints().rows),
        get_physical_plan(pending.run_log().rows),
    ]
    assert len(plans) == 3
    assert all(
        columns_read(plan) & {"row_hash", "payload"} == {"row_hash"} for plan in plans
    )


def test_unchanged_payloads_are_filtered_before_shuffle(spark, dataset, no_broadcasts):
    pages = [page(day, [{"id": n} for n in range(20)]) for day in range(1, 31)]
    inputs = make_dataframe(spark, "api_pages", pages), make_dataframe(
        spark, "resource_catalog", catalog(contacts=99)
    )
    _, history = PendingScans(dataset, *inputs, "payload").history()
    assert 20 <= count_shuffled_rows(history.rows, "payload") < 60


def test_load_reads_scans_at_page_level_and_changes_once(spark, dataset):
    pages = [page(day, [{"id": n} for n in range(50)]) for day in (1, 2, 3)]
    inputs = make_dataframe(spark, "api_pages", pages), make_dataframe(
        spark, "resource_catalog", catalog(contacts=99)
    )
    pending = PendingScans(dataset, *inputs, "payload")
    progress, _ = pending.history()
    assert 0 < count_scanned_rows(pending.fingerprints().rows) <= 2 * len(pages)
    assert 0 < count_scanned_rows(pending.run_log().rows) <= 3 * len(pages)
    assert count_scanned_rows(progress.rows) == len(pages) + 50


def test_unselected_lines_are_filtered_before_shuffle(
    spark, sample_folder, no_broadcasts
):
    lines = read_line_headers(spark, sample_folder)
    selected_df = scratch.materialize(lines.rows.distinct().limit(20))
    shuffled_count = count_shuffled_rows(
        lines.with_payloads(selected_df, 20), "source_text"
    )
    assert 20 <= shuffled_count < lines.rows.count() / 20


def test_cells_of_regular_pages_are_not_shuffled(spark, no_broadcasts):
    pages = [page(1, [{"id": n}] * (n < 99), page_offset=n) for n in range(100)]
    pages.append(page(1, [{"id": "past the end"}], page_offset=100))
    inputs = make_dataframe(spark, "api_pages", pages), make_dataframe(
        spark, "resource_catalog", catalog(contacts=1)
    )
    assert (
        1
        <= count_shuffled_rows(read_scans(*inputs, "json_cells").items(), "json_cells")
        < 5
    )
