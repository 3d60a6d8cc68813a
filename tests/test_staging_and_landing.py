"""Tests for exporting staged files and ingesting them into the landing table."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylake.plans import landing
from tallylake.plans.load import LoadSettings, run_export, run_load
from tallylake.plans.staging import ENVELOPES, EXPORTS, export_scans
from tallylake.queries.index import get_named_queries
from tallylake.sources.tables import read_table
from tests.plain import landing as plain
from tests.plain.values import compute_row_hash
from tests.support import (
    assert_same_rows,
    at,
    catalog,
    file_scans,
    make_dataframe,
    page,
    collect_rows,
    staged_line,
    tables_in,
    write_tables,
)


def export_pages(stage, *pages):
    catalog_df = make_dataframe(
        stage.spark, "resource_catalog", catalog(contacts=2, task=2)
    )
    export_scans(stage, make_dataframe(stage.spark, "api_pages", pages), catalog_df)


def read_published_envelopes(stage):
    """Return the envelopes in the stage's published files, keyed by run and resource folder."""
    envelopes = {}
    for part in stage.parts(ENVELOPES):
        for file in Path(stage.root.removeprefix("file:"), part.path).glob("part-*"):
            lines = envelopes.setdefault(
                (part.folders["run"], part.folders["table"]), []
            )
            lines += map(json.loads, file.read_bytes().splitlines())
    return envelopes


def test_only_complete_non_empty_scans_are_published(dataset):
    item = {"id": 1, "note": {"text": 'a\n"ü" '}}
    incomplete_scan = page(1, [{"id": 1}, {"id": 2}], resource="task")
    export_pages(dataset, page(1, [item], run_id=""), incomplete_scan, page(2, []))
    flat = {"id": 1, "note_text": item["note"]["text"]}
    loaded_at = "2026-03-01T00:00:00+00:00"
    envelope = {
        "_tenant_id": 1,
        "_item_no": 1,
        "_extract_run_id": "",
        "_loaded_at": loaded_at,
        "_resource": "contacts",
        "payload": flat | {"row_hash": compute_row_hash(flat), "_loaded_at": loaded_at},
    }
    assert read_published_envelopes(dataset) == {("run", "contacts"): [envelope]}


def test_rerun_overwrites_only_its_own_lines(dataset):
    def make_scan(day, tenant, entity_id):
        return page(day, [{"id": entity_id}], tenant_id=tenant, run_id="")

    export_pages(
        dataset,
        make_scan(1, 1, "old"),
        make_scan(1, 2, "other tenant"),
        make_scan(2, 1, "other run"),
    )
    export_pages(dataset, make_scan(1, 1, "new"))
    ids = [
        line["payload"]["id"]
        for line in read_published_envelopes(dataset)["run", "contacts"]
    ]
    assert sorted(ids) == ["new", "other run", "other tenant"]
    assert (
        collect_rows(dataset.read(EXPORTS), "status", "line_count")
        == [("queued", 1)] * 3
    )


def test_incremental_export_writes_only_new_and_extended_scans(spark, tmp_path):
    def write_and_export(*pages, again=False):
        source = tmp_path / f"{len(pages)} pages"
        write_tables(source, api_pages=pages, resource_catalog=catalog(contacts=2))
        return run_export(spark, str(source), f"{tmp_path}/stage", again=again)

    pages = [page(1, [{"id": 1}]), page(2, [{"id": 1}, {"id": 2}])]
    [first_part] = write_and_export(*pages).parts(ENVELOPES)
    pages += [page(2, [], page_offset=2), page(3, [{"id": 3}])]
    stage = write_and_export(*pages)
    assert first_part in stage.parts(ENVELOPES)
    assert_same_rows(
        stage.read(EXPORTS).select("loaded_at", "line_count"),
        zip(map(at, [1, 2, 3]), [1, 2, 1]),
    )
    assert first_part not in write_and_export(*pages, again=True).parts(ENVELOPES)


def test_export_rejects_non_stage_dataset(spark, odd_folder, dataset):
    landing.land_lines(dataset, make_dataframe(spark, "staged_lines", []))
    with pytest.raises(ValueError, match="is not a stage"):
        run_export(spark, odd_folder, dataset.root)


def test_staging_mode_load_is_idempotent(spark, odd_folder, tmp_path):
    settings = LoadSettings(
        odd_folder, str(tmp_path), mode="staging", stage=f"{tmp_path}/stage"
    )
    first_df = landing.read_landing(run_load(spark, settings)).drop("payload")
    second_df = landing.read_landing(run_load(spark, settings)).drop("payload")
    assert not first_df.isEmpty()
    assert_same_rows(second_df, first_df)


def test_trigger_without_new_files_does_not_commit(spark, dataset, tmp_path):
    stage = type(dataset)(spark, str(tmp_path / "stage"))
    for day in (1, 2):
        export_pages(stage, page(day, [{"id": day}]))
        landing.land_stage(dataset, stage)
        landing.land_stage(dataset, stage)
        assert dataset.version == day
    assert_same_rows(
        landing.read_landing(dataset).select("loaded_at"), [(at(1),), (at(2),)]
    )


def test_new_stage_is_ingested_with_single_file_scan(spark, dataset, tmp_path):
    stage = type(dataset)(spark, str(tmp_path / "stage"))
    export_pages(
        stage,
        page(1, [{"id": 1}]),
        page(1, [], tenant_id=2),
        page(1, None, tenant_id=3),
    )
    with file_scans(spark) as scans:
        landing.land_stage(dataset, stage)
    assert sum(scan.startswith("FileScan text") for scan in scans) == 1
    loaded_files = collect_rows(dataset.read(landing.LOADED_FILES))
    assert loaded_files == [(1, "run-1/20260301T000000/contacts.ndjson", 1)]


def test_files_with_mixed_or_missing_run_ids_are_tracked_and_ingested_once(
    spark, dataset, tmp_path
):
    stage = type(dataset)(spark, str(tmp_path / "stage"))
    pages = [
        page(1, [{"id": 1}], tenant_id=2, run_id=None),
        page(1, [{"id": 1}, {"id": 1}]),
        page(1, [{"id": None}], page_offset=2, run_id="taken up/again"),
        page(2, [{"id": 1}], run_id=""),
        page(3, [{"id": 1}], loaded_at=None),
    ]
    for batch in (pages, pages[1:]):
        export_pages(stage, *batch)
        landing.land_stage(dataset, stage)
        lines_df = dataset.read(landing.LANDING_LINES).select("tenant_id", "file_path")
        assert lines_df.count() == 6
    loaded_files_df = (
        dataset.read(landing.LOADED_FILES).filter("version = 1").drop("version")
    )
    assert_same_rows(loaded_files_df, lines_df.distinct())


@pytest.mark.parametrize("max_parts", [landing.MAX_LOADED_FILES_PARTS, 1])
def test_overlapping_loads_ingest_or_quarantine_each_line_exactly_once(
    spark, odd_folder, dataset, monkeypatch, max_parts
):
    monkeypatch.setattr(landing, "MAX_LOADED_FILES_PARTS", max_parts)
    staged_df = read_table(spark, odd_folder, "staged_lines")
    tables = tables_in(odd_folder)
    for batch_df in (
        staged_df.filter("line_no < 9"),
        staged_df.filter("line_no > 5"),
        staged_df,
    ):
        landing.land_lines(dataset, batch_df)
    landing_df = landing.read_landing(dataset).drop("meta_scan_time", "payload")
    assert_same_rows(landing_df, plain.landing_ingest(tables))
    assert_same_rows(landing.read_quarantine(dataset), plain.landing_rejects(tables))
    assert len(dataset.parts(landing.LOADED_FILES)) <= max_parts


def test_reports_match_for_landing_table_and_staged_lines(spark, odd_folder, dataset):
    landing.land_lines(dataset, read_table(spark, odd_folder, "staged_lines"))
    for name in ("landing_current", "landing_dedupe", "landing_invoices_view"):
        expected = getattr(plain, name)(tables_in(odd_folder))
        assert_same_rows(get_named_queries()[name](spark, dataset.root), expected)


def test_resource_filter_matches_unicode_escaped_name(spark, tmp_path):
    line = staged_line(1, 1, {"id": 7, "row_hash": "h"}, resource="invoices")
    line["line_text"] = line["line_text"].replace(
        "invoices", f"\\u{ord('i'):04x}nvoices"
    )
    folder = write_tables(tmp_path, staged_lines=[line])
    assert collect_rows(
        get_named_queries()["landing_invoices_view"](spark, folder), "entity_id"
    ) == [("7",)]


def test_landing_payload_is_queryable_by_key(spark, dataset):
    line = staged_line(1, 1, {"id": 7, "total": 12.5, "tags": ["a", "b"]})
    landing.land_lines(dataset, make_dataframe(spark, "staged_lines", [line]))
    landing_df = landing.read_landing(dataset).filter(
        F.col("meta_scan_time") <= F.current_timestamp()
    )
    values_df = landing_df.selectExpr(
        "payload:total::double AS total", "payload:tags[1]::string AS tag"
    )
    assert collect_rows(values_df) == [(12.5, "b")]


def test_payloads_exceeding_variant_limits_are_queryable_by_key(spark, dataset):
    values = ["[" * 1100 + "]" * 1100, "9" * 4301, "1e999"]
    lines = [staged_line(1, n, {"id": n, "v": "VALUE"}) for n in range(len(values))]
    for line, value in zip(lines, values):
        line["line_text"] = line["line_text"].replace('"VALUE"', value)
    landing.land_lines(dataset, make_dataframe(spark, "staged_lines", lines))
    landing_df = dataset.read(landing.LANDING_LINES).selectExpr(
        "payload:id::int", "payload_json", "is_simplified"
    )
    assert_same_rows(
        landing_df,
        [(n, f'{{"id": {n}, "v": {v}}}', n < 2) for n, v in enumerate(values)],
    )
