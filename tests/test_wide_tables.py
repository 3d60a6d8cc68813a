"""Tests that wide tables preserve every value and support schema evolution."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tallylake.operators import wide_rows
from tallylake.operators.history_audits import column_evolution
from tallylake.plans.history_load import load_history
from tallylake.plans.history_store import HISTORY, import_state
from tallylake.plans.history_upkeep import archive_old_versions
from tallylake.plans.wide_tables import (
    HISTORY_TABLES,
    TEXT_TABLES,
    TYPED_TABLES,
    describe_typed_tables,
    get_layout,
    load_wide_tables,
    publish_wide_history,
    read_columns,
)
from tallylake.queries.inputs import read_input_history, read_pages_and_catalog
from tallylake.sources.dataset import Write
from tests.plain.loads import column_type
from tests.plain.pages import items
from tests.plain.values import parse_json_object, text
from tests.support import (
    assert_same_rows,
    at,
    catalog,
    make_dataframe,
    page,
    collect_rows,
    tables_in,
    version,
)


def cells(dataset, family, *key_columns):
    """Yield ``(*key values, flattened field name, value)`` for each non-null wide table cell."""
    for table in family.tables(dataset).values():
        for row in dataset.read(table).toArrow().to_pylist():
            for field in get_layout(table):
                if row[field.name] is not None:
                    yield *(row[column] for column in key_columns), field.metadata[
                        "source"
                    ], row[field.name]


def non_null_cells(key, row):
    return [
        (*key, name, text(value)) for name, value in row.items() if value is not None
    ]


def load_typed(dataset, day, body):
    catalog_df = make_dataframe(dataset.spark, "resource_catalog", catalog(contacts=9))
    pages_df = make_dataframe(dataset.spark, "api_pages", [page(day, body)])
    load_wide_tables(dataset, pages_df, catalog_df, typed=True)
    return dataset.read("typed_contacts").orderBy("loaded_at", "item_no")


def test_text_tables_store_each_cell_once_across_overlapping_loads(
    spark, odd_folder, dataset
):
    pages_df, catalog_df = read_pages_and_catalog(spark, odd_folder)
    load_wide_tables(
        dataset, pages_df.filter("attempt < 2 AND page_offset < 3"), catalog_df
    )
    load_wide_tables(dataset, pages_df, catalog_df)
    expected = [
        c
        for i in items(tables_in(odd_folder))
        for c in non_null_cells((*i.key[:2], i.no), i.flat)
    ]
    assert_same_rows(
        cells(dataset, TEXT_TABLES, "tenant_id", "loaded_at", "item_no"), expected
    )


def test_oversized_values_and_names_get_dedicated_columns(spark, dataset):
    long_name = "n" * 30_000
    item = {"id": "1", "remarks": "x" * 21_000_000, long_name: "v"}
    pages_df = make_dataframe(spark, "api_pages", [page(1, [item])])
    load_wide_tables(
        dataset,
        pages_df,
        make_dataframe(spark, "resource_catalog", catalog(contacts=9)),
    )
    [row] = collect_rows(read_columns(dataset, "contacts", item))
    assert [len(value or "") for value in row[3:]] == [
        len(value) for value in item.values()
    ]
    assert len(get_layout(dataset.tables()["wide_contacts"])) == len(item)


def test_column_count_is_not_capped(spark, dataset):
    item = {f"c{n}": n for n in range(10_001)}
    pages_df = make_dataframe(spark, "api_pages", [page(1, [item])])
    load_wide_tables(
        dataset,
        pages_df,
        make_dataframe(spark, "resource_catalog", catalog(contacts=9)),
    )
    [part] = dataset.parts(dataset.tables()["wide_contacts"])
    [row] = pq.read_table(f"{dataset.root}/{part.path}").select(list(item)).to_pylist()
    assert row == {name: str(value) for name, value in item.items()}


def test_sanitized_column_names_are_unique_ignoring_case():
    names = [
        "code",
        "Code",
        "CODE",
        "a b",
        "a.b",
        "a_b",
        "",
        "ü",
        "item_no",
        "_null_names",
        "a__text",
    ]
    columns = [wide_rows.sanitize_column_name(name, ["item_no"]) for name in names]
    columns.append(wide_rows.sanitize_column_name(columns[1].lower(), ["item_no"]))
    assert columns[0] == "code"
    distinct = {column.lower() for column in columns} - {
        "item_no",
        "_null_names",
        "a__text",
    }
    assert len(distinct) == len(columns)


def test_type_inference_is_lossless(dataset):
    item = {
        "id": 1,
        "rate": 7,
        "done": True,
        "total": "12.50",
        "postcode": "0100",
        "tags": [1],
    }
    item |= {"due": "2026-03-08", "edited": "2026-03-08 02:30:00"}
    item |= {"sent": "2026-03-08T01:00:00+01:00"}
    typed_df = load_typed(dataset, 1, [item, item | {"rate": 7.5}])
    expected = [1, 7.0, True, Decimal("12.50"), "0100", "[1]"]
    expected += [date(2026, 3, 8), datetime(2026, 3, 8, 2, 30), at(8)]
    first_row = collect_rows(typed_df, *item)[0]
    assert [(type(v), v) for v in first_row] == [(type(v), v) for v in expected]


def test_column_type_is_stable_under_type_drift(dataset):
    load_typed(dataset, 1, [{"id": 1, "new": None}, {"id": 2}, {"id": "3"}])
    typed_df = load_typed(dataset, 2, [{"id": "A-4", "new": 5}, {"id": 10**30}])
    assert collect_rows(typed_df, "id", "new", "id__text", "id__json") == [
        (1, None, None, None),
        (2, None, None, None),
        (None, None, "3", None),
        (None, 5, "A-4", None),
        (None, None, None, str(10**30)),
    ]
    assert_same_rows(
        describe_typed_tables(dataset),
        [
            ("contacts", "id", "id", "bigint", 2, 3),
            ("contacts", "new", "new", "bigint", 1, 0),
        ],
    )


def test_typed_tables_account_for_every_value(spark, folder, dataset):
    load_wide_tables(dataset, *read_pages_and_catalog(spark, folder), typed=True)
    column_stats = describe_typed_tables(dataset).toArrow()
    value_counts = collect_rows(column_stats, "typed_values", "misfit_values")
    expected_count = sum(
        len(non_null_cells((), item.flat)) for item in items(tables_in(folder))
    )
    assert (
        sum(map(sum, value_counts))
        == expected_count
        == len(list(cells(dataset, TYPED_TABLES)))
    )
    assert all(
        typed > mismatched or not mismatched for typed, mismatched in value_counts
    )
    columns = {
        (item.key[2], name) for item in items(tables_in(folder)) for name in item.flat
    }
    assert_same_rows(column_stats.select(["resource", "column_name"]), columns)


def test_wide_history_stays_in_sync_after_loads_and_archiving(
    spark, odd_folder, dataset
):
    steps = [
        lambda: import_state(dataset, read_input_history(spark, odd_folder)),
        lambda: load_history(dataset, *read_pages_and_catalog(spark, odd_folder)),
        lambda: archive_old_versions(dataset, timedelta(days=1)),
    ]
    key_columns = ("tenant_id", "row_hash", "valid_from", "valid_to")
    columns_by_step = []
    for step in steps:
        step()
        publish_wide_history(dataset)
        versions = collect_rows(dataset.read(HISTORY), *key_columns, "payload")
        expected = [
            (*key_values, name, text(value) if column_type(value) == "json" else value)
            for *key_values, payload in versions
            for name, value in parse_json_object(payload).items()
            if value is not None
        ]
        assert_same_rows(cells(dataset, HISTORY_TABLES, *key_columns), expected)
        tables = HISTORY_TABLES.tables(dataset).values()
        assert sum(dataset.read(table).count() for table in tables) == len(versions)
        columns_by_step.append(
            {(table.name, name) for table in tables for name in table.struct.names}
        )
    assert columns_by_step[0] < columns_by_step[1] == columns_by_step[2]


def test_column_evolution_is_derived_from_wide_tables(spark, dataset):
    contact_version = version("contacts", {"id": 1, "mail": "m", "fax": None})
    import_state(dataset, make_dataframe(spark, "entity_history", [contact_version]))
    publish_wide_history(dataset)

    def get_non_null_counts():
        return dict(
            collect_rows(
                column_evolution(HISTORY_TABLES.cells(dataset)),
                "column_name",
                "filled_versions",
            )
        )

    assert get_non_null_counts() == {"id": 1, "mail": 1, "fax": 0}
    table = dataset.tables()["versions_contacts"]
    pruned_df = dataset.read(table).drop("mail")
    dataset.commit(
        Write(replace(table, schema=pruned_df.schema), pruned_df, dataset.parts(table))
    )
    assert get_non_null_counts() == {"id": 1, "fax": 0}


def read_parquet_footers(dataset, table):
    """Return the Parquet footer metadata for each of the table's files."""
    paths = dataset.read(table).inputFiles()
    return [pq.read_metadata(path.removeprefix("file://")) for path in paths]


def test_wide_outlier_versions_are_written_to_separate_files(spark, dataset):
    payloads = [{"id": n, "total": 1.5} for n in range(200)] + [{}]
    payloads.append({"id": "A-1"} | {f"position_{n}": n for n in range(300)})
    versions = [version("invoices", payload) for payload in payloads]
    import_state(dataset, make_dataframe(spark, "entity_history", versions))
    publish_wide_history(dataset)
    footers = read_parquet_footers(dataset, "versions_invoices")
    assert sum(footer.num_rows for footer in footers) == len(payloads)
    assert sum(footer.num_rows for footer in footers if footer.num_columns > 300) == 1
    expected = [
        (name, repr(value)) for payload in payloads for name, value in payload.items()
    ]
    assert_same_rows(
        [(name, repr(v)) for name, v in cells(dataset, HISTORY_TABLES)], expected
    )


def test_single_tenant_wide_versions_are_written_by_multiple_tasks(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr(
        "tallylake.plans.wide_tables.CELLS_PER_TASK", 4000, raising=False
    )
    payloads = [
        {"id": row_id} | {f"c{n}": n for n in range(200)} for row_id in range(60)
    ]
    versions = [version("invoices", payload) for payload in payloads]
    import_state(dataset, make_dataframe(spark, "entity_history", versions))
    publish_wide_history(dataset)
    row_counts = [
        footer.num_rows for footer in read_parquet_footers(dataset, "versions_invoices")
    ]
    assert sum(row_counts) == 60 and max(row_counts) <= 20


def test_extended_scan_overwrites_its_wide_and_narrow_rows(spark, dataset):
    payloads = [{"id": n} for n in range(99)] + [{f"c{n}": n for n in range(250)}]
    catalog_df = make_dataframe(spark, "resource_catalog", catalog(contacts=200))
    pages_df = make_dataframe(
        spark, "api_pages", [page(1, payloads), page(2, payloads)]
    )
    load_wide_tables(dataset, pages_df, catalog_df)
    retry_df = make_dataframe(spark, "api_pages", [page(2, payloads)])
    load_wide_tables(
        dataset,
        pages_df.union(retry_df.withColumn("attempt", retry_df.attempt + 1)),
        catalog_df,
    )
    expected = [
        cell
        for day in (1, 2)
        for item in payloads
        for cell in non_null_cells((at(day),), item)
    ]
    assert_same_rows(
        TEXT_TABLES.cells(dataset).select("loaded_at", "column_name", "text_value"),
        expected,
    )


def test_cells_are_unpivoted_without_higher_order_functions(spark, dataset):
    wide_payload = {f"c{n}": n for n in range(70)} | {
        "id": 1,
        "rate": 0.5,
        "done": True,
        "fax": None,
    }
    versions = [
        version("contacts", wide_payload),
        version("contacts", {"id": 2, "c69": "x", "tags": [1]}),
    ]
    versions = make_dataframe(spark, "entity_history", versions)
    import_state(
        dataset, versions.withColumn("tenant_id", versions.entity_id.cast("bigint"))
    )
    publish_wide_history(dataset)
    cells_df = HISTORY_TABLES.cells(dataset)
    expected = [(f"c{n}", "bigint", False, n, None, None, None) for n in range(70)] + [
        ("id", "bigint", False, 1, None, None, None),
        ("id", "bigint", False, 2, None, None, None),
        ("rate", "double", False, None, 0.5, None, None),
        ("done", "boolean", False, None, None, True, None),
        ("fax", None, None, None, None, None, None),
        ("c69", "bigint", True, None, None, None, "x"),
        ("tags", "json", False, None, None, None, "[1]"),
    ]
    assert_same_rows(cells_df.select(cells_df.columns[-7:]), expected)
    assert (
        "lambdafunction"
        not in cells_df._jdf.queryExecution().optimizedPlan().toString()
    )
