"""Validate sketches against exact results, and models against a NumPy fit and holdout data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallylake.operators import models, sketches
from tallylake.queries import books, history, landing, pages, runs
from tests.plain.books import by_id, field
from tests.plain.landing import entity_lines
from tests.plain.pages import requests
from tests.plain.values import day, dumps, group_by, parse_json_object
from tests.support import assert_same_rows, at, collect_rows, tables_in


def test_small_entity_counts_are_exact(spark, folder):
    grouped_lines = defaultdict(list)
    for line in entity_lines(tables_in(folder)):
        for period in (line.loaded_at.date().isoformat(), "all"):
            grouped_lines[line.resource, period].append(line)
    expected = [
        (
            *key,
            len({(x.tenant_id, x.entity_id) for x in lines if x.entity_id is not None}),
            len({(x.tenant_id, x.row_hash) for x in lines}),
        )
        for key, lines in grouped_lines.items()
    ]
    assert_same_rows(landing.approx_entity_counts(spark, folder), expected)


def test_large_estimates_are_within_tolerance_and_ignore_duplicates_and_partitioning(
    spark,
):
    lines_df = spark.range(400_000).selectExpr(
        "'r' AS resource",
        "1L AS tenant_id",
        "timestamp_seconds(id % 2 * 86400) AS loaded_at",
        "string(id div 2) AS entity_id",
        "string(id) AS row_hash",
    )
    estimates_df = sketches.estimate_entity_counts(lines_df)
    [overall] = collect_rows(
        estimates_df.filter("period = 'all'"), "entities", "versions"
    )
    assert overall == pytest.approx((200_000, 400_000), rel=0.05)
    assert_same_rows(
        sketches.estimate_entity_counts(lines_df.union(lines_df).repartition(5)),
        estimates_df,
    )


def test_small_column_cardinalities_are_exact(spark, folder):
    column_values = defaultdict(list)
    for version in tables_in(folder).entity_history:
        for name, value in parse_json_object(version.payload).items():
            column_values[version.resource, name] += (
                [] if value is None else [dumps(value)]
            )
    expected = [
        (*key, len(values), len(set(values))) for key, values in column_values.items()
    ]
    assert_same_rows(history.approx_column_cardinality(spark, folder), expected)


def test_latency_percentiles_are_within_rank_error(spark, folder):
    timed_requests = [
        r for r in requests(tables_in(folder)) if r.elapsed_ms is not None
    ]
    requests_by_resource = group_by(timed_requests, "resource")
    result = collect_rows(pages.approx_request_latency(spark, folder))
    assert {row[0] for row in result} == requests_by_resource.keys()
    for resource, count, max_latency, *estimates in result:
        latencies = np.array(
            [request.elapsed_ms for request in requests_by_resource[resource]]
        )
        assert (count, max_latency) == (len(latencies), latencies.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in latencies
            assert (
                (latencies < estimate).mean() - 0.005
                <= quantile
                <= (latencies <= estimate).mean() + 0.005
            )


def test_run_duration_model_matches_least_squares_fit(spark, folder):
    expected = {
        key: (
            sum(row.extracted_rows or 0 for row in rows if row.status == "ok"),
            sum(row.status != "ok" for row in rows),
            key[1] < at(18),
            (
                max(r.finished_at for r in rows) - min(r.started_at for r in rows)
            ).total_seconds(),
        )
        for key, rows in group_by(
            tables_in(folder).resource_runs, "tenant_id", "loaded_at"
        ).items()
    }
    result = collect_rows(runs.run_duration_model(spark, folder))
    assert_same_rows(
        [row[:-1] for row in result], [(*key, *row) for key, row in expected.items()]
    )
    matrix = np.array([(1, *row[2:]) for row in result], dtype=float).reshape(-1, 6)
    train_matrix = matrix[matrix[:, 3] == 1]
    weights = np.linalg.lstsq(train_matrix[:, :3], train_matrix[:, 4])[0]
    assert matrix[:, 5] == pytest.approx(matrix[:, :3] @ weights, abs=1e-6)


@pytest.mark.parametrize("second", ["0", "3 * id", "id % 2"])
def test_least_squares_handles_rank_deficient_input(spark, second):
    df = spark.range(20).selectExpr(
        "id * 1e9 AS a", f"{second} AS b", "5 + 2 * id AS y"
    )
    fitted = collect_rows(
        df.select("y", models.predict_least_squares(df, ["a", "b"], "y"))
    )
    assert [predicted for _, predicted in fitted] == pytest.approx(
        [y for y, _ in fitted]
    )
    assert df.select(
        models.predict_least_squares(df.limit(0), ["a", "b"], "y")
    ).first() == (None,)


def labelled_bookings(tables):
    train_labels, holdout_labels = {}, {}
    for key, row in by_id(tables, "journal").items():
        account = by_id(tables, "accounts").get(
            (key[0], field(row, "debit_account_id"))
        )
        label = field(account, "account_no")
        booked_on = day(field(row, "date"))
        if field(row, "description") and booked_on and label is not None:
            (train_labels if booked_on < date(2026, 2, 1) else holdout_labels)[
                key
            ] = label
    return train_labels, holdout_labels


def test_holdout_bookings_get_accounts_from_training_set(spark, folder):
    train_labels, holdout_labels = labelled_bookings(tables_in(folder))
    result = collect_rows(books.journal_account_suggestion(spark, folder))
    expected = [(*key, label) for key, label in holdout_labels.items()]
    assert_same_rows([row[:3] for row in result], expected)
    assert {row[3] for row in result} <= (set(train_labels.values()) or {None})


def test_suggestions_beat_majority_class_baseline_on_holdout(spark, sample_folder):
    train_labels, _ = labelled_bookings(tables_in(sample_folder))
    [(majority_label, _)] = Counter(train_labels.values()).most_common(1)
    result = collect_rows(books.journal_account_suggestion(spark, sample_folder))
    accuracy_gain = np.mean(
        [
            (actual == predicted) - (actual == majority_label)
            for *_, actual, predicted in result
        ]
    )
    assert accuracy_gain > 0.3


def test_out_of_vocabulary_text_falls_back_to_majority_class(spark):
    examples = [("rent march", "rent"), ("rent april", "rent"), ("fuel van", "fuel")]
    train_df = spark.createDataFrame(examples, "text string, label string")
    texts_df = spark.createDataFrame(
        [("more fuel",), ("unheard of",), ("?",)], "text string"
    )
    assert_same_rows(
        models.classify_texts(train_df, texts_df),
        [("more fuel", "fuel"), ("unheard of", "rent"), ("?", "rent")],
    )
    assert (
        collect_rows(models.classify_texts(train_df.limit(0), texts_df), "suggested")
        == [(None,)] * 3
    )
