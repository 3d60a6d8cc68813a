"""Test the held-out accuracy of quality scores and the shrinkage of site priors."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.llm import queries
from tallylake.llm.quality import score_quality, with_site_priors
from tallylake.llm.tables import read_table
from tests.llm.support import (
    assert_one_row_per_input,
    make_documents,
    edge_case_rows,
    sample_rows,
    table,
    with_clashing_columns,
)

SCORED_SCHEMA = "host string, path string, text_score double"


def test_held_out_accuracy(spark, sample_folder):
    docs, labels = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    result = score_quality(
        docs, labels.filter("doc_id % 3 != 1"), docs.source, docs.lang
    ).collect()
    true_labels = dict(sample_rows(sample_folder, "labels", ("doc_id", "quality")))
    confusion = Counter(
        (true_labels[r.doc_id], r.keep)
        for r in result
        if r.doc_id % 3 == 1 and r.doc_id in true_labels
    )
    assert confusion[1, True] / (confusion[1, True] + confusion[1, False]) > 0.97
    assert confusion[0, False] / (confusion[0, False] + confusion[0, True]) > 0.8


def test_every_sample_document_is_scored(spark, sample_folder):
    result = queries.quality_scores(spark, sample_folder).collect()
    assert_one_row_per_input(result, sample_rows(sample_folder))
    assert all(0 <= row.score <= 1 for row in result)


def test_sparse_site_priors_shrink_towards_parent_prior(spark):
    rng, rows = random.Random(0), [("lone", "a", 0.0), *[("sparse", "a", 0.0)] * 3]
    for host, positive_rate in enumerate([0.15, 0.85] * 5):
        for path, shift in (("low", -0.1), ("high", 0.1)):
            rows += [
                (f"h{host}", path, float(rng.random() < positive_rate + shift))
                for _ in range(300)
            ]
        rows.append((f"h{host}", "new", 1.0))
    priors = {
        (r.host, r.path): r
        for r in with_site_priors(table(spark, SCORED_SCHEMA, rows)).collect()
    }
    global_mean = sum(score for *_, score in rows) / len(rows)
    assert priors["lone", "a"].path_prior == pytest.approx(global_mean)
    assert 0.05 < priors["sparse", "a"].host_prior < global_mean - 0.1
    assert priors["h0", "low"].path_prior == pytest.approx(0.05, abs=0.05)
    assert priors["h1", "high"].path_prior == pytest.approx(0.95, abs=0.05)
    assert priors["h0", "new"].path_prior == pytest.approx(0.15, abs=0.05)


def test_sites_differing_only_by_sampling_noise_have_similar_priors(spark):
    rng = random.Random(1)
    rows = [(f"h{i % 100}", None, float(rng.random() < 0.7)) for i in range(1000)]
    priors = [
        row.path_prior
        for row in with_site_priors(table(spark, SCORED_SCHEMA, rows)).collect()
    ]
    assert max(priors) - min(priors) < 0.15


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_and_empty_input(spark, rows):
    labels = [
        (901, 1),
        (904, 1),
        (904, 1),
        (905, None),
        (None, 0),
        (907, 1),
        (907, 0),
        (908, 0),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    site_columns = F.expr("string(doc_id % 2)"), F.lit(None).cast("string")
    labels_df = table(spark, "doc_id bigint, quality int", labels)
    result = score_quality(docs, labels_df, *site_columns).collect()
    assert_one_row_per_input(result, rows)
    assert all(0 <= row.score <= 1 for row in result)
    assert not any(row.score for row in result if row.doc_id in (901, 902, 903))
