"""End-to-end tests of the document-to-token-id pipeline on synthetic data."""

from hashlib import sha256

import pytest

import corpus_pipeline
from tallylake.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from tests.llm.support import edge_case_rows, random_text, table, with_clashing_columns
from tests.support import assert_same_rows


def write_corpus(spark, folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = with_clashing_columns(table(spark, SCHEMAS[name], tables.get(name, [])))
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs, folder: stage(
            spark, inputs.setdefault(name, docs), folder
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return inputs


def test_each_stage_removes_only_targeted_content(spark, tmp_path, stage_inputs):
    # "zorblat" is an insult made up for the test.
    labelled_rows = [
        (i, random_text(i, 30) + " zorblat" * (i % 4 == 0)) for i in range(200)
    ]
    original = random_text("original", 300)
    passage = random_text("passage", 60)
    item = random_text("item", 20)
    clean_rows = [(300, original), (303, f"{random_text(303, 90)} {passage}")]
    dirty_rows = [
        (301, original),
        (302, original + " and more"),
        (304, f"{passage} {random_text(304, 90)}"),
        (305, passage),
        (306, f"{random_text(306, 40)} {item}"),
    ]
    rows = [*labelled_rows, *clean_rows, *dirty_rows, *edge_case_rows()]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, "en", None, len(text or "")) for doc_id, text in rows
        ],
        labels=[(doc_id, 1, int("zorblat" in text)) for doc_id, text in labelled_rows],
        benchmark=[(1, item)],
    )
    result = corpus_pipeline.run(spark, folder)

    retained_edge_cases = {
        row for row in edge_case_rows() if (row[1] or "").strip()
    } | {(901, "")}
    retained_rows = [
        *(row for row in labelled_rows if row[0] % 4),
        *clean_rows,
        (304, random_text(304, 90)),
        *retained_edge_cases,
    ]
    expected = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in retained_rows
    ]
    assert_same_rows(result.select("doc_id", "decoded_sha256"), expected)
    assert {tuple(docs.columns) for docs in stage_inputs.values()} == {DOCUMENT_COLUMNS}
    assert stage_inputs["bpe"].filter("n_chars != length(text)").isEmpty()


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
