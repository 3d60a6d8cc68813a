"""Test fingerprints and the locally consistent parsing used to build them."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.llm.arrays import to_utf8_bytes
from tallylake.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    iter_parse_levels,
)
from tests.llm.support import (
    assert_one_row_per_input,
    make_documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def fingerprints_by_level(texts):
    """Return each text's phrase hashes, grouped by parse level."""
    parses = [[] for _ in texts]
    for rows, hashes in iter_parse_levels(to_utf8_bytes(pa.array(texts, pa.string()))):
        for row, level in zip(rows, hashes.as_lists().to_pylist()):
            parses[row].append(level)
    return parses


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1000])
def test_substring_preserves_inner_phrases_at_any_offset(offset):
    passage = random_text("passage", 3000)
    standalone, embedded = fingerprints_by_level(
        [passage, random_text("before", 200)[:offset] + passage + "after"]
    )
    for standalone_hashes, embedded_hashes in zip(standalone, embedded):
        assert set(standalone_hashes[8:-8]) <= set(embedded_hashes)
    assert len(standalone[4]) > 16


@given(st.lists(st.text("ab é", max_size=60), max_size=6))
def test_parse_is_batch_independent_and_has_distinct_root(texts):
    parses = fingerprints_by_level(texts)
    assert parses == [fingerprints_by_level([text])[0] for text in texts]
    assert all(
        len(upper) <= (len(lower) + 1) // 2
        for levels in parses
        for lower, upper in zip(levels, levels[1:])
    )
    assert len({tuple(levels[-1]) for levels in parses if levels}) == len(
        set(filter(None, texts))
    )


def test_similarity_approximates_text_overlap(spark):
    text = random_text("text", 2000)
    other_text = random_text("other", 2000)
    overlap_sizes = [len(text) * quarters // 4 for quarters in range(5)]
    docs = make_documents(
        spark, [(size, other_text[size:] + text[:size]) for size in overlap_sizes]
    )
    fingerprints = fingerprint(docs, original=F.lit(text))
    similarities = dict(
        fingerprints.select(
            "doc_id",
            estimate_similarity(fingerprints.fingerprint, fingerprints.original),
        ).collect()
    )
    assert similarities == {
        size: pytest.approx(size / (2 * len(text) - size), abs=0.12)
        for size in overlap_sizes
    }
    assert similarities[len(text)] == 1


def test_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents(spark, edge_case_rows()))
    fingerprints = fingerprint(docs, keep=("doc_id", "text"))
    result = fingerprints.withColumn(
        "own", estimate_similarity(fingerprints.fingerprint, fingerprints.fingerprint)
    ).collect()
    assert_one_row_per_input(result, edge_case_rows())
    assert {row.own for row in result} == {1}
    pairs = {(row.text or "", row.fingerprint) for row in result}
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({doc_fingerprint for _, doc_fingerprint in pairs})
    )


def test_no_documents(spark):
    assert fingerprint(make_documents(spark, [])).collect() == []
