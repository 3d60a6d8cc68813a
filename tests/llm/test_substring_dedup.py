"""Test substring deduplication against a brute-force index of all sliding windows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.llm import queries
from tallylake.llm.substring_dedup import iter_long_factors, remove_duplicate_substrings
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows, window):
    """Yield each row's id, word count, removed word count and deduplicated text."""
    tokenized_rows = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for pos in range(len(words) - window + 1):
            first_doc_by_window.setdefault(words[pos : pos + window], doc_id)
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            pos
            for pos in starts
            if first_doc_by_window[words[pos : pos + window]] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def outcomes(result):
    return [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in result
    ]


def test_sample_documents(spark, sample_folder):
    result = queries.substring_dedup(spark, sample_folder).drop("factors")
    expected = list(brute_force_dedup(sample_rows(sample_folder), 50))
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_same_rows(
        result, [(*row, sha256(text.encode()).hexdigest()) for *row, text in expected]
    )


@pytest.mark.parametrize("window", [1, 9])
def test_removes_dense_overlapping_duplicates_and_reports_sources(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("aab", k=rng.randrange(150)))) for i in range(40)]
    result = remove_duplicate_substrings(make_documents(spark, rows), window).collect()
    assert_same_rows(outcomes(result), brute_force_dedup(rows, window))
    words = {doc_id: text.split() for doc_id, text in rows}
    for row in result:
        for start, length, source_id, source_start in row.factors:
            assert source_id < row.doc_id
            assert (
                words[row.doc_id][start : start + length]
                == words[source_id][source_start : source_start + length]
            )


def test_edge_case_rows_and_passage_shared_by_many_documents(spark):
    passage = random_text("shared", 50)
    rows = [
        *edge_case_rows(),
        *(
            (i, f"{random_text(i, i % 7)}\n{passage} {random_text(-i, i % 5)}")
            for i in range(1, 200)
        ),
        (950, random_text("no id", 60)),
        (951, random_text("two texts", 55) + " " + random_text("long", 30_000)),
        (952, f"kept\tas is\n{passage}\n\nand  this"),
        (953, random_text("shared", 49)),
        (954, "ab " * 5000),
        (955, "ab " * 9000),
    ]
    result = remove_duplicate_substrings(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    assert_same_rows(outcomes(result), brute_force_dedup(rows, 50))
    assert {(r.doc_id, r.text) for r in result if not r.n_removed} <= set(rows)
    assert [r.text for r in result if r.doc_id == 952] == ["kept\tas is\nand  this"]
    assert {(r.variant, r.reference, r["a.b"]) for r in result} == {
        ("variant", "reference", "a.b")
    }


def test_no_documents(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


@given(st.lists(st.integers(0, 2)), st.lists(st.integers(0, 2)), st.integers(1, 5))
def test_factors_cover_exactly_the_shared_windows(target, reference, window):
    reference_windows = [
        reference[pos : pos + window] for pos in range(len(reference) - window + 1)
    ]
    starts = [
        pos
        for pos in range(len(target))
        if target[pos : pos + window] in reference_windows
    ]
    factors = iter_long_factors(
        np.array(target, np.uint64), np.array(reference, np.uint64), window
    )
    covered = [
        pos for start, length, _ in factors for pos in range(start, start + length)
    ]
    assert covered == sorted(
        {pos + offset for pos in starts for offset in range(window)}
    )
