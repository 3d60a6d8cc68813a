"""Test BPE encoding, decoding and token counts against the ``tokenizers`` library."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallylake.llm import queries
from tallylake.llm.arrays import Ragged, to_utf8_bytes
from tallylake.llm.bpe import DEFAULT_VOCABULARY, Vocabulary, decode, encode, round_trip
from tallylake.llm.token_counts import ALLOCATION_RULES, count_tokens, field_sections
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t'srtevmld1.!a \u0085\x1c　é²😀",
    "  ",
    "ll",
    "<|endoftext|>",
    "<|",
    "the",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def reference_encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False)


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_per_text_reference(vocabulary, library, texts):
    ids = vocabulary.encode(to_utf8_bytes(pa.array(texts)))
    assert ids.as_lists().to_pylist() == [
        reference_encode(library, text).ids for text in texts
    ]
    assert vocabulary.decode(ids) == texts


@given(st.lists(st.one_of(st.integers(90, 260), st.integers(0, 50_300))))
def test_decoding_matches_reference(vocabulary, library, ids):
    row = Ragged(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert vocabulary.decode(row) == [library.decode(ids, skip_special_tokens=False)]


def test_forced_cuts_mark_byte_boundaries_no_token_spans(vocabulary):
    boundaries = vocabulary.forced_cuts(np.frombuffer(b"theqZ x", np.uint8))
    assert boundaries.tolist() == [False, False, False, True, True, False]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_documents_match_reference(spark, sample_folder, library):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    rows = [
        (i, text, reference_encode(library, text).ids)
        for i, text in sample_rows(sample_folder)
    ]
    expected = [
        (i, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for i, text, ids in rows
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_folder), expected)
    counts_df = queries.token_counts(spark, sample_folder).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, [row[:2] for row in expected])


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    encoded_df = encode(
        with_clashing_columns(make_documents(spark, edge_case_rows())), vocabulary
    )
    expected = [
        (doc_id, tuple(reference_encode(library, text).ids))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        [(doc_id, tuple(ids)) for doc_id, ids in encoded_df.collect()], expected
    )
    assert_same_rows(
        decode(encoded_df, vocabulary),
        [(i, text or "") for i, text in edge_case_rows()],
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # Synthetic text containing an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert (
        round_trip(docs_df, vocabulary).first().decoded == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    rows = [(1, None), (2, [None, 0, -5, 10**6])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert_same_rows(decode(encoded_df, vocabulary), [(1, ""), (2, "!")])


@pytest.mark.parametrize("operator", [encode, round_trip, count_tokens])
def test_empty_input_returns_no_rows(spark, vocabulary, operator):
    assert operator(make_documents(spark, []), vocabulary).collect() == []


def reference_section_counts(tokenizer, sections, rule):
    """Count tokens per section and boundary-crossing tokens using the reference offsets."""
    section_ids = [index for index, section in enumerate(sections) for _ in section]
    spans = [
        section_ids[start:end]
        for start, end in reference_encode(tokenizer, "".join(sections)).offsets
    ]
    assign_section = {
        "first": min,
        "last": max,
        "majority": lambda span: max(span, key=span.count),
    }[rule]
    counts = Counter(map(assign_section, spans))
    return tuple(counts[i] for i in range(len(sections))), sum(
        len(set(s)) > 1 for s in spans
    )


def collect_section_counts(df):
    return [
        (r.doc_id, tuple(s.n_tokens for s in r.sections), r.n_crossing)
        for r in df.collect()
    ]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_spanning_fields_follow_allocation_rule(
    spark, vocabulary, library, rule
):
    text = "international 日本語 understanding"
    split_points = [(a, b) for a in range(len(text)) for b in range(a, len(text), 3)]
    rows = [
        (i, text[:a] or None, text[a:b], text[b:])
        for i, (a, b) in enumerate(split_points)
    ]
    docs_df = table(spark, "doc_id bigint, a string, b string, c string", rows)
    sections = field_sections(title=docs_df.a, lead=docs_df.b, body=docs_df.c)
    counts_df = count_tokens(
        docs_df.withColumn("text", F.concat_ws("", *"abc")), vocabulary, sections, rule
    )
    expected = [
        (i, *reference_section_counts(library, [a or "", b, c], rule))
        for i, a, b, c in rows
    ]
    assert_same_rows(collect_section_counts(counts_df), expected)


def test_counts_tokens_per_line_for_edge_case_rows(spark, vocabulary, library):
    rows = [*edge_case_rows(), (1, "one\n\n\ntwo\r\n\nthree\n")]
    counts_df = count_tokens(
        with_clashing_columns(make_documents(spark, rows)), vocabulary
    )
    doc_lines = [
        (i, (text or "").replace("\n", "\n\1").split("\1")) for i, text in rows
    ]
    expected = [
        (i, *reference_section_counts(library, [*filter(None, lines)], "majority"))
        for i, lines in doc_lines
    ]
    assert_same_rows(collect_section_counts(counts_df), expected)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ("array(3)", [("s", 0, 3, 1), (None, 3, 10, 2)]),
        (
            "array(-1, 7, 99, 5)",
            [("s", 0, 0, 0), ("s", 0, 7, 2), ("s", 7, 6, 1), ("s", 13, 0, 0)],
        ),
        ("CAST(NULL AS array<int>)", [(None, 0, 13, 3)]),
    ],
)
def test_sections_are_clamped_or_padded_to_text_length(
    spark, vocabulary, sizes, expected
):
    sections = F.expr(
        f"transform({sizes}, size -> struct('s' AS name, size AS n_chars))"
    )
    docs_df = make_documents(spark, [(1, "one two three")] * 3).coalesce(1)
    output_rows = count_tokens(docs_df, vocabulary, sections).collect()
    assert [row.sections for row in output_rows] == [expected] * 3
