"""Test the licence join against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from tallylake.llm import queries
from tallylake.llm.licenses import (
    STRIDE_WORDS,
    LICENSE_TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_template_positions(template, words):
    phrase = template.words
    return [
        pos
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]


def brute_force_matches(words, templates):
    """Yield the block start, label and containment of each match."""
    for template in templates:
        template_words = set(template.words)
        if template.verbatim:
            starts = {
                pos - pos % STRIDE_WORDS
                for pos in find_template_positions(template, words)
            }
            yield from ((start, template.label, 1.0) for start in starts)
            continue
        for start in range(0, len(words), STRIDE_WORDS):
            containment = len(
                template_words.intersection(words[start : start + 2 * STRIDE_WORDS])
            ) / len(template_words)
            if containment >= template.containment:
                yield start, template.label, containment


def expected_summary(doc_id, text):
    words = split(text)
    verbatim_matches = [
        (pos, t.label)
        for t in LICENSE_TEMPLATES
        if t.verbatim
        for pos in find_template_positions(t, words)
    ]
    matches = list(brute_force_matches(words, LICENSE_TEMPLATES))
    positions = [pos for pos, _ in verbatim_matches]
    labels = (
        ",".join(sorted({row[1] for row in match_rows}))
        for match_rows in (verbatim_matches, matches)
    )
    bounds = min(positions, default=None), max(positions, default=None)
    return (
        doc_id,
        len(words),
        len(verbatim_matches),
        *bounds,
        *labels,
        max((m[2] for m in matches), default=0.0),
    )


def test_sample_documents(spark, sample_folder):
    expected = [expected_summary(*row) for row in sample_rows(sample_folder)]
    assert {"mit", "apache-2.0", "gpl", "cc-by,cc-by-nc"} <= {
        row[6] for row in expected
    }
    assert_same_rows(queries.license_scan(spark, sample_folder), expected)


def test_edge_case_rows_and_phrases_at_every_offset(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *(
            (
                offset,
                f"{random_text(offset, offset)} ALL rights,\nreserved CC-BY cc by cc",
            )
            for offset in range(70)
        ),
        (
            100,
            "rights all reserved; General Public Licenses; cc by; GENERAL PUBLİC LICENSE",
        ),
        (
            101,
            "Permission is hereby GRANTED, without charge,\nto any person obtaining one copy",
        ),
    ]
    with_clashing_columns(make_documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.license_scan(spark, str(tmp_path)),
        [expected_summary(*row) for row in rows],
    )


def test_candidate_filters_have_no_false_negatives(spark):
    rng = random.Random(1)
    vocabulary = [f"w{rank}" for rank in range(40)]
    templates = [
        LicenseTemplate(
            f"t{n}", " ".join(rng.sample(vocabulary, 3 + n)), rng.choice([0.5, 0.75, 1])
        )
        for n in range(12)
    ]
    weights = [1 / (1 + rank) for rank in range(40)]
    rows = [(i, " ".join(rng.choices(vocabulary, weights, k=i))) for i in range(150)]
    result = scan_licenses(
        with_clashing_columns(make_documents(spark, rows)), templates
    )
    expected = [
        (i, *match)
        for i, text in rows
        for match in brute_force_matches(text.split(), templates)
    ]
    assert len(expected) > 100
    actual = result.selectExpr("doc_id", "inline(matches)").drop("template", "places")
    assert_same_rows(actual, expected)


def test_no_documents(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "templates",
    [[], [LicenseTemplate("blank", "--")], [LicenseTemplate("any", "a b", 0)]],
)
def test_rejects_templates_with_no_required_words(spark, templates):
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(make_documents(spark, []), templates)
