"""Tests for name, ID list and conversion functions: fixed cases and fuzzing against plain Python."""

import json
import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from tallylake.functions.conversions import (
    as_amount,
    as_date,
    as_instant,
    utc_day,
    utc_text,
)
from tallylake.functions.file_names import folder_name, header_name
from tallylake.functions.id_lists import attachment_ids
from tallylake.functions.spelling import tokenize_normalized, hash_deletion_variants
from tests.plain import files, landing, values
from tests.support import collect_rows


def apply_column_function(spark, column_fn, inputs, input_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {input_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def assert_matches_reference(spark, column_fn, reference_fn, inputs):
    results = zip(inputs, apply_column_function(spark, column_fn, inputs))
    assert not [
        (text, result) for text, result in results if result != reference_fn(text)
    ][:5]


def random_texts(tokens, max_tokens, count=4000):
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def single_edit_variants(text, chars):
    edits = [
        (i, char, skip)
        for i in range(len(text) + 1)
        for char in chars
        for skip in (0, 1)
    ]
    return [text[:i] + char + text[i + skip :] for i, char, skip in edits]


def test_header_names_are_percent_decoded_once(spark):
    escapes = "% %2 %25 %2F %c3 %BC %E2 %82 %AC %ED %A0 %80 %F0 %F4 %90 %9F %E0 %C0 %-1"
    tokens = [*escapes.split(), *"+aü😀"]
    texts = random_texts([*tokens, " ", " ", '"', ";", "UTF-8''", "filename*="], 7)
    assert_matches_reference(
        spark, header_name, files.header_name, [f"x; FileName={text}" for text in texts]
    )


def test_attachment_ids_match_reference_on_random_input(spark):
    elements = [
        "'a', ",
        '"b,]", ',
        "'', ",
        "0, ",
        "-7,",
        "None ,",
        "null,\n",
        r"'\'\\', ",
    ]
    elements += ["x, ", ","]
    texts = random_texts(elements, 5, count=1000)
    list_literals = [
        f"[{text}{suffix}" for text in texts for suffix in ("]", "'z']", "")
    ]

    def parse_ids_or_empty(column):
        return F.coalesce(attachment_ids(column), F.array())

    assert_matches_reference(spark, parse_ids_or_empty, files.listed_ids, list_literals)


def test_large_json_id_list_round_trips(spark):
    ids = [
        text for text in random_texts("a\"\\/'\n\x01ü😀u0x", 6, count=30_000) if text
    ]
    assert apply_column_function(
        spark, attachment_ids, [json.dumps(ids).replace("/", "\\/")]
    ) == [ids]


def test_amount_parsing_matches_reference(spark):
    assert_matches_reference(
        spark, as_amount, values.amount, random_texts("-.0459e ", 8)
    )


def test_date_parsing_matches_reference(spark):
    assert_matches_reference(
        spark,
        as_date,
        values.day,
        single_edit_variants("2024-02-29", ["", *"0139- T\n"]),
    )


def test_timestamp_parsing_matches_reference(spark):
    examples = ["2026-03-08T02:30:59.120000-13:30", "2026-10-25T23:00:00Z"]
    texts = [
        text
        for example in examples
        for text in single_edit_variants(example, ["", *"0269+Z:. \n"])
    ]
    assert_matches_reference(spark, as_instant, landing.instant, texts)


def test_utc_conversions_ignore_session_time_zone_and_dst(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        datetime(2026, 11, 1, 1, 30, 7, 120000, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC),
    ]
    assert apply_column_function(spark, utc_text, timestamps, "timestamp") == [
        t.isoformat() for t in timestamps
    ]
    assert apply_column_function(spark, utc_day, timestamps, "timestamp") == [
        t.date() for t in timestamps
    ]


def test_folder_names_are_safe_and_distinct(spark):
    texts = ["contacts", "", "..", "a/b", "a_b", "a=b", "ü", "x" * 500, "x" * 501]
    names = apply_column_function(spark, folder_name, texts)
    assert names[0] == "contacts" and len(set(names)) == len(texts)
    assert all(
        name.isascii() and len(name) <= 100 and not set(name) & set("/=")
        for name in names
    )


def test_names_one_typo_apart_share_a_deletion_variant(spark):
    similar = [
        "BAKERY, Muller",
        "Müler Bakery",
        "Müller Bakrey",
        "Möller Bakery",
        "Müllers Bakery",
    ]
    dissimilar = ["Möller Bakrey", "Müller", "Müller Bakery 2", "Meier Bakery"]
    names = ["Müller Bakery", *similar, *dissimilar]
    base_hashes, *candidates = map(
        set,
        apply_column_function(
            spark, lambda c: hash_deletion_variants(tokenize_normalized(c)), names
        ),
    )
    assert [bool(base_hashes & hashes) for hashes in candidates] == [True] * len(
        similar
    ) + [False] * len(dissimilar)
