"""Tests for JSON flattening, canonical serialization and row hashing."""

import hashlib
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallylake.functions.deep_json import decode_nested, encode_nested
from tallylake.functions.json_columns import (
    extract_object_fields,
    object_hash,
    extract_object_members,
)
from tallylake.functions.json_values import (
    INVALID_JSON,
    as_text,
    canonical,
    flat_row,
    iter_leaves,
    parse,
    row_hash,
)
from tests.plain import values as plain
from tests.support import collect_rows, tables_in

KEYS = st.sampled_from(["id", "a", "b", "a_b", "0", "row_hash"]) | st.text(max_size=3)
NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | st.text(max_size=5),
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(KEYS, values, max_size=3),
)


@pytest.mark.parametrize(
    ("item", "flat"),
    [
        (
            {"id": 7, "place": {"country": {"code": "CH"}}},
            {"id": 7, "place_country_code": "CH"},
        ),
        ({"rows": [{"n": 1}, {}, {"n": {"m": 2}}]}, {"rows_0_n": 1, "rows_2_n_m": 2}),
        (
            {"id": {"a": 1}, "b": {"id": [{"c": 2}]}},
            {"id": {"a": 1}, "b_id": [{"c": 2}]},
        ),
        ({"none": {}, "empty": [], "id": []}, {"id": []}),
        (
            {"a": [None], "b": [[1]], "c": [{}, 1]},
            {"a": [None], "b": [[1]], "c": [{}, 1]},
        ),
        ({"a_b": 9, "a": {"b": 8}}, {"a_b": 8}),
        ({"a": {"b": 8}, "a_b": 9}, {"a_b": 9}),
        ({"": {"a": 1}, "b": {"": 2}}, {"a": 1, "b_": 2}),
        ({"": [{"a": 1}]}, {"_0_a": 1}),
    ],
)
def test_flattening(item, flat):
    assert dict(iter_leaves(item)) == flat


@settings(deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(st.dictionaries(KEYS, VALUES), st.booleans(), st.sampled_from([None, 0, 2]))
def test_flattened_row_and_hash_ignore_json_formatting(item, ensure_ascii, indent):
    row = flat_row(parse(json.dumps(item, ensure_ascii=ensure_ascii, indent=indent)))
    expected = dict(plain.leaf_paths(item))
    assert canonical(row) == plain.dumps(expected)
    assert (
        row_hash(row)
        == row_hash(row, canonical(row))
        == plain.compute_row_hash(expected)
    )


def test_flattening_handles_nesting_beyond_recursion_limit():
    item = {"a": 1}
    for _ in range(5000):
        item = {"a": item}
    assert list(iter_leaves(item)) == [("_".join("a" * 5001), 1)]


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        (
            '{"b":[1,{"z":0,"A":null}],"a":"\\u00fc"}',
            '{"a": "ü", "b": [1, {"A": null, "z": 0}]}',
        ),
        ("[10.50,1e2,0.00001,1e16,1.0,-0]", "[10.5, 100.0, 1e-05, 1e+16, 1.0, 0]"),
        ('"\\u001F\\/\\n"', '"\\u001f/\\n"'),
    ],
)
def test_canonical_serialization(written, expected):
    assert canonical(parse(written)) == expected


# These malformed inputs are synthetic test data.
@pytest.mark.parametrize(
    "text", [None, "", "{", "{} x", "[1,]", "NaN", "{'a': 1}", "[" * 10**6]
)
def test_parse_rejects_malformed_json(text):
    assert parse(text) is INVALID_JSON


@pytest.mark.parametrize(
    "text",
    [
        "9" * 4301,
        "[1e999, -1E+400]",
        "[" * 20_000 + "]" * 20_000,
        '{"a": ' * 20_000 + "1" + "}" * 20_000,
    ],
    ids=["long integer", "huge floats", "deep list", "deep object"],
)
def test_valid_json_beyond_interpreter_limits_round_trips(text):
    item = parse(f'{{"v": {text}}}')
    assert canonical(item["v"]) == text and len(flat_row(item)) == 1


@given(
    VALUES.map(json.dumps)
    | st.lists(st.sampled_from([*"[]{},: 1", '"a"'])).map("".join)
)
def test_deep_json_codec_matches_default_codec(text):
    try:
        value = decode_nested(text, json.JSONDecoder().raw_decode)
    except ValueError:
        assert parse(text) is INVALID_JSON
    else:
        assert encode_nested(value, canonical) == canonical(parse(text))


def test_ids_are_normalized_to_strings():
    ids = (10, "10", 0, "", False, None)
    assert [as_text(value) for value in ids] == ["10", "10", "0", "", "false", None]


def test_row_hash_is_sha256_of_canonical_json_without_lineage():
    lineage = {"row_hash": "old", "_loaded_at": "t", "_extract_run_id": "r"}
    row = {"tags": ["ü", None], "id": 1} | lineage
    assert (
        row_hash(row)
        == hashlib.sha256('{"id": 1, "tags": ["ü", null]}'.encode()).hexdigest()
    )


def test_row_hash_distinguishes_similar_values():
    rows = [{}, *({"a": value} for value in (None, 1, 1.0, "1", True)), {"A": 1}]
    assert len(set(map(row_hash, rows))) == len(rows)


def test_computed_hashes_match_stored_hashes(sample_folder):
    versions = tables_in(sample_folder).entity_history
    valid_versions = [v for v in versions if parse(v.payload) is not INVALID_JSON]
    match_count = sum(
        row_hash(json.loads(v.payload)) == v.row_hash for v in valid_versions
    )
    assert match_count > 0.98 * len(valid_versions)


def test_unpaired_surrogate_does_not_fail_job(spark):
    payloads_df = spark.createDataFrame([('{"a": "x\\ud800"}',)], "payload string")
    parsed_df = payloads_df.select(
        extract_object_fields("payload", ["a"]),
        extract_object_members("payload"),
        object_hash("payload"),
    )
    [(fields, members, digest)] = collect_rows(
        parsed_df.toDF("fields", "members", "hash")
    )
    assert (fields, members, len(digest)) == (
        {"a": "x\\ud800"},
        [("a", '"x\\ud800"')],
        64,
    )


def test_mixed_payload_sizes_preserve_row_alignment(spark):
    lengths = [0, 3_000_000, *range(2000), 400_000]
    rows = [(n, json.dumps({"text": "x" * n})) for n in lengths]
    payloads_df = spark.createDataFrame(rows, "n int, payload string").coalesce(1)
    parsed_df = payloads_df.select("n", extract_object_fields("payload", ["text"]).text)
    assert [(n, len(text)) for n, text in collect_rows(parsed_df)] == [
        (n, n) for n in lengths
    ]
