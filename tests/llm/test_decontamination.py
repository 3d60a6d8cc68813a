"""Test detection of verbatim and reparameterised benchmark items."""

import pytest

from tallylake.llm import queries
from tallylake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_one_row_per_input,
    make_documents,
    edge_case_rows,
    random_text,
    sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

# These questions are made up for the test.
QUESTION_TEMPLATE = "{} has {} {} of rice and gives {} {} of it to {}. How much does {} keep, and how much has {}?"
ITEM = QUESTION_TEMPLATE.format("Tom", 12, "kg", 5, "kg", "Mia", "Tom", "Mia")
SHORT_ITEM = "What is the capital of Peru?"
ALL_SLOTS_ITEM = "1 2 3 4 5 6 7 8 9 10 11 12 13 14 Ann Bob"
ARITHMETIC_ITEM = "What is 4711 + 35 - 208?"
ITEMS = [
    *((1, ITEM), (1, ITEM), (2, SHORT_ITEM), (3, ALL_SLOTS_ITEM), (4, None), (5, "")),
    *((6, ARITHMETIC_ITEM), (7, "Peru"), (None, random_text(6, 40))),
]

CONTAMINATED_DOCS = {
    10: (f"{random_text(1, 30)} {ITEM} {random_text(2, 9)}", 1, False),
    11: (ITEM.lower().replace(" ", "\n  "), 1, False),
    12: (ITEM.upper().replace(",", ""), 1, False),
    13: (
        QUESTION_TEMPLATE.format(
            "Éva", "1,200.5", "pounds", "nine", "pounds", "Li", "Éva", "Li"
        ),
        1,
        True,
    ),
    14: (f"{random_text(3, 20)} {SHORT_ITEM}", 2, False),
    15: (
        f"{random_text(4, 20)} {random_text(6, 13)} {random_text(5, 20)}",
        None,
        False,
    ),
    16: (f"{ITEM} " * 300, 1, False),
    17: (f"{random_text(8, 20)} {ALL_SLOTS_ITEM}", 3, False),
    18: (f"{random_text(9, 20)} {ARITHMETIC_ITEM} {random_text(10, 20)}", 6, False),
    19: (ITEM.title(), 1, False),
}
CLEAN_DOCS = [
    (20, QUESTION_TEMPLATE.format("Ann", 12, "kg", 5, "miles", "Bob", "Cy", "Di")),
    (21, QUESTION_TEMPLATE.format("Ann", 7, "kg", 7, "kg", "Ann", "Ann", "Ann")),
    (22, " ".join(map(str, range(100, 30_000))) + " Cy Di"),
    (24, "What is 12 + 7 - 3?"),
    (25, "Peru"),
    (23, f"{random_text(7, 20)} {random_text(6, 12)}"),
    *edge_case_rows(),
]
ROWS = [
    *((doc_id, text) for doc_id, (text, *_) in CONTAMINATED_DOCS.items()),
    *CLEAN_DOCS,
    (20, ITEM),
]


def make_benchmark(spark, items=ITEMS):
    return with_clashing_columns(table(spark, "item_id bigint, text string", items))


def test_sample_documents(spark, sample_folder):
    items = sample_rows(sample_folder, "benchmark", ("item_id", "text"))
    rows = sample_rows(sample_folder)
    verbatim_matches = {
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, passage in items
        if passage in text
    }
    result = queries.benchmark_contamination(spark, sample_folder).collect()
    matches = {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}
    assert verbatim_matches and verbatim_matches <= matches
    for doc_id, item_id in matches - verbatim_matches:
        words, text = dict(items)[item_id].lower().split(), dict(rows)[doc_id].lower()
        assert sum(word in text for word in words) >= 13


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(max_broadcast_windows=0)]
)
def test_flags_only_copies_and_consistent_rewrites(spark, matching):
    docs = with_clashing_columns(make_documents(spark, ROWS))
    result = find_contamination(docs, make_benchmark(spark), matching).collect()
    assert_one_row_per_input(result, ROWS)
    assert all(row.contaminated == bool(row.leaks) for row in result)
    actual = [
        (r.doc_id, leak.item_id, leak.reparameterised)
        for r in result
        for leak in r.leaks
    ]
    assert_same_rows(
        actual,
        [(20, 1, False), *((i, *leak) for i, (_, *leak) in CONTAMINATED_DOCS.items())],
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(max_broadcast_windows=0)]
)
def test_detects_rewrites_of_slot_heavy_items(spark, matching):
    # These questions and their copies are made up for the test.
    race_template = (
        "Tom ran {} km in {} minutes. Mia ran {} km in {} minutes. Who ran faster?"
    )
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 40))) for start in (1, 101)
    )
    items = [
        (1, "Tom has 3 kg; Tom eats 1 kg"),
        (2, race_template.format(5, 30, 8, 50)),
        (3, f"please find the mean of {numbers} and round it up"),
        (4, "Tom buys 3 kg of rice"),
        (5, f"Sort {numbers} by size"),
        (6, "how does a river find its way down to the sea"),
    ]
    leaks = [
        (1, "Ana has 8 lb; Ana eats 2 lb"),
        (
            2,
            f"{random_text(1, 20)} {race_template.format(7, 41, 9, 62)} {random_text(2, 20)}",
        ),
        (2, race_template.format(7, 41, 9, 62).upper()),
        (3, f"find the mean of {other_numbers}"),
        (3, f"{other_numbers} and round it up"),
        (4, "Ana buys 8 lb of rice"),
        (5, f"{random_text(3, 5)} Sort {other_numbers} by size"),
    ]
    clean_texts = [
        "Ana has 8 lb; Bob eats 2 miles",
        "Ana has 8 lb; Ana sells 2 lb",
        race_template.format(7, 7, 7, 7),
        f"{random_text(4, 5)} {other_numbers} {random_text(5, 5)}",
        "Why Not A Single Train Left The Old Station This Morning",
    ]
    docs = make_documents(
        spark, enumerate([*(text for _, text in leaks), *clean_texts])
    )
    result = find_contamination(docs, make_benchmark(spark, items), matching).collect()
    actual = [
        (r.doc_id, leak.item_id, leak.reparameterised)
        for r in result
        for leak in r.leaks
    ]
    assert_same_rows(
        actual, [(i, item_id, True) for i, (item_id, _) in enumerate(leaks)]
    )


def test_clean_rows_stay_unchanged(spark):
    clean_df = drop_contaminated(
        with_clashing_columns(make_documents(spark, ROWS)), make_benchmark(spark)
    )
    assert_same_rows(clean_df, with_clashing_columns(make_documents(spark, CLEAN_DOCS)))


def test_empty_tables(spark):
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    result = find_contamination(
        make_documents(spark, [(1, ITEM)]), make_benchmark(spark, [])
    )
    assert result.collect() == [(1, False, [])]
