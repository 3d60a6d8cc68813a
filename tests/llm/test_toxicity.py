"""Test held-out toxicity accuracy and check the language models against the Kneser-Ney recursion."""

import random
from collections import Counter
from pathlib import Path
from zlib import crc32

import pytest

from tallylake.llm import queries
from tallylake.llm.kneser_ney import DISCOUNT, estimate_class_probabilities
from tallylake.llm.toxicity import (
    DEFAULT_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tallylake.operators.key_filter import MAX_BROADCAST_ROWS_CONF
from tests.llm.support import (
    assert_one_row_per_input,
    make_documents,
    edge_case_rows,
    sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_accuracy(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    true_labels = dict(sample_rows(folder, "labels", ("doc_id", "toxic")))
    result = queries.toxicity_scores(spark, folder).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in result)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    confusion = Counter(
        (true_labels[r.doc_id], r.predicted)
        for r in result
        if r.held_out and r.doc_id in true_labels
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.85
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.95


def test_model_too_large_to_broadcast_gives_same_scores(
    spark, sample_folder, configure
):
    def collect_scores():
        result = queries.toxicity_scores(spark, sample_folder)
        return dict(result.select("doc_id", "score").collect())

    broadcast_scores = collect_scores()
    configure(
        {MAX_BROADCAST_ROWS_CONF: "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert max(broadcast_scores.values()) >= DEFAULT_THRESHOLD
    assert collect_scores() == pytest.approx(broadcast_scores, abs=1e-6)


@pytest.mark.parametrize(
    "settings", [{}, {MAX_BROADCAST_ROWS_CONF: "1"}], ids=["lookup", "join"]
)
def test_edge_case_rows_and_unseen_word_forms(spark, configure, settings):
    configure(settings)
    # "zorblat" and its forms are insults made up for the test.
    rng = random.Random(0)
    benign_words = "the quiet river runs past a zone of old mills".split()
    texts = [
        rng.choices(benign_words, k=30) + ["zorblat", "zorblatty"] * (i % 4 == 0)
        for i in range(200)
    ]
    toxic_rows = [(500, "The old ZORBLATTERS, past a quiet river!"), (None, "zorblat")]
    rows = [*enumerate(map(" ".join, texts)), *toxic_rows, *edge_case_rows()]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(200)),
        (1, 0),
        (2, 1),
        (3, None),
        (None, 1),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    model = fit_toxicity(
        docs,
        table(spark, LABELS_SCHEMA, [*labels, (901, 0), (902, 0), (904, 0), (7777, 1)]),
    )

    scored = score_toxicity(docs, model).collect()
    assert_one_row_per_input(scored, rows)
    assert {r.score for r in scored if not (r.text or "").strip()} == {0.0}
    expected = [row for row in rows if "zorblat" not in (row[1] or "").lower()]
    assert_same_rows(
        [(r.doc_id, r.text) for r in scored if r.score < DEFAULT_THRESHOLD], expected
    )
    assert_same_rows(
        drop_toxic(docs, model), with_clashing_columns(make_documents(spark, expected))
    )


def test_no_documents_are_rejected_without_labels(spark):
    model = fit_toxicity(make_documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert (
        score_toxicity(make_documents(spark, [(1, "some text")]), model).first().score
        == 0.5
    )


def smoothed_probability(counts, ngram, backoff):
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    discounted_count = max(counts[ngram] - DISCOUNT, 0)
    return (
        (discounted_count + DISCOUNT * len(context_counts) * backoff)
        / sum(context_counts)
        if context_counts
        else backoff
    )


def kneser_ney(counts, ngram):
    if not ngram:
        return 1 / 256
    return smoothed_probability(
        counts, ngram, kneser_ney(Counter(other[1:] for other in counts), ngram[1:])
    )


def test_probabilities_match_kneser_ney_recursion(spark):
    rng, rows, expected = random.Random(3), [], []
    for model in (0, 1):
        class_counts = [
            Counter(bytes(rng.choices(b"\0abcc", k=3)) for _ in range(n))
            for n in (12, 90)
        ]
        for ngram in (pooled_counts := class_counts[0] + class_counts[1]):
            key, backoff = (model, int.from_bytes(ngram)), kneser_ney(
                pooled_counts, ngram
            )
            rows.append((*key, *(counts[ngram] for counts in class_counts)))
            expected.append(
                (
                    *key,
                    *(
                        smoothed_probability(counts, ngram, backoff)
                        for counts in class_counts
                    ),
                )
            )
    counts = table(
        spark, "model int, gram bigint, positive bigint, negative bigint", rows
    )
    actual = sorted(
        estimate_class_probabilities(counts, 3, significance=-1)
        .drop("contrast")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(row) for row in sorted(expected)
    ]
