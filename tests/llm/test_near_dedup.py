"""Test near-duplicate clustering against exact pairwise similarity."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.llm import queries
from tallylake.llm.components import find_connected_components
from tallylake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallylake.llm.prob_minhash import Shingles
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    sample_rows,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text, width=5):
    words = tuple(split_words((text or "").lower()))
    return Counter(
        words[pos : pos + width] for pos in range(max(len(words) - width + 1, 1))
    )


def probability_jaccard(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weights.items())
        for (a, b), count in weights.items()
        if a and b
    )


def brute_force_clusters(rows):
    """Yield each row's id, cluster id and cluster size by comparing all pairs sharing a shingle."""
    shingle_counts = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, counts in enumerate(shingle_counts):
        for shingle in counts:
            inverted_index[shingle].append(row_index)
    labels = list(range(len(rows)))
    for a, b in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        x, y = shingle_counts[a], shingle_counts[b]
        if (
            labels[a] == labels[b]
            or sum(map(x.get, x.keys() & y.keys())) < 0.79 * x.total()
        ):
            continue
        if probability_jaccard(x, y) >= 0.8 - 1e-9:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    clusters = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        clusters[label].append(doc_id)
    for ids in clusters.values():
        cluster_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, cluster_id, len(ids)) for doc_id in ids)


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def adversarial_rows():
    """Build near-threshold copies, a chain of overlapping texts, and short texts sharing a passage."""
    base = random_text("base", 120)
    chain = random_text("chain", 400).split()
    passage = random_text("passage", 44)
    texts = [
        *(apply_random_edits(base, i, 1 + i % 4) for i in range(120)),
        *(" ".join(chain[pos : pos + 100]) for pos in range(0, 300, 10)),
        *(
            f"{passage} {random_text(i // 2, 11)} {random_text(-i, 1 + i % 9)}"
            for i in range(120)
        ),
        *[random_text("copied", 30)] * 150,
        random_text("exactly four fifths", 12),
        random_text("exactly four fifths", 14),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_sample_documents(spark, sample_folder):
    expected = list(brute_force_clusters(sample_rows(sample_folder)))
    assert any(size > 1 for *_, size in expected)
    assert_same_rows(queries.near_duplicates(spark, sample_folder), expected)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=8, band_size=1, block_bytes=40_000)],
)
def test_clusters_match_brute_force_with_large_buckets(spark, similarity):
    rows = [*adversarial_rows(), *edge_case_rows()]
    result = cluster_near_duplicates(
        with_clashing_columns(make_documents(spark, rows)), similarity
    )
    assert_same_rows(result, brute_force_clusters(rows))


def test_keeps_one_unchanged_row_per_cluster(spark):
    text = random_text("kept", 200)
    rows = [
        *edge_case_rows(),
        (7, apply_random_edits(text, 1, 1)),
        (5, text),
        (5, text),
        (None, text.upper()),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    dropped_rows = {(902, ""), (903, " \t\n\x0b\x0c\r"), (None, None)}
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {*edge_case_rows(), (5, text)} - dropped_rows,
    )


def test_no_documents(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


@given(
    st.lists(
        st.lists(st.sampled_from("ab"), max_size=25).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
def test_similarity_matches_definition_and_respects_upper_bound(texts):
    doc_shingles = Shingles.of(pa.array(texts), 3)
    expected = probability_jaccard(*(shingles(text, 3) for text in texts))
    assert doc_shingles.similarity(0, 1) == pytest.approx(expected)
    assert doc_shingles.upper_bounds()[0, 1] >= expected - 1e-9


def test_signatures_estimate_weighted_similarity():
    texts = ["a " * 30 + "b c d", "a " + "b " * 9 + "c e"]
    first, second = Shingles.of(pa.array(texts), 1).signatures(8192)
    expected = probability_jaccard(*(shingles(text, 1) for text in texts))
    assert np.mean(first == second) == pytest.approx(expected, abs=0.015)
    assert (Shingles.of(pa.array(texts[1:]), 1).signatures(8192) == second).all()


@pytest.mark.parametrize("last_links", [0, 30])
def test_connected_components_of_long_paths(spark, last_links):
    edges = table(spark, "a bigint, b bigint", [(node, node + 2) for node in range(60)])
    labels = dict(find_connected_components(edges, last_links).collect())
    assert labels[0] != labels[1]
    assert labels == {node: labels[node % 2] for node in range(62)}
