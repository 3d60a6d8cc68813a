"""Substring deduplication against earlier documents, using relative Lempel-Ziv (RLZ) parsing.

A document's reference is the text of all documents with smaller ids, split into blocks. An index
finds the candidate blocks that could yield a long factor. The document is then greedily factorized
against them at word level, and its long factors are the duplicate spans. Hashes only select
candidates: every match is verified word by word before it is removed.

The index covers every window of every document without storing one row per window:

1. A window's *anchor* (minimizer) is the minimum hash of its word n-grams. Equal windows have equal
   anchors, and adjacent windows usually share one. Each *run* of such windows is stored as one row.
2. Runs whose anchor occurs in only one document are dropped.
3. A run that occurs in full in an earlier document is matched to its first occurrence.
4. Only first occurrences that share an anchor with a different run are matched window by window.

Each step joins to a single first occurrence, found by aggregation, so the row count is linear
rather than quadratic in the number of documents that share a passage.
"""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import (
    Ragged,
    mix64,
    build_ranges,
    to_struct_array,
    sliding_hash,
    sliding_minimum,
    to_utf8_bytes,
    window_starts,
    find_word_bounds,
    hash_words,
)
from tallylake.llm.batches import map_slices
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.key_filter import bloom_filter_join
from tallylake.sources.scratch import materialize

WINDOW_WORDS = 50
BLOCK_WORDS = 64

# Rows with the same doc_id are distinguished by variant, a hash of their text.
_DOCUMENT_KEY = ("doc_id", "variant")
_POSITION_KEY = (*_DOCUMENT_KEY, "start")
_RESULT_SCHEMA = """
    text string, n_words bigint, n_removed bigint,
    factors array<struct<start bigint, n_words bigint, source_id bigint, source_start bigint>>"""


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove spans of at least ``window`` words that also occur in a document with a smaller id.

    ``text`` is split on ASCII whitespace. Words are compared without normalization, and always
    against the original input rather than the deduplicated output. Repeats within a document are
    kept. The result has all columns of ``docs``, ``n_words`` before removal, ``n_removed``, and the
    removed ``factors``, each with its source document and word offset.

    Texts without duplicates, including nulls, are returned unchanged; the others keep the
    whitespace between their remaining words. Rows with the same id are not deduplicated against
    each other. Rows with a null id are neither modified nor used as a source.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key_cols = F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias(
        "variant"
    )
    texts = docs.select(*key_cols, "text").filter("doc_id IS NOT NULL")
    references = _fetch_blocks(texts, _find_reference_blocks(texts, window))

    passthrough = (
        F.struct("*")
        .dropFields("text", "n_words", "n_removed", "factors")
        .alias("others")
    )
    joined = bloom_filter_join(
        docs.select(*key_cols, "text", passthrough), references, _DOCUMENT_KEY, "left"
    )
    deduplicated = map_slices(
        joined.drop(*_DOCUMENT_KEY),
        lambda batch: _remove_factors(batch, window),
        _RESULT_SCHEMA,
        ["others"],
    )
    return deduplicated.select("others.*", "text", "n_words", "n_removed", "factors")


def _find_reference_blocks(texts: DataFrame, window: int) -> DataFrame:
    """For each document (``reader``), find the blocks of earlier documents containing its windows."""
    schema = (
        "runs array<struct<anchor bigint, content bigint, start int, n_windows int>>"
    )
    indexed = map_slices(
        texts,
        lambda batch: [_compute_anchor_runs(batch, window)],
        schema,
        _DOCUMENT_KEY,
    )
    runs = materialize(indexed).select(*_DOCUMENT_KEY, F.inline("runs"))
    shared_runs = materialize(
        bloom_filter_join(
            runs, materialize(_find_shared_anchors(runs, "doc_id")), ["anchor"]
        )
    )

    first_runs = materialize(
        _find_first_occurrences(shared_runs, "anchor", "content", "n_windows")
    )
    run_matches = skew_join(shared_runs, first_runs, ["anchor", "content", "n_windows"])
    differing_runs = skew_join(
        first_runs, _find_shared_anchors(first_runs, "content"), ["anchor"]
    )
    windows = _expand_runs_to_windows(
        texts, differing_runs.select("first.*", "n_windows"), window
    )
    window_matches = skew_join(
        windows, _find_first_occurrences(windows, "content"), ["content"]
    )

    def select_source_blocks(matches: DataFrame, n_windows: Column) -> DataFrame:
        start = F.col("first.start")
        bounds = (
            F.floor(pos / BLOCK_WORDS)
            for pos in (start, start + n_windows + window - 2)
        )
        return matches.filter("first.doc_id < doc_id").select(
            F.struct(*_DOCUMENT_KEY).alias("reader"),
            "first.doc_id",
            "first.variant",
            F.explode(F.sequence(*bounds)).alias("block"),
        )

    return materialize(
        select_source_blocks(run_matches, F.col("n_windows"))
        .union(select_source_blocks(window_matches, F.lit(1)))
        .distinct()
    )


def _find_shared_anchors(runs: DataFrame, column: str) -> DataFrame:
    by_anchor = runs.groupBy("anchor").agg(
        (F.min(column) != F.max(column)).alias("has_several")
    )
    return by_anchor.filter("has_several").select("anchor")


def _find_first_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy(*keys).agg(
        F.min(F.struct(*_POSITION_KEY)).alias("first")
    )


def _compute_anchor_runs(batch: pa.RecordBatch, window: int) -> pa.ListArray:
    words = hash_words(to_utf8_bytes(batch["text"]))
    anchor_words = max(window // 3, 1)
    windows = window_starts(words, window)
    ngram_hashes = sliding_hash(words.values, anchor_words)
    anchors = sliding_minimum(ngram_hashes, window - anchor_words + 1)[windows.values]
    is_run_start = windows.edges()
    is_run_start[1:-1] |= anchors[1:] != anchors[:-1]
    bounds = np.flatnonzero(is_run_start)
    runs = Ragged(bounds[:-1], np.searchsorted(bounds, windows.offsets))
    content_hashes = np.add.reduceat(
        sliding_hash(words.values, window)[windows.values], runs.values
    )
    return runs.as_lists(
        to_struct_array(
            anchor=anchors[runs.values].view(np.int64),
            content=content_hashes.view(np.int64),
            start=runs.values - windows.offsets[runs.owners()],
            n_windows=np.diff(bounds),
        )
    )


def _expand_runs_to_windows(
    texts: DataFrame, runs: DataFrame, window: int
) -> DataFrame:
    """Return the position and ``content`` hash of each window in ``runs``."""

    def hash_windows(batch: pa.RecordBatch):
        words = hash_words(to_utf8_bytes(batch["text"]))
        batch_runs = batch["runs"]
        rows = batch_runs.value_parent_indices().to_numpy()
        starts, sizes = (field.to_numpy() for field in batch_runs.flatten().flatten())
        max_windows = words.lengths()[rows] - window + 1 - starts
        windows = build_ranges(starts, max_windows.clip(0, sizes))
        rows = rows[windows.owners()]
        hashes = sliding_hash(words.values, window)[
            words.offsets[rows] + windows.values
        ]
        return (
            *(batch[name].take(rows) for name in _DOCUMENT_KEY),
            windows.values,
            hashes.view(np.int64),
        )

    runs_agg = F.collect_list(F.struct("start", "n_windows")).alias("runs")
    texts_with_runs = bloom_filter_join(
        texts, materialize(runs.groupBy(*_DOCUMENT_KEY).agg(runs_agg)), _DOCUMENT_KEY
    )
    schema = "doc_id bigint, variant int, start int, content bigint"
    return materialize(map_slices(texts_with_runs, hash_windows, schema))


def _fetch_blocks(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build each document's ``reference``, with at most a few blocks per window of the document."""

    def extract_blocks(batch: pa.RecordBatch):
        data = to_utf8_bytes(batch["text"])
        rows = batch["blocks"].value_parent_indices().to_numpy()
        (words, ends), block_ids = find_word_bounds(data), batch["blocks"].flatten()
        first_words = words.offsets[rows] + block_ids.to_numpy() * BLOCK_WORDS
        last_words = np.minimum(first_words + BLOCK_WORDS, words.offsets[rows + 1]) - 1
        block_texts = [
            (
                data.values[words.values[first] : ends[last]].tobytes()
                if first <= last
                else b""
            )
            for first, last in zip(first_words, last_words)
        ]
        return (
            *(batch[name].take(rows) for name in _DOCUMENT_KEY),
            block_ids,
            block_texts,
        )

    blocks_by_doc = candidates.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set("block").alias("blocks")
    )
    schema = "doc_id bigint, variant int, block bigint, words binary"
    blocks = map_slices(
        bloom_filter_join(texts, blocks_by_doc, _DOCUMENT_KEY), extract_blocks, schema
    )
    reference = F.collect_set(
        F.struct(*_DOCUMENT_KEY, "block", F.col("words").cast("string"))
    )
    joined = skew_join(candidates, blocks, (*_DOCUMENT_KEY, "block"))
    references = joined.groupBy("reader").agg(
        F.sort_array(reference).alias("reference")
    )
    return materialize(references.select("reader.*", "reference"))


def iter_long_factors(
    target: np.ndarray, reference: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily factorize ``target``, yielding (start, length, reference offset) per long factor.

    Both inputs are arrays of word ids. Each factor is extended for as long as the words match. A
    plain greedy parse would resume at its end and miss a long match that starts inside the factor
    and extends less than one window past it. To catch these, the windows spanning each boundary are
    checked from right to left, and the next factor is the part of that match after the boundary.
    """
    ref_hashes, target_hashes = (
        sliding_hash(mix64(ids + 1), window) for ids in (reference, target)
    )
    order = np.argsort(ref_hashes, kind="stable")
    lows, highs = (
        np.searchsorted(ref_hashes, target_hashes, side, order)
        for side in ("left", "right")
    )
    seeds, boundary = np.flatnonzero(lows < highs), 0
    while len(seeds := seeds[np.searchsorted(seeds, boundary - window, "right") :]):
        seed_index = max(np.searchsorted(seeds, boundary, "right") - 1, 0)
        seed = int(seeds[seed_index])
        source, length = _find_longest_match(
            target[seed:], reference, order[lows[seed] : highs[seed]]
        )
        if length < window:
            seeds = np.delete(seeds, seed_index)
            continue
        start = max(seed, boundary)
        boundary = seed + length
        yield start, boundary - start, source + start - seed


def _find_longest_match(
    words: np.ndarray, reference: np.ndarray, candidates: np.ndarray
) -> tuple[int, int]:
    """Return the candidate offset that matches the longest prefix of ``words``, and that length."""
    best_start, best_length = 0, 0
    while len(candidates):
        length = _common_prefix_length(words, reference[candidates[0] :])
        if length > best_length:
            best_start = int(candidates[0])
            best_length = length
        if best_length == len(words):
            break
        candidates = candidates[1:][candidates[1:] + best_length < len(reference)]
        for offset in (length, best_length):
            candidates = candidates[reference[candidates + offset] == words[offset]]
    return best_start, best_length


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size, n_matched = min(len(left), len(right)), 0
    while n_matched < size:
        chunk_end = min(4 * n_matched + 256, size)
        mismatches = np.flatnonzero(
            left[n_matched:chunk_end] != right[n_matched:chunk_end]
        )
        if len(mismatches):
            return n_matched + int(mismatches[0])
        n_matched = chunk_end
    return size


def _factorize_document(text: bytes, blocks: list[dict], window: int) -> list[tuple]:
    """Return the long factors of a text, each with its source document id and word offset."""
    words = []
    block_sources = []
    block_starts = []
    previous_key = None
    for block in blocks:
        doc_id, variant, block_id, content = block.values()
        if previous_key != (doc_id, variant, block_id - 1):
            words.append(
                b""
            )  # Sentinel: words are never empty, so no match can span this gap.
        previous_key = doc_id, variant, block_id
        block_starts.append(len(words))
        block_sources.append((doc_id, block_id * BLOCK_WORDS - len(words)))
        words += content.encode().split()

    encoded = pa.array(words + text.split(), pa.large_binary()).dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.uint64)
    factors = []
    for start, length, source in iter_long_factors(
        ids[len(words) :], ids[: len(words)], window
    ):
        doc_id, shift = block_sources[bisect_right(block_starts, source) - 1]
        factors.append((start, length, doc_id, source + shift))
    return factors


def _remove_factors(batch: pa.RecordBatch, window: int):
    data = to_utf8_bytes(batch["text"])
    words, _ = find_word_bounds(data)
    texts = batch["text"].to_pylist()
    factors = [[] for _ in range(len(batch))]
    for row in np.flatnonzero(batch["reference"].is_valid()):
        text = data.values[data.span(row)].tobytes()
        factors[row] = _factorize_document(
            text, batch["reference"][row].as_py(), window
        )
        starts = np.append(words.values[words.span(row)] - data.offsets[row], len(text))
        bounds = [
            starts[pos]
            for start, length, *_ in factors[row]
            for pos in (start, start + length)
        ]
        remaining = b"".join(
            text[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        )
        texts[row] = (
            remaining.rstrip() if len(text) in bounds[-1:] else remaining
        ).decode()
    n_removed = [
        sum(length for _, length, *_ in row_factors) for row_factors in factors
    ]
    return texts, words.lengths(), n_removed, factors


register_pickle_by_value(__name__)
