"""Document fingerprinting based on locally consistent parsing.

A text's bytes are grouped into phrases, each phrase is hashed, and the hashes are grouped
recursively until a single root hash remains. Phrase boundaries are chosen by deterministic coin
tossing (Cole and Vishkin, 1986; Mehlhorn, Sundar and Uhrig, 1997) and depend only on a few
neighbouring hashes. Identical substrings therefore produce the same phrases at every level
regardless of their position, except near their ends.

A fingerprint is ``<root>:<sketch>`` in hex. The root is the hash of the whole text. The MinHash
sketch assigns phrase hashes to bins and stores 16 bits of each bin's minimum, or 0000 if empty.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    prefix_sums,
    to_utf8_bytes,
)
from tallylake.llm.batches import map_slices

NUM_BINS = 128
# Phrases at this level span about 30 bytes. Shorter phrases recur in unrelated texts, so they are
# only used to fill bins that a short text would leave empty.
DISCRIMINATIVE_LEVEL = 3

# Each round maps b-bit labels to values below 2b: from 64 bits to below 128, 14, 8 and 6.
_COIN_TOSS_ROUNDS = 4
_EMPTY = np.iinfo(np.uint64).max
_SLICE_BYTES = 1 << 17


def _collapse_runs(hashes: Ragged) -> Ragged:
    """Collapse each run of equal hashes into a single hash so that adjacent values differ."""
    is_run_start = hashes.edges()
    is_run_start[1:-1] |= hashes.values[1:] != hashes.values[:-1]
    if is_run_start.all():
        return hashes
    bounds = np.flatnonzero(is_run_start)
    repeats = (np.diff(bounds) - 1).view(np.uint64)
    collapsed = hashes.values.take(bounds[:-1]) + repeats * GOLDEN_RATIO_64
    return Ragged(collapsed, np.searchsorted(bounds, hashes.offsets))


def _compute_coin_toss_labels(hashes: Ragged) -> np.ndarray:
    """Compute a label below 6 from each hash and its four predecessors. Adjacent labels differ."""
    labels = hashes.values
    text_starts = hashes.offsets[:-1][hashes.lengths() > 0]
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    return labels


def _hash_phrases(hashes: Ragged) -> Ragged:
    """Hash the next level's phrases, splitting each text at the local maxima of its labels."""
    labels = _compute_coin_toss_labels(hashes)
    is_phrase_start = hashes.edges()
    is_inner = ~is_phrase_start[1:-2] & ~is_phrase_start[2:-1]
    is_phrase_start[1:-2] |= (
        is_inner & (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    )
    bounds = np.flatnonzero(is_phrase_start)
    position_in_phrase = np.arange(1, len(labels) + 1) - bounds[:-1].repeat(
        np.diff(bounds)
    )
    element_hashes = mix64(
        hashes.values * GOLDEN_RATIO_64 + position_in_phrase.view(np.uint64)
    )
    phrase_hashes = np.diff(prefix_sums(element_hashes, np.uint64).take(bounds))
    return Ragged(phrase_hashes, np.searchsorted(bounds, hashes.offsets))


def iter_parse_levels(texts: Ragged) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield each level's row indices and phrase hashes. A text drops out after its root level."""
    rows = np.flatnonzero(texts.lengths())
    hashes = Ragged.of_lengths(texts.values.astype(np.uint64), texts.lengths()[rows])
    while len(rows):
        hashes = _hash_phrases(_collapse_runs(hashes))
        yield rows, hashes
        sizes = hashes.lengths()
        if (sizes == 1).any():
            remaining = np.delete(hashes.values, hashes.offsets[:-1][sizes == 1])
            rows = rows[sizes > 1]
            hashes = Ragged.of_lengths(remaining, sizes[sizes > 1])


def _fingerprints(texts: Ragged) -> list[str]:
    roots = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) * NUM_BINS, _EMPTY, np.uint64)
    for level, (rows, hashes) in enumerate(iter_parse_levels(texts), 1):
        roots[rows] = hashes.values[hashes.offsets[:-1]]
        level_penalty = np.uint64(max(DISCRIMINATIVE_LEVEL - level, 0) << 56)
        bin_ids = (rows * NUM_BINS).repeat(hashes.lengths()) + (
            hashes.values & NUM_BINS - 1
        ).view(np.int64)
        np.minimum.at(min_hashes, bin_ids, hashes.values >> 8 | level_penalty)
    sketches = (
        np.where(min_hashes == _EMPTY, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .reshape(-1, NUM_BINS)
    )
    return [
        f"{root:016x}:{sketch.tobytes().hex()}" for root, sketch in zip(roots, sketches)
    ]


def fingerprint(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), **extra_texts: Column
) -> DataFrame:
    """Return the ``keep`` columns, the ``fingerprint`` of ``text``, and one per extra text column.

    A fingerprint depends only on its text, and null is treated as the empty string. No shuffle is
    required.
    """
    text_cols = ["text", *(f"_{name}_text" for name in extra_texts)]

    def fingerprint_batch(batch: pa.RecordBatch):
        texts = (
            pa.concat_arrays([batch[name] for name in text_cols])
            .fill_null("")
            .dictionary_encode()
        )
        fingerprints = pa.array(_fingerprints(to_utf8_bytes(texts.dictionary))).take(
            texts.indices
        )
        return [
            fingerprints.slice(offset, len(batch))
            for offset in range(0, len(fingerprints), len(batch))
        ]

    extra_cols = (
        F.make_valid_utf8(text).alias(name)
        for text, name in zip(extra_texts.values(), text_cols[1:])
    )
    texts = docs.select(*dict.fromkeys([*keep, "text"]), *extra_cols)
    output_schema = ", ".join(
        f"{name} string" for name in ("fingerprint", *extra_texts)
    )
    return map_slices(texts, fingerprint_batch, output_schema, keep, _SLICE_BYTES)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts, including empty ones, and null if either fingerprint is null.
    """

    def extract_bins(fingerprint_col: Column) -> Column:
        return F.regexp_extract_all(
            F.substring_index(fingerprint_col, ":", -1), F.lit("...."), 0
        )

    def compare_bins(a: Column, b: Column) -> Column:
        return F.when(a != b, 0).when(a != "0000", 1)

    def accumulate_matches(acc: Column, match: Column) -> Column:
        return F.when(match.isNull(), acc).otherwise(
            F.array(acc[0] + match, acc[1] + 1)
        )

    return F.aggregate(
        F.zip_with(extract_bins(left), extract_bins(right), compare_bins),
        F.array(F.lit(0), F.lit(0)),
        accumulate_matches,
        lambda acc: F.coalesce(F.try_divide(acc[0], acc[1]), F.lit(1.0)),
    )


register_pickle_by_value(__name__)
