"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures.

The similarity follows Moulton and Jiang (2018). For equal weights it is the Jaccard index of the
shingle sets. The signatures follow Ertl, "ProbMinHash" (2020).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    to_lowercase_bytes,
    mix64,
    sliding_hash,
    window_starts,
    hash_words,
)

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9

# The shingle hash and row index are packed into one integer, so one sort counts a whole batch.
_HASH_BITS = 48
# Maximum number of shingles per matrix multiplication.
_PANEL_COLUMNS = 2048


@dataclass(frozen=True)
class Shingles:
    """Each text's sorted distinct shingle hashes (``names``) and weight fractions (``shares``)."""

    names: Ragged
    shares: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` lowercased words. A shorter text becomes a single shingle."""
        words = hash_words(to_lowercase_bytes(texts))
        pad_lengths = np.maximum(width - words.lengths(), 0)
        padded = np.insert(words.values, words.offsets[1:].repeat(pad_lengths), 0)
        windows = window_starts(
            Ragged.of_lengths(padded, words.lengths() + pad_lengths), width
        )
        hashes = sliding_hash(padded, width)[windows.values] >> 64 - _HASH_BITS
        packed_keys = windows.owners().view(np.uint64) << _HASH_BITS | hashes
        unique_keys, counts = np.unique(packed_keys, return_counts=True)
        rows = (unique_keys >> _HASH_BITS).view(np.int64)
        shingle_hashes = Ragged.of_lengths(
            unique_keys & (1 << _HASH_BITS) - 1, np.bincount(rows, minlength=len(texts))
        )
        return cls(shingle_hashes, counts / windows.lengths()[rows])

    def signatures(self, size: int) -> np.ndarray:
        """Return a signature of ``size`` registers per text.

        Two signatures match in a register with probability equal to the texts' similarity.

        Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each
        arrival is assigned to a random register, which keeps the earliest. A shingle is dropped once
        its arrival time passes that of every register of its text, usually after one arrival.
        """
        min_times = np.full(len(self.names) * size, np.inf)
        register_hashes = np.zeros(len(min_times), np.uint64)
        rows, hashes, rates = self.names.owners(), self.names.values, self.shares
        last_arrivals = np.zeros(len(hashes))
        num_draws = 0
        while len(hashes):
            draw_ids = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
            )
            random_bits = mix64(hashes + GOLDEN_RATIO_64 * draw_ids[:, None])
            wait_times = (
                -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32) / rates
            )
            arrivals = last_arrivals + np.cumsum(wait_times, axis=0)
            registers = rows * size + ((random_bits & 2**32 - 1) * size >> 32).view(
                np.int64
            )
            np.minimum.at(min_times, registers.ravel(), arrivals.ravel())
            is_earliest = arrivals == min_times[registers]
            register_hashes[registers[is_earliest]] = np.broadcast_to(
                hashes, is_earliest.shape
            )[is_earliest]

            active = np.flatnonzero(
                arrivals[-1] < min_times.reshape(-1, size).max(axis=1)[rows]
            )
            rows, hashes, rates, last_arrivals = (
                a.take(active) for a in (rows, hashes, rates, arrivals[-1])
            )
            num_draws += len(draw_ids)
        return register_hashes.reshape(-1, size)

    def similarity(self, row_a: int, row_b: int) -> float:
        """Return the exact probability Jaccard similarity of two texts.

        This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
        Sorted by descending x / y, the first term is the maximum up to i and the second after it, so
        cumulative sums give all the inner sums.
        """
        span_a = self.names.span(row_a)
        span_b = self.names.span(row_b)
        _, indices_a, indices_b = np.intersect1d(
            self.names.values[span_a], self.names.values[span_b], True, True
        )
        x = self.shares[span_a][indices_a]
        y = self.shares[span_b][indices_b]
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y))
        )

    def upper_bounds(self) -> np.ndarray:
        """Return an upper bound on the similarity of each pair of different texts.

        If p and q are the fractions of each text's weight on shared shingles, the bound is
        1 / (1 / p + 1 / q - 1), which is exact for equal weights. One matrix product gives the
        fractions for all pairs.
        """
        shingle_ids, _ = pd.factorize(self.names.values)
        shared_indices = np.flatnonzero(np.bincount(shingle_ids)[shingle_ids] > 1)
        panels, columns = np.divmod(
            pd.factorize(shingle_ids[shared_indices])[0], _PANEL_COLUMNS
        )
        rows = self.names.owners()[shared_indices]
        weights = self.shares[shared_indices]
        overlap = np.zeros((len(self.names), len(self.names)))
        for in_panel in (
            panels == panel for panel in range(panels.max(initial=-1) + 1)
        ):
            panel_weights = np.zeros((len(overlap), columns[in_panel].max() + 1))
            panel_weights[rows[in_panel], columns[in_panel]] = weights[in_panel]
            overlap += panel_weights @ np.sign(panel_weights).T
        overlap_product = overlap * overlap.T
        return overlap_product / np.maximum(
            overlap + overlap.T - overlap_product, TOLERANCE
        )


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature, salted by position so hashes differ between bands."""
    positions = np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)
    banded = mix64(signatures + GOLDEN_RATIO_64 * positions).reshape(
        len(signatures), num_bands, -1
    )
    return banded.sum(axis=2).view(np.int64)


register_pickle_by_value(__name__)
