"""Flat NumPy representation of a batch of texts, with word and sliding-window hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallylake.functions.arrow import register_pickle_by_value

# Odd multipliers: the golden ratio and the two constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Ragged:
    """A ragged array stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, prefix_sums(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def edges(self) -> np.ndarray:
        """Return a mask of row boundaries over positions 0 to ``len(values)``, inclusive."""
        is_boundary = np.zeros(len(self.values) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def reduce(
        self, operation: np.ufunc, values: np.ndarray, dtype: type
    ) -> np.ndarray:
        """Reduce ``values`` per row, using this array's offsets. Empty rows reduce to 0."""
        result = np.zeros(len(self), dtype)
        non_empty = self.lengths() > 0
        result[non_empty] = operation.reduceat(
            values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def as_lists(self, items: pa.Array | None = None) -> pa.ListArray:
        """Convert to an Arrow list array of the values, or of ``items`` with the same layout."""
        items = pa.array(self.values) if items is None else items
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), items)

    def as_binaries(self) -> pa.LargeBinaryArray:
        """Convert rows of bytes to an Arrow binary array without copying."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the cumulative sums of ``values``, with a leading 0."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=totals[1:])
    return totals


def build_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build one row of consecutive integers for each start and length."""
    offsets = prefix_sums(lengths)
    return Ragged(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, width = matrix.shape
    return Ragged(matrix.ravel(), np.arange(num_rows + 1) * width).as_lists()


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of an Arrow string or binary array. Nulls become empty rows."""
    binaries = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, binaries.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def to_lowercase_bytes(texts: pa.Array) -> Ragged:
    """Lowercase an Arrow string array and return its bytes."""
    return to_utf8_bytes(pc.utf8_lower(texts))


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def find_word_bounds(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Find the bounds of words delimited by ASCII whitespace. See ``find_run_bounds``."""
    return find_run_bounds(
        texts, (texts.values != 0x20) & (texts.values - 0x09 > 0x0D - 0x09)
    )


def find_run_bounds(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the starts (grouped by text) and ends of the byte runs where ``mask`` is true."""
    is_boundary = texts.edges()
    is_boundary[1:-1] |= mask[1:] != mask[:-1]
    starts = np.flatnonzero(mask & is_boundary[:-1])
    ends = np.flatnonzero(mask & is_boundary[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends


def hash_words(texts: Ragged) -> Ragged:
    """Compute a 64-bit hash of each word in each text."""
    words, ends = find_word_bounds(texts)
    starts = words.values
    sizes = ends - words.values
    chunks = sliding_uint64_view(texts.values)
    hashes = sizes.astype(np.uint64) * GOLDEN_RATIO_64
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        chunk = (
            chunks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            texts.values[starts[index] : ends[index]]
        )
    return Ragged(hashes, words.offsets)


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling overlapping sub-windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def sliding_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by window start."""
    return _sliding_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, indexed by window start."""
    return _sliding_reduce(values, width, np.minimum)


def window_starts(rows: Ragged, width: int) -> Ragged:
    """Return, per row, the indices in ``rows.values`` where a window of ``width`` fits the row."""
    return build_ranges(rows.offsets[:-1], np.maximum(rows.lengths() - width + 1, 0))


register_pickle_by_value(__name__)
