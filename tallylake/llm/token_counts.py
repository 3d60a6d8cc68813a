"""Per-section token counts, computed by encoding each full document once.

Encoding sections separately would produce different tokens at their boundaries than a model sees.
Instead, the document is encoded once, each token is mapped to its character span, and the spans are
interval-joined to the sections. Both lists are sorted and belong to the same row, so the join is a
merge within the task and needs no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import (
    Ragged,
    build_ranges,
    to_struct_array,
    prefix_sums,
    is_code_point_start,
    to_utf8_bytes,
)
from tallylake.llm.batches import map_slices
from tallylake.llm.bpe import SLICE_BYTES, Vocabulary

# How to allocate a token that spans multiple sections: to the section with its first character,
# its last character, or most of its characters (ties go to the earliest section).
ALLOCATION_RULES = ("first", "last", "majority")

_COUNTS_SCHEMA = """
    n_chars bigint, n_tokens bigint, n_crossing bigint,
    sections array<struct<name string, start bigint, n_chars bigint, n_tokens bigint>>"""


def line_sections(text: Column) -> Column:
    """Build one section named ``line`` per line, including its line break."""
    lines = F.regexp_extract_all(text, F.lit(r"[^\n]*\n|[^\n]+"), 0)
    return F.transform(lines, lambda line: _build_section("line", line))


def field_sections(**fields: Column) -> Column:
    """Build one section per field, for a text that is ``concat_ws("", ...)`` of them in order."""
    return F.array(*(_build_section(name, field) for name, field in fields.items()))


def _build_section(name: str, text: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.length(text).alias("n_chars"))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_chars``, ``n_tokens`` and per-section counts.

    ``sections`` is an array of (``name``, ``n_chars``) structs that splits the text from its start,
    by default into lines. Null or negative lengths count as 0, sections are truncated at the end of
    the text, and any trailing text becomes an unnamed section, so the section counts always sum to
    ``n_tokens``. ``n_crossing`` counts the tokens that span multiple sections; ``rule`` allocates
    each to one section. A null or empty text has no tokens.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")

    def count_batch_tokens(batch: pa.RecordBatch):
        texts = to_utf8_bytes(batch["text"])
        token_ids = vocabulary.encode(texts)
        char_offsets = prefix_sums(is_code_point_start(texts.values), np.int32)
        byte_bounds = prefix_sums(vocabulary.token_bytes.take(token_ids.values))
        starts = char_offsets[byte_bounds[:-1] + 1] - 1
        ends = char_offsets[byte_bounds[1:]]

        text_bounds = char_offsets[texts.offsets].astype(np.int64)
        names, sizes = _fit_sections_to_text(batch["sections"], np.diff(text_bounds))
        bounds = prefix_sums(sizes.values)
        section_ids, is_crossing = _allocate_tokens(starts, ends, bounds, rule)
        section_counts = to_struct_array(
            name=names,
            start=bounds[:-1] - text_bounds[sizes.owners()],
            n_chars=sizes.values,
            n_tokens=np.bincount(section_ids, minlength=len(names)),
        )
        n_crossing = token_ids.reduce(np.add, is_crossing, np.int64)
        return (
            np.diff(text_bounds),
            token_ids.lengths(),
            n_crossing,
            sizes.as_lists(section_counts),
        )

    sections = line_sections(F.col("text")) if sections is None else sections
    docs_with_sections = docs.select("doc_id", "text", sections.alias("sections"))
    return map_slices(
        docs_with_sections, count_batch_tokens, _COUNTS_SCHEMA, ["doc_id"], SLICE_BYTES
    )


def _fit_sections_to_text(
    sections: pa.ListArray, text_sizes: np.ndarray
) -> tuple[pa.Array, Ragged]:
    """Return section names and sizes, adjusted to cover each text exactly."""
    flat_sections = pa.RecordBatch.from_struct_array(sections.flatten())
    requested_sizes = Ragged.of_lengths(
        flat_sections["n_chars"].fill_null(0).to_numpy().clip(0),
        sections.value_lengths().fill_null(0).to_numpy(),
    )
    bounds = prefix_sums(requested_sizes.values)
    rows = requested_sizes.owners()
    max_sizes = text_sizes[rows] - (bounds[:-1] - bounds[requested_sizes.offsets[rows]])
    remainders = text_sizes - np.diff(bounds[requested_sizes.offsets])
    insert_at = requested_sizes.offsets[1:][remainders > 0]
    sizes = np.insert(
        max_sizes.clip(0, requested_sizes.values), insert_at, remainders[remainders > 0]
    )
    name_indices = np.insert(np.arange(len(rows)), insert_at, -1)
    names = flat_sections["name"].take(pa.array(name_indices, mask=name_indices < 0))
    return names, Ragged.of_lengths(sizes, requested_sizes.lengths() + (remainders > 0))


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and whether the token crosses a section boundary."""
    char_to_section = np.arange(len(bounds) - 1, dtype=np.int32).repeat(np.diff(bounds))
    first = char_to_section.take(starts)
    last = char_to_section.take(ends - 1)
    is_crossing = first != last
    if rule != "majority":
        return (first if rule == "first" else last), is_crossing

    crossing = np.flatnonzero(is_crossing)
    candidates = build_ranges(first[crossing], last[crossing] - first[crossing] + 1)
    token = crossing[candidates.owners()]
    section = candidates.values
    overlap = np.minimum(ends[token], bounds[section + 1]) - np.maximum(
        starts[token], bounds[section]
    )
    first[crossing] = section[np.lexsort((-overlap, token))[candidates.offsets[:-1]]]
    return first, is_crossing


register_pickle_by_value(__name__)
