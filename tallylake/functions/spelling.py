"""Fuzzy name matching that ignores case, accents, punctuation, word order and single typos."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and their unaccented equivalents.
_ACCENTED_CHARS = "".join(
    c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED_CHARS = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED_CHARS)


def words(text: Column) -> Column:
    """Extract the runs of letters and digits from a text."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def fold_case(text: Column) -> Column:
    """Fold text to upper case for case-insensitive comparison."""
    return F.upper(F.lower(text))


def tokenize_normalized(text: Column) -> Column:
    """Split text into case-folded words, stripping accents from Latin letters."""
    normalized = F.regexp_replace(fold_case(text), "[̀-ͯ]", "")
    return words(F.translate(normalized, _ACCENTED_CHARS, _UNACCENTED_CHARS))


def hash_deletion_variants(name_words: Column, min_word_length: int = 4) -> Column:
    """Hash a name and each of its single-letter deletion variants, ignoring word order.

    Two names share a variant if they differ by one insertion, deletion, substitution or adjacent
    transposition. A name's hash is the sum of its word hashes, so each variant rehashes only one
    word. Only alphabetic words of at least ``min_word_length`` letters produce variants, because
    every character is significant in initials, numbers and codes.
    """

    def hash_word(word: Column) -> Column:
        return F.shiftright(F.xxhash64(word), 20)

    def get_hash_deltas(word: Column) -> Column:
        def get_deletion_delta(position: Column) -> Column:
            return hash_word(F.overlay(word, F.lit(""), position, 1)) - hash_word(word)

        return F.transform(F.sequence(F.lit(1), F.length(word)), get_deletion_delta)

    zero = F.lit(0).cast("bigint")
    eligible = F.filter(
        name_words, lambda word: word.rlike(rf"\A\p{{L}}{{{min_word_length},}}\z")
    )
    deltas = F.array_distinct(
        F.array_append(F.flatten(F.transform(eligible, get_hash_deltas)), zero)
    )
    return F.aggregate(
        name_words,
        zero,
        lambda acc, word: acc + hash_word(word),
        lambda name_hash: F.transform(deltas, lambda delta: name_hash + delta),
    )
