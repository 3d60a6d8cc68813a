"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains enough of the template's distinct words. Words are ordered
by ascending corpus frequency, and the PPJoin filters (Xiao et al., 2008) prune pairs that cannot
match before verification:

- length filter: the block has too few template words;
- prefix filter: the block and template share none of their rarest words;
- positional filter: too few words remain after the shared word.

Only built-in Spark functions are used, and texts are read once and never shuffled.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sources.scratch import materialize

# Number of words between block starts. Blocks are two strides long, so any notice of up to one
# stride fits entirely in one block. The stride is increased if a template is longer.
STRIDE_WORDS = 32
# Limit on the total template length, because the template index is broadcast.
MAX_TEMPLATE_WORDS = 100_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice, matched by blocks with the fraction ``containment`` of its distinct words.

    A ``verbatim`` template also requires all of its words to appear consecutively.
    """

    label: str
    text: str
    containment: float = 0.8
    verbatim: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(
            _WORD_PATTERN,
            self.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        )

    @property
    def needed(self) -> int:
        threshold = 1 if self.verbatim else self.containment
        return math.ceil(round(threshold * len(set(self.words)), 9))


# Three stock phrases, followed by the opening words of the standard notices for common licenses.
LICENSE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by", verbatim=True),
    LicenseTemplate("gpl", "general public license", verbatim=True),
    LicenseTemplate("reserved", "all rights reserved", verbatim=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", containment=1),
    LicenseTemplate(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", containment=0.9
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted",
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution License",
        containment=0.85,
    ),
    LicenseTemplate("cc-by-nc", "licensed under CC BY-NC", containment=1),
    LicenseTemplate("cc-by-nd", "licensed under CC BY-ND", containment=1),
    LicenseTemplate("cc-by-sa", "licensed under CC BY-SA", containment=1),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", containment=1),
    LicenseTemplate("mit", "under the MIT License", containment=1),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        containment=0.9,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and the template ``matches`` in its blocks.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    match contains the block's ``start``, the template's ``label`` and index, the ``containment``
    score and, for verbatim templates, the start positions (``places``), each reported once. Word
    positions are zero-based. Null or empty text has no words and no matches.
    """
    lengths = [len(template.words) for template in templates]
    if (
        not templates
        or sum(lengths) > MAX_TEMPLATE_WORDS
        or min(t.needed for t in templates) < 1
    ):
        raise ValueError(
            f"templates need 1 to {MAX_TEMPLATE_WORDS} words, and each must need one"
        )
    stride = max(STRIDE_WORDS, *lengths)
    vocabulary = sorted({word for template in templates for word in template.words})

    masked_docs = materialize(_mask_non_template_words(docs, vocabulary))
    ranks = _rank_by_frequency(masked_docs, vocabulary)
    blocks = _explode_block_prefixes(
        masked_docs, ranks, stride, least_needed=min(t.needed for t in templates)
    )
    matches = _verify_candidates(
        _find_candidate_pairs(
            blocks, _build_prefix_index(docs.sparkSession, templates, ranks)
        ),
        stride,
    )
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    joined = masked_docs.select("row", "doc_id", "n_words").join(
        matches_by_row, "row", "left"
    )
    return joined.select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _mask_non_template_words(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Tokenize each document into ``words``, replacing out-of-vocabulary words with null."""
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    tokenized = docs.select(
        "doc_id",
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.transform("words", lambda word: F.when(word.isin(vocabulary), word)).alias(
            "words"
        ),
    )


def _rank_by_frequency(
    masked_docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    """Rank template words from rarest to most common. Collects one count per word to the driver."""
    words = masked_docs.select(F.explode("words").alias("word")).dropna()
    counts = dict(words.groupBy("word").count().collect())
    sorted_words = sorted(vocabulary, key=lambda word: counts.get(word, 0))
    return {word: rank for rank, word in enumerate(sorted_words)}


def _build_prefix_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ranks: Mapping[str, int]
) -> DataFrame:
    """Build an inverted index with one row per ``token`` in each template's prefix."""

    def build_template_struct(template_id: int, template: LicenseTemplate) -> Column:
        phrase = template.words if template.verbatim else None
        return F.struct(
            F.lit(template_id).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(template.needed).alias("needed"),
            F.lit(sorted({ranks[word] for word in template.words})).alias("wanted"),
            F.lit(phrase).cast("array<string>").alias("phrase"),
        )

    template_structs = F.array(*starmap(build_template_struct, enumerate(templates)))
    template_rows = spark.range(1, numPartitions=1).select(F.inline(template_structs))
    return template_rows.selectExpr(
        "*", "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS token"
    )


def _explode_block_prefixes(
    masked_docs: DataFrame, ranks: Mapping[str, int], stride: int, least_needed: int
) -> DataFrame:
    """Return one row per ``token`` in each block's prefix, with its ``position`` in the prefix."""
    blocks_expr = f"""transform(sequence(0, greatest(size(words) - 1, 0), {stride}),
                        start -> struct(start, slice(words, start + 1, {2 * stride}) AS words))"""
    # Spark map lookups are linear scans, so put the most frequent words first.
    rank_map = F.map_from_arrays(F.lit([*ranks][::-1]), F.lit([*ranks.values()][::-1]))
    distinct_words = F.array_except("words", F.array(F.lit(None).cast("string")))
    tokens = F.sort_array(F.transform(distinct_words, lambda word: rank_map[word]))
    blocks = masked_docs.select("row", F.inline(F.expr(blocks_expr))).withColumn(
        "tokens", tokens
    )
    prefix_expr = f"slice(tokens, 1, greatest(size(tokens) - {least_needed} + 1, 0))"
    return blocks.selectExpr("*", f"posexplode({prefix_expr}) AS (position, token)")


def _find_candidate_pairs(blocks: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return block-template pairs that pass all filters, once each at their rarest shared token."""
    return (
        blocks.join(F.broadcast(prefix_index), "token")
        .filter("size(tokens) >= needed AND size(tokens) - position >= needed")
        .withColumn("shared", F.array_intersect("tokens", "wanted"))
        .filter("array_min(shared) = token")
    )


def _verify_candidates(candidates: DataFrame, stride: int) -> DataFrame:
    """Verify each pair's overlap. A verbatim phrase must start in the first half of the block."""
    positions_expr = f"""filter(sequence(bigint(start), start + {stride - 1}),
                        place -> slice(words, int(place - start + 1), size(phrase)) = phrase)"""
    return (
        candidates.filter("size(shared) >= needed")
        .selectExpr(
            "*",
            f"{positions_expr} AS places",
            "size(shared) / size(wanted) AS containment",
        )
        .filter("phrase IS NULL OR size(places) > 0")
        .selectExpr(
            "row", "struct(start, label, template, containment, places) AS match"
        )
    )
