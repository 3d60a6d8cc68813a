"""Extract the main text of web pages using per-host suffix arrays.

The token streams of a host's pages are concatenated and their suffixes sorted, which groups the
substrings repeated across pages. Blocks covered by these substrings are removed as boilerplate,
leaving the unique text. Repetition alone would also remove a stock sentence inside an article, or
an article published twice, so the layout *slot* with the most distinct text is kept as the article
body. Boilerplate that repetition cannot detect, such as user comments or the menu of a single-page
host, is handled by the markup heuristics in ``html_blocks``.

Large hosts are partitioned into shards, each with its own suffix array. The result is independent
of the partitioning: a substring on a given fraction of the host's pages reaches that fraction in at
least one shard (the SON algorithm; Savasere, Omiecinski and Navathe, 1995). Each shard therefore
generates candidate substrings, which are then counted across all shards.

A *passage* (a long substring or most of a block) has no minimum page fraction, so boilerplate is
also removed from small site sections. Passage counts are summed across shards. Identical long
substrings share an *anchor* (a minimizer: the minimum hash of their sub-windows), so only those
with a repeated anchor need to be counted. The counts are packed for the shuffle (``shard_counts``).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import (
    Ragged,
    mix64,
    build_ranges,
    prefix_sums,
    sliding_hash,
    sliding_minimum,
    window_starts,
    hash_words,
)
from tallylake.llm.batches import map_slices
from tallylake.llm.html_blocks import read_blocks
from tallylake.llm.shard_counts import (
    PACKED_SCHEMA,
    ShardCounts,
    aggregate_shard_counts,
    count_distinct_pages,
)
from tallylake.llm.sites import extract_host
from tallylake.operators.hot_keys import skew_join
from tallylake.sources.scratch import materialize

_NEAR_TOTAL_RATIO = 0.9

# Each page's text is stored as one compressed blob, one line per block, halving the shuffle size.
_BLOCKS_SCHEMA = """
    lines binary,
    blocks array<struct<
        slot bigint, container int, is_candidate boolean, is_headline boolean, is_marked boolean>>
"""


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for detecting text repeated across a host's pages.

    A substring is repeated if it has at least ``least_tokens`` tokens and appears on at least
    ``least_pages`` pages that make up at least ``least_page_share`` of the host. Five tokens
    correspond to a one-word block plus the adjacent boundary tokens of its neighbours. A block is
    boilerplate if repeated substrings cover at least the fraction ``least_cover`` of its tokens.
    Each task holds the text of about ``shard_pages`` pages, which should be several times
    ``1 / least_page_share``.

    Only the ``least_pages`` threshold applies to substrings of ``long_tokens`` tokens, whole
    blocks, and prefixes or suffixes covering the fraction ``least_cover`` of a block.
    """

    least_tokens: int = 5
    least_pages: int = 2
    least_page_share: float = 0.02
    least_cover: float = 0.6
    shard_pages: int = 256
    long_tokens: int = 20


def extract_main_text(
    pages: DataFrame, boilerplate: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    The text contains the retained blocks in page order, one per line, and is empty if there are
    none (e.g. for null HTML). ``n_blocks`` counts all visible blocks and ``n_repeated`` those removed
    as repeated. Duplicate rows count as separate pages, and pages without a URL share one host.
    """
    host = F.xxhash64(extract_host(F.col("url"))).alias("host")
    pages_with_host = pages.select("page_id", "url", host, F.col("html").alias("text"))
    n_shards = F.ceil(F.count("*") / boilerplate.shard_pages).alias("shards")
    host_stats = materialize(
        pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"), n_shards)
    )

    parsed = map_slices(
        pages_with_host, _parse_pages, _BLOCKS_SCHEMA, ["page_id", "url", "host"]
    )
    # All passes below reuse this shuffle.
    by_shard = (
        skew_join(
            parsed, host_stats.where("shards > 1").drop("host_pages"), ["host"], "left"
        )
        .withColumn(
            "shard", F.expr("pmod(xxhash64(page_id, url, lines), nvl(shards, 1))")
        )
        .groupBy("host", "shard")
    )

    def replicate_to_shards(substrings: DataFrame) -> DataFrame:
        return substrings.selectExpr(
            "* EXCEPT (shards, host_pages)", "explode(sequence(0, shards - 1)) AS shard"
        )

    def cogroup_with_pages(substrings: DataFrame):
        return by_shard.cogroup(substrings.groupBy("host", "shard"))

    def propose_candidates(table: pa.Table) -> pa.Table:
        return _propose_candidates(boilerplate, table)

    def count_anchors(table: pa.Table) -> pa.Table:
        return _count_anchors(boilerplate, table)

    proposed = by_shard.applyInArrow(
        propose_candidates, "host bigint, name bigint"
    ).distinct()
    shard_counts = cogroup_with_pages(
        replicate_to_shards(skew_join(proposed, host_stats, ["host"]))
    ).applyInArrow(
        partial(_count_candidate_pages, boilerplate),
        "host bigint, name bigint, pages bigint",
    )
    totals = shard_counts.groupBy("host", "name").agg(F.sum("pages").alias("pages"))
    repeated = skew_join(totals, host_stats, ["host"]).where(
        (F.col("pages") >= boilerplate.least_pages)
        & (F.col("pages") / F.col("host_pages") >= boilerplate.least_page_share)
    )
    anchors = aggregate_shard_counts(
        by_shard.applyInArrow(count_anchors, PACKED_SCHEMA), "anchors"
    )
    passages = cogroup_with_pages(anchors).applyInArrow(
        partial(_count_passages, boilerplate), PACKED_SCHEMA
    )
    repeated = (
        replicate_to_shards(repeated)
        .unionByName(anchors, allowMissingColumns=True)
        .unionByName(
            aggregate_shard_counts(passages, "passages"), allowMissingColumns=True
        )
    )
    id_schema = parsed.select("page_id", "url").schema.toDDL()
    output_schema = f"{id_schema}, text string, n_blocks bigint, n_repeated bigint"
    return cogroup_with_pages(repeated).applyInArrow(
        partial(_extract_shard_text, boilerplate), output_schema
    )


def _parse_pages(part: pa.RecordBatch) -> tuple[list, list]:
    pages = list(map(read_blocks, part["text"].fill_null("").to_pylist()))
    compress = zstandard.ZstdCompressor().compress
    lines = [
        compress("".join(f"{block.text}\n" for block in page).encode())
        for page in pages
    ]
    return lines, [[block[1:] for block in page] for page in pages]


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and ranks, sorted on the first ``depth`` tokens by prefix doubling.

    Two suffixes share a rank if and only if their longest common prefix is at least ``depth``.
    """
    keys, sorted_depth = tokens, 1
    while True:
        order = np.argsort(keys)
        ranks = np.ones(len(keys), np.int64)
        ranks[order[1:]] += np.cumsum(keys[order[1:]] != keys[order[:-1]])
        if sorted_depth >= depth:
            return order, ranks
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks << 32
        sorted_depth = sorted_depth + step
        keys[:-step] |= ranks[step:]


def count_substring_pages(
    streams: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the page count of each distinct ``length``-token substring."""
    order, ranks = build_suffix_array(streams.values, length)
    is_valid_start = np.zeros(len(order), bool)
    is_valid_start[window_starts(streams, length).values] = True
    suffixes = order[is_valid_start[order]]
    starts = suffixes[np.diff(ranks[suffixes], prepend=0) > 0]
    return (
        starts,
        count_distinct_pages(ranks[suffixes], streams.owners()[suffixes])[
            ranks[starts]
        ],
    )


class _Shard:
    """A shard's pages as one token stream, with each block's words delimited by two slot tokens."""

    def __init__(self, table: pa.Table, length: int) -> None:
        block_lists = table["blocks"].combine_chunks()
        self._length = length
        # A shard may be empty.
        first_row = next(
            iter(table.select(["host", "shard", "shards"])[:1].to_pylist()), {}
        )
        self.key = first_row.get("host"), first_row.get("shard")
        self.host_shards = first_row.get("shards") or 1
        self.fields = pa.RecordBatch.from_struct_array(block_lists.flatten())
        decompress = zstandard.ZstdDecompressor().decompress
        data = np.frombuffer(
            b"".join(map(decompress, table["lines"].to_pylist())), np.uint8
        )
        self.lines = Ragged(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))
        slots = self.fields["slot"].to_numpy()
        words = hash_words(self.lines)
        block_bounds = np.column_stack([words.offsets[:-1], words.offsets[1:]]).ravel()
        tokens = np.insert(
            words.values, block_bounds, mix64(slots.view(np.uint64) + 1).repeat(2)
        )
        self.pages = Ragged.of_lengths(slots, block_lists.value_lengths().to_numpy())
        self.blocks = Ragged.of_lengths(tokens, words.lengths() + 2)
        self.streams = Ragged(tokens, self.blocks.offsets[self.pages.offsets])

    def names(self, starts: np.ndarray) -> np.ndarray:
        """Hash the substrings at ``starts``. Hashes are consistent across shards."""
        return sliding_hash(self.streams.values, self._length)[starts].view(np.int64)

    def find(self, substrings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each hash match and its row index in ``substrings``."""
        starts = window_starts(self.streams, self._length).values
        indices = pd.Index(substrings["name"].to_numpy()).get_indexer(
            self.names(starts)
        )
        return starts[indices >= 0], indices[indices >= 0]

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor of each ``length``-token substring.

        A 32-bit hash is enough, since a collision only causes a few extra substrings to be counted.
        """
        starts = window_starts(self.streams, length).values
        window_size = (length + 1) // 2
        min_hashes = sliding_minimum(
            sliding_hash(self.streams.values, window_size), length - window_size + 1
        )
        return starts, min_hashes[starts].astype(np.uint32).astype(np.int64)

    def long_names(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix64(sliding_hash(self.streams.values, length)[starts]).view(np.int64)

    def block_passages(
        self, fraction: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and hash of each block and of its first and last ``fraction``.

        Blocks shorter than the substring length are padded with their neighbours' boundary tokens.
        """
        page_indices = self.pages.owners()
        is_short = self.blocks.lengths() < self._length
        block_starts = np.maximum(
            self.blocks.offsets[:-1] - is_short, self.streams.offsets[page_indices]
        )
        ends = np.minimum(
            self.blocks.offsets[1:] + is_short, self.streams.offsets[page_indices + 1]
        )
        is_long_enough = ends - block_starts >= self._length
        block_starts = block_starts[is_long_enough]
        ends = ends[is_long_enough]
        block_lens = ends - block_starts
        affix_lens = np.clip(
            np.ceil(fraction * block_lens).astype(np.int64), self._length, block_lens
        )
        starts = np.r_[block_starts, block_starts, ends - affix_lens]
        lengths = np.r_[block_lens, affix_lens, affix_lens]
        cumulative_hashes = prefix_sums(
            sliding_hash(self.streams.values, self._length), np.uint64
        )
        hash_sums = (
            cumulative_hashes[starts + lengths - self._length + 1]
            - cumulative_hashes[starts]
        )
        return starts, lengths, mix64(hash_sums).view(np.int64)

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and slot hash of each block."""
        starts = self.blocks.offsets[:-1]
        return starts, mix64(self.streams.values[starts]).view(np.int64)


def _build_host_table(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {"host": table["host"].to_numpy()[:1].repeat(len(columns["name"]))} | columns
    )


def _propose_candidates(boilerplate: BoilerplateConfig, table: pa.Table) -> pa.Table:
    shard = _Shard(table, boilerplate.least_tokens)
    starts, page_counts = count_substring_pages(shard.streams, boilerplate.least_tokens)
    min_pages = 1 if table["shards"][0].is_valid else boilerplate.least_pages
    is_frequent = (page_counts >= min_pages) & (
        page_counts / len(table) >= boilerplate.least_page_share
    )
    return _build_host_table(table, name=shard.names(starts[is_frequent]))


def _count_candidate_pages(
    boilerplate: BoilerplateConfig, table: pa.Table, proposed: pa.Table
) -> pa.Table:
    shard = _Shard(table, boilerplate.least_tokens)
    starts, candidate_indices = shard.find(proposed)
    page_counts = count_distinct_pages(
        candidate_indices, shard.streams.owners()[starts]
    )
    matched = np.flatnonzero(page_counts)
    return _build_host_table(
        table, name=proposed["name"].to_numpy()[matched], pages=page_counts[matched]
    )


def _compute_anchor_counts(
    shard: _Shard, starts: np.ndarray, anchors: np.ndarray
) -> ShardCounts:
    page_indices = shard.streams.owners()[starts]
    is_run_start = np.diff(page_indices << 32 | anchors, prepend=-1) != 0
    return ShardCounts.of(
        anchors[is_run_start], page_indices[is_run_start], shard.host_shards
    )


def _compute_passage_counts(
    boilerplate: BoilerplateConfig, shard: _Shard, totals: pa.Table
) -> ShardCounts:
    """Count pages for slots, block passages, and long substrings with a repeated anchor."""
    length = boilerplate.long_tokens
    starts, anchors = shard.anchors(length)
    anchor_counts = _compute_anchor_counts(shard, starts, anchors)
    repeated = anchor_counts.names[
        anchor_counts.in_host(totals["anchors"]) >= boilerplate.least_pages
    ]
    starts = starts[pd.Index(repeated).get_indexer(anchors) >= 0]
    passage_starts, _, passage_hashes = shard.block_passages(boilerplate.least_cover)
    occurrences = (
        (starts, shard.long_names(starts, length)),
        (passage_starts, passage_hashes),
        shard.slots(),
    )
    starts, hashes = map(np.concatenate, zip(*occurrences))
    return ShardCounts.of(hashes, shard.streams.owners()[starts], shard.host_shards)


def _count_anchors(boilerplate: BoilerplateConfig, table: pa.Table) -> pa.Table:
    shard = _Shard(table, boilerplate.least_tokens)
    return _compute_anchor_counts(
        shard, *shard.anchors(boilerplate.long_tokens)
    ).packed(*shard.key)


def _count_passages(
    boilerplate: BoilerplateConfig, table: pa.Table, totals: pa.Table
) -> pa.Table:
    shard = _Shard(table, boilerplate.least_tokens)
    return _compute_passage_counts(boilerplate, shard, totals.sort_by("bucket")).packed(
        *shard.key
    )


def _find_repeats(
    boilerplate: BoilerplateConfig, shard: _Shard, totals: pa.Table
) -> tuple[pd.Index, np.ndarray]:
    """Return the hashes of repeated substrings and passages with their host-wide page counts."""
    short_substrings = totals.select(["name", "pages"]).drop_null()
    passages = _compute_passage_counts(boilerplate, shard, totals)
    page_counts = passages.in_host(totals["passages"])
    is_repeated = page_counts >= boilerplate.least_pages
    hashes = np.r_[short_substrings["name"].to_numpy(), passages.names[is_repeated]]
    return (
        pd.Index(hashes),
        np.r_[short_substrings["pages"].to_numpy(), page_counts[is_repeated]],
    )


def _extract_shard_text(
    boilerplate: BoilerplateConfig, table: pa.Table, totals: pa.Table
) -> pa.Table:
    shard = _Shard(table, boilerplate.least_tokens)
    repeated_hashes, repeat_counts = _find_repeats(
        boilerplate, shard, totals.sort_by("bucket")
    )

    def get_page_counts(hashes: np.ndarray) -> np.ndarray:
        return np.append(repeat_counts, 1)[repeated_hashes.get_indexer(hashes)]

    def compute_token_weights(length: int, hash_fn) -> np.ndarray:
        starts = window_starts(shard.streams, length).values
        weights_by_end = np.ones(len(shard.streams.values) + length - 1)
        weights_by_end[starts + length - 1] = 1 / get_page_counts(hash_fn(starts))
        return sliding_minimum(weights_by_end, length)

    # A token has weight 1 / n if it is covered by a substring repeated on n pages.
    long_tokens = boilerplate.long_tokens
    weights = np.minimum(
        compute_token_weights(boilerplate.least_tokens, shard.names),
        compute_token_weights(
            long_tokens, partial(shard.long_names, length=long_tokens)
        ),
    )
    starts, lengths, hashes = shard.block_passages(boilerplate.least_cover)
    page_counts = get_page_counts(hashes)
    positions = build_ranges(starts, lengths * (page_counts > 1))
    np.minimum.at(
        weights, positions.values, (1 / page_counts).repeat(positions.lengths())
    )
    _, slots = shard.slots()

    def is_covered(page_threshold: float | np.ndarray) -> np.ndarray:
        covered_tokens = shard.blocks.reduce(
            np.add, weights < 1 / page_threshold, np.int64
        )
        return covered_tokens >= boilerplate.least_cover * shard.blocks.lengths()

    slot_page_counts = np.maximum(get_page_counts(slots), 2).repeat(
        shard.blocks.lengths()
    )
    blocks = shard.fields.to_pandas().assign(
        line=shard.lines.as_binaries().to_pylist(),
        tokens=shard.blocks.lengths(),
        worth=shard.blocks.reduce(np.add, weights, float),
        is_repeated=is_covered(1),
        is_everywhere=is_covered(_NEAR_TOTAL_RATIO * slot_page_counts),
    )
    blocks = np.asarray(blocks.to_records(index=False))
    texts = []
    n_repeated = np.zeros(len(table), np.int64)
    for row in range(len(table)):
        page_blocks = blocks[shard.pages.span(row)]
        article_blocks = _select_article_blocks(
            page_blocks[page_blocks["is_candidate"]]
        )
        texts.append(b"".join(article_blocks["line"])[:-1].decode())
        n_repeated[row] = (
            page_blocks["is_repeated"].sum() - article_blocks["is_repeated"].sum()
        )
    extracted_cols = {
        "text": pa.array(texts, pa.string()),
        "n_blocks": shard.pages.lengths(),
    }
    id_cols = {name: table[name] for name in ("page_id", "url")}
    return pa.table(id_cols | extracted_cols | {"n_repeated": n_repeated})


def _select_article_blocks(candidates: np.ndarray) -> np.ndarray:
    """Select the article's body, headline and other unique blocks from a page's candidates.

    If the body is itself a duplicate, blocks repeated no more often than the body count as unique.
    On pages without article markup, the body's slot may also contain boilerplate: containers with
    no unique blocks, and blocks found on nearly all pages with that slot. On these pages the
    article spans from the headline to the end of the body.
    """
    if not len(candidates):
        return candidates
    _, slots = np.unique(candidates["slot"], return_inverse=True)
    is_body = slots == np.bincount(slots, candidates["worth"]).argmax()
    mean_weight = np.round(candidates["worth"] / candidates["tokens"], 9)
    is_unique = ~candidates["is_repeated"] | (mean_weight >= mean_weight[is_body].max())
    container_has_unique = (
        np.bincount(candidates["container"], is_unique)[candidates["container"]] > 0
    )
    is_stock_phrase = container_has_unique & ~candidates["is_everywhere"]
    is_selected = is_body & (candidates["is_marked"] | is_unique | is_stock_phrase)

    first, last = np.flatnonzero(is_selected)[[0, -1]]
    first = max(np.flatnonzero(candidates["is_headline"][: first + 1]), default=first)
    is_in_article = candidates["is_marked"].copy()
    is_selected[first] = is_in_article[first:last] = True
    return candidates[is_selected | is_in_article & is_unique]


register_pickle_by_value(__name__)
