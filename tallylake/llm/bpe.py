"""Byte-level BPE encoding and decoding using forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be
split between them without changing its encoding. Together with the pre-tokenizer's boundaries, this
yields short fragments, most of them duplicates. Each distinct fragment in a batch is encoded once,
independently, and the results are concatenated. No shuffle is required.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import Ragged, to_utf8_bytes
from tallylake.llm.batches import map_slices, iter_slices
from tallylake.llm.pretokenize import CharacterClassifier, find_pretoken_boundaries

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Use larger slices than the default, as the fraction of duplicate fragments grows with slice size.
SLICE_BYTES = 2 << 20

_NO_MERGE = np.iinfo(np.int32).max


def _build_byte_decoder() -> dict[str, int]:
    """Map each character used in a vocabulary file to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(unprintable)
    }


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "ignore_merges")),
        *map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t[flag]
            for t in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (model["type"], pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported)


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a Hugging Face ``tokenizers`` JSON file.

    The default file is in the ``TOKENIZER_DIR`` directory. It is read once on the driver; tasks
    receive its lookup tables, which take about a megabyte.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        alphabet = _build_byte_decoder()
        base_tokens = {i: bytes(map(alphabet.get, token)) for token, i in ids.items()}
        self._special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_token = base_tokens | {i: token for token, i in self._special.items()}
        self._tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ids[c] for c in sorted(alphabet, key=alphabet.get)], np.int32
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._merge_ranks = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int32
        )
        self._byte_pair_ranks = self._ranks(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )

        vocab_bytes = to_utf8_bytes(self._tokens)
        self.token_bytes = vocab_bytes.lengths().astype(np.int32)
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            _byte_pairs(vocab_bytes.values)[~vocab_bytes.edges()[1:-1]]
        ] = False
        self._kinds = CharacterClassifier()

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that do not occur in any token."""
        return self._never_joined.take(_byte_pairs(data))

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as token ids."""
        boundaries = texts.edges()
        special_spans = self._special_spans(texts)
        boundaries[np.array(special_spans, int).ravel()] = True
        split_mask = find_pretoken_boundaries(texts.values, boundaries, self._kinds)
        split_mask[1:-1] |= self.forced_cuts(texts.values)
        for start, end in special_spans:
            split_mask[start + 1 : end] = False

        fragments = Ragged(texts.values, np.flatnonzero(split_mask))
        dict_array = fragments.as_binaries().dictionary_encode()
        ids = (
            self._encode_fragments(dict_array.dictionary)
            .as_lists()
            .take(dict_array.indices)
        )
        text_offsets = ids.offsets.to_numpy()[
            np.searchsorted(fragments.offsets, texts.offsets)
        ]
        return Ragged(ids.values.to_numpy(), text_offsets.astype(np.int64))

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        is_unknown = (ids.values < 0) | (ids.values >= len(self._tokens))
        tokens = to_utf8_bytes(self._tokens.take(pa.array(ids.values, mask=is_unknown)))
        texts = Ragged(tokens.values, tokens.offsets[ids.offsets]).as_binaries()
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _special_spans(self, texts: Ragged) -> list[tuple[int, int]]:
        data = texts.values.tobytes()
        present = sorted(
            (token for token in self._special if token in data), key=len, reverse=True
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        spans = map(texts.span, range(len(texts)))
        return [
            m.span()
            for span in spans
            for m in pattern.finditer(data, span.start, span.stop)
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._merge_ranks.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    def _encode_fragments(self, distinct_fragments: pa.Array) -> Ragged:
        fragments = to_utf8_bytes(distinct_fragments)
        ids = self._byte_ids.take(fragments.values)
        ranks = np.full(len(ids), _NO_MERGE, np.int32)
        ranks[:-1] = self._byte_pair_ranks.take(_byte_pairs(fragments.values))
        ranks[fragments.offsets[1:] - 1] = _NO_MERGE
        is_token_start = self._merge(ids, ranks, fragments.lengths())
        for token, token_id in self._special.items():
            if (row := distinct_fragments.index(token).as_py()) >= 0:
                span = fragments.span(row)
                is_token_start[span] = False
                is_token_start[span.start], ids[span.start] = True, token_id
        return Ragged.of_lengths(
            ids[is_token_start], fragments.reduce(np.add, is_token_start, np.int64)
        )

    def _merge(
        self, ids: np.ndarray, ranks: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to all fragments at once and return a mask of token start bytes.

        ``ids`` is updated in place, with each token's id stored at its first byte. ``ranks`` holds
        the rank of merging each token with the next. In each pass, every fragment applies its
        lowest-ranked merge at all non-overlapping occurrences.
        """
        is_token_start = np.ones(len(ids), bool)
        positions = np.arange(len(ids), dtype=np.int32)
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_MERGE
            is_active = can_merge.repeat(sizes)
            merge_idx = _drop_overlapping_positions(
                np.flatnonzero((ranks == min_ranks.repeat(sizes)) & is_active)
            )
            ids[positions[merge_idx]] = self._merged_ids[ranks[merge_idx]]
            is_token_start[positions[merge_idx + 1]] = is_active[merge_idx + 1] = False

            is_boundary = np.zeros(len(positions) + 1, bool)
            is_boundary[starts] = is_boundary[-1] = True
            ranks[merge_idx] = _NO_MERGE
            with_next = merge_idx[~is_boundary[merge_idx + 2]]
            with_prev = merge_idx[~is_boundary[merge_idx]]
            ranks[with_next] = self._ranks(
                ids[positions[with_next]], ids[positions[with_next + 2]]
            )
            ranks[with_prev - 1] = self._ranks(
                ids[positions[with_prev - 1]], ids[positions[with_prev]]
            )

            sizes = np.add.reduceat(is_active, starts, dtype=np.int64)[can_merge]
            remaining = np.flatnonzero(is_active)
            positions = positions.take(remaining)
            ranks = ranks.take(remaining)
        return is_token_start


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of consecutive positions, starting with the first."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) & 1 == 0
    ]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's ``doc_id`` and ``token_ids``, matching the ``tokenizers`` library.

    No special tokens are added, but any that appear literally in the text are encoded as their ids.
    Null or empty text produces no ids.
    """

    def kernel(batch: pa.RecordBatch):
        return [vocabulary.encode(to_utf8_bytes(batch["text"])).as_lists()]

    texts = docs.select("doc_id", "text")
    return map_slices(texts, kernel, "token_ids array<int>", ["doc_id"], SLICE_BYTES)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``text`` decoded from ``token_ids``, skipping nulls and unknown ids."""

    def decode_slice(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids = chunk["token_ids"].flatten().fill_null(-1).to_numpy()
        rows = Ragged.of_lengths(
            ids, chunk["token_ids"].value_lengths().fill_null(0).to_numpy()
        )
        texts = pa.array(vocabulary.decode(rows), pa.string())
        return pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                decode_slice,
                iter_slices(batch, batch["token_ids"].value_lengths(), SLICE_BYTES),
            )

    token_ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "token_ids")
    return token_ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning the ``encode`` output plus the ``decoded`` text."""

    def kernel(batch: pa.RecordBatch):
        ids = vocabulary.encode(to_utf8_bytes(batch["text"]))
        return ids.as_lists(), vocabulary.decode(ids)

    texts = docs.select("doc_id", "text")
    result_ddl = "token_ids array<int>, decoded string"
    return map_slices(texts, kernel, result_ddl, ["doc_id"], SLICE_BYTES)


register_pickle_by_value(__name__)
