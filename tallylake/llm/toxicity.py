"""Toxicity scoring with a pair of Kneser-Ney models, one toxic and one non-toxic.

The models use byte-level n-grams, so a rare word in any language is scored by the n-grams it shares
with known words. Each word gets a log-likelihood ratio between the two models. A document's score
is calibrated from these log ratios, normalized by document length.

The models are stored in a table that grows with the corpus. A small table is copied to every task
to avoid a shuffle. A larger one is joined to the distinct words instead, with the same result.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import (
    Ragged,
    sliding_uint64_view,
    to_lowercase_bytes,
    matrix_to_list_array,
    find_run_bounds,
    to_utf8_bytes,
)
from tallylake.llm.batches import make_unique_column_name, map_slices
from tallylake.llm.kneser_ney import estimate_class_probabilities
from tallylake.llm.logistic import (
    MAX_TRAINING_ROWS,
    LogisticModel,
    resolve_binary_labels,
    fit_logistic,
    sample_labelled_rows,
    sigmoid,
)
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.key_filter import bloom_filter_join, get_max_broadcast_rows
from tallylake.sources.scratch import materialize, materialize_with_metrics

NGRAM_ORDER = 7
DEFAULT_THRESHOLD = 0.7

# Calibration needs out-of-fold log ratios. Model f holds out fold f, so model _NUM_FOLDS is
# trained on all documents.
_NUM_FOLDS = 3
# Most words in a toxic text are non-toxic. Words up to this log ratio are treated as non-toxic.
_BASELINE_LOG_RATIO = 2.0
# Smoothing term added to the word count to limit the weight of a single word in a very short text.
_LENGTH_PRIOR = 16
_NUM_FEATURES = 4
_SLICE_BYTES = 2 << 20
# Words shorter than an MD5 digest are used as the join key directly, without hashing.
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class LogRatios:
    """A materialized ``table`` of ``log_ratio`` by ``model`` and ``gram``, with its row count."""

    table: DataFrame
    rows: int


@dataclass(frozen=True)
class ToxicityModel:
    """Per-n-gram log ratios of toxic to non-toxic probability, and their calibration model."""

    log_ratios: LogRatios
    calibration: LogisticModel


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_calibration_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit on the full text of all documents with a ``toxic`` label, then calibrate on a sample.

    Features come from the text only. The sample has at most ``max_calibration_rows`` rows. The
    models keep every n-gram on which the classes differ, with no size limit, and are valid only
    within the current scratch scope. Without labels, every text that contains letters scores 0.5.
    """
    labels, metrics = materialize_with_metrics(
        resolve_binary_labels(labels, "toxic"), rows=F.count("*")
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    labelled = bloom_filter_join(texts, labels, ["doc_id"], at_most=metrics["rows"])
    probabilities = estimate_class_probabilities(
        _count_ngrams(labelled.withColumn("fold", _assign_fold())), NGRAM_ORDER
    )
    table, metrics = materialize_with_metrics(
        probabilities.selectExpr(
            "model", "gram", "ln(p_positive / p_negative) AS log_ratio"
        ),
        rows=F.count("*"),
        complete=F.count_if(F.col("model") == _NUM_FOLDS),
    )
    full_ratios = LogRatios(table.where(table.model == _NUM_FOLDS), metrics["complete"])
    fold_ratios = LogRatios(
        table.where(table.model < _NUM_FOLDS), metrics["rows"] - full_ratios.rows
    )

    sample = sample_labelled_rows(texts, labels, max_calibration_rows)
    with_stats = _with_log_ratio_stats(
        sample, fold_ratios, _assign_fold(), "sums", ["doc_id", "label"]
    )
    examples = with_stats.withColumn("features", _build_features(with_stats.sums))
    return ToxicityModel(
        full_ratios, fit_logistic(examples, _NUM_FEATURES, max_calibration_rows)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``docs`` with a toxicity ``score`` column between 0 and 1.

    Texts without letters, including empty and null texts, are treated as non-toxic and score 0.
    """
    return _with_score(docs, model, "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged."""
    score_col = make_unique_column_name(docs, "score")
    return (
        _with_score(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _assign_fold() -> Column:
    """Assign folds by text hash, so that duplicate texts cannot leak across folds."""
    return F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int")


def _with_score(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    with_stats = _with_log_ratio_stats(
        docs, model.log_ratios, F.lit(_NUM_FOLDS), name, docs.columns
    )
    has_words = F.col(name)[0] > 0
    log_odds = model.calibration.log_odds(_build_features(F.col(name)))
    return with_stats.withColumn(
        name, F.when(has_words, sigmoid(log_odds)).otherwise(0.0)
    )


def _build_features(stats: Column) -> Column:
    """Build roughly unit-scale features: length, mean log ratio, mean excess and max log ratio."""
    n_words, total, excess, max_ratio = (stats[i] for i in range(_NUM_FEATURES))
    length = n_words + _LENGTH_PRIOR
    return F.array(
        F.log1p(n_words),
        F.asinh(20 * total / length),
        F.asinh(50 * excess / length),
        max_ratio / 4,
    )


def _tokenize_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return the word ids of each text and the vocabulary they index into.

    A word is a run of lowercased letters. All non-ASCII characters count as letters.
    """
    data = to_lowercase_bytes(texts)
    starts, ends = find_run_bounds(
        data, (data.values - ord("a") < 26) | (data.values >= 0x80)
    )
    words_and_gaps = Ragged(
        data.values, np.append(np.column_stack([starts.values, ends]), len(data.values))
    )
    encoded = (
        words_and_gaps.as_binaries().take(np.arange(len(ends)) * 2).dictionary_encode()
    )
    return Ragged(encoded.indices.to_numpy(), starts.offsets), encoded.dictionary


def _extract_ngrams(words: pa.Array) -> Ragged:
    """Return each word's zero-padded byte n-grams: one per byte, plus one for the end of word."""
    word_bytes = to_utf8_bytes(words)
    terminated = Ragged.of_lengths(
        np.insert(word_bytes.values, word_bytes.offsets[1:], 0),
        word_bytes.lengths() + 1,
    )
    prefix_lengths = np.arange(1, len(terminated.values) + 1) - terminated.offsets[
        :-1
    ].repeat(terminated.lengths())
    trailing_bytes = sliding_uint64_view(terminated.values[::-1])[::-1].view(np.int64)
    ngrams = trailing_bytes & (1 << 8 * np.minimum(prefix_lengths, NGRAM_ORDER)) - 1
    return Ragged(ngrams, terminated.offsets)


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count n-grams for each model, counting each distinct word once per document."""
    groups = [
        (fold, label)
        for fold in range(_NUM_FOLDS)
        for label in ("negative", "positive")
    ]
    count_cols = [f"{label}_{fold}" for fold, label in groups]

    def count_batch_ngrams(batch: pa.RecordBatch):
        words, vocabulary = _tokenize_words(batch["text"])
        ngrams = _extract_ngrams(vocabulary)
        rows, word_ids = np.divmod(
            pd.unique(words.owners() << 32 | words.values), 1 << 32
        )
        group_ids = (2 * batch["fold"].to_numpy() + np.asarray(batch["label"]))[rows]
        ngram_ids, unique_ngrams = pd.factorize(ngrams.values)
        word_counts = (
            np.bincount(word_ids[group_ids == i], minlength=len(ngrams))
            for i in range(len(groups))
        )
        ngram_counts = (
            np.bincount(ngram_ids, counts.repeat(ngrams.lengths()))
            for counts in word_counts
        )
        return unique_ngrams, *(counts.astype(np.int64) for counts in ngram_counts)

    def sum_training_folds(model: int, target_label: str):
        training_cols = (
            name
            for name, (fold, label) in zip(count_cols, groups)
            if fold != model and label == target_label
        )
        return sum(map(F.col, training_cols)).alias(target_label)

    schema = ", ".join(f"{name} bigint" for name in ("gram", *count_cols))
    partial_counts = map_slices(
        labelled, count_batch_ngrams, schema, slice_bytes=_SLICE_BYTES
    )
    totals = materialize(
        partial_counts.groupBy("gram").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    )
    model_counts = (
        F.struct(
            F.lit(model).alias("model"),
            sum_training_folds(model, "positive"),
            sum_training_folds(model, "negative"),
        )
        for model in range(_NUM_FOLDS + 1)
    )
    return totals.select("gram", F.inline(F.array(*model_counts))).where(
        "positive + negative > 0"
    )


def _with_log_ratio_stats(
    docs: DataFrame, ratios: LogRatios, model: Column, name: str, keep: list[str]
) -> DataFrame:
    """Return the ``keep`` columns plus an array ``name`` of statistics under each row's ``model``.

    The array holds the word count, the sum of the word log ratios, the sum of their excess over the
    baseline, and the maximum log ratio.
    """
    can_broadcast = ratios.rows <= get_max_broadcast_rows(docs)
    return (_aggregate_by_lookup if can_broadcast else _aggregate_by_join)(
        docs, ratios.table, model, name, keep
    )


def _aggregate_by_lookup(
    docs: DataFrame, ratios: DataFrame, model: Column, name: str, keep: list[str]
) -> DataFrame:
    by_model = ratios.toArrow().to_pandas().set_index("gram").groupby("model").log_ratio
    models = {model_id: log_ratios for model_id, log_ratios in by_model}
    model_col = make_unique_column_name(docs, "model")

    def compute_batch_stats(batch: pa.RecordBatch):
        words, vocabulary = _tokenize_words(batch["text"])
        ngrams = _extract_ngrams(vocabulary)
        stats = np.zeros((len(batch), _NUM_FEATURES))
        stats[:, 0] = words.lengths()
        for model_id, log_ratios in models.items():
            ngram_ratios = np.append(log_ratios, 0.0)[
                log_ratios.index.get_indexer(ngrams.values)
            ]
            word_ratios = ngrams.reduce(np.add, ngram_ratios, float).take(words.values)
            excess = np.maximum(word_ratios - _BASELINE_LOG_RATIO, 0)
            mask = batch[model_col].to_numpy() == model_id
            stats[mask, 1] = words.reduce(np.add, word_ratios, float)[mask]
            stats[mask, 2] = words.reduce(np.add, excess, float)[mask]
            stats[mask, 3] = words.reduce(np.maximum, word_ratios, float)[mask]
        return [matrix_to_list_array(stats)]

    schema = f"{name} array<double>"
    return map_slices(
        docs.withColumn(model_col, model),
        compute_batch_stats,
        schema,
        keep,
        _SLICE_BYTES,
    )


def _aggregate_by_join(
    docs: DataFrame, ratios: DataFrame, model: Column, name: str, keep: list[str]
) -> DataFrame:
    """Join each distinct word to the model once, and aggregate duplicate texts together."""

    def count_words(batch: pa.RecordBatch):
        words, vocabulary = _tokenize_words(batch["text"])
        pairs, counts = np.unique(
            words.owners() << 32 | words.values, return_counts=True
        )
        rows, word_ids = np.divmod(pairs, 1 << 32)
        keys = (batch[column].take(rows) for column in ("digest", "model"))
        return *keys, vocabulary.take(word_ids), counts, np.diff(rows, prepend=-1) > 0

    def extract_batch_ngrams(batch: pa.RecordBatch):
        return [_extract_ngrams(batch["text"]).as_lists()]

    digest = F.unhex(F.md5("text"))
    texts = docs.select(digest.alias("digest"), model.alias("model"), "text")
    schema = "digest binary, model int, text string, n bigint, is_first boolean"
    word_key = F.when(
        F.octet_length("text") < _DIGEST_BYTES, F.col("text").cast("binary")
    )
    word_counts = map_slices(texts, count_words, schema).withColumn(
        "word", word_key.otherwise(digest)
    )

    distinct_words = word_counts.select("model", "word", "text").distinct()
    word_ngrams = map_slices(
        distinct_words, extract_batch_ngrams, "grams array<bigint>", ["model", "word"]
    )
    ngrams = word_ngrams.selectExpr("model", "word", "explode(grams) AS gram")
    ngram_ratios = bloom_filter_join(ngrams, ratios, ["model", "gram"])
    word_ratios = ngram_ratios.groupBy("model", "word").agg(
        F.sum("log_ratio").alias("ratio")
    )
    scored_words = skew_join(word_counts, word_ratios, ["model", "word"], "left")

    n = F.col("n")
    ratio = F.coalesce("ratio", F.lit(0.0))
    excess = F.greatest(ratio - _BASELINE_LOG_RATIO, F.lit(0.0))
    sums_per_copy = (
        F.sum(term) / F.count_if("is_first") for term in (n, n * ratio, n * excess)
    )
    text_stats = scored_words.groupBy("digest").agg(
        F.array(*sums_per_copy, F.max(ratio)).alias("sums")
    )
    sanitized_row = F.struct("*").withField("text", F.make_valid_utf8("text"))
    keyed_docs = docs.drop(name).select(
        digest.alias("digest"), sanitized_row.alias("row")
    )
    with_stats = skew_join(keyed_docs, text_stats, ["digest"], "left").select(
        "row.*", F.coalesce("sums", F.lit([0.0] * _NUM_FEATURES)).alias(name)
    )
    return with_stats.drop(*{*with_stats.columns} - {*keep, name})


register_pickle_by_value(__name__)
