"""Score document quality with hierarchical empirical Bayes.

A classifier provides a log-likelihood ratio for each text. The rate of high-quality documents under
a path is modelled as beta-distributed around its host's rate, and each host's rate around the corpus
rate, with prior strengths estimated from all documents. Sites with many documents stay close to
their observed rate, while sparse sites are shrunk towards their parent's. A document's posterior
combines its likelihood ratio with the leave-one-out rate of its path as the prior.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import (
    Ragged,
    matrix_to_list_array,
    sliding_hash,
    to_utf8_bytes,
    window_starts,
    find_word_bounds,
    hash_words,
)
from tallylake.llm.batches import map_slices
from tallylake.llm.logistic import (
    MAX_TRAINING_ROWS,
    resolve_binary_labels,
    fit_logistic,
    sample_labelled_rows,
    logit,
    sigmoid,
)
from tallylake.operators.hot_keys import skew_join
from tallylake.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

# Bounds on prior strength, in pseudo-counts. The upper bound means no between-site variance.
_LEAST_STRENGTH, _GREATEST_STRENGTH = 1.0, 1e9
_MIN_RATIO = 1e-6
_SHORT_WORD_BYTES = 3
_NUM_FEATURES = 11


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = DEFAULT_THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each document's ``doc_id``, posterior quality ``score`` and ``keep`` flag.

    The result also includes the classifier's ``text_score``, the ``host`` and ``path``, and their
    quality rates ``host_prior`` and ``path_prior``. A null host or path forms its own group. The
    classifier is trained on the ``quality`` label of up to ``max_training_rows`` documents; site
    statistics use all documents. Null or blank text scores 0. Without labels, all other documents
    get a ``text_score`` of 0.5.
    """
    docs_with_site = docs.select(
        "doc_id", "text", host.alias("host"), path.alias("path")
    )
    feature_schema = "has_words boolean, features array<float>"
    features = materialize(
        map_slices(
            docs_with_site,
            _compute_text_features,
            feature_schema,
            ["doc_id", "host", "path"],
        )
    )
    sample = sample_labelled_rows(
        features.where("has_words"),
        resolve_binary_labels(labels, "quality"),
        max_training_rows,
    )
    model = fit_logistic(sample, _NUM_FEATURES, max_training_rows)

    log_odds = F.when(F.col("has_words"), model.log_odds(F.col("features"))).otherwise(
        -np.inf
    )
    scored_docs = features.select(
        "doc_id",
        "host",
        "path",
        sigmoid(log_odds).alias("text_score"),
        (log_odds - model.base_log_odds).alias("evidence"),
    )
    score = sigmoid(F.col("evidence") + logit(F.col("path_prior")))
    return with_site_priors(scored_docs).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("keep"),
        *("text_score", "host", "path", "host_prior", "path_prior"),
    )


def with_site_priors(scored_docs: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior mean of ``text_score`` for each row's host and path."""
    aggregates = F.count("*").alias("n"), F.sum("text_score").alias("good")
    sum_of_squares = F.sum(F.pow("text_score", 2)).alias("squares")
    path_stats = materialize(
        scored_docs.groupBy("host", "path").agg(*aggregates, sum_of_squares)
    )
    totals = [F.sum(name).alias(name) for name in ("n", "good", "squares")]
    host_stats = path_stats.groupBy("host").agg(*totals)
    corpus_stats = path_stats.agg(*totals).first()
    mean = corpus_stats.good / corpus_stats.n if corpus_stats.n else 0.5
    variance = (
        corpus_stats.squares / corpus_stats.n - mean**2 if corpus_stats.n else 0.0
    )

    parent_stats = host_stats.selectExpr("host", "n AS parent_n", "good AS parent_good")
    site_stats = materialize(
        skew_join(path_stats.drop("squares"), parent_stats, ["host"])
    )
    corpus_columns = {
        "parent_n": F.lit(corpus_stats.n or 1),
        "parent_good": F.lit(corpus_stats.good or 0.0),
    }
    host_strength = _estimate_prior_strength(
        host_stats.withColumns(corpus_columns), variance
    )
    path_strength = _estimate_prior_strength(site_stats, variance)

    def posterior_mean(prefix: str, prior: Column, strength: float) -> Column:
        score_sum = F.col(f"{prefix}good") - F.col("text_score")
        n = F.col(f"{prefix}n") - 1
        smoothed_mean = (score_sum + strength * prior) / (n + strength)
        return F.least(
            F.greatest(smoothed_mean, F.lit(_MIN_RATIO)), F.lit(1 - _MIN_RATIO)
        )

    host_prior = posterior_mean("parent_", F.lit(mean), host_strength)
    return skew_join(scored_docs, site_stats, ["host", "path"]).select(
        *scored_docs.columns,
        host_prior.alias("host_prior"),
        posterior_mean("", host_prior, path_strength).alias("path_prior"),
    )


def _estimate_prior_strength(site_stats: DataFrame, variance: float) -> float:
    """Estimate the strength of the parent prior, in pseudo-counts, by the method of moments.

    This is the ratio of within-site to between-site variance from a one-way ANOVA.
    """
    between_sum_of_squares, dof, weight = site_stats.selectExpr(
        "sum(n * pow(good / n - parent_good / parent_n, 2))",
        "sum(1 - n / parent_n)",
        "sum(n * (1 - n / parent_n))",
    ).first()
    if (
        not weight
        or weight - dof < 1
        or between_sum_of_squares <= dof * max(variance, 0)
    ):
        return _GREATEST_STRENGTH
    between_variance = (between_sum_of_squares - dof * variance) / (weight - dof)
    return min(
        max(variance / between_variance - 1, _LEAST_STRENGTH), _GREATEST_STRENGTH
    )


def _compute_text_features(part: pa.RecordBatch):
    """Compute a ``has_words`` flag and language-independent features for each text."""
    texts = to_utf8_bytes(part["text"])
    data, words, (starts, ends) = (
        texts.values,
        hash_words(texts),
        find_word_bounds(texts),
    )
    is_upper = data - ord("A") < 26
    is_digit = data - ord("0") < 10
    is_letter = is_upper | (data - ord("a") < 26) | (data >= 0x80)
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_symbol = ~(is_letter | is_digit | is_period_or_comma) & (data > ord(" "))
    byte_masks = (
        is_upper,
        is_digit,
        is_period_or_comma,
        is_symbol,
        data == ord("\n"),
        data == ord(" "),
    )
    ratios = [
        *(_masked_ratio(texts, mask) for mask in byte_masks),
        _masked_ratio(words, ends - starts.values <= _SHORT_WORD_BYTES),
        _repeated_ngram_ratio(words, 1),
        _repeated_ngram_ratio(words, 4),
    ]
    length_features = np.log1p(words.lengths()) / 2, 8 / np.sqrt(words.lengths() + 1)
    features = np.column_stack(
        [*(4 * np.sqrt(ratio) for ratio in ratios), *length_features]
    )
    return words.lengths() > 0, matrix_to_list_array(features.astype(np.float32))


def _masked_ratio(rows: Ragged, mask: np.ndarray) -> np.ndarray:
    return rows.reduce(np.add, mask, np.int32) / np.maximum(rows.lengths(), 1)


def _repeated_ngram_ratio(words: Ragged, ngram_size: int) -> np.ndarray:
    windows = window_starts(words, ngram_size)
    keys = sliding_hash(words.values, ngram_size)[
        windows.values
    ] + windows.owners().view(np.uint64)
    return _masked_ratio(windows, pd.Index(keys).duplicated())


register_pickle_by_value(__name__)
