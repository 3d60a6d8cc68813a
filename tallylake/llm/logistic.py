"""Logistic regression on a bounded sample of labelled documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 200_000

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of log-odds. ``base_log_odds`` is the log-odds of the training labels."""

    intercept: float
    weights: tuple[float, ...]
    base_log_odds: float

    def log_odds(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.intercept))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    return F.ln(probability / (1 - probability))


def resolve_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``.

    Null labels and ids are ignored. Conflicting labels are resolved by majority vote, and tied
    documents are dropped.
    """
    grouped = labels.filter("doc_id IS NOT NULL").groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    )
    positive_rates = grouped.agg(
        F.avg((F.col(label_col) != 0).cast("int")).alias("share")
    ).filter("share != 0.5")
    return positive_rates.selectExpr("doc_id", "share > 0.5 AS label")


def sample_labelled_rows(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Join ``df`` to the labels of at most ``max_rows`` documents, sampled by ``doc_id`` hash."""
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return df.join(F.broadcast(sampled_labels), "doc_id")


def fit_logistic(
    examples: DataFrame, num_features: int, max_rows: int, l2_penalty: float = 0.3
) -> LogisticModel:
    """Fit an L2-regularized logistic regression of ``label`` on roughly unit-scale ``features``.

    At most ``max_rows`` examples are collected to the driver. One pseudo-example per class is added
    at the feature mean, so the model stays finite on a single class and predicts 0.5 with no data.
    """
    sample = examples.orderBy(F.xxhash64("doc_id"), "features").limit(max_rows)
    table = sample.select("features", "label").toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    feature_means = features.sum(axis=0, dtype=float) / max(len(features), 1)
    design = np.pad(features - feature_means, ((0, 2), (1, 0)))
    design[:, 0] = 1
    targets = np.append(table["label"].to_numpy(), [0.0, 1.0])
    ridge = np.diag([0, *[l2_penalty] * num_features])

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + weights @ ridge @ weights / 2
        )

    weights = np.zeros(num_features + 1)
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (design.T * probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (probs - targets) + ridge @ weights)
        if np.abs(step).max() < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    intercept = weights[0] - weights[1:] @ feature_means
    base_log_odds = np.log(targets.sum() / (1 - targets).sum())
    return LogisticModel(
        float(intercept), tuple(weights[1:].tolist()), float(base_log_odds)
    )
