"""Two small models, each fitted by aggregation: run durations and the accounts of bookings."""

from datetime import date, datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import as_date, seconds_between
from tallylake.functions.spelling import fold_case, words
from tallylake.operators.bookkeeping import get_account_numbers
from tallylake.operators.history_views import get_current_rows, filter_with_entity_id
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.keys import RUN_KEY
from tallylake.sources.scratch import materialize


def predict_least_squares(
    training: DataFrame, features: list[str], target: str
) -> Column:
    """The prediction of a linear least-squares fit with intercept; null without training rows.

    One aggregation yields the means and covariances, and only these few numbers are collected.
    Constant or collinear features are fine: the fit with the least coefficients is taken.
    """
    columns = [*features, target]
    moments = training.agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a in features for b in columns)).alias(
            "covariances"
        ),
    ).first()
    if not moments.rows:
        return F.lit(None).cast("double")
    covariances = np.reshape(moments.covariances, (len(features), len(columns)))
    scale = np.sqrt(np.diag(covariances))
    scale[scale == 0] = 1
    correlations = covariances[:, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlations, covariances[:, -1] / scale, rcond=1e-12)[0]
        / scale
    )
    terms = zip(features, moments.means, slopes.tolist())
    return sum(
        ((F.col(x) - mean) * slope for x, mean, slope in terms),
        F.lit(moments.means[-1]),
    )


def predict_run_durations(run_log: DataFrame, train_before: datetime) -> DataFrame:
    """Each run's duration, beside the one expected from its volume and its failures."""
    runs = run_log.groupBy(*RUN_KEY).agg(
        F.expr("coalesce(sum(if(status = 'ok', extracted_rows, 0)), 0)").alias(
            "extracted_rows"
        ),
        F.expr("count_if(status != 'ok')").alias("resources_not_ok"),
        (F.col("loaded_at") < train_before).alias("is_training"),
        seconds_between(F.min("started_at"), F.max("finished_at")).alias(
            "actual_seconds"
        ),
    )
    features = ["extracted_rows", "resources_not_ok"]
    predicted = predict_least_squares(
        runs.filter("is_training"), features, "actual_seconds"
    )
    return runs.withColumn("predicted_seconds", predicted)


def classify_texts(training: DataFrame, texts: DataFrame, doubt: int = 2) -> DataFrame:
    """Add the ``suggested`` label to ``texts``, by a decision list over their words.

    ``training`` has ``text`` and ``label``. Each word becomes one rule, for the label it came with
    most often. A rule's strength is the share of examples it gets right, with ``doubt`` wrong ones
    added so that rare words are weak. A text follows its strongest rule, or else gets the commonest
    label (after Yarowsky, "Decision lists for lexical ambiguity resolution", ACL 1994).

    The rules are a table with one row per word, so the vocabulary need not fit in memory and the
    work does not grow with the number of labels.
    """
    word = F.explode(F.array_distinct(words(F.col("text")))).alias("word")
    strength = F.max("count") / (F.sum("count") + doubt)
    favourite = F.max(F.struct("count", "label")).label
    rules = (
        training.select(word, "label")
        .groupBy("word", "label")
        .count()
        .groupBy("word")
        .agg(
            F.struct(strength.alias("strength"), favourite.alias("label")).alias("rule")
        )
    )
    # Words carry a digest of their text, as a long text would otherwise be copied for each of them.
    keyed = texts.withColumn("text_key", F.sha2("text", 256))
    strongest = (
        skew_join(keyed.select("text_key", word), rules, ["word"])
        .groupBy("text_key")
        .agg(F.max("rule").label.alias("suggested"))
    )
    commonest = training.groupBy("label").count().select(favourite).scalar()
    found = skew_join(keyed, strongest, ["text_key"], "left").drop("text_key")
    return found.withColumn("suggested", F.coalesce("suggested", commonest))


def suggest_accounts(history: DataFrame, train_before: date) -> DataFrame:
    """For recent journal rows, the debit account that earlier rows with such a text were given."""
    fields = ("date", "description", "debit_account_id")
    journal = get_current_rows(filter_with_entity_id(history), "journal", *fields)
    bookings = journal.filter("description != ''").select(
        "tenant_id",
        "entity_id",
        F.col("debit_account_id").alias("account_id"),
        fold_case(F.col("description")).alias("text"),
        (as_date(F.col("date")) < train_before).alias("is_training"),
    )
    labels = (
        get_account_numbers(history).withColumnRenamed("account_no", "label").dropna()
    )
    examples = materialize(skew_join(bookings, labels, ("tenant_id", "account_id")))
    judged = classify_texts(
        examples.filter("is_training"), examples.filter("NOT is_training")
    )
    return judged.selectExpr(
        "tenant_id",
        "entity_id",
        "label AS booked_account",
        "suggested AS suggested_account",
    )
