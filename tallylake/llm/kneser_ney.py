"""Two class-conditional Kneser-Ney models of byte n-grams that back off to shared counts.

Each n-gram is packed into an integer with its last byte least significant, so its context is
``gram >> 8`` and its backoff n-gram is its low bytes. A context has at most 256 n-grams, which
bounds the number of rows per window partition and join key below.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DISCOUNT = 0.75
# Critical value of the G-test at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


def _sum_over_context(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("model", F.shiftright("gram", 8)))


def _last_bytes(n_bytes: int) -> Column:
    return F.col("gram").bitwiseAND((1 << 8 * n_bytes) - 1)


def _apply_discount(count: Column) -> Column:
    """Return the discounted conditional probability (``own``) and the backoff weight (``rest``)."""
    discount = F.least(count, F.lit(DISCOUNT))
    total = _sum_over_context(count)
    return F.struct(
        F.coalesce(F.try_divide(count - discount, total), F.lit(0.0)).alias("own"),
        F.coalesce(F.try_divide(_sum_over_context(discount), total), F.lit(1.0)).alias(
            "rest"
        ),
    )


def _interpolate(estimate: Column, backoff: Column) -> Column:
    return estimate["own"] + estimate["rest"] * backoff


def _g_statistic(positive: Column, negative: Column) -> Column:
    """Compute the G statistic of an n-gram's class counts against its context's class ratio."""
    pooled_prob = (positive + negative) / _sum_over_context(positive + negative)
    return 2 * sum(
        F.when(
            count > 0, count * F.ln(count / (pooled_prob * _sum_over_context(count)))
        ).otherwise(0)
        for count in (positive, negative)
    )


def estimate_class_probabilities(
    counts: DataFrame, order: int, significance: float = SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    """Estimate ``p_positive`` and ``p_negative`` for the last byte of each significant n-gram.

    ``counts`` has one row per ``model`` and observed ``gram`` of ``order`` bytes, with its
    ``positive`` and ``negative`` counts. It is scanned twice. Each class discounts its own counts
    and backs off to a shared Kneser-Ney model, whose lower orders use continuation counts (the
    number of distinct predecessors).

    N-grams whose G statistic (``contrast``) is below ``significance`` are pruned. For pruned and
    unseen n-grams, both classes should use the shared estimate, which cancels in their ratio.
    """
    positive = F.col("positive")
    negative = F.col("negative")
    significant_ngrams = counts.select(
        "model",
        "gram",
        _apply_discount(positive).alias("positive"),
        _apply_discount(negative).alias("negative"),
        _apply_discount(positive + negative).alias("pooled"),
        _g_statistic(positive, negative).alias("contrast"),
    ).filter(F.col("contrast") >= significance)

    suffixes = F.array(
        *(
            F.struct(
                F.lit(size).alias("size"),
                _last_bytes(size).alias("suffix"),
                _last_bytes(size + 1).alias("longer"),
            )
            for size in range(1, order)
        )
    )
    lower_orders = (
        counts.select("model", F.inline(suffixes))
        .groupBy(
            F.struct("model", "size").alias("model"), F.col("suffix").alias("gram")
        )
        .agg(F.count_distinct("longer").alias("predecessors"))
        .select(
            "model.*",
            F.col("gram").alias("suffix"),
            _apply_discount(F.col("predecessors")).alias("p"),
        )
    )
    backoff_chains = (
        significant_ngrams.select("*", F.inline(suffixes))
        .join(lower_orders, ["model", "size", "suffix"])
        .groupBy(*significant_ngrams.columns)
        .agg(F.sort_array(F.collect_list(F.struct("size", "p"))).alias("chain"))
    )
    lower_order_prob = F.aggregate(
        "chain", F.lit(1 / 256), lambda backoff, step: _interpolate(step.p, backoff)
    )
    shared_prob = _interpolate(F.col("pooled"), lower_order_prob)
    return backoff_chains.select(
        "model",
        "gram",
        "contrast",
        _interpolate(positive, shared_prob).alias("p_positive"),
        _interpolate(negative, shared_prob).alias("p_negative"),
    )
