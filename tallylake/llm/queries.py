"""Entry points that take ``(spark, folder)`` and run one corpus operator over a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import toxicity
from tallylake.llm.bpe import Vocabulary, round_trip
from tallylake.llm.decontamination import find_contamination
from tallylake.llm.html_extraction import extract_main_text
from tallylake.llm.licenses import scan_licenses
from tallylake.llm.near_dedup import cluster_near_duplicates
from tallylake.llm.quality import score_quality
from tallylake.llm.substring_dedup import remove_duplicate_substrings
from tallylake.llm.tables import read_table, read_texts
from tallylake.llm.token_counts import count_tokens

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier ones, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        )
    )
    return remove_duplicate_substrings(
        read_texts(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "factors",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels. ``base_labels`` covers only exact phrase matches."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    positions = F.flatten("matches.places")
    return scan_licenses(read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(positions).cast("bigint").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        format_labels(
            F.filter("matches", lambda match: F.size(match.places) > 0)
        ).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality. There are no URLs, so source and language serve as host and path."""
    docs = read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum coverage."""
    contamination = find_contamination(
        read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    coverage = F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0))
    return contamination.select(
        "doc_id", "contaminated", coverage.alias("coverage"), "leaks"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_texts(spark, folder, "pages"))
    length = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", length, "n_blocks", "n_repeated")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return cluster_near_duplicates(read_texts(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and per-line token counts for each document."""
    return count_tokens(read_texts(spark, folder), Vocabulary())


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    return with_digests(round_trip(read_texts(spark, folder), Vocabulary())).drop(
        "token_ids"
    )


def with_digests(encoded: DataFrame) -> DataFrame:
    """Return round-trip ``token_ids``, their count, and digests of the ids and decoded text."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_texts(spark, folder).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, folder))
    predicted = (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a model on ``docs`` with the folder's labels, holding out a third for evaluation."""
    return toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")
