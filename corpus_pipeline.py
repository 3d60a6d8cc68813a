"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    spark-submit corpus_pipeline.py SOURCE TARGET

``SOURCE`` is a folder with the tables ``documents``, ``labels`` and ``benchmark``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.bpe import Vocabulary, round_trip
from tallylake.llm.decontamination import drop_contaminated
from tallylake.llm.near_dedup import drop_near_duplicates
from tallylake.llm.queries import train_toxicity_model, with_digests
from tallylake.llm.substring_dedup import remove_duplicate_substrings
from tallylake.llm.tables import DOCUMENT_COLUMNS, read_table, read_texts
from tallylake.llm.toxicity import drop_toxic
from tallylake.session import build_session, scale_shuffle_partitions
from tallylake.sources.file_system import Folder
from tallylake.sources.scratch import scratch_path, scratch_scope
from tallylake.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents that lose all words."""
    deduped_df = remove_duplicate_substrings(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(deduped_df.n_removed > 0, F.length("text")).otherwise(
        deduped_df.n_chars
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text."""
    return with_digests(round_trip(docs, Vocabulary()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is written to the shared checkpoint folder and read from there by the next stage.
    A stage's intermediate tables are released as soon as it finishes.
    """
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        path = scratch_path(spark)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of input tables")
    parser.add_argument("target", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session()
    scale_shuffle_partitions(
        spark, Folder(spark, table_path(args.source, "documents")).size()
    )
    run(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
