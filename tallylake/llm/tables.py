"""Schemas and readers for the tables in a corpus folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.file_system import Folder
from tallylake.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = tuple(
    column.split()[0] for column in SCHEMAS["documents"].split(",")
)

# Spark's minimum file split size. With less data than this per core, some cores stay idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table for text processing, repartitioning only if it is too small to use all cores."""
    df = read_table(spark, folder, name)
    cores = spark.sparkContext.defaultParallelism
    is_small = Folder(spark, table_path(folder, name)).size() < cores * _MIN_SPLIT_BYTES
    return df.repartition(cores) if is_small else df
