"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = """score row others label fold features variant digest node bucket host path blocks words
    tokens start hash sections fingerprint n_words n_removed factors reference _key _word""".split()


def random_text(seed, n_words):
    """Generate a text of ``n_words`` random words, nearly all distinct."""
    choices = random.Random(seed).choices
    return " ".join(
        "".join(choices("abcdefghiklmnoprstuäé", k=6)) for _ in range(n_words)
    )


def table(spark, schema, rows):
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "double": pa.float64(),
    }
    fields = [
        (name, arrow_types[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(fields)))


def make_documents(spark, rows):
    return table(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in [*CLASHING_COLUMNS, "a.b"]})


def edge_case_rows():
    """Return rows with nulls, duplicate IDs and rows, and empty, blank, long and Unicode texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (None, random_text("no id", 60)),
        (None, None),
        (904, random_text("twice", 70)),
        (904, random_text("twice", 70)),
        (905, random_text("one id", 55)),
        (905, random_text("two texts", 55)),
        (906, "日本語のテキスト 😀 \x00 nul nbsp İstanbul K"),
        (907, random_text("long", 40_000)),
        (908, "x" * 100_000),
        (-909, "word"),
    ]


@cache
def sample_rows(folder, name="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_one_row_per_input(output_rows, input_rows):
    assert Counter(row.doc_id for row in output_rows) == Counter(
        doc_id for doc_id, _ in input_rows
    )
