"""Tests for atomic dataset commits and scratch storage."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylake.sources.dataset import Dataset, Table, Write
from tallylake.sources.scratch import materialize, scratch_scope
from tests.support import collect_rows

NUMBERS = Table("numbers", "id bigint", lambda: {"parity": F.col("id") % 2})
OTHERS = Table("others", "id bigint")


def read_ids(dataset, table=NUMBERS):
    return sorted(row_id for (row_id,) in collect_rows(dataset.read(table)))


def test_writes_append_or_replace_parts(spark, dataset):
    assert read_ids(dataset) == []
    dataset.commit(Write(NUMBERS, spark.range(4)))
    dataset.commit(dataset.addition(NUMBERS, spark.range(6), ["id"]))
    dataset.commit(
        Write(NUMBERS, spark.range(11, 12), dataset.parts(NUMBERS, parity={"1"}))
    )
    assert read_ids(Dataset(spark, dataset.root), "numbers") == [0, 2, 4, 11]


def test_sorted_by_sorts_rows_within_each_file(spark, dataset):
    dataset.commit(Write(replace(NUMBERS, sorted_by=["id"]), spark.range(99, 0, -1)))
    files = dataset.read(NUMBERS).inputFiles()
    rows_per_file = [collect_rows(spark.read.parquet(file), "id") for file in files]
    assert len(rows_per_file) == 2 and all(
        rows == sorted(rows) for rows in rows_per_file
    )


def test_table_can_be_overwritten_with_empty_dataframe(spark, dataset):
    dataset.commit(Write(NUMBERS, spark.range(4)))
    dataset.commit(dataset.replacement(NUMBERS, spark.range(0)))
    assert read_ids(dataset) == []


def test_reader_has_snapshot_isolation(spark, dataset):
    dataset.commit(Write(NUMBERS, spark.range(2)))
    reader = Dataset(spark, dataset.root)
    dataset.commit(
        dataset.replacement(NUMBERS, dataset.read(NUMBERS).selectExpr("id + 5 AS id"))
    )
    assert (read_ids(reader), read_ids(dataset)) == ([0, 1], [5, 6])


def test_failed_write_aborts_entire_commit(spark, dataset):
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        dataset.commit(
            Write(OTHERS, spark.range(3)), Write(NUMBERS, failing_df), marks={"job": 1}
        )
    reopened = Dataset(spark, dataset.root)
    assert (reopened.tables(), reopened.mark("job")) == ({}, 0)


def test_drafts_are_not_visible_until_committed(spark, dataset):
    first, second = dataset.draft(
        Write(NUMBERS, spark.range(2)), Write(OTHERS, spark.range(1))
    )
    for draft, expected in [(first, []), (second, [0])]:
        dataset.commit(draft)
        reader = Dataset(spark, dataset.root)
        assert (read_ids(reader), read_ids(reader, OTHERS)) == ([0, 1], expected)


def test_replaced_and_uncommitted_folders_are_listed_as_unused(spark, dataset):
    dataset.commit(Write(NUMBERS, spark.range(4)), Write(OTHERS, spark.range(1)))
    assert dataset.unused_folders() == []
    replaced_parts = dataset.parts(NUMBERS, parity={"1"})
    dataset.commit(Write(NUMBERS, spark.range(11, 12), replaced_parts))
    [uncommitted] = dataset.draft(Write(OTHERS, spark.range(1)))
    expected = {
        f"{dataset.root}/{part.path}" for part in replaced_parts + uncommitted.parts
    }
    assert set(dataset.unused_folders()) == expected


def test_concurrent_writer_cannot_overwrite_commit(spark, dataset):
    stale_writer = Dataset(spark, dataset.root)
    dataset.commit(Write(NUMBERS, spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(Write(NUMBERS, spark.range(5)))
    assert read_ids(Dataset(spark, dataset.root)) == [0]


def test_root_path_supports_special_characters(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "year=2026" / "my books 100%"))
    dataset.commit(Write(NUMBERS, spark.range(3)))
    assert read_ids(Dataset(spark, dataset.root)) == [0, 1, 2]


def test_root_path_must_be_a_directory(spark, tmp_path):
    (tmp_path / "file").write_text("")
    for root in (" ", str(tmp_path / "file")):
        with pytest.raises(ValueError):
            Dataset(spark, root)


def test_materialize_writes_to_checkpoint_directory(spark):
    [file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file():
        [file] = materialize(spark.range(1).coalesce(1)).inputFiles()
        return Path(file.removeprefix("file:"))

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        outer_file = write_scratch_file()
        with scratch_scope(spark):
            inner_file = write_scratch_file()
        assert outer_file.exists() and not inner_file.exists()
    assert (
        unscoped_file.exists()
        and write_scratch_file().exists()
        and not outer_file.exists()
    )
