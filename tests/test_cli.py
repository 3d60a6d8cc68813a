"""Tests that each CLI command dispatches to its job."""

import pytest

from tallylake.cli import main
from tallylake.commands import STREAMED_TABLES
from tallylake.session import MAX_SHUFFLE_PARTITIONS, scale_shuffle_partitions
from tallylake.sources.dataset import Dataset


@pytest.mark.parametrize(
    ("commands", "table"),
    [
        (["load {source} {folder} --dataset out"], "versions_contacts"),
        (
            [
                "load {source} {folder} --no-wide-history",
                "compact {folder}/books {out}",
            ],
            "entity_history",
        ),
        (
            ["load {source} {folder} --dataset out --mode staging --stage {folder}/s"],
            "landing",
        ),
        (
            ["land {source} {out}", "merge {out}", "archive {out} --keep-days 0"],
            "history_archive",
        ),
        (
            ["land {source} {out}", "merge {out}", "rebuild-fingerprints {out}"],
            "fingerprints",
        ),
        (
            [
                "land {source} {folder}/old",
                "merge {folder}/old --partial",
                "roll-back {folder}/old {out} --since 2026-03-24",
            ],
            "fingerprints",
        ),
        (["export {source} {out} --since 2026-03-24", "unused {out}"], "exports"),
        (["widen {source} {out} --typed"], "typed_contacts"),
        (["upsert {source} {out}"], "cursors"),
        (["stream {source} {out} scans"], "scan_states"),
        (
            ["inbox {source} {out}", "attachments {source} {out} --match prefix"],
            "inventory",
        ),
    ],
)
def test_commands_populate_output_table(spark, odd_folder, tmp_path, commands, table):
    paths = {"source": odd_folder, "folder": tmp_path, "out": tmp_path / "out"}
    for command in [*commands, f"show {{out}} {table} --save {{folder}}/saved"]:
        main([arg.format(**paths) for arg in command.split()], spark)
    dataset = Dataset(spark, str(paths["out"]))
    log = STREAMED_TABLES.get(table)
    row_count = (log.read(dataset) if log else dataset.read(table)).count()
    assert spark.read.parquet(str(tmp_path / "saved")).count() == row_count > 0


def test_query_command_prints_results(spark, odd_folder, capsys):
    main(["query", odd_folder, "last_run", "--rows", "100"], spark)
    assert "not_run" in capsys.readouterr().out


def test_invalid_settings_exit_with_error_message(spark, odd_folder, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["load", odd_folder, str(tmp_path), "--mode", "staging"], spark)
    assert "needs a folder for: stage" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("input_bytes", "partitions"),
    [(0, 8), (1 << 40, 8192), (1 << 50, MAX_SHUFFLE_PARTITIONS)],
)
def test_shuffle_partitions_scale_with_input_size(
    spark, configure, input_bytes, partitions
):
    configure({"spark.sql.shuffle.partitions": "8"})
    scale_shuffle_partitions(spark, input_bytes)
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(partitions)
