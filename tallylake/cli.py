"""Argument parsing for ``python -m tallylake <command>``. The handlers are in ``commands``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallylake import commands
from tallylake.plans.load import MODES, LoadSettings
from tallylake.queries.index import get_named_queries
from tallylake.session import build_session, scale_shuffle_partitions
from tallylake.sources.file_system import Folder

FOLDER_ARG_HELP = {
    "source": "folder of the input tables, or a dataset that has them",
    "output": "folder of the dataset to write",
    "dataset": "folder of an existing dataset",
    "warehouse": "folder that holds datasets",
    "files": "folder of <tenant_id>/<resource>/<offset>.json",
    "store": "folder of the file store, shared by all executors",
}


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_command(
    subparsers, handler: Callable, *folder_args: str, **options
) -> argparse.ArgumentParser:
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__, **options
    )
    parser.set_defaults(run=handler)
    for arg_name in folder_args:
        parser.add_argument(arg_name, help=FOLDER_ARG_HELP[arg_name])
    return parser


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="the https address of the service")
    parser.add_argument(
        "--tokens", required=True, help="folder with a token file per tenant id"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="requests to make at once"
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--catalog", help="folder with a resource_catalog table of your own"
    )
    parser.add_argument("--run-id", default="")
    parser.add_argument("--loaded-at", type=_instant, default=datetime.now(UTC))


def _add_match_option(parser: argparse.ArgumentParser) -> None:
    help_text = "skip an attachment stored under its planned name, or under any with its id as prefix"
    parser.add_argument(
        "--match", choices=commands.MATCH_STRATEGIES, default="name", help=help_text
    )


def _add_extract_commands(subparsers) -> None:
    extract = _add_command(subparsers, commands.extract, "output")
    extract.add_argument(
        "--tenants", required=True, help="text file with one tenant id per line"
    )
    _add_service_options(extract)
    _add_run_options(extract)
    _add_run_options(_add_command(subparsers, commands.import_pages, "files", "output"))


def _add_load_commands(subparsers) -> None:
    load = _add_command(subparsers, commands.load, "source", "warehouse")
    load.add_argument(
        "--dataset", default=LoadSettings.dataset, help="name of the dataset"
    )
    load.add_argument("--mode", choices=MODES, default=LoadSettings.mode)
    load.add_argument("--stage", help="folder of the stage, for staging mode")
    load.add_argument(
        "--wide-history",
        action=argparse.BooleanOptionalAction,
        default=LoadSettings.wide_history,
        help="keep a typed table of versions for each resource",
    )
    export = _add_command(subparsers, commands.export, "source", "output")
    export.add_argument(
        "--again", action="store_true", help="also rewrite scans that it has"
    )
    for parser in (load, export):
        parser.add_argument(
            "--since", type=_instant, help="leave out the runs before this time"
        )

    widen = _add_command(subparsers, commands.widen, "source", "output")
    widen.add_argument("--typed", action="store_true", help="infer column types")
    _add_command(subparsers, commands.upsert, "source", "output")
    _add_command(subparsers, commands.land, "source", "output")

    stream = _add_command(subparsers, commands.stream, "source", "output")
    stream.add_argument("job", choices=commands.STREAMS)
    land_files = _add_command(subparsers, commands.land_files)
    land_files.add_argument(
        "stage", help="folder of <tenant_id>/<run>/<resource>.ndjson"
    )
    land_files.add_argument("output", help=FOLDER_ARG_HELP["output"])
    for parser in (stream, land_files):
        parser.add_argument(
            "--every", help="keep running, with a batch this often: '1 minute'"
        )
        parser.add_argument("--files-per-batch", type=int)


def _add_file_commands(subparsers) -> None:
    _add_service_options(
        _add_command(subparsers, commands.list_files, "source", "output")
    )
    download = _add_command(subparsers, commands.download, "source", "output", "store")
    _add_service_options(download)
    _add_match_option(download)

    attachments = _add_command(subparsers, commands.attachments, "source", "output")
    _add_match_option(attachments)
    for parser in (
        attachments,
        _add_command(subparsers, commands.inbox, "source", "output"),
    ):
        parser.add_argument(
            "--store", help="list this file store; don't trust the inventory"
        )


def _add_maintenance_commands(subparsers) -> None:
    merge = _add_command(subparsers, commands.merge, "dataset")
    merge.add_argument(
        "--partial", action="store_true", help="retire nothing for being absent"
    )
    archive = _add_command(subparsers, commands.archive, "dataset")
    archive.add_argument("--keep-days", type=int, default=14)
    compact = _add_command(subparsers, commands.compact, "dataset", "output")
    compact.add_argument("--volatile", nargs="+", default=["updated_at"])
    roll_back = _add_command(subparsers, commands.roll_back, "dataset", "output")
    roll_back.add_argument(
        "--since", type=_instant, required=True, help="the first load to undo"
    )
    _add_command(subparsers, commands.rebuild_fingerprints, "dataset")
    _add_command(subparsers, commands.unused, "dataset")


def _add_read_commands(subparsers) -> None:
    queries = get_named_queries()
    query = _add_command(
        subparsers,
        commands.query,
        "source",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(func)}" for name, func in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    show = _add_command(subparsers, commands.show, "dataset")
    show.add_argument("table")
    sql = _add_command(subparsers, commands.sql, "dataset")
    sql.add_argument("statement")
    preview = _add_command(subparsers, commands.preview, "source", "dataset")
    for parser in (query, show, sql, preview):
        parser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --save"
        )


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    spark = build_session(args.master)
    options = vars(args)
    if args.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", args.shuffle_partitions)
    elif input_path := options.get("source") or options.get("dataset"):
        scale_shuffle_partitions(spark, Folder(spark, input_path).size())
    return spark


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallylake")
    parser.add_argument(
        "--master", help="the Spark master, if not started by spark-submit"
    )
    parser.add_argument(
        "--shuffle-partitions", type=int, help="by default, sized to the input"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_extract_commands(subparsers)
    _add_load_commands(subparsers)
    _add_file_commands(subparsers)
    _add_maintenance_commands(subparsers)
    _add_read_commands(subparsers)

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    try:
        args.run(spark or _create_spark_session(args), args)
    except ValueError as exc:
        parser.error(str(exc))
