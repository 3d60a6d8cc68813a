"""Output tables with atomic commits.

Spark cannot replace plain files atomically or overwrite a directory it is reading. Each write
therefore goes to a new directory, and a small versioned commit file lists the directories that
make up each table. Readers use the latest commit and never see partial writes. Nothing is deleted.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.sources.file_system import Folder
from tallylake.sources.scratch import run_concurrently

logger = logging.getLogger(__name__)

# Captures the part path (table, write ID and partition directories) that precedes the file name.
_PART_PATH_PATTERN = r"/([^/]++/[0-9a-f]{32}(?:/[^/=]++=[^/]*+)*)/[^/]++\z"


@dataclass(frozen=True)
class Table:
    """An output table definition. ``folders`` returns its partition column expressions.

    With ``rebalance``, rows are first shuffled by the partition columns, so small partitions
    produce few files and large ones are split across tasks. Each file is sorted by the
    ``sorted_by`` columns to enable data skipping. ``options`` are passed to the writer.
    """

    name: str
    schema: str | StructType
    folders: Callable[[], Mapping[str, Column]] = dict
    rebalance: bool = True
    sorted_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )


@dataclass(frozen=True)
class Part:
    """A directory of data files, with its partition values and the commit version that added it."""

    path: str
    folders: dict[str, str]
    version: int | None = None


@dataclass(frozen=True)
class Write:
    """A pending write that adds rows to a table, optionally replacing existing parts."""

    table: Table
    rows: DataFrame
    replacing: Collection[Part] = ()


@dataclass(frozen=True)
class StagedWrite:
    """A write whose files are complete but not visible to readers until it is committed."""

    write: Write
    parts: list[Part]


class Dataset:
    """The tables under one root directory, as of the latest commit when the dataset was opened.

    Only one writer is supported at a time: a commit fails if another writer has committed since
    the dataset was opened.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root or not root.strip():
            raise ValueError("a dataset needs a folder")
        self.spark = spark
        self._folder = Folder(spark, root)
        if self._folder.is_file():
            raise ValueError(f"{root} is a file, not a folder")
        self.root = self._folder.path
        self._state = {"version": 0, "tables": {}, "marks": {}}
        if latest_commit := self._folder.find_last("_commits/*.json"):
            self._state = json.loads(self._folder.read_text(latest_commit))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def mark(self, name: str, default: Any = 0) -> Any:
        """Return the latest committed value of a job's metadata entry, such as a checkpoint."""
        return self._state["marks"].get(name, default)

    def tables(self) -> dict[str, Table]:
        """Return the committed tables by name, each with the schema of its latest write."""
        return {
            name: Table(
                name, StructType.fromJson(entry["schema"]), format=entry["format"]
            )
            for name, entry in self._state["tables"].items()
        }

    def parts(self, table: Table, /, **folders: Collection[str]) -> list[Part]:
        """Return a table's parts, optionally filtered by partition values."""
        entries = self._state["tables"].get(table.name, {}).get("parts", [])
        return [
            Part(**entry)
            for entry in entries
            if all(entry["folders"][name] in values for name, values in folders.items())
        ]

    def parts_since(
        self, table: Table, version: int, /, **folders: Collection[str]
    ) -> list[Part]:
        """Return the parts committed after ``version``, optionally filtered by partition values."""
        return [part for part in self.parts(table, **folders) if part.version > version]

    def parts_for(
        self, table: Table, partition_column: str, df: DataFrame
    ) -> list[Part]:
        """Return the parts whose ``partition_column`` value matches that of any row in ``df``."""
        if not (
            existing_values := {
                part.folders[partition_column] for part in self.parts(table)
            }
        ):
            return []
        values = df.select(
            table.folders()[partition_column].cast("string").alias("value")
        ).distinct()
        matches = values.filter(values.value.isin(*existing_values)).collect()
        return self.parts(table, **{partition_column: {value for (value,) in matches}})

    def parts_holding(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        candidates: list[Part] | None = None,
    ) -> list[Part]:
        """Return the parts with a row that passes ``row_filter``, among ``candidates`` if given."""
        if not (parts := self.parts(table) if candidates is None else candidates):
            return []
        matches = (
            row_filter(self.read_by_part(table, parts))
            .select("_part")
            .distinct()
            .collect()
        )
        paths = {path for (path,) in matches}
        return [part for part in parts if part.path in paths]

    def read_by_part(self, table: Table, parts: list[Part]) -> DataFrame:
        """Read the given parts, adding a ``_part`` column with each row's part path."""
        path = (
            F.regexp_extract("_metadata.file_path", _PART_PATH_PATTERN, 1)
            if parts
            else F.lit("")
        )
        return self.read(table, parts).withColumn("_part", path)

    def read(
        self, table: Table | str, parts: Iterable[Part] | None = None
    ) -> DataFrame:
        """Read a table's committed rows, or only ``parts``. An unwritten ``Table`` is empty."""
        if isinstance(table, str):
            tables = self.tables()
            if table not in tables:
                raise ValueError(
                    f"{self.root} has no table {table!r}, only {sorted(tables)}"
                )
            table = tables[table]
        parts = self.parts(table) if parts is None else parts
        paths = [f"{self.root}/{part.path}" for part in parts]
        if not paths:
            return _empty_dataframe(self.spark, table.struct)
        return self.spark.read.schema(table.schema).format(table.format).load(paths)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for Spark SQL queries."""
        for name, table in self.tables().items():
            self.read(table).createOrReplaceTempView(f"`{name}`")

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced parts or failed writes. Assumes no active writer."""
        tables = self.tables()
        active_paths = {
            part.path for table in tables.values() for part in self.parts(table)
        }
        ancestor_paths = {
            str(parent)
            for path in active_paths
            for parent in PurePosixPath(path).parents
        }

        def find_orphaned(folder: str) -> Iterator[str]:
            for path in self._folder.find(f"{folder}/[^_.]*"):
                if path in ancestor_paths:
                    yield from find_orphaned(path)
                elif path not in active_paths:
                    yield f"{self.root}/{path}"

        return [path for name in tables for path in find_orphaned(name)]

    def replacement(self, table: Table, df: DataFrame) -> Write:
        """Build a write that overwrites all of ``table`` with ``df``."""
        return Write(table, df, self.parts(table))

    def addition(
        self, table: Table, df: DataFrame, key_columns: Collection[str]
    ) -> Write:
        """Build a write that appends the rows of ``df`` whose key is not already in the table."""
        return Write(table, df.join(self.read(table), list(key_columns), "left_anti"))

    def renewal(
        self,
        table: Table,
        df: DataFrame,
        stale_keys: DataFrame,
        key_columns: Collection[str],
    ) -> Write:
        """Build a write that deletes existing rows matching ``stale_keys`` and inserts ``df``.

        Only the parts that contain matching rows are rewritten.
        """
        parts = self.parts_holding(
            table,
            lambda existing: existing.join(stale_keys, list(key_columns), "left_semi"),
        )
        if not parts:
            return Write(table, df)
        retained_rows = self.read(table, parts).join(
            stale_keys, list(key_columns), "left_anti"
        )
        return Write(
            table, retained_rows.unionByName(df, allowMissingColumns=True), parts
        )

    def draft(self, *changes: Write | StagedWrite) -> list[StagedWrite]:
        """Stage writes concurrently without publishing them, so they can be committed in order."""
        tasks = (
            partial(self._run, change)
            for change in changes
            if isinstance(change, Write)
        )
        staged_writes = iter(run_concurrently(self.spark, *tasks))
        return [
            next(staged_writes) if isinstance(change, Write) else change
            for change in changes
        ]

    def commit(
        self, *changes: Write | StagedWrite, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit changes to distinct tables, along with the metadata in ``marks``."""
        staged_writes = self.draft(*changes)
        version = self.version + 1
        updated_tables = {
            staged.write.table.name: self._entry(staged, version)
            for staged in staged_writes
        }
        state = {
            "version": version,
            "tables": self._state["tables"] | updated_tables,
            "marks": self._state["marks"] | dict(marks or {}),
        }
        self._folder.create_text(f"_commits/{version:010}.json", json.dumps(state))
        self._state = state
        logger.info(
            "%s: commit %d published %s",
            self.root,
            version,
            ", ".join(updated_tables) or "marks",
        )

    def _run(self, write: Write) -> StagedWrite:
        table = write.table
        partition_columns = write.table.folders()
        output_dir = f"{table.name}/{uuid.uuid4().hex}"
        df = (
            write.rows.withColumns(dict(partition_columns))
            if partition_columns
            else write.rows
        )
        if extra_columns := set(df.columns) - {*table.struct.names, *partition_columns}:
            df = df.drop(*extra_columns)
        if partition_columns and table.rebalance:
            df = df.hint("rebalance", *partition_columns)
        if table.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, *table.sorted_by)
        writer = (
            df.write.format(table.format)
            .options(**table.options)
            .partitionBy(*partition_columns)
        )
        writer.save(f"{self.root}/{output_dir}")
        pattern = "/".join([output_dir, *(f"{name}=*" for name in partition_columns)])
        return StagedWrite(
            write, [_parse_part_path(path) for path in self._folder.find(pattern)]
        )

    def _entry(self, staged: StagedWrite, version: int) -> dict:
        """Build the table's commit file entry with the staged write applied."""
        table = staged.write.table
        replaced_paths = {part.path for part in staged.write.replacing}
        parts = [part for part in self.parts(table) if part.path not in replaced_paths]
        parts += [replace(part, version=version) for part in staged.parts]
        return {
            "schema": table.struct.jsonValue(),
            "format": table.format,
            "parts": [asdict(part) for part in parts],
        }


def _parse_part_path(path: str) -> Part:
    return Part(
        path,
        dict(segment.split("=", 1) for segment in path.split("/") if "=" in segment),
    )


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer recognizes as empty, so it can eliminate joins with it."""
    return spark.range(0).limit(0).select(F.inline(F.array(F.lit(None).cast(schema))))
