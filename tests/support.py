"""Test helpers for building input tables and comparing results."""

import io
import json
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.sources.dataset import Dataset
from tallylake.sources.tables import SCHEMAS


def at(day, hours=0):
    """Return a UTC timestamp for the given day of March 2026, offset by ``hours``."""
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hours)


def make_arrow_table(name, rows):
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write all input tables as Parquet, empty if omitted, and return the folder as a string."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


class Tables:
    """Expose each input table in a folder as an attribute holding a list of row objects."""

    def __init__(self, folder):
        for name in SCHEMAS:
            rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            setattr(self, name, [SimpleNamespace(**row) for row in rows])


@cache
def tables_in(folder):
    return Tables(folder)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingDataset(Dataset):
    """Reopen a dataset, raising ``SimulatedCrash`` on any commit beyond the ``commits`` limit."""

    def __init__(self, dataset, commits):
        super().__init__(dataset.spark, dataset.root)
        self._last_version = self.version + commits

    def commit(self, *writes, **options):
        if self.version == self._last_version:
            raise SimulatedCrash
        super().commit(*writes, **options)


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def collect_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    selected = result.select(list(columns)) if columns else result
    table = selected if isinstance(selected, pa.Table) else selected.toArrow()
    return list(zip(*(map(_to_utc, column.to_pylist()) for column in table.columns)))


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _executed_plan_nodes(df):
    """Execute a DataFrame and yield the nodes of its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))


def count_shuffled_rows(df, column):
    """Execute a DataFrame and count the rows written by shuffles that include ``column``."""
    shuffles = (
        node for node in _executed_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    matching_shuffles = (
        node for node in shuffles if column in list(node.schema().names())
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


def count_scanned_rows(df):
    """Execute a DataFrame and count the rows read from Parquet files."""
    scans = (
        node
        for node in _executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)


@contextmanager
def file_scans(spark):
    """Yield a list that is populated on exit with descriptions of the block's file scans."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    previous_id = get_latest_execution_id()
    yield scans
    for execution_id in range(previous_id + 1, get_latest_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions = (nodes.apply(i).desc() for i in range(nodes.size()))
        scans += [desc for desc in descriptions if desc.startswith("FileScan")]


def _round_if_float(value):
    return round(value, 6) if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or iterables of tuples are equal as multisets of rows."""
    actual, expected = (
        Counter(
            tuple(map(_round_if_float, row))
            for row in (collect_rows(r) if hasattr(r, "schema") else r)
        )
        for r in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"


def page(day, body, **columns):
    """Build an ``api_pages`` row, serializing ``body`` as JSON unless it is a string or None."""
    defaults = {
        "tenant_id": 1,
        "run_id": f"run-{day}",
        "resource": "contacts",
        "page_offset": 0,
    }
    response = {"attempt": 1, "http_status": 200, "elapsed_ms": 10}
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    timestamps = {"loaded_at": at(day), "requested_at": at(day)}
    return defaults | response | timestamps | {"body": text} | columns


def catalog(**page_limits):
    return [
        {"resource": name, "api_path": f"v1/{name}", "page_limit": limit}
        for name, limit in page_limits.items()
    ]


def staged_line(day, line_no, payload, resource="contacts", **columns):
    envelope = {"_extract_run_id": f"run-{day}", "_loaded_at": at(day).isoformat()}
    text = json.dumps(envelope | {"_resource": resource, "payload": payload})
    location = {
        "tenant_id": 1,
        "file_path": f"run-{day}/{resource}.ndjson",
        "line_no": line_no,
    }
    return location | {"staged_at": at(day, 1), "line_text": text} | columns


def version(resource, payload, since=1, until=None, **columns):
    """Build a history row that uses the serialized payload as its row hash."""
    text = json.dumps(payload)
    entity_id = None if payload.get("id") is None else str(payload["id"])
    content = {
        "resource": resource,
        "entity_id": entity_id,
        "row_hash": text,
        "payload": text,
    }
    validity = {"valid_from": at(since), "valid_to": until and at(until)}
    return {"tenant_id": 1} | content | validity | columns
