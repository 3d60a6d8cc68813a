"""Intermediate tables in the cluster's shared checkpoint directory, and concurrent execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallylake.sources.file_system import Folder

MAX_CONCURRENT_STEPS = 8

_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = _checkpoint_folder(spark)
    key = spark.sparkContext.applicationId, checkpoint_dir
    if key not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS[key] = Folder(spark, checkpoint_dir).child_until_exit(
            "tallylake"
        )
    return _APPLICATION_FOLDERS[key]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, valid until the current scope or application ends."""
    return f"{_SCOPE_FOLDER.get() or _application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this block on exit.

    Jobs must publish all their results before the block ends. Without this cleanup, a long-running
    stream would accumulate the intermediate tables of every micro-batch.
    """
    with Folder(spark, _application_folder(spark)).temporary_child("job") as folder:
        reset_token = _SCOPE_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(reset_token)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the current scratch scope and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in thread_targets]
    return [future.result() for future in futures]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame that reads the written files.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream steps benefit
    from column pruning, and Spark knows the table's actual size when choosing a join strategy.
    """
    path = scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregate ``metrics`` over them in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_columns))
    return materialized_df, observation.get
