"""Entry point for the daily load: validate the settings, then run in history or staging mode."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.run_log import count_latest_statuses
from tallylake.plans.extraction import PAGE_LOG
from tallylake.plans.history_load import RUN_LOG, load_history
from tallylake.plans.history_store import import_state
from tallylake.plans.landing import land_stage
from tallylake.plans.pending import Backlog
from tallylake.plans.run_archive import publish_loaded_runs
from tallylake.plans.staging import ENVELOPES, EXPORTS, export_scans
from tallylake.plans.wide_tables import publish_wide_history
from tallylake.sources.dataset import Dataset, Table
from tallylake.sources.scratch import scratch_scope
from tallylake.sources.tables import find_table, read_for_parsing, read_table

logger = logging.getLogger(__name__)

MODES = ("history", "staging")


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a load. Invalid settings raise ``ValueError`` before anything is written.

    ``source`` is the directory of the input tables. Output goes to ``<warehouse>/<dataset>``, via
    the ``stage`` directory in staging mode. Runs before ``since`` are skipped. With ``report``, the
    load finishes by logging each resource's status and, in history mode, publishing each run's
    document. ``wide_history`` maintains a typed history table for each resource.
    """

    source: str
    warehouse: str
    dataset: str = "books"
    mode: str = "history"
    stage: str | None = None
    since: datetime | None = None
    report: bool = True
    wide_history: bool = True

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"mode must be one of {', '.join(MODES)}, not {self.mode!r}"
            )
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.dataset):
            raise ValueError(f"{self.dataset!r} is not a valid dataset name")
        required = [
            "source",
            "warehouse",
            *(["stage"] if self.mode == "staging" else []),
        ]
        if missing := [
            name for name in required if not str(getattr(self, name) or "").strip()
        ]:
            raise ValueError(
                f"{self.mode} mode needs a folder for: {', '.join(missing)}"
            )


@contextmanager
def following(
    target: Dataset, job: str, source: str, since: datetime | None = None
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame | None]]:
    """Yield the pages in ``source``, its catalog, and the pages added since ``job`` last succeeded.

    The last item is ``None`` if the source is not a dataset or if ``since`` filters the runs.
    Otherwise, the job's checkpoint advances when the block exits without an error.
    """
    spark = target.spark
    pages = read_for_parsing(spark, source, "api_pages")
    catalog = read_table(spark, source, "resource_catalog")
    source_dataset = Dataset(spark, str(source))
    if since or PAGE_LOG.name not in source_dataset.tables():
        yield (
            pages.filter(F.col("loaded_at") >= since) if since else pages
        ), catalog, None
        return
    checkpoint_key = f"{job} of {source_dataset.root}"
    yield pages, catalog, source_dataset.read(
        PAGE_LOG, source_dataset.parts_since(PAGE_LOG, target.mark(checkpoint_key))
    )
    target.commit(marks={checkpoint_key: source_dataset.version})


def run_export(
    spark: SparkSession,
    source: str,
    stage: str,
    since: datetime | None = None,
    again: bool = False,
) -> Dataset:
    """Export new and updated scans from ``source`` (all scans if ``again``) and return the stage.

    Invalid directories and missing tables raise ``ValueError`` before anything is written.
    """
    target = Dataset(spark, stage)
    if unexpected_tables := target.tables().keys() - {ENVELOPES.name, EXPORTS.name}:
        raise ValueError(
            f"{stage} is not a stage: it has the tables {sorted(unexpected_tables)}"
        )
    page_log = following(target, "export", source, since)
    with page_log as (pages, catalog, new_pages), scratch_scope(spark):
        if not again:
            pages = (
                Backlog(target, EXPORTS, pages, catalog, new_pages).grown_scans().pages
            )
        export_scans(target, pages, catalog)
    return target


def _log_run_summary(dataset: Dataset, log_table: Table) -> None:
    """Log the outcome of the runs just loaded, one line per catalog resource and status."""
    parts = dataset.parts(log_table)
    latest_parts = dataset.parts_since(
        log_table, max(part.version for part in parts) - 1
    )
    for resource, status, tenant_count in sorted(
        count_latest_statuses(dataset.read(log_table, latest_parts)).collect()
    ):
        level = logging.WARNING if status == "failed" else logging.INFO
        logger.log(level, "%s: %s for %d tenants", resource, status, tenant_count)


def _load_via_staging(dataset: Dataset, settings: LoadSettings) -> None:
    if Dataset(dataset.spark, settings.stage).root == dataset.root:
        raise ValueError("the stage and the dataset need folders of their own")
    stage = run_export(dataset.spark, settings.source, settings.stage, settings.since)
    land_stage(dataset, stage)
    if settings.report:
        _log_run_summary(stage, EXPORTS)


def _load_into_history(dataset: Dataset, settings: LoadSettings) -> None:
    with following(dataset, "load", settings.source, settings.since) as page_log:
        state_tables = ("entity_history", "fingerprint_files")
        import_state(
            dataset,
            *(
                find_table(dataset.spark, settings.source, name)
                for name in state_tables
            ),
        )
        if settings.wide_history:
            # Publish existing versions first, as a column's type is inferred from its first value.
            publish_wide_history(dataset)
        load_history(dataset, *page_log)
    if settings.wide_history:
        publish_wide_history(dataset)
    if settings.report:
        publish_loaded_runs(dataset)
        _log_run_summary(dataset, RUN_LOG)


def run_load(spark: SparkSession, settings: LoadSettings) -> Dataset:
    """Load the page log from the source directory and return the target dataset.

    A new history dataset is initialized from the source's ``entity_history`` and
    ``fingerprint_files``, if present. The load is idempotent in both modes.
    """
    dataset = Dataset(spark, f"{settings.warehouse}/{settings.dataset}")
    load = _load_via_staging if settings.mode == "staging" else _load_into_history
    load(dataset, settings)
    return dataset
