"""Run summary documents: an archive of all runs, and the latest run for each tenant."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.changes import COUNT_COLUMNS
from tallylake.operators.hot_keys import get_last_row_per_key
from tallylake.operators.keys import FEED_KEY, RUN_KEY, SCAN_KEY
from tallylake.operators.run_log import RUN_ORDER, summarize_runs
from tallylake.plans.history_load import RUN_LOG
from tallylake.plans.layout import JSON_OPTIONS
from tallylake.sources.dataset import Dataset, Table, Write
from tallylake.sources.scratch import materialize, scratch_scope

SCHEMA_VERSION = 1
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)

# Stored as JSON Lines, with one document per run.
RUN_ARCHIVE = Table(
    "run_archive",
    f"""tenant_id bigint, loaded_at timestamp, run_id string, started_at timestamp,
    finished_at timestamp,
    totals struct<
        resources_ok bigint, resources_skipped bigint, resources_failed bigint, {_COUNTS_SCHEMA}>,
    resources array<struct<
        resource string, status string, {_COUNTS_SCHEMA}, error string, load_id string>>,
    schema_version int, dataset string""",
    format="json",
    options=JSON_OPTIONS,
)
LATEST_RUNS = replace(RUN_ARCHIVE, name="latest_runs")


def _build_run_documents(dataset: Dataset, run_log: DataFrame) -> DataFrame:
    metadata_columns = {
        "schema_version": F.lit(SCHEMA_VERSION),
        "dataset": F.lit(dataset.root),
    }
    return materialize(summarize_runs(run_log).withColumns(metadata_columns))


def _prepare_latest_runs_write(dataset: Dataset, documents: DataFrame) -> Write:
    unchanged_runs = dataset.read(LATEST_RUNS).join(
        documents, list(RUN_KEY), "left_anti"
    )
    latest_runs = get_last_row_per_key(
        unchanged_runs.unionByName(documents), ["tenant_id"], RUN_ORDER
    )
    return dataset.replacement(LATEST_RUNS, latest_runs)


def publish_runs(dataset: Dataset, run_log: DataFrame) -> None:
    """Append a document for each run not yet archived, and refresh ``LATEST_RUNS``."""
    with scratch_scope(dataset.spark):
        documents = _build_run_documents(
            dataset, dataset.addition(RUN_ARCHIVE, run_log, RUN_KEY).rows
        )
        dataset.commit(
            Write(RUN_ARCHIVE, documents),
            _prepare_latest_runs_write(dataset, documents),
        )


def publish_loaded_runs(dataset: Dataset) -> None:
    """Publish the runs added to the dataset's run log since the last call.

    If late-arriving pages changed a run, its existing document is replaced.
    """
    if parts := dataset.parts_since(RUN_LOG, dataset.mark(RUN_ARCHIVE.name)):
        with scratch_scope(dataset.spark):
            documents = _build_run_documents(dataset, dataset.read(RUN_LOG, parts))
            dataset.commit(
                dataset.renewal(RUN_ARCHIVE, documents, documents, RUN_KEY),
                _prepare_latest_runs_write(dataset, documents),
                marks={RUN_ARCHIVE.name: dataset.version},
            )


def read_archived_scans(dataset: Dataset, history: DataFrame) -> DataFrame:
    """Return one row per archived run and resource, with the version count for its load ID."""
    scans = dataset.read(RUN_ARCHIVE).selectExpr(
        *RUN_KEY, "totals", "inline(resources)"
    )
    version_counts = (
        history.filter("load_id IS NOT NULL").groupBy(*FEED_KEY, "load_id").count()
    )
    return scans.join(version_counts, [*FEED_KEY, "load_id"], "left").selectExpr(
        *SCAN_KEY,
        "status",
        "error",
        "load_id",
        "if(status = 'ok', nvl(count, 0), NULL) AS versions_written",
        *(
            f"totals.resources_{outcome} AS run_{outcome}"
            for outcome in ("ok", "skipped", "failed")
        ),
    )


def read_archived_totals(dataset: Dataset) -> DataFrame:
    """Return one row per archived run with its totals, flagging each tenant's latest run."""
    latest_runs = dataset.read(LATEST_RUNS).selectExpr(*RUN_KEY, "true AS is_last")
    runs = (
        dataset.read(RUN_ARCHIVE).join(latest_runs, list(RUN_KEY), "left").fillna(False)
    )
    return runs.select(
        *RUN_KEY, "run_id", "started_at", "finished_at", "totals.*", "is_last"
    )
