"""Incrementally update tables from a stream of logged API page responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.operators.keys import REQUEST_KEY, SCAN_KEY
from tallylake.operators.scan_audits import request_health
from tallylake.operators.scans import decode_responses, scan_states
from tallylake.sources.dataset import Dataset
from tallylake.sources.tables import repartition_small_scan
from tallylake.streaming.batches import start_journal_writer
from tallylake.streaming.logs import Log, keep_latest_revision

_SCAN_SCHEMA = "tenant_id bigint, loaded_at timestamp, resource string"
_REQUEST_SCHEMA = f"{_SCAN_SCHEMA}, page_offset bigint, attempt int, http_status int"
_WINDOW_KEY = ("resource", "window_start")


def _aggregate_request_health(health: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("requests", "retries", "errors", "throttled")
    )
    return health.groupBy(*_WINDOW_KEY).agg(
        *sums, F.max("max_elapsed_ms").alias("max_elapsed_ms")
    )


RESPONSE_JOURNAL = Log(
    "response_journal",
    f"{_REQUEST_SCHEMA}, page_limit int, item_count bigint, ending string",
    SCAN_KEY,
    dated_by="loaded_at",
)
SCAN_STATES = Log(
    "scan_states",
    f"{_SCAN_SCHEMA}, state string, stop_offset bigint, items_ready bigint",
    SCAN_KEY,
    keep_latest_revision(*SCAN_KEY),
)
REQUEST_JOURNAL = Log(
    "request_journal",
    f"{_REQUEST_SCHEMA}, requested_at timestamp, elapsed_ms int",
    REQUEST_KEY,
    dated_by="requested_at",
)
REQUEST_HEALTH = Log(
    "request_health",
    """resource string, window_start timestamp, requests bigint, retries bigint, errors bigint,
    throttled bigint, max_elapsed_ms int""",
    _WINDOW_KEY,
    _aggregate_request_health,
)


def start_scan_states(
    pages: DataFrame, catalog: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Track each scan's progress in ``SCAN_STATES``, updating it for late pages and retries.

    Response bodies are parsed on arrival; the journal stores only the outcome and item count.
    """

    def decode_batch(batch: DataFrame) -> DataFrame:
        return decode_responses(repartition_small_scan(batch), catalog)

    def recompute_progress(
        dataset: Dataset, incoming_df: DataFrame, days: set[str]
    ) -> DataFrame:
        journal_df = RESPONSE_JOURNAL.look_up(dataset, incoming_df, days.__contains__)
        return scan_states(incoming_df.union(journal_df))

    return start_journal_writer(
        pages,
        root,
        RESPONSE_JOURNAL,
        decode_batch,
        SCAN_STATES,
        recompute_progress,
        every,
    )


def start_request_health(
    pages: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain request, error and throttling counts per 15-minute window in ``REQUEST_HEALTH``.

    Each batch is deduplicated against the journal before its requests are counted.
    """

    def count_new_requests(
        dataset: Dataset, incoming_df: DataFrame, days: set[str]
    ) -> DataFrame:
        journal_df = REQUEST_JOURNAL.look_up(dataset, incoming_df, days.__contains__)
        return request_health(
            incoming_df.join(journal_df, list(REQUEST_KEY), "left_anti")
        )

    return start_journal_writer(
        pages.drop("body"),
        root,
        REQUEST_JOURNAL,
        lambda batch: batch,
        REQUEST_HEALTH,
        count_new_requests,
        every,
    )
