"""Find the scans in a growing page log that a job has not yet loaded.

Each job keeps a *ledger* table with the status and processed response count of every scan. A scan
is pending while the log has more responses, so a late page or retry causes it to be reprocessed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.catalog import filter_to_catalog
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.key_filter import bloom_filter_join
from tallylake.operators.keys import FEED_KEY, SCAN_KEY
from tallylake.operators.scans import count_responses
from tallylake.sources.dataset import Dataset, Table
from tallylake.sources.scratch import materialize, materialize_with_metrics


def make_ledger_table(name: str) -> Table:
    """Define a ledger table for a job that has no scan log to use as its ledger."""
    scan_key_schema = "tenant_id bigint, loaded_at timestamp, resource string"
    return Table(name, f"{scan_key_schema}, status string, responses bigint")


@dataclass(frozen=True)
class PendingBatch:
    """The ``pages`` to load, and the previously loaded (``reopened``) scans, with ``was_ok``.

    A feed is ``late`` if it has a pending scan at or before ``loaded_until``, its last successful
    scan. If the feed will be replayed, ``redo_from`` is the time of the scan to replay from.

    If ``only_new_runs`` is true, all pending scans are known to be newer than any in the ledger,
    so ledger lookups can be skipped.
    """

    pages: DataFrame
    reopened: DataFrame
    late: DataFrame
    only_new_runs: bool = False

    def redone_feeds(self) -> DataFrame:
        return self.late.filter("redo_from IS NOT NULL").select(*FEED_KEY)


@dataclass(frozen=True)
class _StoredScans:
    rows: DataFrame
    count: int
    earliest: int | None

    @classmethod
    def of(cls, scans: DataFrame) -> "_StoredScans":
        earliest = F.min(F.unix_micros("loaded_at"))
        rows, metrics = materialize_with_metrics(
            scans, count=F.count("*"), earliest=earliest
        )
        return cls(rows, **metrics)

    def pages(self, page_log: DataFrame) -> DataFrame:
        """Return these scans' pages. Pushing down the earliest load time skips older bodies."""
        keys = self.rows.select(*SCAN_KEY)
        return bloom_filter_join(
            _filter_loaded_since(page_log, self.earliest),
            keys,
            SCAN_KEY,
            "left_semi",
            self.count,
        )


def _filter_loaded_since(df: DataFrame, since_micros: int | None) -> DataFrame:
    return df.filter(
        F.col("loaded_at") >= F.timestamp_micros(F.lit(since_micros).cast("bigint"))
    )


class Backlog:
    """The scans in a page log with responses not yet recorded in ``ledger``.

    If given, ``arrived`` must contain every page logged since the job last ran. Older runs are
    then skipped without reading their keys.
    """

    def __init__(
        self,
        dataset: Dataset,
        ledger: Table,
        pages: DataFrame,
        catalog: DataFrame,
        arrived: DataFrame | None = None,
    ) -> None:
        self._is_first_load = not dataset.parts(ledger)
        self._pages = (
            pages if self._is_first_load else _filter_catalog_pages(pages, catalog)
        )
        self._arrived = arrived
        self._noted = dataset.read(ledger).selectExpr(
            *SCAN_KEY, "status = 'ok' AS was_ok", "responses AS noted"
        )
        timestamp_exprs = "loaded_at AS loaded_until", "loaded_at AS redo_from"
        self._no_feeds = self._noted.selectExpr(*FEED_KEY, *timestamp_exprs).limit(0)

    def grown_scans(self) -> PendingBatch:
        """Return the new and updated scans, for jobs that process each scan independently."""
        if self._is_first_load:
            return PendingBatch(
                self._pages, self._noted, self._no_feeds, only_new_runs=True
            )
        return self._pending(self._grown(), self._no_feeds)

    def in_order(self, from_start: bool = False) -> PendingBatch:
        """Return the scans to load, for jobs in which each scan depends on the previous one.

        Late feeds are replayed so the result is independent of arrival order. A replay needs the
        feed's successful scans starting with the last one before ``redo_from``, or all of them with
        ``from_start``. If the log no longer has these in full, they are left as originally loaded.
        """
        if self._is_first_load:
            return self.grown_scans()
        changed_scans = self._grown()
        feed_window = Window.partitionBy(*FEED_KEY)
        if _filter_loaded_since(self._noted, changed_scans.earliest).isEmpty():
            return self._pending(changed_scans, self._no_feeds, only_new_runs=True)

        replay_starts = changed_scans.rows.groupBy(*FEED_KEY).agg(
            F.min("loaded_at").alias("redo_from")
        )
        baseline_at = F.max(F.expr("if(loaded_at < redo_from, loaded_at, NULL)")).over(
            feed_window
        )
        required_scans = _StoredScans.of(
            skew_join(self._noted.filter("was_ok"), replay_starts, FEED_KEY)
            .withColumns(
                {
                    "loaded_until": F.max("loaded_at").over(feed_window),
                    "base": baseline_at,
                }
            )
            .filter("redo_from <= loaded_until")
            .filter(F.lit(from_start) | F.expr("base IS NULL OR loaded_at >= base"))
        )
        if not required_scans.count:
            return self._pending(changed_scans, self._no_feeds)

        response_counts = required_scans.rows.join(
            count_responses(required_scans.pages(self._pages)), list(SCAN_KEY), "left"
        )
        is_complete = F.bool_and(F.expr("(responses >= noted) IS TRUE")).over(
            feed_window
        )
        checked_scans = materialize(
            response_counts.withColumn(
                "redo_from", F.when(is_complete, F.col("redo_from"))
            )
        )
        replay_scans = checked_scans.filter("redo_from IS NOT NULL").select(
            *changed_scans.rows.columns
        )
        scans = _StoredScans.of(
            changed_scans.rows.filter("was_ok IS NOT TRUE").union(replay_scans)
        )
        late_feeds = checked_scans.filter("loaded_at = loaded_until").select(
            *self._no_feeds.columns
        )
        return self._pending(scans, late_feeds)

    def _grown(self) -> _StoredScans:
        pages = self._pages
        if self._arrived is not None:
            (earliest,) = self._arrived.select(
                F.min(F.unix_micros("loaded_at"))
            ).first()
            pages = _filter_loaded_since(pages, earliest)
        response_counts = count_responses(pages).join(
            self._noted, list(SCAN_KEY), "left"
        )
        return _StoredScans.of(
            response_counts.filter("responses > nvl(noted, 0)").select(
                *SCAN_KEY, "was_ok"
            )
        )

    def _pending(
        self, scans: _StoredScans, late_feeds: DataFrame, only_new_runs: bool = False
    ) -> PendingBatch:
        reopened = (
            scans.rows.limit(0)
            if only_new_runs
            else scans.rows.filter("was_ok IS NOT NULL")
        )
        return PendingBatch(
            scans.pages(self._pages), reopened, late_feeds, only_new_runs
        )


def _filter_catalog_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    return filter_to_catalog(pages, catalog).select(*pages.columns)
