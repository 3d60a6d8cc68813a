"""Reconstruct completed scans and their items from a log of paginated responses.

A scan requests offsets 0, limit, 2 * limit and so on. It terminates at the first page that is
missing, failed, unparseable or shorter than the limit; only a short page indicates success.
Bodies are parsed once, at read time. Pagination is then resolved on one narrow row per page, so
that a scan is never processed by a single task, however large it is.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import utc_text
from tallylake.functions.json_columns import parse_page_body
from tallylake.operators.catalog import filter_to_catalog
from tallylake.operators.hot_keys import first_after, in_order, skew_join, sum_before
from tallylake.operators.key_filter import bloom_filter_join, get_max_broadcast_rows
from tallylake.operators.keys import REQUEST_KEY, SCAN_KEY
from tallylake.sources.scratch import materialize, materialize_with_metrics

# HTTP statuses that indicate a resource is unavailable to a tenant, rather than a load failure.
SKIPPED_STATUSES = {403: "skipped_forbidden", 404: "skipped_not_found"}
SHORT_PAGE = "short_page"


def decode_responses(
    pages: DataFrame,
    catalog: DataFrame,
    fields: Sequence[str] = (),
    raw: bool = False,
    ignoring: Iterable[str] = (),
) -> DataFrame:
    """Validate each response for a catalog resource independently and extract its item ``fields``.

    ``ending`` is the reason a scan would terminate at this response, or null for a full page.
    """
    status = F.col("http_status")
    body = F.when(status < 400, F.col("body"))
    content = parse_page_body(
        body, utc_text("loaded_at"), F.col("run_id"), fields, raw, ignoring
    )
    error_reason = (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .otherwise(F.col("content.problem"))
    )
    is_short = F.col("content.item_count") < F.col("page_limit")
    decoded = filter_to_catalog(pages, catalog).withColumn("content", content)
    return decoded.select(
        *REQUEST_KEY,
        "run_id",
        "requested_at",
        "elapsed_ms",
        "page_limit",
        "http_status",
        "content.item_count",
        *(f"content.{name}" for name in fields),
        F.coalesce(error_reason, F.when(is_short, SHORT_PAGE)).alias("ending"),
        F.when(error_reason.isNotNull(), F.col("body")).alias("faulty_body"),
    )


def count_responses(pages: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Count distinct ``responses`` and compute any ``extra_aggregates`` per scan."""
    aggregates = {
        "responses": F.count_distinct("page_offset", "attempt")
    } | extra_aggregates
    return pages.groupBy(*SCAN_KEY).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def follow_pagination(
    responses: DataFrame,
    extra_columns: Sequence[str] = (),
    max_pages: int | None = None,
) -> DataFrame:
    """Return the latest attempt for each page of a scan, up to and including its terminal page.

    An expected page that was never logged has ``ending`` set to ``missing_page``. Every row also
    has ``items_before`` and ``scan_ending``, the ``ending`` of its scan's terminal page.
    ``max_pages`` is an upper bound on the number of pages per scan, if known.
    """
    offset = F.col("page_offset")
    limit = F.col("page_limit")
    is_valid_offset = (offset >= 0) & (offset % limit == 0)
    response = F.struct(
        "attempt", "http_status", "item_count", "ending", *extra_columns
    )

    def build_page(page_offset: Column, content: Column) -> Column:
        return F.struct(page_offset.alias("page_offset"), content.alias("response"))

    # Add placeholders at offset 0 and after each full page, so that missing pages appear as rows.
    candidate_pages = F.array(
        build_page(F.lit(0), F.lit(None)),
        F.when(is_valid_offset, build_page(offset, response)),
        F.when(
            is_valid_offset & F.isnull("ending"),
            build_page(F.try_add(offset, limit), F.lit(None)),
        ),
    )
    pages = (
        responses.select(*SCAN_KEY, "page_limit", F.inline(candidate_pages))
        .filter("page_offset IS NOT NULL")
        .groupBy(*SCAN_KEY, "page_limit", "page_offset")
        .agg(F.max("response").alias("response"))
        .select(*SCAN_KEY, "page_limit", "page_offset", "response.*")
        .withColumn("ending", F.expr("if(attempt IS NULL, 'missing_page', ending)"))
    )
    window_columns = {
        "items_before": sum_before(F.col("item_count")),
        "endings_before": sum_before(F.isnotnull("ending")),
        "next_ending": first_after(F.col("ending")),
    }
    return (
        in_order(
            pages,
            SCAN_KEY,
            ["page_offset"],
            window_columns,
            sized_like=responses,
            at_most=max_pages,
        )
        .filter("endings_before = 0")
        .withColumn("scan_ending", F.coalesce("ending", "next_ending"))
        .drop("endings_before", "next_ending")
    )


def get_terminal_pages(pages_read: DataFrame) -> DataFrame:
    """Return each scan's terminal page with the resulting scan ``status``."""
    status = F.when(F.col("ending") == SHORT_PAGE, "ok")
    for http_status, label in SKIPPED_STATUSES.items():
        status = status.when(F.col("http_status") == http_status, label)
    return pages_read.filter("ending IS NOT NULL").withColumn(
        "status", status.otherwise("failed")
    )


def scan_states(responses: DataFrame) -> DataFrame:
    """Return the progress of scans that may still be running; a missing page means ``waiting``."""
    return get_terminal_pages(follow_pagination(responses)).selectExpr(
        *SCAN_KEY,
        "if(ending = 'missing_page', 'waiting', status) AS state",
        "page_offset AS stop_offset",
        "items_before + if(status = 'ok', item_count, 0) AS items_ready",
    )


def _explode_items(
    responses: DataFrame, fields: Sequence[str], condition: str = "true"
) -> DataFrame:
    zipped = f"if({condition}, arrays_zip({', '.join(fields)}), NULL)"
    items = responses.selectExpr("*", f"posexplode({zipped}) AS (position, item)")
    return items.selectExpr("*", "struct(response_id, position) AS row_id")


@dataclass(frozen=True)
class Scans:
    """Scans reconstructed from a page log. Create instances with ``read_scans``.

    Each of the item ``fields`` is a separate column in the materialized responses, so column
    pruning skips the payloads when a query selects only ids and hashes.
    """

    responses: DataFrame
    pages_read: DataFrame
    fields: Sequence[str]
    response_count: int

    def endings(self) -> DataFrame:
        """Return each scan's terminal page and status."""
        return get_terminal_pages(self.pages_read)

    def outcomes(self) -> DataFrame:
        """Return each scan's status, with page and item counts for successful scans."""
        return self.endings().selectExpr(
            *SCAN_KEY,
            "status",
            "if(status = 'ok', page_offset div page_limit + 1, NULL) AS page_count",
            "if(status = 'ok', items_before + item_count, NULL) AS item_count",
        )

    def ledger_rows(self) -> DataFrame:
        """Return the ``outcomes`` with each scan's count of distinct ``responses``."""
        return self.outcomes().join(count_responses(self.responses), list(SCAN_KEY))

    def successful(self) -> DataFrame:
        """Return the outcomes of successful scans, including empty ones."""
        return self.outcomes().filter("status = 'ok'")

    def items(
        self, *fields: str, of: DataFrame | None = None, stored: bool = False
    ) -> DataFrame:
        """Return each successful scan's items, numbered from 1, with ``fields`` (default: all).

        ``of`` filters to the given scans and adds its non-key columns to their items. The join runs
        before exploding, as there are far fewer pages than items. Set ``stored`` to materialize the
        joined pages for a job that runs several actions. Each action then explodes only the pages
        that pass its scan-level filters.
        """
        fields = fields or self.fields
        valid_pages = self.pages_read.filter(F.col("scan_ending") == SHORT_PAGE)
        extra_columns = []
        if of is not None:
            valid_pages = skew_join(valid_pages, of, SCAN_KEY)
            extra_columns = of.drop(*SCAN_KEY).columns
        valid_pages = valid_pages.selectExpr(
            "response_id", "items_before", *extra_columns
        )
        if self.response_count <= get_max_broadcast_rows(valid_pages):
            pages = self.responses.join(F.broadcast(valid_pages), "response_id")
        elif of is None:
            pages = self._with_items_before(valid_pages)
        else:
            # An inner join could broadcast the responses, which are far larger in memory than on disk.
            pages = self.responses.join(valid_pages, "response_id", "left")
        if stored:
            required_columns = (
                *SCAN_KEY,
                "page_offset",
                "run_id",
                *valid_pages.columns,
                *fields,
            )
            pages = materialize(
                pages.filter("item_count > 0").select(*required_columns)
            )
        return _explode_items(pages, fields, "items_before IS NOT NULL").selectExpr(
            *SCAN_KEY,
            "items_before + position + 1 AS item_no",
            "page_offset",
            "run_id",
            "row_id",
            "item.*",
            *extra_columns,
        )

    def _with_items_before(self, valid_pages: DataFrame) -> DataFrame:
        """Add ``items_before`` to the responses.

        Most responses are valid pages where it equals ``page_offset``; only the rest are shuffled.
        """
        non_empty = self.responses.filter("item_count > 0").select(
            "response_id", "page_offset"
        )
        overrides = (
            non_empty.join(valid_pages, "response_id", "left")
            .filter("items_before IS DISTINCT FROM page_offset")
            .selectExpr("response_id", "struct(items_before) AS irregular")
        )
        pages = bloom_filter_join(
            self.responses, materialize(overrides), ["response_id"], "left"
        )
        items_before = F.expr(
            "if(irregular IS NULL, page_offset, irregular.items_before)"
        )
        return pages.withColumn("items_before", items_before)

    def look_up(self, df: DataFrame, max_rows: int, *fields: str) -> DataFrame:
        """Join ``run_id`` and ``fields`` by ``row_id`` onto a narrow ``df`` of up to ``max_rows``."""
        items = _explode_items(self.responses, fields).selectExpr(
            "run_id", "row_id", "item.*"
        )
        return bloom_filter_join(items, df, ["row_id"], at_most=max_rows)

    def rejects(self) -> DataFrame:
        """Return the terminal response and discarded item count of each failed or skipped scan."""
        unsuccessful = self.endings().filter("status != 'ok'")
        error_responses = self.responses.filter("faulty_body IS NOT NULL")
        joined = unsuccessful.join(
            error_responses.select("response_id", "faulty_body"), "response_id", "left"
        )
        return joined.selectExpr(
            *SCAN_KEY,
            "page_offset",
            "ending AS reason",
            "attempt",
            "http_status",
            "faulty_body AS body",
            "items_before AS items_discarded",
        )

    def stored(self) -> "Scans":
        """Return a copy with ``pages_read`` materialized, to avoid recomputing it on each action."""
        return replace(self, pages_read=materialize(self.pages_read))


def read_scans(
    pages: DataFrame,
    catalog: DataFrame,
    *fields: str,
    raw: bool = False,
    ignoring: Iterable[str] = (),
) -> Scans:
    """Reconstruct all scans in a page log, extracting ``ITEM_FIELDS`` with ``parse_page_body``."""
    decoded = decode_responses(pages, catalog, fields, raw, ignoring)
    responses, metrics = materialize_with_metrics(
        decoded.withColumn("response_id", F.monotonically_increasing_id()),
        # Add 2 because pages are zero-indexed and one more may be expected after the last logged page.
        max_pages=F.expr("coalesce(max(page_offset / page_limit), 0) + 2"),
        responses=F.count("*"),
    )
    pages_read = follow_pagination(
        responses, ["response_id"], int(metrics["max_pages"])
    )
    return Scans(responses, pages_read, fields, metrics["responses"])
