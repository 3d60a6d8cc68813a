"""Data quality checks and request metrics for completed scans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.operators.keys import FEED_KEY, REQUEST_KEY, SCAN_KEY
from tallylake.operators.scans import Scans

IS_FAILED_REQUEST = "(http_status IS NULL OR http_status >= 400)"


def find_truncated_scans(scans: Scans) -> DataFrame:
    """Find successful scans that appear truncated.

    A scan is flagged if items were logged past its terminal page, or if it has fewer than half as
    many items as the feed's previous successful scan.
    """
    successful = scans.endings().filter("status = 'ok'")
    total_items = "items_before + item_count AS item_count"
    successful = successful.selectExpr(
        *SCAN_KEY, "page_offset AS end_offset", total_items
    )
    logged_pages = (
        scans.responses.filter("page_offset > 0")
        .groupBy(*SCAN_KEY, "page_offset")
        .agg(F.max_by("item_count", "attempt").alias("page_items"))
    )
    trailing_counts = (
        skew_join(logged_pages, successful, SCAN_KEY)
        .filter("page_offset > end_offset")
        .groupBy(*SCAN_KEY)
        .agg(F.sum("page_items").alias("items_beyond"))
    )
    previous_count = F.lag("item_count").over(
        Window.partitionBy(*FEED_KEY).orderBy("loaded_at")
    )
    return (
        successful.withColumn("previous_count", previous_count)
        .join(trailing_counts, list(SCAN_KEY), "left")
        .fillna(0, ["items_beyond"])
        .filter("items_beyond > 0 OR 2 * item_count < previous_count")
        .select(*SCAN_KEY, "item_count", "items_beyond", "previous_count")
    )


def find_duplicate_ids(items: DataFrame) -> DataFrame:
    """Find entity ids that are duplicated within a scan, and count their distinct row hashes."""
    key = (*SCAN_KEY, "entity_id")
    items_with_id = items.filter("entity_id IS NOT NULL")
    duplicate_keys = items_with_id.groupBy(*key).count().filter("count > 1")
    return (
        skew_join(items_with_id, duplicate_keys, key, "left_semi")
        .groupBy(*key)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("row_hash").alias("distinct_contents"),
            F.min("item_no").alias("first_item_no"),
            F.max("item_no").alias("last_item_no"),
            F.count_distinct("page_offset").alias("page_count"),
        )
    )


def deduplicate_requests(pages: DataFrame) -> DataFrame:
    """Deduplicate the page log by request key, dropping the response bodies."""
    requests = pages.select(*REQUEST_KEY, "requested_at", "http_status", "elapsed_ms")
    return requests.dropDuplicates(list(REQUEST_KEY))


def retry_stats(pages: DataFrame) -> DataFrame:
    """Aggregate retries, throttling, errors and backoff seconds per run and resource."""
    request_metrics = {
        "throttled": "count_if(http_status = 429)",
        "server_errors": "count_if(http_status BETWEEN 500 AND 599)",
        "timeouts": "count_if(http_status IS NULL)",
        # Backoff is one second after a failed first attempt and two after a failed second attempt.
        "backoff_seconds": "sum(if(is_bad AND attempt IN (1, 2), attempt, 0))",
    }
    page_stats = (
        deduplicate_requests(pages)
        .withColumn("is_bad", F.expr(IS_FAILED_REQUEST))
        .groupBy(*SCAN_KEY, "page_offset")
        .agg(
            F.count("*").alias("requests"),
            F.bool_or("is_bad").alias("had_trouble"),
            F.max_by("is_bad", "attempt").alias("is_lost"),
            *(
                F.expr(metric_sql).alias(name)
                for name, metric_sql in request_metrics.items()
            ),
        )
    )
    return page_stats.groupBy("loaded_at", "resource").agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("page_count"),
        F.expr("count_if(had_trouble AND NOT is_lost)").alias("recovered_pages"),
        F.count_if("is_lost").alias("lost_pages"),
        *(F.sum(name).alias(name) for name in request_metrics),
    )


def request_health(pages: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Aggregate requests, retries, errors and throttling per resource and request-time window."""
    return (
        deduplicate_requests(pages)
        .withColumn("window_start", F.window("requested_at", window).start)
        .groupBy("resource", "window_start")
        .agg(
            F.count("*").alias("requests"),
            F.expr("count_if(attempt > 1)").alias("retries"),
            F.expr(f"count_if({IS_FAILED_REQUEST})").alias("errors"),
            F.expr("count_if(http_status = 429)").alias("throttled"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )


def request_latency(pages: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate latency percentiles per resource using mergeable quantile summaries."""
    quantiles = F.percentile_approx(
        "elapsed_ms", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        deduplicate_requests(pages.filter("elapsed_ms IS NOT NULL"))
        .groupBy("resource")
        .agg(
            F.count("*").alias("requests"),
            F.max("elapsed_ms").alias("max_ms"),
            quantiles.alias("ms"),
        )
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
        )
    )
