"""Reports on the run log, which has one row per scan."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.catalog import explode_by_resource
from tallylake.operators.changes import COUNT_COLUMNS
from tallylake.operators.hot_keys import (
    first_after,
    in_order,
    get_last_row_per_key,
    skew_join,
    with_preceding_values,
)
from tallylake.operators.keys import FEED_KEY, RUN_KEY, SCAN_KEY
from tallylake.operators.scans import SKIPPED_STATUSES

RUN_ORDER = ("finished_at", "loaded_at")


def _null_unless_ok(column: str) -> Column:
    return F.expr(f"if(status = 'ok', {column}, NULL)")


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Summarize each run with its timestamps, successful-scan ``totals`` and per-resource stats."""
    status = F.col("status")
    is_skipped = status.isin(*SKIPPED_STATUSES.values())
    totals = F.struct(
        F.count_if(status == "ok").alias("resources_ok"),
        F.count_if(is_skipped).alias("resources_skipped"),
        F.count_if((status != "ok") & ~is_skipped).alias("resources_failed"),
        *(
            F.coalesce(F.sum(_null_unless_ok(name)), F.lit(0)).alias(name)
            for name in COUNT_COLUMNS
        ),
    )
    # A run has one row per resource, so the collected list is bounded by the catalog size.
    load_id = (
        F.col("load_id") if "load_id" in run_log.columns else F.lit(None).cast("string")
    )
    resources = F.collect_list(
        F.struct(
            "resource", "status", *COUNT_COLUMNS, "error", load_id.alias("load_id")
        )
    )
    return run_log.groupBy(*RUN_KEY).agg(
        F.max("run_id").alias("run_id"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        totals.alias("totals"),
        F.sort_array(resources).alias("resources"),
    )


def count_latest_statuses(scans: DataFrame) -> DataFrame:
    """Count ``tenants`` by resource and status, using each tenant's latest run."""
    latest_runs = scans.groupBy("tenant_id").agg(F.max("loaded_at").alias("loaded_at"))
    by_status = skew_join(scans, latest_runs, RUN_KEY, "left_semi").groupBy(
        "resource", "status"
    )
    return by_status.agg(F.count("*").alias("tenants"))


def get_latest_run_keys(df: DataFrame) -> DataFrame:
    """Return the key of each tenant's most recently finished run."""
    return get_last_row_per_key(
        df.select("tenant_id", *RUN_ORDER), ["tenant_id"], RUN_ORDER
    ).select(*RUN_KEY)


def last_run_resources(run_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report each tenant's latest run by resource; missing catalog resources are ``not_run``."""
    latest_runs = get_latest_run_keys(run_log)
    latest_scans = skew_join(run_log, latest_runs, RUN_KEY, "left_semi")
    return latest_scans.join(
        explode_by_resource(latest_runs, catalog), list(SCAN_KEY), "full"
    ).selectExpr(
        *FEED_KEY,
        "loaded_at",
        "coalesce(status, 'not_run') AS status",
        "if(status = 'ok', extracted_rows, NULL) AS extracted_rows",
        "if(status = 'failed', error, NULL) AS error",
    )


def freshness(
    run_log: DataFrame, stale_after: timedelta = timedelta(hours=36)
) -> DataFrame:
    """Report each feed's last success, last change and staleness relative to the latest run."""
    has_changes = F.expr("rows_new > 0 OR rows_updated > 0")
    latest_successes = (
        run_log.filter("status = 'ok'")
        .groupBy(*FEED_KEY)
        .agg(F.max("loaded_at").alias("ok_at"))
    )
    feeds = (
        skew_join(run_log, latest_successes, FEED_KEY, "left")
        .groupBy(*FEED_KEY)
        .agg(
            F.max_by("status", "loaded_at").alias("last_status"),
            F.max("ok_at").alias("last_ok_at"),
            F.max(F.when(has_changes, _null_unless_ok("loaded_at"))).alias(
                "last_change_at"
            ),
            F.expr("count_if(ok_at IS NULL OR loaded_at > ok_at)").alias(
                "runs_since_ok"
            ),
        )
    )
    age_micros = run_log.select(
        F.max(F.unix_micros("loaded_at"))
    ).scalar() - F.unix_micros("last_ok_at")
    is_stale = F.coalesce(
        age_micros > stale_after // timedelta(microseconds=1), F.lit(True)
    )
    return feeds.withColumn("is_stale", is_stale)


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find each feed's streaks of consecutive failed scans and their recovery times."""
    window_columns = {
        "broken_at": first_after(F.expr("if(status != 'failed', loaded_at, NULL)")),
        "recovered_at": first_after(_null_unless_ok("loaded_at")),
    }
    return (
        in_order(
            run_log.select(*SCAN_KEY, "status", "error"),
            FEED_KEY,
            ["loaded_at"],
            window_columns,
        )
        .filter("status = 'failed'")
        .groupBy(*FEED_KEY, "broken_at")
        .agg(
            F.min("loaded_at").alias("first_failed_at"),
            F.max("loaded_at").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
            F.max_by("error", "loaded_at").alias("last_error"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .drop("broken_at")
    )


def volume_anomalies(
    run_log: DataFrame,
    lookback: int = 7,
    min_runs: int = 3,
    min_baseline: float = 5,
    tolerance: float = 0.5,
) -> DataFrame:
    """Find successful scans whose row count deviates from the baseline by more than ``tolerance``.

    The baseline is the median of up to ``lookback`` preceding successful scans of the same feed,
    and ``tolerance`` is a fraction of it.
    """
    row_count = F.col("extracted_rows")
    baseline = F.col("baseline")
    prior_run_count = F.size("recent")
    volumes = run_log.filter("status = 'ok' AND extracted_rows IS NOT NULL").select(
        *SCAN_KEY, row_count
    )
    median = F.expr(
        "recent[(size(recent) - 1) div 2] / 2 + recent[size(recent) div 2] / 2"
    )
    anomaly = F.when(row_count < baseline * (1 - tolerance), "drop").when(
        row_count > baseline * (1 + tolerance), "spike"
    )
    return (
        with_preceding_values(
            volumes, FEED_KEY, ["loaded_at"], "extracted_rows", lookback
        )
        .withColumn("recent", F.sort_array("recent"))
        .withColumn("baseline", F.when(prior_run_count >= min_runs, median))
        .select(
            *FEED_KEY,
            "loaded_at",
            "extracted_rows",
            "baseline",
            anomaly.alias("anomaly"),
        )
        .filter((baseline >= min_baseline) & F.isnotnull("anomaly"))
    )
