"""Queries over the run log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import models, run_log
from tallylake.plans.run_archive import read_archived_totals, publish_runs
from tallylake.queries.inputs import create_scratch_dataset
from tallylake.sources.tables import read_table


def _read_resource_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "resource_runs")


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each run's summary document and return the totals for the archived runs."""
    dataset = create_scratch_dataset(spark)
    publish_runs(dataset, _read_resource_runs(spark, folder))
    return read_archived_totals(dataset)


def last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-resource results of each tenant's latest run, including resources not run."""
    catalog = read_table(spark, folder, "resource_catalog")
    return run_log.last_run_resources(_read_resource_runs(spark, folder), catalog)


def resource_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each resource's last load and last change times, flagging stale resources."""
    return run_log.freshness(_read_resource_runs(spark, folder))


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Group each resource's consecutive failures into incidents with recovery timestamps."""
    return run_log.failure_streaks(_read_resource_runs(spark, folder))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect successful scans whose row count drops or spikes relative to the recent baseline."""
    return run_log.volume_anomalies(_read_resource_runs(spark, folder))


def run_duration_model(
    spark: SparkSession,
    folder: str,
    train_before: datetime = datetime(2026, 3, 18, tzinfo=UTC),
) -> DataFrame:
    """Train a model that predicts run duration from volume and failures, to detect slow runs."""
    return models.predict_run_durations(
        _read_resource_runs(spark, folder), train_before
    )
