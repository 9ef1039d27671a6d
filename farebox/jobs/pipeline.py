"""Windowed pipeline jobs over a data folder of landed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs import warehouse as warehouse_jobs
from farebox.operators import quality as q
from farebox.operators.sinks import Warehouse
from farebox.plans import audits
from farebox.plans import warehouse as wh
from farebox.plans import windowed as wp
from farebox.plans.reconciliation import layer_checks
from farebox.session import configure
from farebox.sources.landed import read_table

log = logging.getLogger(__name__)

RUN_TIME = "2026-01-05 00:00:00"


def _landed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    configure(spark)
    return {s: read_table(spark, data_dir, f"{s}_trips") for s in ("yellow", "green")}


def _log_failures(results: DataFrame, model: str) -> list[tuple]:
    failed = q.failures(results.withColumn("model", F.lit(model)))
    for _, check, column, n in failed:
        log.warning("check failed on %s: %s(%s): %d", model, check, column, n)
    return failed


def trip_ingestion(spark: SparkSession, data_dir: str, start: str = "2025-01-15", end: str = "2025-03-01",
                   run_ts: str = RUN_TIME) -> DataFrame:
    """Append the harmonized rows of the window's yellow and green files to a raw ingestion
    table and return that table."""
    pipeline = wp.WindowedPipeline(Warehouse(spark, label="ingest"))
    pipeline.ingest(_landed(spark, data_dir), ["yellow", "green"], start, end, run_ts)
    return pipeline.raw()


def _staged_window(spark: SparkSession, data_dir: str, start: str, end: str) -> tuple[wp.WindowedPipeline, DataFrame]:
    configure(spark)
    pipeline = wp.WindowedPipeline(Warehouse(spark, label="staging"))
    payments = pipeline.load_payments(read_table(spark, data_dir, "payment_types"))
    rows = pipeline.stage(start, end, raw=read_table(spark, data_dir, "ingested_trips"), payments=payments)
    return pipeline, rows


def staged_trips_refresh(spark: SparkSession, data_dir: str, start: str = "2025-04-01",
                         end: str = "2025-05-01") -> DataFrame:
    """Stage the window from the raw ingestion table into a staging table, check it, and
    return the staging table."""
    pipeline, rows = _staged_window(spark, data_dir, start, end)
    _log_failures(wp.staging_checks(rows), "staged_trips")
    return pipeline.staged()


def daily_trip_report(spark: SparkSession, data_dir: str, start: str = "2025-04-01",
                      end: str = "2025-05-01") -> DataFrame:
    """Stage the window, then publish the daily report view over it and check the report."""
    pipeline, _ = _staged_window(spark, data_dir, start, end)
    report = pipeline.publish_report(start, end)
    _log_failures(wp.report_checks(report), "trips_report")
    return report


def staging_checks(spark: SparkSession, data_dir: str, start: str = "2025-04-01",
                   end: str = "2025-05-01", fail_on_check_failure: bool = False) -> DataFrame:
    """The twelve staging checks on the staged window, one row each. Failures are logged; on request
    they fail the run."""
    _, rows = _staged_window(spark, data_dir, start, end)
    results = wp.staging_checks(rows)
    failed = _log_failures(results, "staged_trips")
    if failed and fail_on_check_failure:
        raise q.DataTestFailure(failed)
    return results


def payment_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    pipeline = wp.WindowedPipeline(Warehouse(spark, label="payments"))
    table = pipeline.load_payments(read_table(spark, data_dir, "payment_types"))
    _log_failures(pipeline.payment_results, "payment_lookup")
    return table


def windowed_trip_run(spark: SparkSession, data_dir: str, start: str = "2025-03-01", end: str = "2025-04-01",
                      run_ts: str = RUN_TIME) -> DataFrame:
    """The whole windowed pipeline on an empty raw table; returns the daily report. Check
    failures are logged and returned in the run's results rather than stopping the run."""
    pipeline = wp.WindowedPipeline(Warehouse(spark, label="window_run"))
    run = pipeline.run(_landed(spark, data_dir), read_table(spark, data_dir, "payment_types"),
                       ["yellow", "green"], start, end, run_ts, fail_on_check_failure=False)
    for model, check, column, n in run.failed:
        log.warning("check failed on %s: %s(%s): %d", model, check, column, n)
    return run.report


def warehouse_reconciliation(spark: SparkSession, data_dir: str, start: str = "2025-04-01", end: str = "2025-05-01",
                             files: int = 36, fail: bool = False) -> DataFrame:
    """Seven checks that no layer of the warehouse or of the windowed pipeline loses trips or money. Each
    layer is stored once and then counted."""
    warehouse, fact = warehouse_jobs.stored_fact(spark, data_dir, "reconciliation")
    mart = warehouse.replace_table(wh.monthly_zone_revenue(fact), "fct_monthly_zone_revenue")
    pipeline, staged = _staged_window(spark, data_dir, start, end)
    landed = _landed(spark, data_dir)
    names = landed["yellow"].select("source_file").unionByName(landed["green"].select("source_file"))
    keyed = warehouse_jobs.keyed_trips(spark, data_dir)
    return q.check_values(spark, layer_checks(names, keyed, fact, mart, staged, pipeline.publish_report(start, end), files), fail)


def staging_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return audits.staging_loss_audit(read_table(spark, data_dir, "ingested_trips"))


def trip_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return audits.trip_correction_history(read_table(spark, data_dir, "ingested_trips"))
