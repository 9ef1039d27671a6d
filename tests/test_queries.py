"""Every query compared with its SQL statement (run by DuckDB over the same tables), and the
physical plans checked for the choices that matter at scale."""

import pytest

from farebox.jobs import analytics as aj
from farebox.jobs import loads as lj
from farebox.jobs import pipeline as pj
from farebox.jobs import streams as sj
from farebox.jobs import warehouse as wj
from farebox.operators.sinks import Warehouse
from farebox.plans import sql
from support import assert_same_bag, data_dir, duckdb_rows, spark_rows

QUERIES = {
    "staged_green_trips": (wj.staged_green_trips, sql.STG_GREEN),
    "staged_yellow_trips": (wj.staged_yellow_trips, sql.STG_YELLOW),
    "staged_fhv_trips": (wj.staged_fhv_trips, sql.STG_FHV),
    "dev_sample_staging": (wj.dev_sample_staging, sql.DEV_SAMPLE_STAGING),
    "unioned_trips": (wj.unioned_trips, sql.UNIONED),
    "keyed_trips": (wj.keyed_trips, sql.KEYED),
    "zone_dimension": (wj.zone_dimension, sql.ZONE_DIMENSION),
    "fact_trips_build": (wj.fact_trips_build, sql.FACT_TRIPS),
    "monthly_zone_revenue": (wj.monthly_zone_revenue, sql.MONTHLY_ZONE_REVENUE),
    "warehouse_tests": (wj.warehouse_tests, sql.WAREHOUSE_TESTS),
    "warehouse_build": (wj.warehouse_build, sql.MONTHLY_ZONE_REVENUE),
    "best_revenue_zone": (wj.best_revenue_zone, sql.BEST_REVENUE_ZONE),
    "service_month_trip_total": (wj.service_month_trip_total, sql.SERVICE_MONTH_TRIP_TOTAL),
    "yearly_service_revenue": (wj.yearly_service_revenue, sql.YEARLY_SERVICE_REVENUE),
    "borough_monthly_revenue": (wj.borough_monthly_revenue, sql.BOROUGH_MONTHLY_REVENUE),
    "payment_mix_monthly": (wj.payment_mix_monthly, sql.PAYMENT_MIX_MONTHLY),
    "zone_pair_flows": (wj.zone_pair_flows, sql.ZONE_PAIR_FLOWS),
    "trip_duration_anomalies": (wj.trip_duration_anomalies, sql.TRIP_DURATION_ANOMALIES),
    "fact_trips_incremental": (wj.fact_trips_incremental, sql.FACT_TRIPS_INCREMENTAL),
    "late_trip_loss_audit": (wj.late_trip_loss_audit, sql.LATE_TRIP_LOSS_AUDIT),
    "tip_rate_by_zone_hour": (wj.tip_rate_by_zone_hour, sql.TIP_RATE_BY_ZONE_HOUR),
    "dropoff_zone_monthly_revenue": (wj.dropoff_zone_monthly_revenue, sql.DROPOFF_ZONE_MONTHLY_REVENUE),
    "trip_speed_outliers": (wj.trip_speed_outliers, sql.TRIP_SPEED_OUTLIERS),
    "short_trip_count": (aj.short_trip_count, sql.SHORT_TRIP_COUNT),
    "longest_trip_day": (aj.longest_trip_day, sql.LONGEST_TRIP_DAY),
    "top_pickup_zone_day": (aj.top_pickup_zone_day, sql.TOP_PICKUP_ZONE_DAY),
    "largest_tip_dropoff": (aj.largest_tip_dropoff, sql.LARGEST_TIP_DROPOFF),
    "yearly_trip_counts": (aj.yearly_trip_counts, sql.YEARLY_TRIP_COUNTS),
    "monthly_trip_count": (aj.monthly_trip_count, sql.MONTHLY_TRIP_COUNT),
    "distinct_pickup_locations": (aj.distinct_pickup_locations, sql.DISTINCT_PICKUP_LOCATIONS),
    "zero_fare_count": (aj.zero_fare_count, sql.ZERO_FARE_COUNT),
    "partitioned_trip_table": (aj.partitioned_trip_table, sql.PARTITIONED_TRIP_TABLE),
    "vendors_between_dates": (aj.vendors_between_dates, sql.VENDORS_BETWEEN_DATES),
    "table_row_counts": (aj.table_row_counts, sql.TABLE_ROW_COUNTS),
    "fhv_trip_counts": (aj.fhv_trip_counts, sql.FHV_TRIP_COUNTS),
    "column_profile": (aj.column_profile, sql.COLUMN_PROFILE),
    "code_value_audit": (aj.code_value_audit, sql.CODE_VALUE_AUDIT),
    "late_row_audit": (aj.late_row_audit, sql.LATE_ROW_AUDIT),
    "redelivered_trip_audit": (aj.redelivered_trip_audit, sql.REDELIVERED_TRIP_AUDIT),
    "orphan_location_audit": (aj.orphan_location_audit, sql.ORPHAN_LOCATION_AUDIT),
    "fhv_base_monthly_counts": (aj.fhv_base_monthly_counts, sql.FHV_BASE_MONTHLY_COUNTS),
    "extraction_run_summary": (aj.extraction_run_summary, sql.EXTRACTION_RUN_SUMMARY),
    "trip_ingestion": (pj.trip_ingestion, sql.TRIP_INGESTION),
    "staged_trips_refresh": (pj.staged_trips_refresh, sql.STAGED_TRIPS_REFRESH),
    "daily_trip_report": (pj.daily_trip_report, sql.DAILY_TRIP_REPORT),
    "staging_checks": (pj.staging_checks, sql.STAGING_CHECKS),
    "payment_lookup_load": (pj.payment_lookup_load, sql.PAYMENT_LOOKUP_LOAD),
    "windowed_trip_run": (pj.windowed_trip_run, sql.WINDOWED_TRIP_RUN),
    "yellow_monthly_load": (lj.yellow_monthly_load, sql.YELLOW_MONTHLY_LOAD),
    "green_monthly_load": (lj.green_monthly_load, sql.GREEN_MONTHLY_LOAD),
    "yellow_backfill": (lj.yellow_backfill, sql.YELLOW_BACKFILL),
    "csv_export": (lj.csv_export, sql.CSV_EXPORT),
    "monthly_parquet_landing": (lj.monthly_parquet_landing, sql.MONTHLY_PARQUET_LANDING),
    "month_window_read": (lj.month_window_read, sql.MONTH_WINDOW_READ),
    "warehouse_month_update": (wj.warehouse_month_update, sql.MONTHLY_ZONE_REVENUE),
    "zone_service_share": (wj.zone_service_share, sql.ZONE_SERVICE_SHARE),
    "zone_hourly_demand": (wj.zone_hourly_demand, sql.ZONE_HOURLY_DEMAND),
    "peak_active_trips": (wj.peak_active_trips, sql.PEAK_ACTIVE_TRIPS),
    "warehouse_reconciliation": (pj.warehouse_reconciliation, sql.WAREHOUSE_RECONCILIATION),
    "staging_loss_audit": (pj.staging_loss_audit, sql.STAGING_LOSS_AUDIT),
    "trip_correction_history": (pj.trip_correction_history, sql.TRIP_CORRECTION_HISTORY),
    "streaming_staged_trips": (sj.streaming_staged_trips, sql.STREAMING_STAGED_TRIPS),
    "streaming_daily_report": (sj.streaming_daily_report, sql.STREAMING_DAILY_REPORT),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_its_sql(spark, name):
    job, statement = QUERIES[name]
    folder = data_dir("sf0.001")
    assert_same_bag(spark_rows(job(spark, folder)), duckdb_rows(statement, folder))


def test_approximate_counts_stay_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = dict(duckdb_rows(sql.APPROX_DISTINCT_PICKUP_LOCATIONS, folder))
    for source_file, estimate in spark_rows(aj.approx_distinct_pickup_locations(spark, folder)):
        assert abs(estimate - exact[source_file]) <= 0.05 * exact[source_file]
    exact = dict(duckdb_rows(sql.APPROX_MONTHLY_FHV_BASES, folder))
    for month, estimate in spark_rows(aj.approx_monthly_fhv_bases(spark, folder)):
        assert abs(estimate - exact[month]) <= 0.05 * exact[month]


def test_location_preview_takes_pairs_from_distinct_rows(spark):
    folder = data_dir("sf0.001")
    rows = spark_rows(aj.location_preview(spark, folder))
    assert len(rows) == 10
    pairs = duckdb_rows("SELECT PULocationID, DOLocationID, count(*) FROM yellow_trips GROUP BY 1, 2", folder)
    available = {(a, b): n for a, b, n in pairs}
    for pair in set(rows):
        assert rows.count(pair) <= available[pair]


def test_queries_do_not_depend_on_partition_count(spark):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(wj.monthly_zone_revenue(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_bag(few, spark_rows(wj.monthly_zone_revenue(spark, folder)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_broadcasts_lookups_and_uses_no_python(spark):
    plan = _plan(wj.fact_frame(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 3
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan


def test_distinct_pickup_locations_reads_two_columns(spark):
    plan = _plan(aj.distinct_pickup_locations(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<PULocationID:string,source_file:string>" in plan
    assert "PushedFilters: [In(source_file," in plan


def test_vendor_query_prunes_drop_off_partitions(spark):
    plan = _plan(aj.vendors_between_dates(spark, data_dir("sf0.001")))
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan


def test_incremental_load_of_a_stored_fact_moves_no_trips_between_tasks(spark, monkeypatch):
    moved, cluster = [], Warehouse.clustered_for_write

    def counted(warehouse, df, partition_by):
        moved.append(df.count())
        return cluster(warehouse, df, partition_by)

    monkeypatch.setattr(Warehouse, "clustered_for_write", counted)
    assert wj.fact_trips_incremental(spark, data_dir("sf0.001")).count() > 0
    assert sum(moved) == 0
