"""Analytical and audit jobs over a data folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.warehouse import monthly_zone_revenue
from farebox.operators.sinks import Warehouse
from farebox.plans import analytics as a
from farebox.plans import audits
from farebox.session import configure
from farebox.sources.files import external_parquet
from farebox.sources.landed import files_between, read_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def short_trip_count(spark: SparkSession, data_dir: str, start: str = "2025-11-01",
                     end: str = "2025-12-01", max_miles: float = 1.0) -> DataFrame:
    green = _table(spark, data_dir, "green_trips")
    return a.short_trip_count(green, "lpep_pickup_datetime", start, end, max_miles)


def longest_trip_day(spark: SparkSession, data_dir: str, cap: float = 100.0) -> DataFrame:
    return a.longest_trip_day(_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime", cap)


def top_pickup_zone_day(spark: SparkSession, data_dir: str, day: str = "2025-11-18") -> DataFrame:
    return a.top_pickup_zone_day(_table(spark, data_dir, "green_trips"), _table(spark, data_dir, "taxi_zones"),
                                 "lpep_pickup_datetime", day)


def largest_tip_dropoff(spark: SparkSession, data_dir: str, zone_location_id: int = 142,
                        first_day: str = "2025-11-01", last_day: str = "2025-11-30") -> DataFrame:
    return a.largest_tip_dropoff(_table(spark, data_dir, "green_trips"), _table(spark, data_dir, "taxi_zones"),
                                 "lpep_pickup_datetime", zone_location_id, first_day, last_day)


def yearly_trip_counts(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    frames = {"yellow": (_table(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime"),
              "green": (_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime")}
    return a.trips_in_year(frames, year)


def monthly_trip_count(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 3) -> DataFrame:
    return a.trips_in_month(_table(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", year, month)


def _six_months(spark: SparkSession, data_dir: str, first: str = "2025-01", last: str = "2025-06") -> DataFrame:
    return files_between(_table(spark, data_dir, "yellow_trips"), first, last, "yellow")


def distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.distinct_pickup_locations(_six_months(spark, data_dir))


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.zero_fare_count(_six_months(spark, data_dir))


def location_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return a.location_preview(_table(spark, data_dir, "yellow_trips"), n)


def partitioned_trip_table(spark: SparkSession, data_dir: str, first: str = "2025-01",
                           last: str = "2025-06", warehouse: Warehouse | None = None) -> DataFrame:
    """Copy the yellow files of ``first``..``last`` into a table partitioned by drop-off date,
    rows ordered by vendor inside each partition."""
    warehouse = warehouse or Warehouse(spark, label="partitioned")
    rows = _six_months(spark, data_dir, first, last).drop("source_file").withColumn(
        "dropoff_date", F.to_date("tpep_dropoff_datetime"))
    return warehouse.write_clustered(rows, "yellow_trips_partitioned", "dropoff_date", ["VendorID"])


def vendors_between_dates(spark: SparkSession, data_dir: str, lo: str = "2025-03-01",
                          hi: str = "2025-03-15") -> DataFrame:
    """Distinct vendors with drop-offs in ``[lo, hi]``, read from the drop-off-date partitions
    of that range only."""
    table = partitioned_trip_table(spark, data_dir)
    return a.vendors_between(table, "tpep_dropoff_datetime", lo, hi, partition_col="dropoff_date")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of an external table over the landed yellow files, of its stored copy, and
    of the monthly revenue mart."""
    warehouse = Warehouse(spark, label="row_counts")
    configure(spark)
    external = external_parquet(spark, warehouse.name("yellow_external"),
                                f"{data_dir.rstrip('/')}/yellow_trips.parquet")
    six = files_between(external, "2025-01", "2025-06", "yellow")
    stored = warehouse.replace_table(six, "yellow_stored")
    mart = monthly_zone_revenue(spark, data_dir)
    counts = [("yellow_external", six.count()), ("yellow_stored", stored.count()),
              ("monthly_zone_revenue", mart.count())]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def fhv_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.fhv_counts(_table(spark, data_dir, "fhv_trips"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.profile(_table(spark, data_dir, "yellow_trips"))


def approx_distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.approx_distinct_pickup_locations(_table(spark, data_dir, "yellow_trips"))


def approx_monthly_fhv_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.approx_monthly_fhv_bases(_table(spark, data_dir, "fhv_trips"))


def code_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.code_value_audit(_table(spark, data_dir, "green_trips"))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_row_audit({
        "yellow": (_table(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime"),
        "green": (_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime"),
        "fhv": (_table(spark, data_dir, "fhv_trips"), "pickup_datetime"),
    })


def redelivered_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.redelivered_trip_audit(_table(spark, data_dir, "yellow_trips"))


def orphan_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = {s: _table(spark, data_dir, f"{s}_trips") for s in ("yellow", "green", "fhv")}
    return audits.orphan_location_audit(frames, _table(spark, data_dir, "taxi_zones"))


def fhv_base_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.fhv_base_monthly_counts(_table(spark, data_dir, "fhv_trips"))


def extraction_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.extraction_run_summary(_table(spark, data_dir, "ingested_trips"))
