"""Warehouse jobs over a data folder of landed tables (``<data_dir>/<table>.parquet``).

Each job takes a Spark session and the data folder and returns a DataFrame; jobs that store
tables write them into a new database under the session's shared folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas
from farebox.functions.dates import add_months, ntz, to_date
from farebox.operators import quality as q
from farebox.operators.sinks import Warehouse
from farebox.operators.topk import top_groups
from farebox.plans import marts
from farebox.plans import warehouse as wh
from farebox.session import configure
from farebox.sources.landed import files_between, read_table

log = logging.getLogger(__name__)

FACT_COLUMNS = [f.name for f in schemas.FACT_TRIPS.fields]


def _inputs(spark: SparkSession, data_dir: str):
    configure(spark)
    return [read_table(spark, data_dir, n)
            for n in ("green_trips", "yellow_trips", "payment_types", "taxi_zones")]


def fact_frame(spark: SparkSession, data_dir: str, by_month: bool = False) -> DataFrame:
    """The trip fact as a lazy plan over the landed tables (nothing stored)."""
    green, yellow, payments, zones = _inputs(spark, data_dir)
    return wh.build_fact(green, yellow, payments, zones, by_month)


def stored_fact(spark: SparkSession, data_dir: str, label: str = "fact") -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, label=label)
    return warehouse, wh.store_fact(warehouse, fact_frame(spark, data_dir, by_month=True), clustered=True)


def staged_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return wh.stg_green(read_table(spark, data_dir, "green_trips"))


def staged_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return wh.stg_yellow(read_table(spark, data_dir, "yellow_trips"))


def staged_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return wh.stg_fhv(read_table(spark, data_dir, "fhv_trips"))


def dev_sample_staging(spark: SparkSession, data_dir: str, start: str = "2025-01-01",
                       end: str = "2025-02-01") -> DataFrame:
    """Staged yellow trips for development: one fixed month of pickups, the same every run."""
    configure(spark)
    return wh.stg_yellow(read_table(spark, data_dir, "yellow_trips"), start, end)


def unioned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    green, yellow, _, _ = _inputs(spark, data_dir)
    return wh.trips_unioned(wh.stg_green(green), wh.stg_yellow(yellow))


def keyed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    green, yellow, payments, _ = _inputs(spark, data_dir)
    return wh.trips_keyed(wh.trips_unioned(wh.stg_green(green), wh.stg_yellow(yellow)), payments)


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the zone dimension and check its key (unique, not NULL); failures are logged."""
    configure(spark)
    warehouse = Warehouse(spark, label="zones")
    dim = warehouse.replace_table(wh.dim_zones(read_table(spark, data_dir, "taxi_zones")), "dim_zones")
    _report(q.run_checks(dim, q.primary_key("location_id"), "zone_dimension"))
    return dim


def fact_trips_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the fact contract, replace the stored fact, and return it."""
    return stored_fact(spark, data_dir)[1]


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly revenue mart, aggregated straight from the fact's plan (the fact
    itself is stored by the warehouse build, not needed here)."""
    warehouse = Warehouse(spark, label="mart")
    return warehouse.replace_table(wh.monthly_zone_revenue(fact_frame(spark, data_dir)), "fct_monthly_zone_revenue")


def warehouse_tests(spark: SparkSession, data_dir: str, fail_on_test_failure: bool = False) -> DataFrame:
    """The 19 warehouse tests, one row each, over the stored zone dimension and fact. Failures are
    logged; on request they fail the build."""
    warehouse, fact = stored_fact(spark, data_dir, "tests")
    zones = warehouse.replace_table(wh.dim_zones(read_table(spark, data_dir, "taxi_zones")), "dim_zones")
    results = warehouse.replace_table(
        wh.warehouse_checks(keyed_trips(spark, data_dir), zones, fact), "test_results")
    failed = _report(results)
    if failed and fail_on_test_failure:
        raise q.DataTestFailure(failed)
    return results


def _report(results: DataFrame) -> list:
    failed = q.failures(results)
    for model, check, column, n in failed:
        log.warning("data test failed: %s %s(%s): %d", model, check, column, n)
    return failed


def warehouse_build(spark: SparkSession, data_dir: str, fail_on_test_failure: bool = False) -> DataFrame:
    """Build and test the warehouse and return the monthly revenue mart.

    Landed trip data usually breaks some declared tests (payment codes outside 1..5, orphan
    locations), so by default the failures are logged and kept in the ``test_results`` table
    of the build's database instead of stopping the build.
    """
    configure(spark)
    green, yellow, payments, zones = _inputs(spark, data_dir)
    fhv = read_table(spark, data_dir, "fhv_trips")
    build = wh.build_warehouse(Warehouse(spark, label="build"), green, yellow, fhv, payments, zones,
                               fail_on_test_failure=fail_on_test_failure)
    _report(build.tests)
    return build.mart


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_zone_revenue(spark, data_dir)


def best_revenue_zone(spark: SparkSession, data_dir: str, service: str = "Green", year: int = 2025) -> DataFrame:
    """Pickup zone with the highest yearly revenue of one service, from the mart."""
    mart = _mart(spark, data_dir).where(
        (F.col("service_type") == service) & (F.col("revenue_month") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("revenue_month") < F.lit(f"{year + 1}-01-01").cast("date")))
    best = top_groups(mart, ["pickup_zone"], "revenue_monthly_total_amount", "total_revenue")
    return best.select("pickup_zone", F.col("total_revenue").cast("decimal(38,4)").alias("total_revenue"))


def service_month_trip_total(spark: SparkSession, data_dir: str, service: str = "Green",
                             month: str = "2025-10-01") -> DataFrame:
    """Trips of one service in one month, summed over the mart's zones."""
    mart = _mart(spark, data_dir).where(
        (F.col("service_type") == service) & (F.col("revenue_month") == F.lit(month).cast("date")))
    return mart.agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips"))


def yearly_service_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.yearly_service_revenue(_mart(spark, data_dir))


def borough_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.borough_monthly_revenue(fact_frame(spark, data_dir))


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.payment_mix_monthly(fact_frame(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zone_pair_flows(fact_frame(spark, data_dir))


def trip_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.trip_duration_anomalies(fact_frame(spark, data_dir))


def fact_trips_incremental(spark: SparkSession, data_dir: str, existing_before: str = "2025-07-01") -> DataFrame:
    """Load the whole fact as a batch into a fact holding the trips picked up before
    ``existing_before``: only trips past the stored high-water mark are upserted."""
    warehouse, fact = stored_fact(spark, data_dir, "incremental")
    existing = fact.where(F.col("pickup_datetime") < ntz(existing_before))
    wh.store_fact(warehouse, existing, "fact_trips_target", clustered=True)
    marts.load_fact_incremental(warehouse, fact, "fact_trips_target", clustered=True)
    return warehouse.table("fact_trips_target").select(FACT_COLUMNS)


def late_trip_loss_audit(spark: SparkSession, data_dir: str, last_loaded_month: str = "2025-06") -> DataFrame:
    """Trips an incremental load would lose: absent from a fact built from the files up to
    ``last_loaded_month``, with pickups at or before that fact's latest pickup (or NULL)."""
    green, yellow, payments, zones = _inputs(spark, data_dir)
    existing = wh.build_fact(files_between(green, None, last_loaded_month),
                             files_between(yellow, None, last_loaded_month), payments, zones, by_month=True)
    batch = wh.build_fact(green, yellow, payments, zones)
    warehouse = Warehouse(spark, label="late_loss")
    stored = wh.store_fact(warehouse, existing, "fact_existing", clustered=True)
    return marts.late_trip_losses(stored, batch)



def tip_rate_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.tip_rate_by_zone_hour(fact_frame(spark, data_dir))


def dropoff_zone_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dropoff_zone_monthly_revenue(fact_frame(spark, data_dir))


def trip_speed_outliers(spark: SparkSession, data_dir: str, max_mph: float = 100.0) -> DataFrame:
    return marts.trip_speed_outliers(fact_frame(spark, data_dir), max_mph)


def warehouse_month_update(spark: SparkSession, data_dir: str, month: str = "2025-12") -> DataFrame:
    """Build the fact and the revenue mart from all files before ``month``, then bring both up to date with
    that month's files; returns the mart."""
    green, yellow, payments, zones = _inputs(spark, data_dir)
    earlier = add_months(to_date(f"{month}-01"), -1).strftime("%Y-%m")
    warehouse = Warehouse(spark, label="month_update")
    existing = wh.build_fact(files_between(green, None, earlier), files_between(yellow, None, earlier), payments, zones, by_month=True)
    fact = wh.store_fact(warehouse, existing, clustered=True)
    wh.store_mart(warehouse, fact)
    arrived = wh.trips_unioned(wh.stg_green(files_between(green, month, month, "green")), wh.stg_yellow(files_between(yellow, month, month, "yellow")))
    wh.update_months(warehouse, arrived, payments, zones)
    return warehouse.table("fct_monthly_zone_revenue").select(wh.monthly_zone_revenue(fact).columns)


def zone_service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = wh.dim_zones(read_table(spark, data_dir, "taxi_zones"))
    return wh.zone_service_share(fact_frame(spark, data_dir), staged_fhv_trips(spark, data_dir), zones)


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zone_hourly_demand(fact_frame(spark, data_dir))


def peak_active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.peak_active_trips(fact_frame(spark, data_dir))
