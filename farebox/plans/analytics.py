"""Analytical questions over landed trips. Dates, thresholds and names are parameters.

Time filters are half-open timestamp ranges on the raw pickup column, so they reach the
Parquet scan as pushed filters; lookups of zones are broadcast after a size check.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.dates import Instant, in_period, in_window, on_dates
from farebox.operators.joins import small_side
from farebox.operators.topk import top_groups, top_rows


def _number(value: float) -> F.Column:
    """A decimal literal, so comparisons with decimal columns stay exact and reach the scan."""
    return F.lit(Decimal(str(value)))


def _as_location(c: str) -> F.Column:
    """A location code read as an integer; text that is not an integer gives NULL."""
    return F.col(c).try_cast(T.LongType())


def short_trip_count(trips: DataFrame, pickup: str, start: Instant, end: Instant,
                     max_miles: float = 1.0) -> DataFrame:
    """Trips picked up in ``[start, end)`` with a distance of at most ``max_miles``."""
    rows = trips.where(in_window(pickup, start, end) & (F.col("trip_distance") <= _number(max_miles)))
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("trips"))


def longest_trip_day(trips: DataFrame, pickup: str, cap: float = 100.0) -> DataFrame:
    """Pickup date and distance of the longest trip under ``cap`` (no date filter); among equal
    distances the earliest date, NULL last."""
    rows = trips.where(F.col("trip_distance") < _number(cap)).select(
        F.to_date(pickup).alias("pickup_date"), "trip_distance")
    return top_rows(rows, [F.col("trip_distance").desc(), F.col("pickup_date").asc_nulls_last()])


def top_pickup_zone_day(trips: DataFrame, zones: DataFrame, pickup: str, day: Instant) -> DataFrame:
    """Zone name with the largest summed total of trips picked up on ``day``; trips without a
    matching zone are dropped; zones sharing a name form one group."""
    rows = trips.where(on_dates(pickup, day, day)).select(
        _as_location("PULocationID").alias("LocationID"), "total_amount")
    named = rows.join(small_side(zones.select("LocationID", F.col("Zone").alias("zone"))), "LocationID", "inner")
    best = top_groups(named, ["zone"], "total_amount", "total_amount_sum")
    return best.select("zone", F.col("total_amount_sum").cast("decimal(28,4)").alias("total_amount_sum"))


def largest_tip_dropoff(trips: DataFrame, zones: DataFrame, pickup: str, zone_location_id: int,
                        first_day: Instant, last_day: Instant) -> DataFrame:
    """Drop-off zone and tip of the single largest tip among trips picked up between the two
    dates (inclusive) in the zone named like ``zone_location_id`` (any zone of that name)."""
    name = zones.where(F.col("LocationID") == zone_location_id).select("Zone")
    pickup_ids = zones.join(name, "Zone", "left_semi").select(F.col("LocationID").alias("pu"))
    dropoff_zones = zones.select(F.col("LocationID").alias("do"), F.col("Zone").alias("dropoff_zone"))
    rows = trips.where(on_dates(pickup, first_day, last_day)).select(
        _as_location("PULocationID").alias("pu"), _as_location("DOLocationID").alias("do"), "tip_amount")
    rows = rows.join(small_side(pickup_ids), "pu", "left_semi").join(small_side(dropoff_zones), "do", "inner")
    best = top_rows(rows, [F.col("tip_amount").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last()])
    return best.select("dropoff_zone", "tip_amount")


def trips_in_year(frames: dict[str, tuple[DataFrame, str]], year: int) -> DataFrame:
    """Rows per service picked up in one calendar year; 0 for a service without any."""
    parts = [df.where(in_period(pickup, year)).agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
             .select(F.lit(service).alias("service"), "trips")
             for service, (df, pickup) in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trips_in_month(trips: DataFrame, pickup: str, year: int, month: int) -> DataFrame:
    return trips.where(in_period(pickup, year, month)).agg(F.count(F.lit(1)).cast("bigint").alias("trips"))


def row_count(df: DataFrame) -> int:
    return df.count()


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pickup location codes, compared as text."""
    return trips.agg(F.count_distinct("PULocationID").cast("bigint").alias("distinct_pickup_locations"))


def location_preview(trips: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` pickup and drop-off location pairs, each from a distinct row."""
    return trips.select("PULocationID", "DOLocationID").limit(n)


def zero_fare_count(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count_if(F.col("fare_amount") == 0).cast("bigint").alias("zero_fare_trips"))


def vendors_between(trips: DataFrame, dropoff: str, lo: Instant, hi: Instant,
                    partition_col: str | None = None) -> DataFrame:
    """Distinct vendors with a drop-off date in ``[lo, hi]`` (inclusive). On a table
    partitioned by drop-off date, the filter is also put on the partition column so only
    those partitions are read."""
    cond = on_dates(dropoff, lo, hi)
    if partition_col:
        cond = F.col(partition_col).between(F.lit(str(lo)).cast("date"), F.lit(str(hi)).cast("date")) & cond
    return trips.where(cond).select("VendorID").distinct()


def fhv_counts(raw: DataFrame) -> DataFrame:
    """Row counts of the landed for-hire trips and of the staged ones, in one scan: staging
    keeps exactly the rows with a dispatching base (see ``stg_fhv``)."""
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_count"),
                   F.count("dispatching_base_num").cast("bigint").alias("staged_count"))


def profile(df: DataFrame) -> DataFrame:
    """Type name and non-NULL count of every column, and the row count, in one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"__c{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__c{i}").cast("bigint").alias("non_null"), F.col("__rows").cast("bigint").alias("rows"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(rows))


def approx_distinct_pickup_locations(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL pickup codes per landed file (HyperLogLog++, relative
    standard deviation ``rsd``; small counts are exact)."""
    return trips.groupBy("source_file").agg(
        F.approx_count_distinct("PULocationID", rsd).cast("bigint").alias("approx_locations"))


def unified_base(c: str = "dispatching_base_num") -> F.Column:
    """Dispatching base with surrounding blanks trimmed and in upper case."""
    return F.upper(F.trim(F.col(c)))


def approx_monthly_fhv_bases(fhv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct dispatching bases (spellings unified) per pickup month."""
    rows = fhv.where(F.col("dispatching_base_num").isNotNull() & F.col("pickup_datetime").isNotNull())
    return rows.groupBy(F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("pickup_month")).agg(
        F.approx_count_distinct(unified_base(), rsd).cast("bigint").alias("approx_bases"))
