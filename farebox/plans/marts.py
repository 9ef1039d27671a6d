"""Reports over the trip fact and the monthly revenue mart, and the fact's incremental load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas
from farebox.functions.dates import month_start, ntz
from farebox.operators.quality import enforce_contract
from farebox.operators.sinks import Warehouse

SUM_TYPE = T.DecimalType(28, 4)
ROLLUP_TYPE = T.DecimalType(38, 4)


def _exact_sum(c: str, to: T.DataType = SUM_TYPE) -> F.Column:
    return F.sum(c).cast(to)


def yearly_service_revenue(mart: DataFrame) -> DataFrame:
    """Monthly revenue and trips rolled up to calendar years per service. Sums and counts add
    up across months; the monthly means do not, so they are left out."""
    return mart.groupBy("service_type", F.year("revenue_month").alias("revenue_year")).agg(
        _exact_sum("revenue_monthly_total_amount", ROLLUP_TYPE).alias("total_revenue"),
        F.sum("total_monthly_trips").cast("bigint").alias("total_trips"),
    )


def borough_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Trips, total and tips per pickup borough (NULL as 'Unknown'), month and service."""
    rows = fact.where(F.col("pickup_datetime").isNotNull())
    return rows.groupBy(
        F.coalesce(F.col("pickup_borough"), F.lit("Unknown")).alias("pickup_borough"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        _exact_sum("total_amount").alias("total_amount"),
        _exact_sum("tip_amount").alias("tip_amount"),
    )


def payment_mix_monthly(fact: DataFrame) -> DataFrame:
    """Trips, fares, tips and totals per month, service and payment kind."""
    rows = fact.where(F.col("pickup_datetime").isNotNull())
    return rows.groupBy(
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type", "payment_type", "payment_type_description",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        _exact_sum("fare_amount").alias("fare_amount"),
        _exact_sum("tip_amount").alias("tip_amount"),
        _exact_sum("total_amount").alias("total_amount"),
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips, total and mean duration per pickup zone, drop-off zone (NULL as 'Unknown Zone')
    and service."""
    unknown = F.lit("Unknown Zone")
    return fact.groupBy(
        F.coalesce(F.col("pickup_zone"), unknown).alias("pickup_zone"),
        F.coalesce(F.col("dropoff_zone"), unknown).alias("dropoff_zone"),
        "service_type",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        _exact_sum("total_amount").alias("total_amount"),
        F.try_divide(F.sum("trip_duration_minutes").cast("double"),
                     F.count("trip_duration_minutes").cast("double")).alias("avg_duration_minutes"),
    )


def trip_duration_anomalies(fact: DataFrame) -> DataFrame:
    """Trips whose duration is negative, over a day (1440 minutes), or unknown for want of a
    drop-off time."""
    minutes = F.col("trip_duration_minutes")
    reason = (F.when(minutes < 0, "negative").when(minutes > 1440, "over_a_day")
              .when(minutes.isNull() & F.col("dropoff_datetime").isNull(), "no_dropoff"))
    return (fact.select("trip_id", "service_type", "trip_duration_minutes", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def high_water_mark(table: DataFrame, ts: str = "pickup_datetime"):
    """Latest ``ts`` in a table (NULL for an empty table), as one scalar."""
    return table.agg(F.max(ts)).collect()[0][0]


def stored_high_water_mark(warehouse: Warehouse, table: str, ts: str = "pickup_datetime",
                           partition_col: str = "pickup_month"):
    """Latest ``ts`` of a table partitioned by the month of ``ts``: the latest non-NULL
    partition is found in the catalog, and only that partition is scanned."""
    months = [p for p in warehouse.partitions(table) if p != "__HIVE_DEFAULT_PARTITION__"]
    if not months:
        return None
    latest = max(months)
    return high_water_mark(warehouse.table(table).where(F.col(partition_col) == F.lit(latest).cast("date")), ts)


def load_fact_incremental(warehouse: Warehouse, batch: DataFrame, table: str, full_refresh: bool = False,
                          clustered: bool = False) -> None:
    """Upsert the batch trips picked up strictly after the stored fact's latest pickup.

    Trips at or before the mark are not loaded, even if absent (late trips are lost; see
    :func:`late_trip_losses`). An empty fact loads the whole batch. The contract is enforced
    first; only the pickup months the loaded trips fall in are rewritten. ``full_refresh``
    rebuilds the table from the batch instead. The trips of a ``clustered`` batch already lie together
    by pickup month, so they are written without a shuffle.
    """
    if full_refresh:
        checked = enforce_contract(batch, schemas.FACT_TRIPS, more_columns=True)
        warehouse.replace_table(checked.withColumn("pickup_month", month_start("pickup_datetime")),
                                table, ["pickup_month"], clustered=clustered)
        return
    mark = stored_high_water_mark(warehouse, table)
    rows = batch if mark is None else batch.where(F.col("pickup_datetime") > ntz(mark))
    checked = enforce_contract(rows, schemas.FACT_TRIPS, more_columns=True)
    warehouse.merge_upsert(checked.withColumn("pickup_month", month_start("pickup_datetime")),
                           table, "trip_id", "pickup_month", clustered=clustered)


def late_trip_losses(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch trips absent from the existing fact whose pickup is at or before its latest
    pickup, or NULL: an incremental load past the high-water mark never loads them."""
    mark = high_water_mark(existing)
    missing = batch.join(existing.select("trip_id"), "trip_id", "left_anti")
    late = F.col("pickup_datetime").isNull()
    if mark is not None:
        late = late | (F.col("pickup_datetime") <= ntz(mark))
    return missing.where(late).select("trip_id", "service_type", "pickup_datetime")


def tip_rate_by_zone_hour(fact: DataFrame, payment_type: int = 1) -> DataFrame:
    """Tipping on card trips (tips are only recorded for card payments) per pickup zone (NULL
    as 'Unknown Zone') and hour of day: trips, summed fares and tips, and the share of fare
    tipped. Trips without a pickup time or a positive fare are left out."""
    rows = fact.where((F.col("payment_type") == payment_type) & F.col("pickup_datetime").isNotNull()
                      & (F.col("fare_amount") > 0))
    grouped = rows.groupBy(F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
                           F.hour("pickup_datetime").alias("pickup_hour"))
    fares = F.sum("fare_amount")
    tips = F.sum("tip_amount")
    return grouped.agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        fares.cast(SUM_TYPE).alias("fare_amount"),
        tips.cast(SUM_TYPE).alias("tip_amount"),
        F.try_divide(tips.cast("double"), fares.cast("double")).alias("tip_rate"),
    )


def dropoff_zone_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Trips and revenue per drop-off zone (NULL as 'Unknown Zone'), pickup month and service,
    to set beside the pickup-zone mart; trips without a pickup time are left out."""
    rows = fact.where(F.col("pickup_datetime").isNotNull())
    return rows.groupBy(
        F.coalesce(F.col("dropoff_zone"), F.lit("Unknown Zone")).alias("dropoff_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        _exact_sum("total_amount").alias("total_amount"),
    )


def trip_speed_outliers(fact: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Per service and pickup month: trips, trips with a positive duration and a distance, and
    those whose distance over duration implies more than ``max_mph`` miles per hour, a sign of
    meter or clock errors. Trips without a pickup time are left out."""
    rows = fact.where(F.col("pickup_datetime").isNotNull())
    minutes = F.col("trip_duration_minutes")
    timed = (minutes > 0) & F.col("trip_distance").isNotNull()
    mph = F.col("trip_distance").cast("double") * F.lit(60.0) / minutes.cast("double")
    return rows.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.count_if(timed).cast("bigint").alias("timed_trips"),
        F.count_if(timed & (mph > F.lit(max_mph))).cast("bigint").alias("fast_trips"),
    )


def zone_hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips per pickup location and hour of the week, from 0 (Monday, first hour) to 167. Locations without
    a zone keep rows of their own; trips without a pickup time are left out."""
    hour = (F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")).alias("hour_of_week")
    rows = fact.where(F.col("pickup_datetime").isNotNull())
    return rows.groupBy("pickup_location_id", "pickup_borough", "pickup_zone", hour).agg(F.count(F.lit(1)).alias("trips"))


def peak_active_trips(fact: DataFrame) -> DataFrame:
    """The most trips under way at one moment, per service and day on which trips start, and the first such moment.

    Every trip adds one at its pickup and takes one away at its drop-off. These changes are added up per
    moment, then per day, which tells how many trips run over each midnight; from there each day
    is summed up by itself, so that no service is left to one task. Trips whose drop-off is not later
    than their pickup, or misses either time, are left out.
    """
    change = "struct<at:timestamp_ntz,change:int,starts:int>"
    events = fact.where(F.col("dropoff_datetime") > F.col("pickup_datetime")).select("service_type", F.inline(F.array(
        F.struct("pickup_datetime", F.lit(1), F.lit(1)).cast(change), F.struct("dropoff_datetime", F.lit(-1), F.lit(0)).cast(change))))
    moments = events.groupBy("service_type", "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")) \
        .withColumn("trip_date", F.to_date("at"))
    days = moments.groupBy("service_type", "trip_date").agg(F.sum("change").alias("net"), F.sum("starts").alias("starts"))
    earlier = Window.partitionBy("service_type").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    begun = days.withColumn("carried", F.coalesce(F.sum("net").over(earlier), F.lit(0))).where("starts > 0") \
        .select("service_type", "trip_date", "carried")
    midnights = begun.select("service_type", F.col("trip_date").cast("timestamp_ntz").alias("at"), F.col("carried").alias("change"), "trip_date")
    # The trips carried over midnight count as a change at that moment; moments at the same time add up first.
    sofar = Window.partitionBy("service_type", "trip_date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    active = moments.select(midnights.columns).unionByName(midnights).withColumn("active", F.sum("change").over(sofar))
    peaks = active.groupBy("service_type", "trip_date").agg(
        F.max("active").alias("peak_trips"), F.min_by("at", F.struct(-F.col("active"), "at")).alias("peak_at"))
    return peaks.join(begun.select("service_type", "trip_date"), ["service_type", "trip_date"], "left_semi")
