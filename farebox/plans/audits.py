"""Audits of landed files and the raw ingestion table.

Every audit aggregates before it joins or ranks, so a hot key (one fingerprint, one base,
one location) is reduced to one row per map task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas
from farebox.functions.codes import lenient_int
from farebox.functions.dates import file_month, month_start
from farebox.functions.keys import row_fingerprint
from farebox.operators.joins import small_side
from farebox.plans.analytics import unified_base
from farebox.plans.windowed import VALID_COLUMNS

YELLOW_FINGERPRINT = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
GREEN_FINGERPRINT = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"]

#: What makes two ingested rows the same trip, whatever its amounts.
TRIP_IDENTITY = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "taxi_type"]


def code_value_audit(green: DataFrame, columns: tuple[str, ...] = ("RatecodeID", "trip_type")) -> DataFrame:
    """Per column and distinct raw text (NULL being one value): the integer it parses to under
    the lenient rule, and how many rows carry it."""
    parts = [green.groupBy(F.col(c).cast("string").alias("raw_value"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(c).alias("column_name"), "raw_value", "rows") for c in columns]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.select("column_name", "raw_value", lenient_int("raw_value").alias("parsed"), "rows")


def late_row_audit(frames: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per service and landed file: rows with pickup before, inside or after the file's month,
    and with no pickup. ``frames`` maps service to (landed rows, pickup column)."""
    parts = []
    for service, (df, pickup) in frames.items():
        parts.append(df.select(F.lit(service).alias("service"), "source_file",
                               F.col(pickup).alias("pickup")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    start = file_month("source_file").cast("timestamp_ntz")
    after = F.add_months(file_month("source_file"), 1).cast("timestamp_ntz")
    p = F.col("pickup")
    return rows.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(p < start).cast("bigint").alias("early_rows"),
        F.count_if((p >= start) & (p < after)).cast("bigint").alias("in_month_rows"),
        F.count_if(p >= after).cast("bigint").alias("after_rows"),
        F.count_if(p.isNull()).cast("bigint").alias("null_pickup_rows"),
    )


def redelivered_trip_audit(yellow: DataFrame) -> DataFrame:
    """Per monthly file: rows, rows whose fingerprint repeats within the file, and rows whose
    fingerprint already came in an earlier file (by the month in the file name)."""
    fp = row_fingerprint(YELLOW_FINGERPRINT, yellow.schema)
    per_file = (yellow.select(fp.alias("fp"), "source_file", file_month("source_file").alias("month"))
                .groupBy("fp", "source_file", "month").agg(F.count(F.lit(1)).alias("n")))
    # At most one row per (fingerprint, file) remains, so this window is bounded by file count.
    first = per_file.withColumn("first_month", F.min("month").over(Window.partitionBy("fp")))
    return first.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("bigint").alias("repeated_rows"),
        F.sum(F.when(F.col("month") > F.col("first_month"), F.col("n")).otherwise(0)).cast("bigint")
        .alias("redelivered_rows"),
    )


def orphan_location_audit(frames: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Location codes that match no zone, per service and trip end, with their row counts.

    ``frames`` maps service to landed rows. Codes are counted first, then the few distinct codes
    are checked against the zone ids; NULL codes are never orphans.
    """
    columns = {"yellow": ("PULocationID", "DOLocationID"), "green": ("PULocationID", "DOLocationID"),
               "fhv": ("PUlocationID", "DOlocationID")}
    parts = []
    for service, df in frames.items():
        pu, do = columns[service]
        for role, c in (("pickup", pu), ("dropoff", do)):
            code = F.col(c).try_cast(T.LongType())
            parts.append(df.select(F.lit(service).alias("service"), F.lit(role).alias("role"),
                                   code.alias("location_id")).where(F.col("location_id").isNotNull()))
    codes = parts[0]
    for p in parts[1:]:
        codes = codes.unionByName(p)
    counted = codes.groupBy("service", "role", "location_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    known = zones.select(F.col("LocationID").cast("bigint").alias("location_id"))
    return counted.join(small_side(known), "location_id", "left_anti").select("service", "role", "location_id", "rows")


def fhv_base_monthly_counts(fhv: DataFrame) -> DataFrame:
    """Monthly trips and shared rides per dispatching base, spellings unified (trimmed, upper
    case). A base holding a large share of rows is combined map-side before the shuffle."""
    rows = fhv.where(F.col("dispatching_base_num").isNotNull() & F.col("pickup_datetime").isNotNull())
    return rows.groupBy(unified_base().alias("base"), month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.count_if(F.col("SR_Flag") == 1).cast("bigint").alias("shared_rides"),
    )


def extraction_run_summary(ingested: DataFrame) -> DataFrame:
    """Per extraction run and taxi type: rows appended, distinct trips (all columns but the
    extraction time, NULLs equal) and the pickup range. Distinct trips are counted in two
    grouped passes, each combined map-side."""
    keys = [c for c in ingested.columns if c != "extracted_at"]
    per_trip = ingested.groupBy("extracted_at", *keys).agg(F.count(F.lit(1)).alias("n"))
    return per_trip.groupBy("extracted_at", "taxi_type").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_trips"),
        F.min("pickup_datetime").alias("min_pickup"),
        F.max("pickup_datetime").alias("max_pickup"),
    )


def staging_loss_audit(raw: DataFrame) -> DataFrame:
    """What becomes of every raw row on its way to the staged trips, per taxi type and pickup month.

    A row is rejected for a missing value, else for a negative one, or merged as a repeat, or staged. Rows of
    one business key share this fate, so they are counted by key first, then by trip, then by month; each
    step passes on fewer rows. ``double_staged_rows`` counts trips that are staged again because
    a later extraction changed one of their values.
    """
    missing = F.greatest(*[F.col(c).isNull() for c in VALID_COLUMNS])
    negative = F.coalesce(F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in VALID_COLUMNS]), F.lit(False))
    rows = F.col("rows")
    by_key = raw.groupBy(*schemas.STAGED_KEY).agg(F.count(F.lit(1)).alias("rows")).withColumns({
        "null_rows": F.when(missing, rows).otherwise(0),
        "negative_rows": F.when(~missing & negative, rows).otherwise(0),
        "staged_rows": F.when(~missing & ~negative, 1).otherwise(0)})
    counts = ["rows", "null_rows", "negative_rows", "staged_rows"]
    by_trip = by_key.groupBy(*TRIP_IDENTITY).agg(*[F.sum(c).alias(c) for c in counts])
    by_month = by_trip.groupBy("taxi_type", month_start("pickup_datetime").alias("pickup_month")).agg(
        *[F.sum(c).alias(c) for c in counts], F.count_if(F.col("staged_rows") > 0).alias("trips"))
    return by_month.select(
        "taxi_type", "pickup_month", F.col("rows").alias("raw_rows"), "null_rows", "negative_rows",
        (F.col("rows") - F.col("null_rows") - F.col("negative_rows") - F.col("staged_rows")).alias("repeated_rows"),
        "staged_rows", (F.col("staged_rows") - F.col("trips")).alias("double_staged_rows"))


def trip_correction_history(raw: DataFrame) -> DataFrame:
    """Every version of every ingested trip's values, with the time from which and up to which it held.

    Each extraction gives a trip one state: its row there, or the smallest one if they differ (column by column,
    NULL first). A version starts at the first state and wherever a state differs from the one before, so
    values that return start a new version. The last version of a trip has no end.
    """
    values = [c for c in raw.columns if c != "extracted_at"]
    states = raw.groupBy(*TRIP_IDENTITY, "extracted_at").agg(F.min(F.struct(*values)).alias("state"))
    trip = Window.partitionBy(*TRIP_IDENTITY).orderBy("extracted_at")
    before = F.lag("state").over(trip)
    versions = states.withColumn("starts", before.isNull() | ~F.col("state").eqNullSafe(before)).where("starts")
    return versions.withColumn("valid_to", F.lead("extracted_at").over(trip)).select(
        "state.*", F.col("extracted_at").alias("valid_from"), "valid_to")
