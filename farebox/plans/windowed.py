"""The windowed trip pipeline: ingest monthly files, stage a time window, check it, report.

* :func:`ingest_trips` reads every yellow and green file whose month overlaps the run window,
  whole, harmonizes both layouts to one 23-column schema and tags the run time; the result is
  appended to the raw ingestion table (a re-run appends again).
* :func:`stage_trips` keeps the window's valid trips, names the payment code, and keeps one
  row per business key: the latest extraction. It replaces the window in the staging table.
* :func:`daily_report` counts trips and averages fares per pickup date and taxi type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas
from farebox.functions.codes import lenient_int
from farebox.functions.dates import Instant, in_window, month_start, months_overlapping, ntz
from farebox.operators import quality as q
from farebox.operators.dedup import keep_latest
from farebox.operators.joins import lookup
from farebox.operators.sinks import Warehouse
from farebox.operators.transforms import all_non_negative, concat, fill_missing, rename
from farebox.sources.landed import window_files

# Per-service renames to the harmonized names; keys a file lacks are ignored.
RENAMES = {
    "yellow": {"VendorID": "vendor_id", "tpep_pickup_datetime": "pickup_datetime",
               "tpep_dropoff_datetime": "dropoff_datetime", "RatecodeID": "ratecode_id",
               "PULocationID": "pu_location_id", "DOLocationID": "do_location_id"},
    "green": {"VendorID": "vendor_id", "lpep_pickup_datetime": "pickup_datetime",
              "lpep_dropoff_datetime": "dropoff_datetime", "RatecodeID": "ratecode_id",
              "PULocationID": "pu_location_id", "DOLocationID": "do_location_id"},
}
# Green files have no airport fee; their e-hail fee fills it.
FALLBACKS = {"green": {"airport_fee": "ehail_fee"}}
CODE_COLUMNS = ["vendor_id", "ratecode_id", "pu_location_id", "do_location_id", "trip_type"]
VALID_COLUMNS = ["passenger_count", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]
STAGED_COLUMNS = [f.name for f in schemas.STAGED.fields]
PARTITION = "pickup_date"
RAW_PARTITION = "pickup_month"


def harmonize(rows: DataFrame, service: str, run_ts: Instant) -> DataFrame:
    """One landed layout to the 23-column ingestion schema: codes parsed leniently, money and
    distance as double, missing columns NULL (or from their fallback), tagged with the taxi
    type and the run time."""
    renamed = rename(rows, RENAMES[service])
    parsed = renamed.withColumns({c: lenient_int(c) for c in CODE_COLUMNS if c in renamed.columns})
    tagged = parsed.withColumns({"taxi_type": F.lit(service), "extracted_at": ntz(run_ts)})
    return fill_missing(tagged, schemas.INGESTED, FALLBACKS.get(service))


def ingest_trips(landed: Mapping[str, DataFrame], services: Sequence[str], start: Instant, end: Instant,
                 run_ts: Instant) -> DataFrame:
    """Harmonized rows of every file of ``services`` overlapping ``[start, end)``; a missing
    file fails the run, an empty window gives no rows."""
    frames = [harmonize(window_files(landed[s], s, start, end), s, run_ts) for s in services]
    return concat(frames).select([f.name for f in schemas.INGESTED.fields])


def valid_trips(raw: DataFrame) -> DataFrame:
    """Trips with passengers, fare, tip, tolls and total all present and not negative."""
    return raw.where(all_non_negative(VALID_COLUMNS))


def latest_extractions(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Valid trips, one per business key (NULLs equal) with the latest extraction time, and
    the payment name (NULL when the code has none). ``cbd_congestion_fee`` is dropped."""
    return latest_named(valid_trips(raw), payments)


def latest_named(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """The latest extraction of each trip with its payment name. The name is no part of the key, so
    a renamed code does not double a trip."""
    latest = keep_latest(trips.select(*schemas.STAGED_KEY, "extracted_at"), schemas.STAGED_KEY, "extracted_at")
    named = lookup(latest, payments, "payment_type", "payment_type_id", "left",
                   {"payment_type_name": "payment_type_name"})
    return named.select(STAGED_COLUMNS)


def stage_trips(raw: DataFrame, payments: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """The staged rows of one pickup window."""
    return latest_extractions(raw.where(in_window("pickup_datetime", start, end)), payments)


def daily_report(staged: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Trips and mean fare per pickup date and taxi type, for the window only."""
    rows = staged.where(in_window("pickup_datetime", start, end))
    return rows.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def staging_checks(staged: DataFrame) -> DataFrame:
    """Twelve checks on staged trips: five not NULL, six non-negative, and not empty."""
    checks = ([q.not_null(c) for c in ("vendor_id", "pickup_datetime", "dropoff_datetime",
                                       "passenger_count", "payment_type_name")]
              + [q.non_negative(c) for c in ("passenger_count", "trip_distance", "fare_amount",
                                             "tip_amount", "tolls_amount", "total_amount")]
              + [q.not_empty()])
    return q.without_model(q.run_checks(staged, checks))


def report_checks(report: DataFrame) -> DataFrame:
    checks = [q.non_negative("trip_count"), q.non_negative("avg_fare")] + q.primary_key("trip_date", "taxi_type")
    return q.without_model(q.run_checks(report, checks))


def payment_checks(payments: DataFrame) -> DataFrame:
    return q.without_model(q.run_checks(payments, q.primary_key("payment_type_id")
                                        + [q.not_null("payment_type_name")]))


@dataclass
class WindowRun:
    report: DataFrame
    staging_results: DataFrame
    report_results: DataFrame
    failed: list


class WindowedPipeline:
    """Tables of the windowed pipeline in one warehouse: the raw ingestion table (partitioned by
    pickup month, append only), the payment lookup (replaced each run), the staging table
    (partitioned by pickup date, replaced window by window) and the daily report (a view per run
    window). A full refresh replaces the raw and staging tables as a whole."""

    RAW, PAYMENTS, STAGED, REPORT = "ingested_trips", "payment_lookup", "staged_trips", "trips_report"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def ensure_tables(self) -> None:
        w = self.warehouse
        raw = T.StructType(schemas.INGESTED.fields + [T.StructField(RAW_PARTITION, T.DateType())])
        w.ensure_table(self.RAW, raw, [RAW_PARTITION])
        staged = T.StructType(schemas.STAGED.fields + [T.StructField(PARTITION, T.DateType())])
        w.ensure_table(self.STAGED, staged, [PARTITION])

    def ingest(self, landed: Mapping[str, DataFrame], services: Sequence[str], start: Instant, end: Instant,
               run_ts: Instant, full_refresh: bool = False) -> None:
        """Append the window's files to the raw table, or replace all of its rows with them."""
        self.ensure_tables()
        rows = ingest_trips(landed, services, start, end, run_ts).withColumn(RAW_PARTITION, month_start("pickup_datetime"))
        write = self.warehouse.rewrite if full_refresh else self.warehouse.append
        write(rows, self.RAW)

    def raw(self, start: Instant | None = None, end: Instant | None = None) -> DataFrame:
        """The raw ingestion table; with a window, only the pickup months that it overlaps."""
        rows = self.warehouse.table(self.RAW)
        if start is not None:
            rows = rows.where(F.col(RAW_PARTITION).isin(months_overlapping(start, end)))
        return rows.drop(RAW_PARTITION)

    def load_payments(self, payments: DataFrame) -> DataFrame:
        """Replace the typed payment lookup and check its key."""
        typed = payments.select(F.col("payment_type_id").cast("bigint"), F.col("payment_type_name").cast("string"))
        table = self.warehouse.replace_table(typed, self.PAYMENTS)
        self.payment_results = payment_checks(table)
        return table

    def stage(self, start: Instant, end: Instant, raw: DataFrame | None = None,
              payments: DataFrame | None = None, full_refresh: bool = False) -> DataFrame:
        """Replace the window's rows in the staging table; days of the window left without
        rows are removed, and with ``full_refresh`` all rows outside the window too. Returns the
        staged rows of the window."""
        self.ensure_tables()
        raw = raw if raw is not None else self.raw(start, end)
        payments = payments if payments is not None else self.warehouse.table(self.PAYMENTS)
        rows = stage_trips(raw, payments, start, end).withColumn(PARTITION, F.to_date("pickup_datetime"))
        if full_refresh:
            self.warehouse.rewrite(rows, self.STAGED)
        else:
            self.warehouse.replace_interval(rows, self.STAGED, "pickup_datetime", PARTITION, start, end)
        return self.staged().where(in_window("pickup_datetime", start, end))

    def staged(self) -> DataFrame:
        return self.warehouse.table(self.STAGED).select(STAGED_COLUMNS)

    def publish_report(self, start: Instant, end: Instant) -> DataFrame:
        return self.warehouse.create_view(daily_report(self.staged(), start, end), self.REPORT)

    def run(self, landed: Mapping[str, DataFrame], payments: DataFrame, services: Sequence[str],
            start: Instant, end: Instant, run_ts: Instant, fail_on_check_failure: bool = True,
            full_refresh: bool = False) -> WindowRun:
        """Ingest the window's files, replace the payment lookup, restage the window, check
        it, and publish the report. A failed check fails the run unless
        ``fail_on_check_failure`` is False. ``full_refresh`` discards all that earlier runs left in
        the raw and staging tables."""
        self.ingest(landed, services, start, end, run_ts, full_refresh)
        self.load_payments(payments)
        window_rows = self.stage(start, end, full_refresh=full_refresh)
        staging_results = staging_checks(window_rows)
        report = self.publish_report(start, end)
        report_results = report_checks(report)
        failed = q.failures(staging_results.withColumn("model", F.lit("staged_trips"))) + \
            q.failures(report_results.withColumn("model", F.lit("trips_report")))
        if failed and fail_on_check_failure:
            raise q.DataTestFailure(failed)
        return WindowRun(report, staging_results, report_results, failed)
