"""Staged trips and the daily report kept current as extraction runs land.

The raw ingestion table is read as a file stream. Each micro-batch is merged into the staging
table, which is partitioned by pickup month and is itself the stream's state: per business key
the latest extraction wins, so a replayed batch changes nothing and a restart from the
checkpoint neither loses nor doubles rows. Only the pickup months a batch touches are
rewritten, and only its pickup dates are recomputed in the daily report, so late rows (old
pickups in new runs) land in their own dates and are never dropped for lateness. No streaming
state store holds keys, so state does not grow in executor memory with the number of trips.

An extraction run brings about one month of pickups plus late rows spread over the month
before, so it touches about two months whatever the partition grain; month partitions rewrite
the same rows as day partitions with thirty times fewer partitions to commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox import schemas
from farebox.functions.dates import month_start
from farebox.operators.sinks import Warehouse
from farebox.plans.windowed import STAGED_COLUMNS, latest_named, valid_trips

PARTITION = "pickup_month"
REPORT_COLUMNS = [f.name for f in schemas.DAILY_REPORT.fields]


def raw_stream(spark: SparkSession, path: str, bytes_per_batch: int = 4 << 30) -> DataFrame:
    """The raw ingestion files at ``path`` (a pattern of files, or of folders of part files) as a
    stream with the declared ingestion schema, oldest first, in batches of about equal bytes."""
    return (spark.readStream.schema(schemas.INGESTED).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(path))


class StagedTripsStream:
    """Micro-batch merge of raw extractions into staged trips and the daily report."""

    STAGED, REPORT = "staged_trips", "trips_report_daily"

    def __init__(self, warehouse: Warehouse, payments: DataFrame):
        self.warehouse = warehouse
        self.payments = payments
        warehouse.ensure_table(self.STAGED, T.StructType(
            schemas.STAGED.fields + [T.StructField(PARTITION, T.DateType())]), [PARTITION])
        # One row per pickup date and taxi type: small at any data size, so not partitioned.
        warehouse.ensure_table(self.REPORT, schemas.DAILY_REPORT)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        w = self.warehouse
        new = valid_trips(batch)
        # Pickup dates of the batch: bounded by the calendar, not by the number of rows.
        dates = [r[0] for r in new.select(F.to_date("pickup_datetime")).distinct().collect()]
        if not dates:
            return
        months = sorted({d.replace(day=1) for d in dates if d is not None})
        touched = w.in_partitions(PARTITION, months + ([None] if None in dates else []))
        columns = schemas.STAGED_KEY + ["extracted_at"]
        trips = w.table(self.STAGED).where(touched).select(columns).unionByName(new.select(columns))
        merged = latest_named(trips, self.payments).withColumn(PARTITION, month_start("pickup_datetime"))
        w.overwrite_partitions(merged, self.STAGED)
        report_dates = [d for d in dates if d is not None]
        if report_dates:
            staged = (w.table(self.STAGED).where(F.col(PARTITION).isin(months))
                      .where(F.to_date("pickup_datetime").isin(report_dates)))
            fresh = staged.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type").agg(
                F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.avg("fare_amount").alias("avg_fare"))
            kept = w.table(self.REPORT).where(~F.col("trip_date").isin(report_dates))
            w.rewrite(kept.unionByName(fresh), self.REPORT)

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything available now, then stop."""
        self.start(source, checkpoint).awaitTermination()

    def staged(self) -> DataFrame:
        return self.warehouse.table(self.STAGED).select(STAGED_COLUMNS)

    def report(self) -> DataFrame:
        return self.warehouse.table(self.REPORT).select(REPORT_COLUMNS)
