"""Streaming jobs: staged trips and the daily report kept current from the raw ingestion
files of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.sinks import Warehouse
from farebox.session import configure, work_dir
from farebox.sources.landed import read_table
from farebox.streaming.staged import StagedTripsStream, raw_stream


def _run(spark: SparkSession, data_dir: str) -> StagedTripsStream:
    configure(spark)
    stream = StagedTripsStream(Warehouse(spark, label="stream"), read_table(spark, data_dir, "payment_types"))
    source = raw_stream(spark, f"{data_dir}/ingested_trips*.parquet")
    stream.run(source, work_dir(spark, "stream_checkpoint"))
    return stream


def streaming_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips (latest extraction per business key, all pickups) once every raw
    ingestion file of the folder has been streamed in."""
    return _run(spark, data_dir).staged()


def streaming_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and mean fare per taxi type over the streamed staged trips."""
    return _run(spark, data_dir).report()
