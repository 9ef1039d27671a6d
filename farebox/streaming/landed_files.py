"""Load each newly landed monthly file exactly once, as it appears.

Landed files sit under one folder as ``source_file=<name>/`` partitions and are read as a
typed file stream with the declared schema. The stream's checkpoint records which files were
processed, so a restart resumes with the files that landed since. Each micro-batch is
loaded with the backfill rule (per fingerprint, the rows of the earliest file in the batch)
and an insert-only merge, so a batch of several files equals loading them one by one, and a
replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox import schemas
from farebox.operators.sinks import Warehouse
from farebox.plans import monthly_load as ml
from farebox.sources.files import CSV_TEXT

LANDED_SCHEMAS = {"yellow": schemas.YELLOW_FULL, "green": schemas.GREEN_DECLARED}
# Landed file format per service: green files land as header CSV (gzip), the others as Parquet.
LANDED_FORMATS = {"yellow": "parquet", "green": "csv"}


def landed_stream(spark: SparkSession, root: str, service: str, files_per_batch: int | None = 1) -> DataFrame:
    """Landed files of one service under ``root`` as a stream with the declared schema plus
    the ``source_file`` partition column, oldest file first; ``files_per_batch=None`` takes
    every new file in one batch.

    CSV files are read with every field as text (header skipped, surplus fields ignored); the
    load binds them by position and casts strictly, so a bad value fails the batch instead of
    becoming NULL."""
    fmt = LANDED_FORMATS[service]
    fields = LANDED_SCHEMAS[service].fields
    if fmt == "csv":
        fields = [T.StructField(f.name, T.StringType()) for f in fields]
    schema = T.StructType(fields + [T.StructField("source_file", T.StringType())])
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if fmt == "csv":
        reader = reader.options(**CSV_TEXT)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(fmt).load(root)


class LandedFileStream:
    def __init__(self, warehouse: Warehouse, service: str = "yellow"):
        self.warehouse = warehouse
        self.service = service
        ml.ensure_trip_table(warehouse, service)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        ml.backfill(self.warehouse, batch, self.service)

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process every file landed so far, then stop."""
        self.start(source, checkpoint).awaitTermination()

    def table(self) -> DataFrame:
        return ml.trip_table(self.warehouse, self.service)
