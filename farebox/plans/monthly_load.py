"""Re-runnable monthly loads into per-service trip tables.

A load binds one landed file to its declared schema by position, adds a row fingerprint and
the file name, and inserts only the rows whose fingerprint the table lacks (insert-only
merge). The table is partitioned by pickup date; since the fingerprint covers the pickup
time, a batch can only match rows in its own pickup dates, so the merge reads just those
partitions and just the fingerprint column.

A backfill loads many files in one job with the same result as loading them one by one in
month order: for each fingerprint, every row from the earliest file that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas
from farebox.functions.dates import file_month
from farebox.functions.keys import row_fingerprint
from farebox.operators.dedup import earliest_rows
from farebox.operators.sinks import Warehouse
from farebox.operators.transforms import bind_by_position

# Per service: declared file schema, pickup and drop-off columns, target table.
LAYOUTS = {
    "yellow": (schemas.YELLOW_DECLARED, "tpep_pickup_datetime", "tpep_dropoff_datetime", "yellow_tripdata"),
    "green": (schemas.GREEN_DECLARED, "lpep_pickup_datetime", "lpep_dropoff_datetime", "green_tripdata"),
}
PARTITION = "pickup_date"


def table_schema(service: str) -> T.StructType:
    declared = LAYOUTS[service][0]
    return T.StructType([T.StructField("unique_row_id", T.BinaryType()), T.StructField("filename", T.StringType())]
                        + declared.fields + [T.StructField(PARTITION, T.DateType())])


def output_columns(service: str) -> list[str]:
    return ["unique_row_id", "filename"] + [f.name for f in LAYOUTS[service][0].fields]


def fingerprinted(file_rows: DataFrame, service: str) -> DataFrame:
    """A landed file's rows bound by position to the declared columns, with the fingerprint
    of vendor, pickup, drop-off and both locations, the file name and the pickup date."""
    declared, pickup, dropoff, _ = LAYOUTS[service]
    typed = bind_by_position(file_rows, declared, keep=("source_file",))
    fp = row_fingerprint(["VendorID", pickup, dropoff, "PULocationID", "DOLocationID"], typed.schema)
    return typed.select(fp.alias("unique_row_id"), F.col("source_file").alias("filename"),
                        *[f.name for f in declared.fields], F.to_date(pickup).alias(PARTITION))


def ensure_trip_table(warehouse: Warehouse, service: str) -> str:
    """Create the service's trip table if absent: partitioned by pickup date, documented."""
    table = LAYOUTS[service][3]
    warehouse.ensure_table(table, table_schema(service), [PARTITION], schemas.TRIP_COLUMN_COMMENTS)
    return table


def matching_dates(files: DataFrame, service: str) -> DataFrame:
    """The partitions in which rows of these files may have a match. A fingerprint writes NULL as empty
    text, so a trip with only a pickup equals one with only that drop-off: besides the pickup dates,
    these are the partition without a date and the drop-off dates of rows without a pickup."""
    declared, pickup, dropoff, _ = LAYOUTS[service]
    times = bind_by_position(files, declared, keep=("source_file",)).select(pickup, dropoff)
    dates = times.select(F.to_date(F.coalesce(pickup, dropoff)).alias(PARTITION))
    return dates.union(files.sparkSession.range(1).select(F.lit(None).cast("date")))


def load_month(warehouse: Warehouse, file_rows: DataFrame, service: str) -> None:
    """Insert-only merge of one landed file into the service's trip table. Rows sharing a
    fingerprint within the file are all inserted; loading the same file again adds nothing."""
    table = ensure_trip_table(warehouse, service)
    warehouse.merge_insert(fingerprinted(file_rows, service), table, "unique_row_id", PARTITION,
                           partition_source=matching_dates(file_rows, service))


def backfill(warehouse: Warehouse, files: DataFrame, service: str) -> None:
    """Load many landed files (rows with ``source_file``) in one job, equal to loading them
    one at a time, oldest month first: per fingerprint, all rows of the earliest file that
    has it, unless the table had it before. The choice goes by file month, not pickup time."""
    table = ensure_trip_table(warehouse, service)
    batch = fingerprinted(files, service).withColumn("__file_month", file_month("filename"))
    stored = warehouse.stored_keys(table, "unique_row_id", PARTITION, matching_dates(files, service))
    warehouse.append(earliest_rows(batch, "unique_row_id", "__file_month", stored), table)


def trip_table(warehouse: Warehouse, service: str) -> DataFrame:
    return warehouse.table(LAYOUTS[service][3]).select(output_columns(service))

