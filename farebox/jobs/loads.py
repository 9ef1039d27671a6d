"""Load and export jobs over a data folder of landed tables: monthly loads with insert-only
merge, backfills, CSV export, per-file Parquet landing, and window reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas
from farebox.functions.dates import month_range
from farebox.operators.sinks import Warehouse
from farebox.operators.transforms import normalize_names
from farebox.plans import monthly_load as ml
from farebox.session import configure, work_dir
from farebox.sources.files import read_csv_back, write_csv
from farebox.sources.landed import file_names, read_table, select_files, window_files


def _landed(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, f"{service}_trips")


def _monthly_loads(spark: SparkSession, data_dir: str, service: str, names: Sequence[str]) -> DataFrame:
    warehouse = Warehouse(spark, label=f"{service}_load")
    landed = _landed(spark, data_dir, service)
    for name in names:
        ml.load_month(warehouse, select_files(landed, [name]), service)
    return ml.trip_table(warehouse, service)


def yellow_monthly_load(spark: SparkSession, data_dir: str,
                        names: Sequence[str] = ("yellow_tripdata_2025-02.parquet",
                                                "yellow_tripdata_2025-03.parquet")) -> DataFrame:
    """Load the named yellow files, in order, into an empty yellow trip table."""
    return _monthly_loads(spark, data_dir, "yellow", names)


def green_monthly_load(spark: SparkSession, data_dir: str,
                       names: Sequence[str] = ("green_tripdata_2025-02.csv.gz",
                                               "green_tripdata_2025-03.csv.gz")) -> DataFrame:
    """Load the named green files, in order, into an empty green trip table."""
    return _monthly_loads(spark, data_dir, "green", names)


def yellow_backfill(spark: SparkSession, data_dir: str, first: str = "2024-07", last: str = "2025-12") -> DataFrame:
    """Load every yellow file from ``first`` to ``last`` in one job into an empty table."""
    warehouse = Warehouse(spark, label="backfill")
    files = select_files(_landed(spark, data_dir, "yellow"), file_names("yellow", month_range(first, last)))
    ml.backfill(warehouse, files, "yellow")
    return ml.trip_table(warehouse, "yellow")


def csv_export(spark: SparkSession, data_dir: str, name: str = "yellow_tripdata_2025-11.parquet") -> DataFrame:
    """Write one landed yellow file as a header CSV file and read it back with its types."""
    rows = select_files(_landed(spark, data_dir, "yellow"), [name]).drop("source_file")
    path = write_csv(rows, work_dir(spark, "csv_export") + "/" + name.replace(".parquet", ".csv"))
    return read_csv_back(spark, path, schemas.YELLOW_FULL)


def monthly_parquet_landing(spark: SparkSession, data_dir: str, first: str = "2025-01", last: str = "2025-06",
                            dataset: str = "trips_data_all", schema: str = "raw") -> DataFrame:
    """Land each yellow monthly file as its own Parquet table under
    ``<root>/<dataset>/<schema>/<table>``, column names in snake_case, then read all landed
    tables back together with the file each row came from."""
    root = f"{work_dir(spark, 'landing')}/{dataset}/{schema}"
    landed = _landed(spark, data_dir, "yellow")
    names = file_names("yellow", month_range(first, last))
    frames = []
    for name in names:
        table = name.rsplit(".", 1)[0]
        rows = normalize_names(select_files(landed, [name]).drop("source_file"))
        rows.write.mode("errorifexists").parquet(f"{root}/{table}")
        frames.append(spark.read.parquet(f"{root}/{table}").select(F.lit(name).alias("source_file"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def month_window_read(spark: SparkSession, data_dir: str, start: str = "2025-01-15", end: str = "2025-02-10",
                      services: Sequence[str] = ("yellow", "green")) -> DataFrame:
    """Rows per file read for a window: every file of each service whose month overlaps
    ``[start, end)``, read whole; a missing file fails the job."""
    parts = [window_files(_landed(spark, data_dir, s), s, start, end).select(F.lit(s).alias("service"), "source_file")
             for s in services]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("service", "source_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


