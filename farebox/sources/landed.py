"""Landed trip files and lookups.

A landed monthly file is addressed by service and month (``yellow_tripdata_2025-03.parquet``).
Trip tables carry the file each row came from in ``source_file``, so a set of monthly files is
a filter on that column: on a table partitioned by ``source_file`` it prunes whole folders,
and on a flat table it is pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.dates import Instant, file_month_of, month_range, months_overlapping

# Service -> (table name, landed file extension, pickup column, drop-off column).
SERVICES = {
    "yellow": ("yellow_trips", "parquet", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("green_trips", "csv.gz", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("fhv_trips", "parquet", "pickup_datetime", "dropOff_datetime"),
}


class MissingFileError(RuntimeError):
    """An expected monthly file has not landed."""


def pickup_column(service: str) -> str:
    return SERVICES[service][2]


def dropoff_column(service: str) -> str:
    return SERVICES[service][3]


def file_name(service: str, month: dt.date) -> str:
    """Landed file name of one service and month."""
    return f"{service}_tripdata_{month:%Y-%m}.{SERVICES[service][1]}"


def file_names(service: str, months: Iterable[dt.date]) -> list[str]:
    return [file_name(service, m) for m in months]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    return read_table(spark, data_dir, SERVICES[service][0])


def select_files(landed: DataFrame, names: Sequence[str], require_all: bool = True) -> DataFrame:
    """Rows of the named monthly files, read whole.

    With ``require_all`` a file that has not landed fails the job. The check reads only the
    ``source_file`` column of the selected files, and returns at most ``len(names)`` values.
    """
    if not names:
        return landed.limit(0)
    rows = landed.where(F.col("source_file").isin(list(names)))
    if require_all:
        present = {r[0] for r in rows.select("source_file").distinct().collect()}
        missing = [n for n in names if n not in present]
        if missing:
            raise MissingFileError(f"monthly files not landed: {', '.join(missing)}")
    return rows


def window_files(landed: DataFrame, service: str, start: Instant, end: Instant,
                 require_all: bool = True) -> DataFrame:
    """Every file of ``service`` whose month overlaps ``[start, end)``, read whole with no row
    filter; January 15 to February 10 reads both the January and the February file."""
    return select_files(landed, file_names(service, months_overlapping(start, end)), require_all)


def files_between(landed: DataFrame, first: str | None, last: str | None, service: str | None = None) -> DataFrame:
    """Rows of the files whose month (named in ``source_file``) lies in ``[first, last]``,
    both ``'yyyy-MM'`` and optional; months without a file are simply absent.

    With a service and both ends, the file names are listed and matched exactly, which the
    Parquet scan applies itself (row groups and dictionaries are skipped); an open range falls
    back to matching the month inside the name.
    """
    if service is not None and first is not None and last is not None:
        names = file_names(service, month_range(first, last))
        return landed.where(F.col("source_file").isin(names))
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    cond = F.lit(True)
    if first is not None:
        cond = cond & (month >= first)
    if last is not None:
        cond = cond & (month <= last)
    return landed.where(cond)


def month_of_file(name: str) -> dt.date:
    month = file_month_of(name)
    if month is None:
        raise ValueError(f"no yyyy-MM month in file name {name!r}")
    return month
