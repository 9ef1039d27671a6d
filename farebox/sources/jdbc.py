"""Relational database tables as sources and sinks, through Spark's JDBC data source.

Reads are split into ``num_partitions`` range queries on a numeric or time column so that
executors read in parallel; writes replace the table and insert in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 1) -> DataFrame:
    """A whole database table; with ``column`` and bounds, read as parallel range slices."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if column is not None:
        reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """The result of a query run by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 100_000, max_connections: int = 8) -> None:
    """Drop and recreate ``table`` with the rows of ``df``, inserting ``batch_size`` rows per
    round trip, from at most ``max_connections`` tasks at once. No index column is added."""
    writer = (df.coalesce(max_connections).write.format("jdbc").mode("overwrite")
              .option("url", url).option("dbtable", table).option("batchsize", batch_size)
              .option("truncate", False))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
