"""File readers and writers: Parquet, header CSV (typed by position or inferred), external
tables, and an inventory of landed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.codes import strict_cast
from farebox.operators.joins import small_side

# Text form of wall-clock timestamps in CSV files; microseconds survive the round trip.
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Keeps an empty field (NULL) apart from a quoted empty text, and quotes inside quoted text: the NULL
# text is a control character that no field consists of.
CSV_TEXT = {"header": True, "nullValue": "\x00", "escape": '"'}


def read_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Trip files with the schema stored in their footers."""
    return spark.read.parquet(*paths)


def read_csv_inferred(spark: SparkSession, paths: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Header CSV files (plain or compressed, by extension) with types guessed from content.

    For exploration only: inference costs an extra pass and its guesses change with the data.
    A gzip file cannot be split, so each is read by one task; ``partitions`` spreads the rows
    out again for the work that follows.
    """
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("timestampNTZFormat", CSV_TIMESTAMP).option("preferDate", False)
          .csv(list(paths)))
    return df.repartition(partitions) if partitions else df


def read_typed_csv(spark: SparkSession, paths: Sequence[str], schema: T.StructType,
                   line_breaks: bool = False) -> DataFrame:
    """Header CSV bound to a declared schema by position.

    The header line is skipped and fields past the declared ones are ignored. Every field is
    read as text and then cast strictly, so a value that does not fit its type fails the read
    instead of silently becoming NULL. Empty fields are NULL, quoted empty text stays text.
    ``line_breaks`` allows line breaks inside quoted text; a file is then read by one task.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(as_text).options(**CSV_TEXT).option("mode", "PERMISSIVE")
           .option("multiLine", line_breaks).option("enforceSchema", True).csv(list(paths)))
    return raw.select([
        strict_cast(F.col(f.name), f.dataType).alias(f.name)
        if not isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A small lookup CSV (header line) read as a typed table; a bad value fails the load, and quoted
    text may hold line breaks."""
    return read_typed_csv(spark, [path], schema, line_breaks=True)


def read_landed_paths(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet",
                      schema: T.StructType | None = None) -> DataFrame:
    """Monthly files at explicit paths, each row tagged with its file name in ``source_file``.
    A path that does not exist fails the read, so a missing month fails the job."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(list(paths)).withColumn("source_file", F.col("_metadata.file_name"))


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Header CSV of ``df``; NULL is an empty field, an empty string is quoted.

    ``single_file`` writes one file (one header line) from one task, which suits a monthly file;
    without it each task writes its own part file with its own header.
    """
    out = df.repartition(1) if single_file else df  # only the writing is left to one task
    (out.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", CSV_TIMESTAMP).csv(path))
    return path


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with the source types."""
    return read_typed_csv(spark, [path], schema, line_breaks=True)


def external_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A catalog table over Parquet files that stay where they are; each query re-reads them."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def file_inventory(spark: SparkSession, root: str, expected: Sequence[str]) -> DataFrame:
    """Rows and stored bytes of each expected landed file, and whether it is present.

    Landed files sit under ``root`` as ``source_file=<name>/`` folders. Sizes come from file
    metadata (``_metadata.file_size``), rows from a count that reads no column data. A file with
    no rows, including a zero-byte file that the reader skips, is reported missing.
    """
    landed = spark.read.parquet(root)
    per_file = (landed.select("source_file", F.col("_metadata.file_path").alias("path"),
                              F.col("_metadata.file_size").alias("size"))
                .groupBy("source_file", "path", "size").agg(F.count(F.lit(1)).alias("rows")))
    per_name = per_file.groupBy("source_file").agg(
        F.sum("rows").alias("rows"), F.sum("size").alias("bytes"))
    names = spark.createDataFrame([(n,) for n in expected], "file_name string")
    # One row per landed file: small, but only broadcast after the size check.
    joined = names.join(small_side(per_name), names.file_name == per_name.source_file, "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name",
        (rows > 0).alias("present"),
        rows.alias("rows"),
        F.when(rows > 0, F.col("bytes")).otherwise(F.lit(0)).cast("bigint").alias("bytes"),
    )
