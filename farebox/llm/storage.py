"""Intermediate tables of a job, written to the shared folder so that a lost executor's work is read
again instead of computed again."""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from farebox.session import work_dir


#: A task holds a whole row group while it writes; texts and arrays make rows long.
ROW_GROUP_BYTES = 32 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write a table to a new folder below the session's shared folder and read it back. The shuffle files
    behind it are not needed any more then, and go at once."""
    spark = table.sparkSession
    path = work_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)


def mounted_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the shared folder that tasks open as ordinary files, to map them into memory.
    The shared folder must therefore be mounted on all hosts."""
    path = urlparse(work_dir(spark, label))
    if path.scheme not in ("", "file"):
        raise ValueError(f"{path.scheme}: is not mounted; set spark.checkpoint.dir to a folder that all hosts mount")
    os.makedirs(path.path)
    return path.path


def write_array(path: str, values: np.ndarray) -> None:
    """Write an array so that a repeated or parallel attempt leaves the same whole file."""
    draft = f"{path}.{uuid.uuid4().hex}"
    values.tofile(draft)
    os.replace(draft, path)


def mapped_array(path: str, kind: type) -> np.ndarray:
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
