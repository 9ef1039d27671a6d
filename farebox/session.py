"""Session settings and the shared work folder that jobs write their tables into.

Every stored table of a job lives in a database whose location is a fresh folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so executors on any host can read
what others wrote, and a lost executor's work is recomputed from files rather than lost.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Trip times are wall-clock values without a zone; pin the zone so no conversion shifts them.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows may hold long texts; a Python worker and its executor both keep whole batches of them.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on; values already chosen by the caller are kept
    except the time zone, which must be UTC for wall-clock timestamps to stay unchanged."""
    for key, value in SESSION_SETTINGS.items():
        if key == "spark.sql.session.timeZone" or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Taken from the session (``spark.checkpoint.dir``). Only a local session without one gets a
    fresh temporary folder; a cluster session without one is an error, because a folder on
    the driver's disk is not visible to executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="farebox-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def several_open_files(spark: SparkSession, files: int = 20) -> Iterator[None]:
    """Writes in this block keep up to so many files open in a task. A task whose rows belong to few
    partitions then writes them as they come, instead of first sorting all of them by partition."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, files)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def new_database(spark: SparkSession, label: str) -> str:
    """Create a database for one run, located in a new work folder, and return its name."""
    configure(spark)
    name = f"farebox_{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_dir(spark, label)}'")
    return name
