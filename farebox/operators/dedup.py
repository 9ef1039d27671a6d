"""Deterministic deduplication.

Each choice is a plan whose work on a hot key stays bounded:

* :func:`keep_first` is ``row_number() = 1``; Spark plans a partial top-1 before the shuffle,
  so a key held by a third of the rows still sends one row per map task.
* :func:`keep_latest` is a grouped ``max`` with map-side combine.
* :func:`earliest_rows` finds the keys that lose rows from narrow columns and stores them. They are
  few, as a rule, and Spark then knows so: it broadcasts them, and the long rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import work_dir


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key (NULLs equal): the first by ``order_by``. State the NULL order and end
    with enough columns to break every tie, so the result does not depend on partitioning."""
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def ascending_nulls_first(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def keep_latest(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key (NULLs equal) with the largest ``version``.

    Every column other than ``version`` must be in ``keys`` (or be determined by them); fully
    equal copies collapse to one row.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    if others:
        raise ValueError(f"columns outside the key: {others}")
    return df.groupBy(*keys).agg(F.max(version).alias(version)).select(df.columns)


def earliest_rows(df: DataFrame, key: str, order: str, taken: DataFrame | None = None) -> DataFrame:
    """Every row whose ``order`` value is the smallest for its ``key``, copies included. Rows whose key
    is in ``taken`` are left out, and so are those without a key or an ``order`` value."""
    keys = df.select(key, F.col(order).alias("__first"), F.lit(False).alias("__taken"))
    if taken is not None:
        keys = keys.union(taken.select(key, F.lit(None).cast(df.schema[order].dataType), F.lit(True)))
    found = keys.groupBy(key).agg(F.min("__first").alias("__first"), F.max("__first").alias("__last"), F.max("__taken").alias("__taken"))
    losing = found.where("__first < __last or (__taken and __first is not null)").drop("__last")
    path = work_dir(df.sparkSession, "repeated-keys")
    losing.write.parquet(path)
    losing = df.sparkSession.read.schema(losing.schema).parquet(path)
    stays = F.col("__taken").isNull() | (~F.col("__taken") & (F.col(order) == F.col("__first")))
    return (df.where(F.col(key).isNotNull() & F.col(order).isNotNull()).join(losing, key, "left")
            .where(stays).select(df.columns))
