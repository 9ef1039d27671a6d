"""Top rows and top groups. ``orderBy(...).limit(k)`` is planned as a take-ordered, which keeps
``k`` rows per task and merges them, so no full sort of the input happens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows by ``order_by``; give a full tie-break for a stable answer."""
    return df.orderBy(*order_by).limit(k)


def top_groups(df: DataFrame, keys: Sequence[str], measure: str, alias: str, k: int = 1) -> DataFrame:
    """Groups with the largest sum of ``measure``; ties go to the smallest key, NULL sums last."""
    sums = df.groupBy(*keys).agg(F.sum(measure).alias(alias))
    return top_rows(sums, [F.col(alias).desc_nulls_last()] + [F.col(k_).asc_nulls_last() for k_ in keys], k)
