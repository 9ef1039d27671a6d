"""Dimension lookups and anti joins.

Lookups broadcast the dimension only after checking that it is small: a count over at most
``max_rows + 1`` rows. A larger dimension is joined without a hint, so Spark (and adaptive
execution) picks a shuffle join instead of sending an unbounded table to every executor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension sent whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it is proven small, else unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def lookup(df: DataFrame, dim: DataFrame, left_on: Column | str, right_on: str,
           how: str = "left", columns: Mapping[str, str] | None = None,
           max_rows: int = BROADCAST_MAX_ROWS, broadcast: bool | None = None) -> DataFrame:
    """Join ``dim`` on ``left_on == right_on`` and add its ``columns`` (dim name -> output name).

    ``left_on`` may be an expression such as ``coalesce(payment_type, 0)``. ``how`` is 'left'
    (unmatched rows keep NULLs) or 'inner' (unmatched rows drop). ``broadcast`` passes a size
    check already made by the caller; by default the dimension is checked here.
    """
    columns = dict(columns or {c: c for c in dim.columns if c != right_on})
    key = "__lookup_key"
    left_key = F.col(left_on) if isinstance(left_on, str) else left_on
    right = dim.select(F.col(right_on).alias(key), *[F.col(c).alias(o) for c, o in columns.items()])
    if broadcast is None:
        broadcast = is_small(dim, max_rows)
    right = F.broadcast(right) if broadcast else right
    joined = df.withColumn(key, left_key).join(right, key, how)
    return joined.drop(key)


def lookup_roles(df: DataFrame, dim: DataFrame, right_on: str, roles: Mapping[str, str],
                 columns: Sequence[str], how: str = "left",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The same dimension joined once per role, e.g. pickup and drop-off zone.

    ``roles`` maps a role prefix to the frame's key column; dimension columns come out as
    ``<prefix>_<column>``.
    """
    broadcast = is_small(dim, max_rows)
    for prefix, key_col in roles.items():
        df = lookup(df, dim, key_col, right_on, how, {c: f"{prefix}_{c}" for c in columns},
                    max_rows=max_rows, broadcast=broadcast)
    return df


def unmatched(left: DataFrame, right: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right``."""
    return left.join(right, on, "left_anti")
