"""Vector columns as numpy matrices, inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have (the smaller one of a tie); 0 without any vector."""
    widths = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("width")).count()
    first = widths.orderBy(F.desc("count"), "width").first()
    return first.width if first else 0


def finite_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all vectors of this width whose entries are neither NULL nor infinite nor NaN, and
    these vectors as rows of doubles."""
    places = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == width)
    entries = column.take(pa.array(places)).flatten().cast(pa.float64())
    matrix = entries.to_numpy(zero_copy_only=False).reshape(len(places), width)
    finite = np.isfinite(matrix).all(axis=1)
    return places[finite], matrix[finite]
