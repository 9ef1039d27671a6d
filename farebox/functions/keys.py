"""Row fingerprints and surrogate keys, as built-in hash expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of a timestamp inside fingerprints and keys.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
# Stand-in for NULL inside a surrogate key, so (1, NULL, 2) and (1, 2, NULL) differ.
NULL_MARK = "_null_"


def as_text(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Column value as text; timestamps are written as ``yyyy-MM-dd HH:mm:ss``.

    A wall-clock timestamp's text is its own cast to string cut to whole seconds, which
    involves no time zone (formatting would first convert it to a zoned timestamp)."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.TimestampNTZType):
        return F.substring(c.cast("string"), 1, 19)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def _texts(df_schema: T.StructType | None, cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        dtype = df_schema[c].dataType if (df_schema is not None and isinstance(c, str)) else None
        out.append(as_text(c, dtype))
    return out


def row_fingerprint(
    cols: Sequence[str | Column], schema: T.StructType | None = None, sep: str | None = None
) -> Column:
    """16-byte MD5 of the columns' text joined without separator (or with ``sep``), NULL as ''.

    Without a separator, values can shift between columns and collide, e.g. locations
    (1, 23) and (12, 3); pass ``sep`` to avoid that.
    """
    parts = [F.coalesce(t, F.lit("")) for t in _texts(schema, cols)]
    joined = F.concat(*parts) if sep is None else F.concat_ws(sep, *parts)
    return F.unhex(F.md5(joined))


def surrogate_key(cols: Sequence[str | Column], schema: T.StructType | None = None) -> Column:
    """Lower-case hex MD5 of the columns' text joined by '-', with NULL written as ``_null_``."""
    parts = [F.coalesce(t, F.lit(NULL_MARK)) for t in _texts(schema, cols)]
    return F.md5(F.concat_ws("-", *parts))
