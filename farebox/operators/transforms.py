"""Row-preserving transforms: renaming, schema conformance, tagging, filters and unions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.codes import strict_cast


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns named in ``mapping``; absent keys are ignored, other columns kept."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """``PULocationID`` -> ``pu_location_id``, ``VendorID`` -> ``vendor_id``."""
    return _BOUNDARY.sub("_", name).lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """All column names in snake_case; two names that map to one fail."""
    names = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def conform(df: DataFrame, columns: Sequence[tuple[str, Column]]) -> DataFrame:
    """One projection to a canonical schema: ``(output name, expression)`` pairs in order."""
    return df.select([expr.alias(name) for name, expr in columns])


def bind_by_position(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Name the first ``len(schema)`` columns (other than ``keep``) by position after the
    declared schema and cast each strictly to its declared type; later columns are ignored
    and the ``keep`` columns are passed through unchanged."""
    data = [c for c in df.columns if c not in keep]
    if len(data) < len(schema):
        raise ValueError(f"{len(data)} columns, {len(schema)} declared")
    out = []
    for source, field in zip(data, schema.fields):
        c = F.col(f"`{source}`")
        if df.schema[source].dataType != field.dataType:
            c = strict_cast(c, field.dataType)
        out.append(c.alias(field.name))
    return df.select(out + [F.col(f"`{k}`") for k in keep])


def tag(df: DataFrame, **constants: object) -> DataFrame:
    """Add constant columns (service label, load time, ...). Values may be Columns."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in constants.items()})


def fill_missing(df: DataFrame, schema: T.StructType, fallbacks: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order, casting each; a column the frame lacks is taken
    from its fallback column if that exists, else NULL of the declared type."""
    fallbacks = fallbacks or {}
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
        elif fallbacks.get(f.name) in df.columns:
            c = F.col(fallbacks[f.name])
        else:
            c = F.lit(None)
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(out)


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def all_non_negative(cols: Sequence[str]) -> Column:
    """True when every column is present and ``>= 0``; a NULL makes it false."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c) >= 0, F.lit(False)) for c in cols])


def concat(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name; a column missing from a frame is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
