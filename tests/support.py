"""Helpers for comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("yellow_trips", "green_trips", "fhv_trips", "ingested_trips", "taxi_zones", "payment_types")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("s", bytes(v).hex())
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _sort_key(row):
    out = []
    for v in row:
        kind, val = _norm(v)
        out.append((kind, round(val, 6) if kind == "n" and not math.isnan(val) else val))
    return tuple(out)


def _equal(a, b, rel: float) -> bool:
    ka, va = _norm(a)
    kb, vb = _norm(b)
    if ka != kb:
        return False
    if ka == "n":
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9)
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return va == vb


def assert_same_bag(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Equal as bags of rows; doubles compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: {len(ra)} columns, expected {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _equal(x, y, rel), f"row {i} column {j}: {x!r} != {y!r}\n{ra}\n{re_}"
