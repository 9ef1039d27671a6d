"""Calendar and time-range expressions over wall-clock (``timestamp_ntz``) columns.

Range filters are written as plain comparisons against typed literals, so Catalyst pushes them
into the Parquet scan; calendar functions such as ``year(ts) = y`` would not be pushed.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = str | dt.date | dt.datetime


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_datetime(value: Instant) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def to_date(value: Instant) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value[:10])


def ntz(value: Instant) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone is involved."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: Instant) -> Column:
    return F.lit(to_date(value).isoformat()).cast("date")


def in_window(c: Column | str, start: Instant, end: Instant) -> Column:
    """Half-open range ``start <= c < end``; NULL is outside."""
    c = _col(c)
    return (c >= ntz(start)) & (c < ntz(end))


def on_dates(c: Column | str, lo: Instant, hi: Instant) -> Column:
    """Calendar date of ``c`` between ``lo`` and ``hi``, both included (a row at 23:59 on
    ``hi`` counts). Written as a timestamp range so it is pushed to the scan."""
    c = _col(c)
    return (c >= ntz(to_date(lo))) & (c < ntz(to_date(hi) + dt.timedelta(days=1)))


def in_period(c: Column | str, year: int, month: int | None = None) -> Column:
    """Calendar year, or one month of it, as a half-open timestamp range."""
    if month is None:
        return in_window(c, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
    start = dt.date(year, month, 1)
    return in_window(c, start, add_months(start, 1))


def month_start(c: Column | str) -> Column:
    """First day of the month, as a DATE."""
    return F.trunc(_col(c).cast("date"), "month")


_EPOCH = "1970-01-01 00:00:00"


_MINUTE_MICROS = 60_000_000


def minute_index(c: Column | str) -> Column:
    """Whole minutes since 1970 of a wall-clock time, rounded down (also before 1970).

    Exact integer arithmetic on microseconds: the remainder is taken off before dividing, so
    the quotient is a whole number and no rounding or truncation toward zero can move a time
    across a minute boundary."""
    micros = F.timestamp_diff("MICROSECOND", ntz(_EPOCH), _col(c))
    whole = micros - F.pmod(micros, F.lit(_MINUTE_MICROS))
    return (whole / F.lit(_MINUTE_MICROS)).cast("bigint")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both times cut to the whole minute,
    then subtracted; negative when ``end`` is earlier, NULL when either is NULL.
    10:00:59 to 10:01:01 gives 1; 10:00:00 to 10:00:59 gives 0."""
    return minute_index(end) - minute_index(start)


def add_months(day: dt.date, n: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


def months_overlapping(start: Instant, end: Instant) -> list[dt.date]:
    """First days of the months that overlap ``[start, end)``; none for an empty window."""
    begin, finish = to_datetime(start), to_datetime(end)
    if finish <= begin:
        return []
    last = finish - dt.timedelta(microseconds=1)
    month = dt.date(begin.year, begin.month, 1)
    out = []
    while month <= dt.date(last.year, last.month, 1):
        out.append(month)
        month = add_months(month, 1)
    return out


def month_range(first: str, last: str) -> list[dt.date]:
    """Months from ``first`` to ``last`` (``'yyyy-MM'``), both included."""
    begin = dt.date.fromisoformat(first + "-01")
    end = dt.date.fromisoformat(last + "-01")
    out = []
    while begin <= end:
        out.append(begin)
        begin = add_months(begin, 1)
    return out


_FILE_MONTH = r"(\d{4}-\d{2})"


def file_month(source_file: Column | str) -> Column:
    """The month named in a monthly file name (``..._2025-03.parquet``) as its first day."""
    text = F.regexp_extract(_col(source_file), _FILE_MONTH, 1)
    return F.when(text != "", F.concat(text, F.lit("-01")).cast("date"))


def file_month_of(name: str) -> dt.date | None:
    match = re.search(_FILE_MONTH, name)
    return dt.date.fromisoformat(match.group(1) + "-01") if match else None
