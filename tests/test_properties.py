"""Column rules checked against plain-Python versions on random inputs."""

import datetime as dt
import math
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.functions.codes import lenient_int
from farebox.functions.dates import duration_minutes


def python_lenient(text):
    if text is None:
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    if not value.is_finite() or value != value.to_integral_value():
        return None
    return int(value) if abs(value) < 2 ** 63 else None


codes = st.one_of(
    st.none(),
    st.integers(-10_000, 10_000).map(str),
    st.integers(-100, 100).map(lambda i: f"{i}.0"),
    st.decimals(-1000, 1000, places=2, allow_nan=False, allow_infinity=False).map(str),
    st.sampled_from(["", "x", "n/a", "1.5", "2.50", "0.0", "-0"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(codes, min_size=1, max_size=60))
def test_lenient_integers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(lenient_int("c")).collect()]
    assert got == [python_lenient(v) for v in values]


times = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2030, 1, 1))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(times, times), min_size=1, max_size=60))
def test_duration_counts_minute_boundaries_like_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]

    def minutes(t):
        return math.floor((t - dt.datetime(1970, 1, 1)).total_seconds() // 60)

    assert got == [minutes(b) - minutes(a) for a, b in pairs]
