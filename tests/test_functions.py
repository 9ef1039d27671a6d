import datetime as dt

import pytest
from pyspark.errors import PySparkException

from farebox.functions.codes import lenient_int, strict_int
from farebox.functions.dates import duration_minutes, in_window, months_overlapping, on_dates
from farebox.functions.keys import row_fingerprint, surrogate_key
from farebox.operators.transforms import normalize_names, snake_case


def test_lenient_integer_codes(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("2.7",), ("x",), ("",), ("n/a",), ("5.0",), (None,)], "c string")
    got = [r[0] for r in df.select(lenient_int("c")).collect()]
    assert got == [1, 1, None, None, None, None, 5, None]


def test_strict_integer_codes_accept_integers_and_null(spark):
    df = spark.createDataFrame([("1",), ("42",), (None,)], "c string")
    assert [r[0] for r in df.select(strict_int("c")).collect()] == [1, 42, None]


@pytest.mark.parametrize("bad", ["1.0", "2.7", "x"])
def test_strict_integer_codes_fail_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "c string")
    with pytest.raises(PySparkException):
        df.select(strict_int("c")).collect()


def test_fingerprint_without_separator_collides_and_with_separator_does_not(spark):
    rows = [("1", dt.datetime(2025, 1, 1, 10), "1", "23"), ("1", dt.datetime(2025, 1, 1, 10), "12", "3")]
    df = spark.createDataFrame(rows, "v string, t timestamp_ntz, pu string, do string")
    plain = [r[0] for r in df.select(row_fingerprint(["v", "t", "pu", "do"], df.schema)).collect()]
    sep = [r[0] for r in df.select(row_fingerprint(["v", "t", "pu", "do"], df.schema, sep="|")).collect()]
    assert plain[0] == plain[1] and len(plain[0]) == 16
    assert sep[0] != sep[1]


def test_surrogate_key_marks_nulls_by_position(spark):
    df = spark.createDataFrame([(1, None, 2), (1, 2, None)], "a bigint, b bigint, c bigint")
    keys = [r[0] for r in df.select(surrogate_key(["a", "b", "c"])).collect()]
    assert keys[0] != keys[1]
    # Lower-case hex MD5 of '1-_null_-2'.
    import hashlib
    assert keys[0] == hashlib.md5(b"1-_null_-2").hexdigest()


def test_duration_counts_minute_boundaries(spark):
    rows = [(dt.datetime(2025, 1, 1, 10, 0, 59), dt.datetime(2025, 1, 1, 10, 1, 1)),
            (dt.datetime(2025, 1, 1, 10, 0, 0), dt.datetime(2025, 1, 1, 10, 0, 59)),
            (dt.datetime(2025, 1, 1, 10, 1, 1), dt.datetime(2025, 1, 1, 10, 0, 59)),
            (dt.datetime(1969, 12, 31, 23, 59, 30), dt.datetime(1970, 1, 1, 0, 0, 30)),
            (None, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(duration_minutes("a", "b")).collect()] == [1, 0, -1, 1, None]


def test_half_open_window_and_inclusive_dates(spark):
    rows = [(dt.datetime(2025, 1, 1),), (dt.datetime(2025, 2, 1),), (dt.datetime(2025, 1, 31, 23, 59),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    window = [r[0] for r in df.where(in_window("t", "2025-01-01", "2025-02-01")).collect()]
    assert window == [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 31, 23, 59)]
    days = [r[0] for r in df.where(on_dates("t", "2025-01-31", "2025-01-31")).collect()]
    assert days == [dt.datetime(2025, 1, 31, 23, 59)]


def test_months_overlapping_a_window():
    assert months_overlapping("2025-01-15", "2025-02-10") == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert months_overlapping("2025-01-01", "2025-03-01") == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert months_overlapping("2025-03-01", "2025-03-01") == []


def test_snake_case_names(spark):
    assert [snake_case(n) for n in ["VendorID", "PULocationID", "RatecodeID", "tpep_pickup_datetime"]] == \
        ["vendor_id", "pu_location_id", "ratecode_id", "tpep_pickup_datetime"]
    df = spark.createDataFrame([(1, 2)], "VendorID int, vendor_id int")
    with pytest.raises(ValueError):
        normalize_names(df)


def test_window_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(dt.datetime(2025, 1, 1), 1)], "t timestamp_ntz, v int").write.parquet(path)
    plan = spark.read.parquet(path).where(in_window("t", "2025-01-01", "2025-02-01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(t), GreaterThanOrEqual(t," in plan
