"""Upkeep of stored tables and reports over their history, on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from farebox import schemas
from farebox.jobs import pipeline as pipeline_jobs
from farebox.jobs import warehouse as warehouse_jobs
from farebox.operators import quality as q
from farebox.operators.sinks import Warehouse
from farebox.plans import audits, marts
from farebox.plans import seeds
from farebox.plans import warehouse as wh
from farebox.plans import windowed as wp
from farebox.sources.files import write_csv
from support import data_dir

ZONES = [(1, "Queens", "One", "Yellow"), (2, "Bronx", "Two", "Boro")]
PAYMENTS = [(0, "None"), (1, "Card")]


def unioned(spark, trips):
    """Staged trips given as (vendor, pickup, drop-off, total)."""
    fields = wh.UNIONED_COLUMNS
    schema = wh.trips_unioned(*(stage(spark.read.parquet(f"{data_dir('sf0.001')}/{name}_trips.parquet"))
                                for stage, name in ((wh.stg_green, "green"), (wh.stg_yellow, "yellow")))).schema
    rows = [{"vendor_id": v, "pickup_datetime": p, "dropoff_datetime": d, "total_amount": Decimal(t), "service_type": "Green",
             "pickup_location_id": 1} for v, p, d, t in trips]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema)


def test_month_update_equals_a_full_build_and_leaves_other_months(spark):
    at = lambda month, minute: dt.datetime(2025, month, 1, 8, minute)
    stored = [(1, at(1, 0), at(1, 30), 10), (1, at(2, 0), at(2, 30), 20), (2, at(2, 0), at(2, 30), 5), (3, at(3, 0), at(3, 9), 7), (4, None, at(1, 1), 1)]
    arrived = [(1, at(2, 0), at(2, 10), 21), (2, at(2, 0), at(2, 40), 6), (5, at(4, 0), at(4, 5), 9), (6, None, None, 2), (1, at(2, 0), at(2, 10), 21)]
    payments = spark.createDataFrame(PAYMENTS, schemas.PAYMENT_SEED)
    zones = spark.createDataFrame(ZONES, schemas.ZONE_SEED)
    build = lambda trips: wh.fct_trips(wh.trips_keyed(unioned(spark, trips), payments), wh.dim_zones(zones))
    rows = lambda table: sorted(map(repr, map(tuple, table.collect())))
    for first, second in ((stored, arrived), (arrived, stored)):
        w = Warehouse(spark, label="t_month")
        wh.store_mart(w, wh.store_fact(w, build(first)))
        files = set(w.table("fact_trips").inputFiles())
        for _ in range(2):
            wh.update_months(w, unioned(spark, second), payments, zones)
            whole = build(stored + arrived)
            assert rows(w.table("fact_trips").select(whole.columns)) == rows(whole)
            mart = wh.monthly_zone_revenue(whole)
            assert rows(w.table("fct_monthly_zone_revenue").select(mart.columns)) == rows(mart)
        untouched = {f for f in files if "2025-01-01" in f or "2025-03-01" in f} if first is stored else {f for f in files if "2025-04-01" in f}
        assert untouched and untouched <= set(w.table("fact_trips").inputFiles())


def test_peak_trips_equal_a_count_of_every_moment(spark):
    rng = random.Random(2)
    start = dt.datetime(2025, 1, 1)
    trips = [("Green", p := start + dt.timedelta(hours=rng.randrange(96)), p + dt.timedelta(hours=rng.choice([-1, 0, 1, 2, 30]))) for _ in range(150)]
    trips += [("Yellow", start + dt.timedelta(hours=22), start + dt.timedelta(days=3)), ("Yellow", start + dt.timedelta(days=2), start + dt.timedelta(days=2, hours=1)),
              ("Yellow", None, start), ("Yellow", start, None)]
    found = marts.peak_active_trips(spark.createDataFrame(trips, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    real = [t for t in trips if None not in t and t[2] > t[1]]
    expected = {}
    for service, pickup, _ in real:
        day = dt.datetime.combine(pickup, dt.time())
        moments = [day, *(p for s, p, _ in real if s == service and p.date() == pickup.date())]
        counts = {m: sum(s == service and p <= m < d for s, p, d in real) for m in moments}
        expected[service, pickup.date()] = (max(counts.values()), min(m for m in moments if counts[m] == max(counts.values())))
    assert {(r.service_type, r.trip_date): (r.peak_trips, r.peak_at) for r in found.collect()} == expected


def test_history_starts_a_version_whenever_values_change(spark):
    fields = schemas.INGESTED.fieldNames()
    day = lambda n: dt.datetime(2025, 5, n)
    row = lambda n, tip, vendor=1: tuple({"vendor_id": vendor, "tip_amount": tip, "taxi_type": "green", "extracted_at": day(n)}.get(f) for f in fields)
    raw = spark.createDataFrame([row(1, 1.0), row(1, 1.0), row(2, 1.0), row(3, 2.0), row(3, None), row(5, 1.0), row(6, 1.0), row(2, 3.0, None)], schemas.INGESTED)
    got = sorted((r.vendor_id or 0, r.valid_from, r.tip_amount, r.valid_to) for r in audits.trip_correction_history(raw).collect())
    assert got == [(0, day(2), 3.0, None), (1, day(1), 1.0, day(3)), (1, day(3), None, day(5)), (1, day(5), 1.0, None)]


def test_value_checks_need_one_value(spark):
    checks = [q.ValueCheck("right", "SELECT 2", 2), q.ValueCheck("wrong", spark.range(3).selectExpr("sum(id)"), 4), q.ValueCheck("none", "SELECT NULL", 0)]
    assert [r.passed for r in q.check_values(spark, checks).collect()] == [True, False, False]
    with pytest.raises(q.DataTestFailure, match="wrong.*none"):
        q.check_values(spark, checks, fail=True)
    for query in ("SELECT 1, 2", "SELECT 1 WHERE false", "SELECT explode(array(1, 2))"):
        with pytest.raises(ValueError, match="exactly one value"):
            q.check_values(spark, [q.ValueCheck("bad", query, 1)])


def test_seeds_keep_their_text_and_reject_bad_ids(spark, tmp_path):
    zones = [(1, " Queens ", 'The "Hub", east', None), (2, "", "Unknown", "N/A"), (3, None, "Zwei\nZeilen", "é")]
    w = Warehouse(spark, label="t_seeds")
    write = lambda rows, schema, name: write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/{name}")
    good, codes = write(zones, schemas.ZONE_SEED, "zones"), write(PAYMENTS, schemas.PAYMENT_SEED, "payments")
    for _ in range(2):
        loaded, payments = seeds.load_seeds(w, good, codes)
        assert sorted(map(tuple, loaded.collect())) == zones and sorted(map(tuple, payments.collect())) == PAYMENTS
    text = schemas.ZONE_SEED.simpleString().replace("bigint", "string")[7:-1]
    for name, rows in {"twice": [("1", "a", "b", "c")] * 2, "missing": [(None, "a", "b", "c")], "word": [("one", "a", "b", "c")]}.items():
        with pytest.raises(Exception, match="taxi_zone_lookup|not an integer"):
            seeds.load_seeds(w, write(rows, text, name), codes)
    assert w.table(seeds.ZONES).count() == 3


def test_second_full_refresh_leaves_the_same_rows(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    landed = {s: read(f"{s}_trips") for s in ("yellow", "green")}
    pipeline = wp.WindowedPipeline(Warehouse(spark, label="t_refresh"))
    run = lambda start, end, **how: pipeline.run(landed, read("payment_types"), ["yellow", "green"], start, end, "2026-01-05", fail_on_check_failure=False, **how)
    run("2025-01-01", "2025-02-01")
    counts = []
    for _ in range(2):
        run("2025-03-01", "2025-04-01", full_refresh=True)
        counts.append((pipeline.raw().count(), pipeline.staged().count()))
        assert pipeline.staged().where("pickup_datetime < '2025-03-01'").count() == 0
    assert counts[0] == counts[1] and counts[0][1] > 0


def test_failing_checks_stop_a_run_on_request(spark):
    for job in (warehouse_jobs.warehouse_tests, warehouse_jobs.warehouse_build):
        with pytest.raises(q.DataTestFailure):
            job(spark, data_dir("sf0.001"), fail_on_test_failure=True)
    with pytest.raises(q.DataTestFailure):
        pipeline_jobs.staging_checks(spark, data_dir("sf0.001"), "2024-07-01", "2026-01-01", fail_on_check_failure=True)


def test_keyed_trips_by_month_need_one_shuffle(spark, capsys):
    trips = [(v, dt.datetime(2025, month, 1, 8), dt.datetime(2025, month, 1, 9), v) for v in range(9) for month in (1, 2, 2)] + [(1, None, None, 1)]
    rows, payments = unioned(spark, trips), spark.createDataFrame(PAYMENTS, schemas.PAYMENT_SEED)
    found = wh.trips_keyed(rows, payments, by_month=True)
    assert sorted(found.collect(), key=str) == sorted(wh.trips_keyed(rows, payments).collect(), key=str) and found.count() == 19
    capsys.readouterr()
    wh.trips_keyed(rows, payments, by_month=True).explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1
