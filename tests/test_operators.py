import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas
from farebox.operators import quality as q
from farebox.operators.dedup import ascending_nulls_first, earliest_rows, keep_first, keep_latest
from farebox.operators.joins import lookup
from farebox.operators.sinks import Warehouse
from farebox.plans import marts, monthly_load as ml, warehouse as wh, windowed as wp
from farebox.sources.files import read_typed_csv

T10 = dt.datetime(2025, 1, 1, 10, 0)


def test_keep_first_takes_earliest_dropoff_with_null_first(spark):
    rows = [("k", dt.datetime(2025, 1, 1, 10, 20), 1), ("k", dt.datetime(2025, 1, 1, 10, 10), 2)]
    df = spark.createDataFrame(rows, "k string, d timestamp_ntz, x int")
    order = ascending_nulls_first(["d", "x"])
    assert [r.x for r in keep_first(df, ["k"], order).collect()] == [2]
    with_null = df.unionByName(spark.createDataFrame([("k", None, 3)], df.schema))
    assert [r.x for r in keep_first(with_null, ["k"], order).collect()] == [3]


def test_keep_latest_extraction_per_key(spark):
    run1, run2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [("trip", 1.0, run1), ("trip", 1.0, run2), ("trip", 2.0, run1), ("trip", 2.0, run1)]
    df = spark.createDataFrame(rows, "k string, tip double, extracted_at timestamp_ntz")
    got = sorted((r.tip, r.extracted_at) for r in keep_latest(df, ["k", "tip"], "extracted_at").collect())
    assert got == [(1.0, run2), (2.0, run1)]


def test_payment_lookup_defaults(spark):
    payments = spark.createDataFrame([(0, "flex_fare"), (6, "voided_trip")], "payment_type_id bigint, payment_type_name string")
    trips = spark.createDataFrame([(None,), (6,), (9,)], "payment_type bigint")
    named = lookup(trips.withColumn("payment_type", F.coalesce("payment_type", F.lit(0).cast("bigint"))),
                   payments, "payment_type", "payment_type_id", "left", {"payment_type_name": "d"})
    got = sorted((r.payment_type, r.d or "Unknown") for r in named.collect())
    assert got == [(0, "flex_fare"), (6, "voided_trip"), (9, "Unknown")]
    results = q.run_checks(named, [q.accepted_values("payment_type", [1, 2, 3, 4, 5])])
    assert results.collect()[0].failures == 3


def test_checks_count_failures_without_filtering(spark):
    zones = spark.createDataFrame([(1,), (2,)], "location_id bigint")
    df = spark.createDataFrame([(1, 5.0), (999, -1.0), (None, None), (1, 0.0)], "loc bigint, fare double")
    checks = [q.not_null("loc"), q.non_negative("fare"), q.unique("loc"), q.relationships("loc", zones, "location_id"),
              q.not_empty()]
    got = {(r.check_name, r.column_name): (r.failures, r.passed) for r in q.run_checks(df, checks).collect()}
    assert got[("not_null", "loc")] == (1, False)
    assert got[("non_negative", "fare")] == (1, False)
    assert got[("unique", "loc")] == (1, False)
    assert got[("relationships", "loc")] == (1, False)
    assert got[("not_empty", None)] == (0, True)
    with pytest.raises(q.DataTestFailure):
        q.assert_passed(q.run_checks(df, checks))


def test_contract_is_enforced_before_writing(spark):
    df = spark.createDataFrame([("a",)], "trip_id string")
    with pytest.raises(q.ContractViolation):
        q.enforce_contract(df, schemas.FACT_TRIPS)


def _events(spark, rows):
    df = spark.createDataFrame(rows, "k string, v bigint, t timestamp_ntz")
    return df.withColumn("d", F.to_date("t"))


def test_merge_insert_keeps_repeats_within_a_batch_and_is_idempotent(spark):
    w = Warehouse(spark, label="t_insert")
    w.ensure_table("t", spark.createDataFrame([], "k string, v bigint, t timestamp_ntz, d date").schema, ["d"])
    batch = _events(spark, [("a", 1, T10), ("a", 1, T10), ("b", 2, T10)])
    w.merge_insert(batch, "t", "k", "d")
    assert w.table("t").count() == 3
    w.merge_insert(batch, "t", "k", "d")
    assert w.table("t").count() == 3


def test_upsert_adds_new_column_and_replaces_matches(spark):
    w = Warehouse(spark, label="t_upsert")
    target = spark.createDataFrame([("a", 1, dt.date(2025, 1, 1)), ("b", 2, dt.date(2025, 2, 1))], "k string, v bigint, m date")
    w.replace_table(target, "t", ["m"])
    batch = spark.createDataFrame([("b", 3, "x", dt.date(2025, 2, 1)), ("c", 4, "y", dt.date(2025, 2, 1))],
                                  "k string, v bigint, extra string, m date")
    w.merge_upsert(batch, "t", "k", "m")
    got = sorted((r.k, r.v, r.extra) for r in w.table("t").collect())
    assert got == [("a", 1, None), ("b", 3, "x"), ("c", 4, "y")]
    w.merge_upsert(batch, "t", "k", "m")
    assert sorted((r.k, r.v, r.extra) for r in w.table("t").collect()) == got


def test_replace_interval_replaces_days_and_drops_emptied_ones(spark):
    w = Warehouse(spark, label="t_interval")
    days = [dt.datetime(2025, 1, d, 12) for d in (1, 2, 3)]
    w.replace_table(_events(spark, [("a", i, t) for i, t in enumerate(days)]), "t", ["d"])
    batch = _events(spark, [("new", 9, dt.datetime(2025, 1, 2, 8))])
    w.replace_interval(batch, "t", "t", "d", "2025-01-02", "2025-01-04")
    got = sorted((r.d.day, r.k) for r in w.table("t").collect())
    assert got == [(1, "a"), (2, "new")]
    assert sorted(w.partitions("t")) == ["2025-01-01", "2025-01-02"]


def test_replace_interval_carries_rows_outside_a_partial_day(spark):
    w = Warehouse(spark, label="t_edge")
    rows = [("early", 1, dt.datetime(2025, 1, 2, 6)), ("late", 2, dt.datetime(2025, 1, 2, 18))]
    w.replace_table(_events(spark, rows), "t", ["d"])
    w.replace_interval(_events(spark, [("fresh", 3, dt.datetime(2025, 1, 2, 13))]), "t", "t", "d",
                       "2025-01-02 12:00:00", "2025-01-03")
    assert sorted(r.k for r in w.table("t").collect()) == ["early", "fresh"]


def test_high_water_mark_is_strict_and_empty_target_loads_all(spark):
    w = Warehouse(spark, label="t_mark")
    fact_schema = schemas.FACT_TRIPS
    empty = spark.createDataFrame([], fact_schema).withColumn("pickup_month", F.lit(None).cast("date"))
    w.replace_table(empty, "fact", ["pickup_month"])

    def trip(tid, hour):
        values = {f.name: None for f in fact_schema.fields}
        values.update(trip_id=tid, pickup_datetime=dt.datetime(2025, 1, 1, hour))
        return tuple(values[f.name] for f in fact_schema.fields)

    batch = spark.createDataFrame([trip("t9", 9), trip("t10", 10), trip("t11", 11)], fact_schema)
    marts.load_fact_incremental(w, batch.where("trip_id = 't10'"), "fact")
    marts.load_fact_incremental(w, batch, "fact")
    assert sorted(r.trip_id for r in w.table("fact").collect()) == ["t10", "t11"]
    w2 = Warehouse(spark, label="t_mark_empty")
    w2.replace_table(empty, "fact", ["pickup_month"])
    marts.load_fact_incremental(w2, batch, "fact")
    assert w2.table("fact").count() == 3


def _yellow_rows(spark, rows):
    cols = [f.name for f in schemas.YELLOW_FULL.fields]
    full = []
    for vendor, pickup, source in rows:
        values = dict.fromkeys(cols)
        values.update(VendorID=vendor, tpep_pickup_datetime=pickup, PULocationID="1", DOLocationID="2")
        full.append(tuple(values[c] for c in cols) + (source,))
    schema = T.StructType(schemas.YELLOW_FULL.fields + [T.StructField("source_file", T.StringType())])
    return spark.createDataFrame(full, schema)


def test_backfill_keeps_rows_of_the_earliest_file(spark):
    jan, feb = "yellow_tripdata_2025-01.parquet", "yellow_tripdata_2025-02.parquet"
    rows = _yellow_rows(spark, [("a", T10, jan), ("a", T10, jan), ("a", T10, feb), ("b", T10, feb)])
    w = Warehouse(spark, label="t_backfill")
    ml.backfill(w, rows, "yellow")
    got = sorted((r.VendorID, r.filename) for r in ml.trip_table(w, "yellow").collect())
    assert got == [("a", jan), ("a", jan), ("b", feb)]
    ml.backfill(w, rows, "yellow")
    assert ml.trip_table(w, "yellow").count() == 3


def test_unioned_yellow_defaults_and_ingestion_fallback(spark):
    yellow = _yellow_rows(spark, [("1", T10, "yellow_tripdata_2025-01.parquet")])
    staged = wh.stg_yellow(yellow.drop("source_file"))
    green_cols = schemas.GREEN_DECLARED
    g = dict.fromkeys([f.name for f in green_cols.fields])
    g.update(VendorID="2", PULocationID="1", DOLocationID="2", ehail_fee=Decimal("1.0000"), trip_type="2.0")
    green = spark.createDataFrame([tuple(g[f.name] for f in green_cols.fields)], green_cols)
    unioned = wh.trips_unioned(wh.stg_green(green), staged)
    y = unioned.where("service_type = 'Yellow'").collect()[0]
    assert (y.trip_type, y.ehail_fee) == (1, Decimal("0.0000"))
    ingested = wp.harmonize(green.withColumn("source_file", F.lit("green_tripdata_2025-01.csv.gz")), "green",
                            "2026-01-05").collect()[0]
    assert (ingested.airport_fee, ingested.trip_type, ingested.cbd_congestion_fee) == (1.0, 2, None)


def test_unknown_zone_rows_merge_in_the_mart(spark):
    cols = {f.name: None for f in schemas.FACT_TRIPS.fields}
    a = dict(cols, trip_id="1", pickup_zone=None, service_type="Green", pickup_datetime=T10, total_amount=Decimal(1))
    b = dict(cols, trip_id="2", pickup_zone="Unknown Zone", service_type="Green", pickup_datetime=T10,
             total_amount=Decimal(2))
    fact = spark.createDataFrame([tuple(r[f.name] for f in schemas.FACT_TRIPS.fields) for r in (a, b)],
                                 schemas.FACT_TRIPS)
    mart = wh.monthly_zone_revenue(fact).collect()
    assert len(mart) == 1 and mart[0].total_monthly_trips == 2
    assert mart[0].revenue_monthly_total_amount == Decimal(3)


def test_typed_csv_ignores_surplus_fields_and_rejects_bad_values(spark, tmp_path):
    schema = schemas.struct("id bigint, fare decimal(18,4), name string")
    good = tmp_path / "good.csv"
    good.write_text("id,fare,name\n1,2.5,a\n2,3.0,b,surplus\n3,,\n")
    rows = sorted(tuple(r) for r in read_typed_csv(spark, [str(good)], schema).collect())
    assert rows == [(1, Decimal("2.5000"), "a"), (2, Decimal("3.0000"), "b"), (3, None, None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("id,fare,name\n1,abc,a\n")
    with pytest.raises(PySparkException):
        read_typed_csv(spark, [str(bad)], schema).collect()


def _raw_rows(spark, rows):
    """Raw ingestion rows made up for the test: (pickup, tip, extracted_at) of one vendor."""
    cols = [f.name for f in schemas.INGESTED.fields]
    out = []
    for pickup, tip, extracted in rows:
        values = dict.fromkeys(cols)
        values.update(vendor_id=1, pickup_datetime=pickup, passenger_count=1, fare_amount=10.0, tip_amount=tip,
                      tolls_amount=0.0, total_amount=10.0 + tip, payment_type=1, taxi_type="yellow",
                      extracted_at=extracted)
        out.append(tuple(values[c] for c in cols))
    return spark.createDataFrame(out, schemas.INGESTED)


def test_streamed_staging_survives_replay_and_restart(spark, tmp_path):
    from farebox.streaming.staged import StagedTripsStream, raw_stream

    run1, run2 = dt.datetime(2025, 2, 2), dt.datetime(2025, 3, 2)
    payments = spark.createDataFrame([(1, "credit_card")], "payment_type_id bigint, payment_type_name string")
    first = _raw_rows(spark, [(dt.datetime(2025, 1, 5, 8), 1.0, run1), (dt.datetime(2025, 1, 6, 8), 2.0, run1)])
    # The second run re-extracts one trip unchanged and brings a late trip from January.
    second = _raw_rows(spark, [(dt.datetime(2025, 1, 5, 8), 1.0, run2), (dt.datetime(2025, 1, 7, 8), 3.0, run2)])
    landing, checkpoint = str(tmp_path / "raw"), str(tmp_path / "checkpoint")
    first.write.parquet(landing + "/run1")
    stream = StagedTripsStream(Warehouse(spark, label="t_stream"), payments)

    def source():
        return raw_stream(spark, landing + "/*")

    stream.run(source(), checkpoint)
    second.write.parquet(landing + "/run2")
    stream.run(source(), checkpoint)
    stream.process(second, 99)
    staged = sorted((r.pickup_datetime.day, r.extracted_at) for r in stream.staged().collect())
    assert staged == [(5, run2), (6, run1), (7, run2)]
    report = sorted((r.trip_date.day, r.trip_count) for r in stream.report().collect())
    assert report == [(5, 1), (6, 1), (7, 1)]


def test_staging_rerun_is_idempotent_and_keeps_earlier_days(spark):
    payments = spark.createDataFrame([(1, "credit_card")], "payment_type_id bigint, payment_type_name string")
    run = dt.datetime(2025, 5, 2)
    raw = _raw_rows(spark, [(dt.datetime(2025, 4, d, 9), 1.0, run) for d in (1, 14, 15, 29, 30)])
    pipeline = wp.WindowedPipeline(Warehouse(spark, label="t_rerun"))
    pipeline.stage("2025-04-01", "2025-05-01", raw=raw, payments=payments)
    corrected = raw.where(F.dayofmonth("pickup_datetime") != 30)
    for _ in range(2):
        pipeline.stage("2025-04-15", "2025-05-01", raw=corrected, payments=payments)
        days = sorted(r.pickup_datetime.day for r in pipeline.staged().collect())
        assert days == [1, 14, 15, 29]
    assert "2025-04-30" not in pipeline.warehouse.partitions(pipeline.STAGED)


def test_backfill_equals_loading_files_in_month_order(spark):
    names = [f"yellow_tripdata_2025-0{m}.parquet" for m in (1, 2, 3)]
    t = [dt.datetime(2025, 1, 1, h) for h in range(5)]
    # Made-up rows: a repeat inside a file, re-deliveries in later files, a late row.
    rows = _yellow_rows(spark, [("a", t[0], names[0]), ("a", t[0], names[0]), ("b", t[1], names[0]),
                                ("b", t[1], names[1]), ("c", t[2], names[1]), ("a", t[0], names[2]),
                                ("d", t[3], names[2]), ("c", t[2], names[2]), (None, None, names[1])])
    one_job = Warehouse(spark, label="t_bf_one")
    ml.backfill(one_job, rows, "yellow")
    by_month = Warehouse(spark, label="t_bf_seq")
    for name in names:
        ml.load_month(by_month, rows.where(F.col("source_file") == name), "yellow")
    key = ["unique_row_id", "filename", "VendorID"]
    got = sorted(tuple(r) for r in ml.trip_table(one_job, "yellow").select(key).collect())
    assert got == sorted(tuple(r) for r in ml.trip_table(by_month, "yellow").select(key).collect())
    assert len(got) == 6


def test_incremental_fact_equals_full_refresh_when_data_arrives_in_order(spark):
    from farebox.jobs.warehouse import fact_frame
    from support import data_dir

    fact = fact_frame(spark, data_dir("sf0.001")).where(F.col("pickup_datetime").isNotNull())
    w = Warehouse(spark, label="t_inorder")
    empty = spark.createDataFrame([], schemas.FACT_TRIPS).withColumn("pickup_month", F.lit(None).cast("date"))
    w.replace_table(empty, "fact", ["pickup_month"])
    cut = dt.datetime(2025, 7, 1)
    marts.load_fact_incremental(w, fact.where(F.col("pickup_datetime") < cut), "fact")
    marts.load_fact_incremental(w, fact.where(F.col("pickup_datetime") >= cut), "fact")
    cols = [f.name for f in schemas.FACT_TRIPS.fields]
    assert w.table("fact").select(cols).exceptAll(fact.select(cols)).count() == 0
    assert w.table("fact").count() == fact.count()


def test_mart_totals_equal_fact_totals(spark):
    from farebox.jobs.warehouse import fact_frame
    from support import data_dir

    fact = fact_frame(spark, data_dir("sf0.001"))
    mart = wh.monthly_zone_revenue(fact)
    m = mart.agg(F.sum("revenue_monthly_total_amount"), F.sum("total_monthly_trips")).collect()[0]
    f = fact.agg(F.sum("total_amount"), F.count("trip_id")).collect()[0]
    assert (m[0], m[1]) == (f[0], f[1])


def test_green_csv_files_stream_into_the_trip_table(spark, tmp_path):
    from farebox.sources.files import CSV_TIMESTAMP
    from farebox.streaming.landed_files import LandedFileStream, landed_stream

    cols = [f.name for f in schemas.GREEN_DECLARED.fields]
    values = dict.fromkeys(cols)
    values.update(VendorID="2", lpep_pickup_datetime=T10, PULocationID="1", DOLocationID="2",
                  fare_amount=Decimal("5.5000"), RatecodeID="1.0")
    jan = spark.createDataFrame([tuple(values[c] for c in cols)] * 2, schemas.GREEN_DECLARED)
    landing = str(tmp_path / "landing")
    for month, rows in (("2025-01", jan), ("2025-02", jan)):
        # Made-up landed files: the same trip in January (twice) and re-delivered in February.
        (rows.withColumn("source_file", F.lit(f"green_tripdata_{month}.csv.gz")).write.mode("append")
         .partitionBy("source_file").option("header", True).option("compression", "gzip")
         .option("timestampNTZFormat", CSV_TIMESTAMP).csv(landing))
    stream = LandedFileStream(Warehouse(spark, label="t_green_stream"), "green")
    stream.run(landed_stream(spark, landing, "green", files_per_batch=None), str(tmp_path / "checkpoint"))
    got = [(r.filename, r.RatecodeID, r.fare_amount) for r in stream.table().collect()]
    assert got == [("green_tripdata_2025-01.csv.gz", "1.0", Decimal("5.5000"))] * 2


def test_missing_monthly_file_fails_and_empty_window_reads_nothing(spark):
    from farebox.sources.landed import MissingFileError, window_files

    landed = _yellow_rows(spark, [("1", T10, "yellow_tripdata_2025-01.parquet")])
    assert window_files(landed, "yellow", "2025-01-15", "2025-01-20").count() == 1
    assert window_files(landed, "yellow", "2025-01-15", "2025-01-15").count() == 0
    with pytest.raises(MissingFileError):
        window_files(landed, "yellow", "2025-01-15", "2025-02-10")


def _files(df, where):
    return sorted(r[0] for r in df.where(where).select(F.col("_metadata.file_path")).distinct().collect())


def test_writes_leave_untouched_partitions_as_they_are(spark):
    w = Warehouse(spark, label="t_untouched")
    days = [dt.datetime(2025, 1, d, 12) for d in (1, 2, 3)]
    w.replace_table(_events(spark, [("a", i, t) for i, t in enumerate(days)]), "t", ["d"])
    before = _files(w.table("t"), "d = DATE'2025-01-01'")
    w.replace_interval(_events(spark, [("new", 9, dt.datetime(2025, 1, 2, 8))]), "t", "t", "d",
                       "2025-01-02", "2025-01-04")
    w.merge_upsert(_events(spark, [("new", 10, dt.datetime(2025, 1, 2, 9))]), "t", "k", "d")
    assert _files(w.table("t"), "d = DATE'2025-01-01'") == before
    assert sorted((r.k, r.v) for r in w.table("t").collect()) == [("a", 0), ("new", 10)]


def test_insert_only_merge_reads_only_the_batch_dates(spark):
    w = Warehouse(spark, label="t_pruned")
    days = [dt.datetime(2025, 1, d, 12) for d in (1, 2, 3)]
    w.replace_table(_events(spark, [(f"k{i}", i, t) for i, t in enumerate(days)]), "t", ["d"])
    batch = _events(spark, [("k9", 9, dt.datetime(2025, 1, 2, 8))])
    plan = w.rows_to_insert(batch, "t", "k", "d")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in plan and "2025-01-02" in plan
    assert "ReadSchema: struct<k:string>" in plan
    w.merge_insert(batch, "t", "k", "d")
    assert w.table("t").count() == 4


def test_backfill_leaves_long_rows_in_place_until_they_are_written(spark):
    rows = spark.range(1000).selectExpr("id % 990 as k", "id div 500 as month", "repeat('x', 9) as rest")
    taken = spark.range(5, 8).selectExpr("id as k")
    first = earliest_rows(rows, "k", "month", taken)
    assert "Exchange hashpartitioning" not in first._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.k, r.month) for r in first.collect())
    assert got == sorted((k, k // 500) for k in range(990) if k not in (5, 6, 7))
