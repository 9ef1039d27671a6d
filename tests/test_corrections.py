"""Cases at the edges of loads: part files, renamed codes, text in CSV files, times that are missing."""
import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox import schemas
from farebox.functions.codes import strict_cast
from farebox.jobs import streams
from farebox.operators import quality
from farebox.operators.sinks import Warehouse
from farebox.plans import marts
from farebox.plans import monthly_load as ml
from farebox.plans import warehouse as wh
from farebox.sources.files import read_csv_back, write_csv
from farebox.streaming.staged import StagedTripsStream

FOLDER = f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_stream_reads_a_folder_of_part_files(spark, tmp_path):
    for name in ("ingested_trips", "payment_types"):
        spark.read.parquet(f"{FOLDER}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    one, parts = streams.streaming_staged_trips(spark, FOLDER), streams.streaming_staged_trips(spark, str(tmp_path))
    assert one.count() > 0 and one.exceptAll(parts).count() == 0 and parts.exceptAll(one).count() == 0


def test_renamed_payment_code_keeps_one_row(spark):
    names = "payment_type_id bigint, payment_type_name string"
    raw = spark.read.parquet(f"{FOLDER}/ingested_trips.parquet").where("payment_type = 1 and fare_amount > 0 and total_amount > 0")
    stream = StagedTripsStream(Warehouse(spark, label="t_renamed"), spark.createDataFrame([(1, "card")], names))
    stream.process(raw, 0)
    before = stream.staged().count()
    stream.payments = spark.createDataFrame([(1, "credit card")], names)
    stream.process(raw.withColumn("extracted_at", F.expr("extracted_at + interval 1 year")), 1)
    assert before > 0 and stream.staged().count() == before
    assert {r[0] for r in stream.staged().select("payment_type_name").distinct().collect()} == {"credit card"}


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    rows = [("", 1), (None, 2), (" pad ", 3), ('a "quoted" word', 4), ("two\nlines", 5), ("a,b", 6), (None, None)]
    table = spark.createDataFrame(rows, "name string, n bigint")
    path = write_csv(table, f"{tmp_path}/out.csv")
    assert sorted(map(repr, map(tuple, read_csv_back(spark, path, table.schema).collect()))) == sorted(map(repr, rows))


@pytest.mark.parametrize("text,kind", [("1.23456", schemas.FACT_TRIPS["fare_amount"].dataType), ("2025", schemas.FACT_TRIPS["pickup_datetime"].dataType)])
def test_values_that_do_not_fit_fail(spark, text, kind):
    with pytest.raises(Exception, match="does not fit"):
        spark.createDataFrame([(text,)], "x string").select(strict_cast("x", kind)).collect()
    assert spark.createDataFrame([("1.5",)], "x string").select(strict_cast("x", schemas.FACT_TRIPS["fare_amount"].dataType)).first()[0] == Decimal("1.5")


def test_pickup_only_and_dropoff_only_rows_match_across_partitions(spark):
    time = dt.datetime(2025, 1, 5, 8)
    names = ["yellow_tripdata_2025-01.parquet", "yellow_tripdata_2025-02.parquet"]
    fields = schemas.YELLOW_FULL.fieldNames()

    def row(pickup, dropoff, name):
        values = dict.fromkeys(fields) | {"VendorID": "1", "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff}
        return (*(values[f] for f in fields), name)

    schema = type(schemas.YELLOW_FULL)(list(schemas.YELLOW_FULL.fields)).add("source_file", "string")
    for times in (((time, None), (None, time)), ((None, time), (time, None))):
        rows = spark.createDataFrame([row(*t, name) for t, name in zip(times, names)], schema)
        warehouse = Warehouse(spark, label="t_times")
        for name in names:
            ml.load_month(warehouse, rows.where(F.col("source_file") == name), "yellow")
        assert [r.filename for r in ml.trip_table(warehouse, "yellow").collect()] == names[:1]


def test_keyed_trips_are_tested_themselves(spark):
    read = lambda name: spark.read.parquet(f"{FOLDER}/{name}.parquet")
    zones = read("taxi_zones").union(read("taxi_zones"))
    keyed = wh.trips_keyed(wh.trips_unioned(wh.stg_green(read("green_trips")), wh.stg_yellow(read("yellow_trips"))), read("payment_types"))
    results = wh.warehouse_checks(keyed, wh.dim_zones(zones), wh.fct_trips(keyed, wh.dim_zones(zones)))
    passed = {r.model: r.passed for r in results.where("check_name = 'unique' and column_name = 'trip_id'").collect()}
    assert passed == {"keyed_trips": True, "fact_trips_build": False}


def test_incremental_fact_takes_new_columns(spark):
    fields = schemas.FACT_TRIPS.fieldNames()
    trip = lambda key, day: tuple({"trip_id": key, "pickup_datetime": dt.datetime(2025, 1, day)}.get(f) for f in fields)
    warehouse = Warehouse(spark, label="t_new_column")
    marts.load_fact_incremental(warehouse, spark.createDataFrame([trip("a", 1)], schemas.FACT_TRIPS), "fact", full_refresh=True)
    later = spark.createDataFrame([trip("b", 2)], schemas.FACT_TRIPS).withColumn("surcharge", F.lit(5))
    marts.load_fact_incremental(warehouse, later, "fact")
    assert {(r.trip_id, r.surcharge) for r in warehouse.table("fact").collect()} == {("a", None), ("b", 5)}
    with pytest.raises(quality.ContractViolation):
        marts.load_fact_incremental(warehouse, later.drop("vendor_id"), "fact")
