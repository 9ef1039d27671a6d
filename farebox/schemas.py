"""Schemas of the landed files and of the warehouse tables.

Money and distance are ``decimal(18,4)`` in landed files and the star schema, and ``double`` in
the raw ingestion table. Timestamps are ``timestamp_ntz``: wall-clock values without a zone.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()
LONG = T.LongType()
STR = T.StringType()
DBL = T.DoubleType()


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def data_type(name: str) -> T.DataType:
    """The Spark type for a type name as written in a schema string."""
    name = name.strip()
    if name.startswith("decimal("):
        precision, scale = name[8:-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct(spec: str) -> T.StructType:
    """A flat StructType from ``"name type, name type"`` (decimal types keep their comma)."""
    fields = re.findall(r"(\w+)\s+(decimal\(\d+,\s*\d+\)|\w+)", spec)
    return T.StructType([T.StructField(n, data_type(t), True) for n, t in fields])


# Yellow monthly file: 18 declared columns, in file order.
YELLOW_DECLARED = struct(
    "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
    " passenger_count bigint, trip_distance decimal(18,4), RatecodeID string,"
    " store_and_fwd_flag string, PULocationID string, DOLocationID string, payment_type bigint,"
    " fare_amount decimal(18,4), extra decimal(18,4), mta_tax decimal(18,4),"
    " tip_amount decimal(18,4), tolls_amount decimal(18,4), improvement_surcharge decimal(18,4),"
    " total_amount decimal(18,4), congestion_surcharge decimal(18,4)"
)
# Later yellow files add two fee columns after the declared ones.
YELLOW_FULL = T.StructType(
    YELLOW_DECLARED.fields + struct("airport_fee decimal(18,4), cbd_congestion_fee decimal(18,4)").fields
)

# Green monthly file: 20 declared columns, in file order.
GREEN_DECLARED = struct(
    "VendorID string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz,"
    " store_and_fwd_flag string, RatecodeID string, PULocationID string, DOLocationID string,"
    " passenger_count bigint, trip_distance decimal(18,4), fare_amount decimal(18,4),"
    " extra decimal(18,4), mta_tax decimal(18,4), tip_amount decimal(18,4),"
    " tolls_amount decimal(18,4), ehail_fee decimal(18,4), improvement_surcharge decimal(18,4),"
    " total_amount decimal(18,4), payment_type bigint, trip_type string,"
    " congestion_surcharge decimal(18,4)"
)

FHV = struct(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz,"
    " PUlocationID bigint, DOlocationID bigint, SR_Flag bigint, Affiliated_base_number string"
)

ZONES = struct("LocationID bigint, Borough string, Zone string, service_zone string")
PAYMENTS = struct("payment_type_id bigint, payment_type_name string")

# What the monthly trip tables and later steps do with each column; stored as comments.
TRIP_COLUMN_COMMENTS = {
    "unique_row_id": "Merge key: a row is inserted only if no earlier load brought this MD5 digest",
    "filename": "Landed file of the row; of a trip delivered twice, the older file's row is kept",
    "VendorID": "Text code; part of the merge key, an integer from staging on",
    "tpep_pickup_datetime": "Local time without zone; its date chooses the partition, NULL allowed",
    "tpep_dropoff_datetime": "Local time without zone; may precede the pickup, durations then turn negative",
    "lpep_pickup_datetime": "Local time without zone; its date chooses the partition, NULL allowed",
    "lpep_dropoff_datetime": "Local time without zone; may precede the pickup, durations then turn negative",
    "passenger_count": "Averaged per zone and month; NULL in some deliveries",
    "trip_distance": "Miles, as delivered; zero and absurd values are not filtered here",
    "RatecodeID": "Text code; staging turns unreadable codes into NULL",
    "store_and_fwd_flag": "Y or N, carried through unchanged",
    "PULocationID": "Joins the zone lookup for the start of the trip; unknown ids stay",
    "DOLocationID": "Joins the zone lookup for the end of the trip; unknown ids stay",
    "payment_type": "Joins the payment lookup",
    "fare_amount": "Dollars; negative on refunds, summed into the revenue mart",
    "extra": "Dollars; summed into the revenue mart",
    "mta_tax": "Dollars; summed into the revenue mart",
    "tip_amount": "Dollars; known for card payments only, corrected by later extractions",
    "tolls_amount": "Dollars; summed into the revenue mart",
    "ehail_fee": "Dollars; green files only, and empty there so far",
    "improvement_surcharge": "Dollars; summed into the revenue mart",
    "total_amount": "Dollars; the revenue that reports rank zones by",
    "trip_type": "Text code; green files only, 1 or 2",
    "congestion_surcharge": "Dollars; NULL in some deliveries",
}

# Fact table contract: 27 columns, names and types, in this order.
FACT_TRIPS = struct(
    "trip_id string, vendor_id bigint, service_type string, rate_code_id bigint,"
    " pickup_location_id bigint, pickup_borough string, pickup_zone string,"
    " dropoff_location_id bigint, dropoff_borough string, dropoff_zone string,"
    " pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string,"
    " passenger_count bigint, trip_distance decimal(18,4), trip_type bigint,"
    " trip_duration_minutes bigint, fare_amount decimal(18,4), extra decimal(18,4),"
    " mta_tax decimal(18,4), tip_amount decimal(18,4), tolls_amount decimal(18,4),"
    " ehail_fee decimal(18,4), improvement_surcharge decimal(18,4), total_amount decimal(18,4),"
    " payment_type bigint, payment_type_description string"
)

# Raw ingestion table: harmonized trips of yellow and green files.
INGESTED = struct(
    "vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,"
    " passenger_count bigint, trip_distance double, ratecode_id bigint, store_and_fwd_flag string,"
    " pu_location_id bigint, do_location_id bigint, payment_type bigint, fare_amount double,"
    " extra double, mta_tax double, tip_amount double, tolls_amount double,"
    " improvement_surcharge double, total_amount double, congestion_surcharge double,"
    " airport_fee double, trip_type bigint, cbd_congestion_fee double, taxi_type string,"
    " extracted_at timestamp_ntz"
)

# Staged trips: the ingestion schema without cbd_congestion_fee, with the payment name.
STAGED = struct(
    "vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,"
    " passenger_count bigint, trip_distance double, ratecode_id bigint, store_and_fwd_flag string,"
    " pu_location_id bigint, do_location_id bigint, payment_type bigint, payment_type_name string,"
    " fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,"
    " improvement_surcharge double, total_amount double, congestion_surcharge double,"
    " airport_fee double, trip_type bigint, taxi_type string, extracted_at timestamp_ntz"
)
# The staged business key: every staged column except the payment name and extraction time.
STAGED_KEY = [f.name for f in STAGED.fields if f.name not in ("payment_type_name", "extracted_at")]

DAILY_REPORT = struct("trip_date date, taxi_type string, trip_count bigint, avg_fare double")

ZONE_SEED = struct("LocationID bigint, Borough string, Zone string, service_zone string")
PAYMENT_SEED = struct("payment_type_id bigint, payment_type_name string")
