"""Each query restated in plain SQL (DuckDB dialect) over the landed tables, registered as
views under their table names. Tests run these as an independent statement of what each
query returns and compare it with the Spark result.

Shared rules are written once as SQL fragments: the lenient integer rule, the surrogate key
and the warehouse chain up to the trip fact.
"""

from __future__ import annotations


def lenient(x: str) -> str:
    """Whole-valued text (also '1.0') to BIGINT, else NULL."""
    d = f"TRY_CAST({x} AS DECIMAL(38,18))"
    return f"(CASE WHEN {d} = FLOOR({d}) THEN CAST({d} AS BIGINT) END)"


def ts_text(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d %H:%M:%S')"


def fingerprint(vendor: str, pickup: str, dropoff: str, pu: str, do: str) -> str:
    parts = [f"coalesce({vendor}, '')", f"coalesce({ts_text(pickup)}, '')",
             f"coalesce({ts_text(dropoff)}, '')", f"coalesce({pu}, '')", f"coalesce({do}, '')"]
    return f"unhex(md5({' || '.join(parts)}))"


STG_GREEN = f"""
SELECT CAST(VendorID AS BIGINT) AS vendor_id, {lenient('RatecodeID')} AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, {lenient('trip_type')} AS trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, {lenient('payment_type')} AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL"""

STG_YELLOW = """
SELECT CAST(VendorID AS BIGINT) AS vendor_id, CAST(RatecodeID AS BIGINT) AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL"""

STG_FHV = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       PUlocationID AS pickup_location_id, DOlocationID AS dropoff_location_id,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL"""

UNIONED = f"""
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, payment_type, 'Green' AS service_type
FROM ({STG_GREEN}) g
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, CAST(1 AS BIGINT),
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,4)),
       improvement_surcharge, total_amount, payment_type, 'Yellow'
FROM ({STG_YELLOW}) y"""

_KEY_TEXT = ("concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), '_null_'), "
             f"coalesce({ts_text('pickup_datetime')}, '_null_'), "
             "coalesce(CAST(pickup_location_id AS VARCHAR), '_null_'), coalesce(service_type, '_null_'))")

KEYED = f"""
SELECT md5({_KEY_TEXT}) AS trip_id, vendor_id, service_type, rate_code_id, pickup_location_id,
       dropoff_location_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
       passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
       coalesce(p.payment_type_name, 'Unknown') AS payment_type_description
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
      ORDER BY dropoff_datetime ASC NULLS FIRST, rate_code_id ASC NULLS FIRST,
               dropoff_location_id ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST,
               passenger_count ASC NULLS FIRST, trip_distance ASC NULLS FIRST,
               trip_type ASC NULLS FIRST, fare_amount ASC NULLS FIRST, extra ASC NULLS FIRST,
               mta_tax ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST,
               ehail_fee ASC NULLS FIRST, improvement_surcharge ASC NULLS FIRST,
               total_amount ASC NULLS FIRST, payment_type ASC NULLS FIRST) AS rn
  FROM (SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type) FROM ({UNIONED}) u) u2
) d
LEFT JOIN payment_types p ON p.payment_type_id = d.payment_type
WHERE rn = 1"""

ZONE_DIMENSION = """
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones"""

FACT_TRIPS = f"""
SELECT k.trip_id, k.vendor_id, k.service_type, k.rate_code_id, k.pickup_location_id,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, k.dropoff_location_id,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, k.pickup_datetime,
       k.dropoff_datetime, k.store_and_fwd_flag, k.passenger_count, k.trip_distance, k.trip_type,
       date_diff('minute', date_trunc('minute', k.pickup_datetime),
                 date_trunc('minute', k.dropoff_datetime)) AS trip_duration_minutes,
       k.fare_amount, k.extra, k.mta_tax, k.tip_amount, k.tolls_amount, k.ehail_fee,
       k.improvement_surcharge, k.total_amount, k.payment_type, k.payment_type_description
FROM ({KEYED}) k
LEFT JOIN taxi_zones pz ON pz.LocationID = k.pickup_location_id
LEFT JOIN taxi_zones dz ON dz.LocationID = k.dropoff_location_id"""


def _mean(x: str) -> str:
    return f"(CASE WHEN count({x}) > 0 THEN CAST(sum({x}) AS DOUBLE) / count({x}) END)"


MONTHLY_ZONE_REVENUE = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       CAST(sum(fare_amount) AS DECIMAL(28,4)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(28,4)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(28,4)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(28,4)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28,4)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(28,4)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(28,4)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue_monthly_total_amount,
       CAST(count(trip_id) AS BIGINT) AS total_monthly_trips,
       {_mean('passenger_count')} AS avg_monthly_passenger_count,
       {_mean('trip_distance')} AS avg_monthly_trip_distance
FROM ({FACT_TRIPS}) f
GROUP BY 1, 2, 3"""

BEST_REVENUE_ZONE = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,4)) AS total_revenue
FROM ({MONTHLY_ZONE_REVENUE}) m
WHERE service_type = 'Green' AND revenue_month >= DATE '2025-01-01' AND revenue_month < DATE '2026-01-01'
GROUP BY pickup_zone
ORDER BY total_revenue DESC NULLS LAST, pickup_zone ASC
LIMIT 1"""

SERVICE_MONTH_TRIP_TOTAL = f"""
SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS total_trips
FROM ({MONTHLY_ZONE_REVENUE}) m
WHERE service_type = 'Green' AND revenue_month = DATE '2025-10-01'"""

YEARLY_SERVICE_REVENUE = f"""
SELECT service_type, CAST(year(revenue_month) AS INTEGER) AS revenue_year,
       CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(total_monthly_trips) AS BIGINT) AS total_trips
FROM ({MONTHLY_ZONE_REVENUE}) m
GROUP BY 1, 2"""

BOROUGH_MONTHLY_REVENUE = f"""
SELECT coalesce(pickup_borough, 'Unknown') AS pickup_borough,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_amount,
       CAST(sum(tip_amount) AS DECIMAL(28,4)) AS tip_amount
FROM ({FACT_TRIPS}) f WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3"""

PAYMENT_MIX_MONTHLY = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       payment_type, payment_type_description, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(fare_amount) AS DECIMAL(28,4)) AS fare_amount,
       CAST(sum(tip_amount) AS DECIMAL(28,4)) AS tip_amount,
       CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_amount
FROM ({FACT_TRIPS}) f WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4"""

ZONE_PAIR_FLOWS = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       coalesce(dropoff_zone, 'Unknown Zone') AS dropoff_zone, service_type,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_amount,
       {_mean('trip_duration_minutes')} AS avg_duration_minutes
FROM ({FACT_TRIPS}) f
GROUP BY 1, 2, 3"""

TRIP_DURATION_ANOMALIES = f"""
SELECT trip_id, service_type, trip_duration_minutes,
       CASE WHEN trip_duration_minutes < 0 THEN 'negative'
            WHEN trip_duration_minutes > 1440 THEN 'over_a_day'
            ELSE 'no_dropoff' END AS reason
FROM ({FACT_TRIPS}) f
WHERE trip_duration_minutes < 0 OR trip_duration_minutes > 1440
   OR (trip_duration_minutes IS NULL AND dropoff_datetime IS NULL)"""

_FACT_COLUMNS = ("trip_id, vendor_id, service_type, rate_code_id, pickup_location_id, pickup_borough, "
                 "pickup_zone, dropoff_location_id, dropoff_borough, dropoff_zone, pickup_datetime, "
                 "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, "
                 "trip_duration_minutes, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                 "ehail_fee, improvement_surcharge, total_amount, payment_type, payment_type_description")

FACT_TRIPS_INCREMENTAL = f"""
WITH fact AS ({FACT_TRIPS}),
existing AS (SELECT * FROM fact WHERE pickup_datetime < TIMESTAMP '2025-07-01 00:00:00'),
mark AS (SELECT max(pickup_datetime) AS m FROM existing),
batch AS (SELECT fact.* FROM fact, mark WHERE mark.m IS NULL OR fact.pickup_datetime > mark.m)
SELECT {_FACT_COLUMNS} FROM existing WHERE trip_id NOT IN (SELECT trip_id FROM batch)
UNION ALL
SELECT {_FACT_COLUMNS} FROM batch"""



def _fact_of_files(last_month: str) -> str:
    """The fact chain over the green and yellow files up to ``last_month`` only."""
    return (FACT_TRIPS
            .replace("FROM green_trips WHERE",
                     f"FROM green_trips WHERE regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) <= '{last_month}' AND")
            .replace("FROM yellow_trips WHERE",
                     f"FROM yellow_trips WHERE regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) <= '{last_month}' AND"))


LATE_TRIP_LOSS_AUDIT = f"""
WITH existing AS ({_fact_of_files('2025-06')}),
batch AS ({FACT_TRIPS}),
mark AS (SELECT max(pickup_datetime) AS m FROM existing)
SELECT b.trip_id, b.service_type, b.pickup_datetime
FROM batch b, mark
WHERE b.trip_id NOT IN (SELECT trip_id FROM existing)
  AND (b.pickup_datetime IS NULL OR b.pickup_datetime <= mark.m)"""

_REQUIRED = ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]


def _checks(model: str, rel: str, with_fact_checks: bool) -> list[str]:
    out = [f"SELECT '{model}' AS model, 'unique' AS check_name, 'trip_id' AS column_name, "
           f"(SELECT count(*) FROM (SELECT trip_id FROM {rel} WHERE trip_id IS NOT NULL "
           f"GROUP BY trip_id HAVING count(*) > 1)) AS failures"]
    out += [f"SELECT '{model}', 'not_null', '{c}', (SELECT count(*) FROM {rel} WHERE {c} IS NULL)"
            for c in _REQUIRED]
    out.append(f"SELECT '{model}', 'accepted_values', 'service_type', (SELECT count(*) FROM {rel} "
               "WHERE service_type IS NOT NULL AND service_type NOT IN ('Green', 'Yellow'))")
    if with_fact_checks:
        out.append(f"SELECT '{model}', 'accepted_values', 'payment_type', (SELECT count(*) FROM {rel} "
                   "WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5))")
        for c in ("pickup_location_id", "dropoff_location_id"):
            out.append(f"SELECT '{model}', 'relationships', '{c}', (SELECT count(*) FROM {rel} "
                       f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT LocationID FROM taxi_zones "
                       "WHERE LocationID IS NOT NULL))")
    return out


WAREHOUSE_TESTS = f"""
WITH fact AS ({FACT_TRIPS}),
keyed AS ({KEYED}),
checks AS (
{' UNION ALL '.join(_checks('keyed_trips', 'keyed', False))}
UNION ALL SELECT 'zone_dimension', 'unique', 'location_id', (SELECT count(*) FROM (SELECT LocationID
    FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'zone_dimension', 'not_null', 'location_id',
    (SELECT count(*) FROM taxi_zones WHERE LocationID IS NULL)
UNION ALL {' UNION ALL '.join(_checks('fact_trips_build', 'fact', True))})
SELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM checks"""

_FILE_MONTH = "regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)"
_SIX_MONTHS = f"{_FILE_MONTH} BETWEEN '2025-01' AND '2025-06'"

SHORT_TRIP_COUNT = """
SELECT CAST(count(*) AS BIGINT) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
  AND trip_distance <= 1.0"""

LONGEST_TRIP_DAY = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance FROM green_trips
WHERE trip_distance < 100.0
ORDER BY trip_distance DESC, pickup_date ASC NULLS LAST LIMIT 1"""

TOP_PICKUP_ZONE_DAY = """
SELECT z.Zone AS zone, CAST(sum(t.total_amount) AS DECIMAL(28,4)) AS total_amount_sum
FROM green_trips t JOIN taxi_zones z ON z.LocationID = TRY_CAST(t.PULocationID AS BIGINT)
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2025-11-18'
GROUP BY z.Zone ORDER BY total_amount_sum DESC NULLS LAST, zone ASC LIMIT 1"""

LARGEST_TIP_DROPOFF = """
SELECT dz.Zone AS dropoff_zone, t.tip_amount
FROM green_trips t
JOIN taxi_zones pz ON pz.LocationID = TRY_CAST(t.PULocationID AS BIGINT)
JOIN taxi_zones dz ON dz.LocationID = TRY_CAST(t.DOLocationID AS BIGINT)
WHERE CAST(t.lpep_pickup_datetime AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
  AND pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 142)
ORDER BY t.tip_amount DESC NULLS LAST, dropoff_zone ASC LIMIT 1"""

YEARLY_TRIP_COUNTS = """
SELECT 'yellow' AS service, CAST(count(*) AS BIGINT) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01'
UNION ALL
SELECT 'green', CAST(count(*) AS BIGINT) FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND lpep_pickup_datetime < TIMESTAMP '2026-01-01'"""

MONTHLY_TRIP_COUNT = """
SELECT CAST(count(*) AS BIGINT) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-03-01' AND tpep_pickup_datetime < TIMESTAMP '2025-04-01'"""

DISTINCT_PICKUP_LOCATIONS = f"""
SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_pickup_locations
FROM yellow_trips WHERE {_SIX_MONTHS}"""

ZERO_FARE_COUNT = f"""
SELECT CAST(count(*) FILTER (WHERE fare_amount = 0) AS BIGINT) AS zero_fare_trips
FROM yellow_trips WHERE {_SIX_MONTHS}"""

PARTITIONED_TRIP_TABLE = f"""
SELECT * EXCLUDE (source_file), CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM yellow_trips WHERE {_SIX_MONTHS}"""

VENDORS_BETWEEN_DATES = f"""
SELECT DISTINCT VendorID FROM yellow_trips
WHERE {_SIX_MONTHS}
  AND CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-15'"""

TABLE_ROW_COUNTS = f"""
SELECT 'yellow_external' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips WHERE {_SIX_MONTHS}
UNION ALL SELECT 'yellow_stored', CAST(count(*) AS BIGINT) FROM yellow_trips WHERE {_SIX_MONTHS}
UNION ALL SELECT 'monthly_zone_revenue', CAST(count(*) AS BIGINT) FROM ({MONTHLY_ZONE_REVENUE}) m"""

FHV_TRIP_COUNTS = """
SELECT CAST(count(*) AS BIGINT) AS raw_count,
       CAST(count(*) FILTER (WHERE dispatching_base_num IS NOT NULL) AS BIGINT) AS staged_count
FROM fhv_trips"""

COLUMN_PROFILE = """
WITH cols AS (SELECT column_name, column_type AS data_type FROM (DESCRIBE yellow_trips))
SELECT u.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double'
            ELSE lower(replace(c.data_type, ' ', '')) END AS data_type,
       CAST(u.non_null AS BIGINT) AS non_null,
       CAST((SELECT count(*) FROM yellow_trips) AS BIGINT) AS rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM yellow_trips) ON COLUMNS(*) INTO NAME column_name VALUE non_null) u
JOIN cols c USING (column_name)"""

APPROX_DISTINCT_PICKUP_LOCATIONS = """
SELECT source_file, CAST(count(DISTINCT PULocationID) AS BIGINT) AS approx_locations
FROM yellow_trips GROUP BY source_file"""

APPROX_MONTHLY_FHV_BASES = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       CAST(count(DISTINCT upper(trim(dispatching_base_num))) AS BIGINT) AS approx_bases
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1"""

CODE_VALUE_AUDIT = f"""
SELECT 'RatecodeID' AS column_name, RatecodeID AS raw_value, {lenient('RatecodeID')} AS parsed,
       CAST(count(*) AS BIGINT) AS rows FROM green_trips GROUP BY RatecodeID
UNION ALL
SELECT 'trip_type', trip_type, {lenient('trip_type')}, CAST(count(*) AS BIGINT)
FROM green_trips GROUP BY trip_type"""


def _late_rows(service: str, table: str, pickup: str) -> str:
    start = f"CAST(strptime({_FILE_MONTH} || '-01', '%Y-%m-%d') AS TIMESTAMP)"
    return f"""
SELECT '{service}' AS service, source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {pickup} < {start}) AS BIGINT) AS early_rows,
       CAST(count(*) FILTER (WHERE {pickup} >= {start} AND {pickup} < {start} + INTERVAL 1 MONTH) AS BIGINT)
         AS in_month_rows,
       CAST(count(*) FILTER (WHERE {pickup} >= {start} + INTERVAL 1 MONTH) AS BIGINT) AS after_rows,
       CAST(count(*) FILTER (WHERE {pickup} IS NULL) AS BIGINT) AS null_pickup_rows
FROM {table} GROUP BY source_file"""


LATE_ROW_AUDIT = " UNION ALL ".join([
    _late_rows("yellow", "yellow_trips", "tpep_pickup_datetime"),
    _late_rows("green", "green_trips", "lpep_pickup_datetime"),
    _late_rows("fhv", "fhv_trips", "pickup_datetime"),
])

_YELLOW_FP = fingerprint("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")

REDELIVERED_TRIP_AUDIT = f"""
WITH rows AS (SELECT {_YELLOW_FP} AS fp, source_file, {_FILE_MONTH} AS month FROM yellow_trips),
per_file AS (SELECT fp, source_file, month, count(*) AS n FROM rows GROUP BY ALL),
firsts AS (SELECT *, min(month) OVER (PARTITION BY fp) AS first_month FROM per_file)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN month > first_month THEN n ELSE 0 END) AS BIGINT) AS redelivered_rows
FROM firsts GROUP BY source_file"""


def _orphans(service: str, table: str, column: str, role: str, text: bool) -> str:
    code = f"TRY_CAST({column} AS BIGINT)" if text else column
    return f"""
SELECT '{service}' AS service, '{role}' AS role, {code} AS location_id, CAST(count(*) AS BIGINT) AS rows
FROM {table} WHERE {code} IS NOT NULL AND {code} NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 3"""


ORPHAN_LOCATION_AUDIT = " UNION ALL ".join([
    _orphans("yellow", "yellow_trips", "PULocationID", "pickup", True),
    _orphans("yellow", "yellow_trips", "DOLocationID", "dropoff", True),
    _orphans("green", "green_trips", "PULocationID", "pickup", True),
    _orphans("green", "green_trips", "DOLocationID", "dropoff", True),
    _orphans("fhv", "fhv_trips", "PUlocationID", "pickup", False),
    _orphans("fhv", "fhv_trips", "DOlocationID", "dropoff", False),
])

FHV_BASE_MONTHLY_COUNTS = """
SELECT upper(trim(dispatching_base_num)) AS base,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips, CAST(count(*) FILTER (WHERE SR_Flag = 1) AS BIGINT) AS shared_rides
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2"""

_INGESTED_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "ratecode_id",
    "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "trip_type", "cbd_congestion_fee", "taxi_type",
]

EXTRACTION_RUN_SUMMARY = f"""
WITH per_trip AS (
  SELECT extracted_at, taxi_type, count(*) AS n, min(pickup_datetime) AS lo, max(pickup_datetime) AS hi
  FROM ingested_trips GROUP BY extracted_at, {', '.join(_INGESTED_COLUMNS)})
SELECT extracted_at, taxi_type, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_trips,
       min(lo) AS min_pickup, max(hi) AS max_pickup
FROM per_trip GROUP BY extracted_at, taxi_type"""


def _harmonized(service: str) -> str:
    if service == "yellow":
        return f"""
SELECT {lenient('VendorID')} AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
       {lenient('RatecodeID')} AS ratecode_id, store_and_fwd_flag, {lenient('PULocationID')} AS pu_location_id,
       {lenient('DOLocationID')} AS do_location_id, payment_type, CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(extra AS DOUBLE) AS extra, CAST(mta_tax AS DOUBLE) AS mta_tax, CAST(tip_amount AS DOUBLE) AS tip_amount,
       CAST(tolls_amount AS DOUBLE) AS tolls_amount, CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
       CAST(total_amount AS DOUBLE) AS total_amount, CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
       CAST(airport_fee AS DOUBLE) AS airport_fee, CAST(NULL AS BIGINT) AS trip_type,
       CAST(cbd_congestion_fee AS DOUBLE) AS cbd_congestion_fee, 'yellow' AS taxi_type,
       TIMESTAMP '2026-01-05 00:00:00' AS extracted_at, source_file
FROM yellow_trips"""
    return f"""
SELECT {lenient('VendorID')}, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count,
       CAST(trip_distance AS DOUBLE), {lenient('RatecodeID')}, store_and_fwd_flag, {lenient('PULocationID')},
       {lenient('DOLocationID')}, payment_type, CAST(fare_amount AS DOUBLE), CAST(extra AS DOUBLE),
       CAST(mta_tax AS DOUBLE), CAST(tip_amount AS DOUBLE), CAST(tolls_amount AS DOUBLE),
       CAST(improvement_surcharge AS DOUBLE), CAST(total_amount AS DOUBLE), CAST(congestion_surcharge AS DOUBLE),
       CAST(ehail_fee AS DOUBLE), {lenient('trip_type')}, CAST(NULL AS DOUBLE), 'green',
       TIMESTAMP '2026-01-05 00:00:00', source_file
FROM green_trips"""


def _ingested_window(first: str, last: str) -> str:
    """Harmonized rows of the yellow and green files of months ``first``..``last``."""
    return f"""
SELECT * EXCLUDE (source_file) FROM (
  {_harmonized('yellow')}
  UNION ALL
  {_harmonized('green')}
) h WHERE {_FILE_MONTH} BETWEEN '{first}' AND '{last}'"""


TRIP_INGESTION = _ingested_window("2025-01", "2025-02")

_STAGED_KEY = ", ".join(c for c in _INGESTED_COLUMNS if c != "cbd_congestion_fee")


def _staged(raw: str, where: str = "TRUE") -> str:
    return f"""
SELECT s.vendor_id, s.pickup_datetime, s.dropoff_datetime, s.passenger_count, s.trip_distance, s.ratecode_id,
       s.store_and_fwd_flag, s.pu_location_id, s.do_location_id, s.payment_type, p.payment_type_name,
       s.fare_amount, s.extra, s.mta_tax, s.tip_amount, s.tolls_amount, s.improvement_surcharge, s.total_amount,
       s.congestion_surcharge, s.airport_fee, s.trip_type, s.taxi_type, s.extracted_at
FROM (
  SELECT {_STAGED_KEY}, max(extracted_at) AS extracted_at
  FROM ({raw}) r
  WHERE {where}
    AND passenger_count >= 0 AND fare_amount >= 0 AND tip_amount >= 0 AND tolls_amount >= 0
    AND total_amount >= 0
  GROUP BY {_STAGED_KEY}
) s LEFT JOIN payment_types p ON p.payment_type_id = s.payment_type"""


def _in_window(col: str, start: str, end: str) -> str:
    return f"{col} >= TIMESTAMP '{start}' AND {col} < TIMESTAMP '{end}'"


STAGED_TRIPS_REFRESH = _staged("SELECT * FROM ingested_trips", _in_window("pickup_datetime", "2025-04-01", "2025-05-01"))


def _report(staged: str) -> str:
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, CAST(count(*) AS BIGINT) AS trip_count,
       avg(fare_amount) AS avg_fare
FROM ({staged}) s WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""


DAILY_TRIP_REPORT = _report(STAGED_TRIPS_REFRESH)

STAGING_CHECKS = f"""
WITH s AS ({STAGED_TRIPS_REFRESH}),
c AS (
  SELECT 'not_null' AS check_name, 'vendor_id' AS column_name, (SELECT count(*) FROM s WHERE vendor_id IS NULL) AS failures
  UNION ALL SELECT 'not_null', 'pickup_datetime', (SELECT count(*) FROM s WHERE pickup_datetime IS NULL)
  UNION ALL SELECT 'not_null', 'dropoff_datetime', (SELECT count(*) FROM s WHERE dropoff_datetime IS NULL)
  UNION ALL SELECT 'not_null', 'passenger_count', (SELECT count(*) FROM s WHERE passenger_count IS NULL)
  UNION ALL SELECT 'not_null', 'payment_type_name', (SELECT count(*) FROM s WHERE payment_type_name IS NULL)
  UNION ALL SELECT 'non_negative', 'passenger_count', (SELECT count(*) FROM s WHERE passenger_count < 0)
  UNION ALL SELECT 'non_negative', 'trip_distance', (SELECT count(*) FROM s WHERE trip_distance < 0)
  UNION ALL SELECT 'non_negative', 'fare_amount', (SELECT count(*) FROM s WHERE fare_amount < 0)
  UNION ALL SELECT 'non_negative', 'tip_amount', (SELECT count(*) FROM s WHERE tip_amount < 0)
  UNION ALL SELECT 'non_negative', 'tolls_amount', (SELECT count(*) FROM s WHERE tolls_amount < 0)
  UNION ALL SELECT 'non_negative', 'total_amount', (SELECT count(*) FROM s WHERE total_amount < 0)
  UNION ALL SELECT 'not_empty', NULL, CASE WHEN (SELECT count(*) FROM s) = 0 THEN 1 ELSE 0 END)
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c"""

PAYMENT_LOOKUP_LOAD = "SELECT payment_type_id, payment_type_name FROM payment_types"

WINDOWED_TRIP_RUN = _report(_staged(_ingested_window("2025-03", "2025-03"),
                                    _in_window("pickup_datetime", "2025-03-01", "2025-04-01")))

STREAMING_STAGED_TRIPS = _staged("SELECT * FROM ingested_trips")

STREAMING_DAILY_REPORT = _report(STREAMING_STAGED_TRIPS)


def _declared(service: str) -> str:
    if service == "yellow":
        return ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
                "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, "
                "tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge")
    return ("VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, "
            "DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
            "ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge")


def _fingerprinted(service: str) -> str:
    p = "tpep" if service == "yellow" else "lpep"
    fp = fingerprint("VendorID", f"{p}_pickup_datetime", f"{p}_dropoff_datetime", "PULocationID", "DOLocationID")
    return (f"SELECT {fp} AS unique_row_id, source_file AS filename, {_declared(service)}, "
            f"{_FILE_MONTH} AS file_month FROM {service}_trips")


def _sequential_loads(service: str, months: list[str]) -> str:
    """Insert-only merges of the given files in order into an empty table: a row of a file
    loads when no earlier loaded file had its fingerprint."""
    listed = ", ".join(f"'{m}'" for m in months)
    return f"""
WITH f AS ({_fingerprinted(service)}),
loaded AS (SELECT * FROM f WHERE file_month IN ({listed})),
firsts AS (SELECT unique_row_id, min(file_month) AS first_month FROM loaded GROUP BY 1)
SELECT l.* EXCLUDE (file_month) FROM loaded l JOIN firsts USING (unique_row_id)
WHERE l.file_month = firsts.first_month"""


YELLOW_MONTHLY_LOAD = _sequential_loads("yellow", ["2025-02", "2025-03"])
GREEN_MONTHLY_LOAD = _sequential_loads("green", ["2025-02", "2025-03"])
YELLOW_BACKFILL = _sequential_loads("yellow", [f"{y}-{m:02d}" for y, ms in ((2024, range(7, 13)), (2025, range(1, 13)))
                                               for m in ms])

CSV_EXPORT = "SELECT * EXCLUDE (source_file) FROM yellow_trips WHERE source_file = 'yellow_tripdata_2025-11.parquet'"

MONTHLY_PARQUET_LANDING = f"""
SELECT source_file, VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag, PULocationID AS pu_location_id,
       DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
FROM yellow_trips WHERE {_SIX_MONTHS}"""

MONTH_WINDOW_READ = f"""
SELECT 'yellow' AS service, source_file, CAST(count(*) AS BIGINT) AS rows FROM yellow_trips
WHERE {_FILE_MONTH} IN ('2025-01', '2025-02') GROUP BY source_file
UNION ALL
SELECT 'green', source_file, CAST(count(*) AS BIGINT) FROM green_trips
WHERE {_FILE_MONTH} IN ('2025-01', '2025-02') GROUP BY source_file"""

TIP_RATE_BY_ZONE_HOUR = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(fare_amount) AS DECIMAL(28,4)) AS fare_amount,
       CAST(sum(tip_amount) AS DECIMAL(28,4)) AS tip_amount,
       CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) AS tip_rate
FROM ({FACT_TRIPS}) f
WHERE payment_type = 1 AND pickup_datetime IS NOT NULL AND fare_amount > 0
GROUP BY 1, 2"""

DROPOFF_ZONE_MONTHLY_REVENUE = f"""
SELECT coalesce(dropoff_zone, 'Unknown Zone') AS dropoff_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_amount
FROM ({FACT_TRIPS}) f WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3"""

TRIP_SPEED_OUTLIERS = f"""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE trip_duration_minutes > 0 AND trip_distance IS NOT NULL) AS BIGINT) AS timed_trips,
       CAST(count(*) FILTER (WHERE trip_duration_minutes > 0 AND trip_distance IS NOT NULL
            AND CAST(trip_distance AS DOUBLE) * 60.0 / CAST(trip_duration_minutes AS DOUBLE) > 100.0) AS BIGINT)
         AS fast_trips
FROM ({FACT_TRIPS}) f WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2"""

DEV_SAMPLE_STAGING = STG_YELLOW + """
  AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'"""

ZONE_HOURLY_DEMAND = f"""
SELECT pickup_location_id, pickup_borough, pickup_zone,
       CAST((isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) AS INTEGER) AS hour_of_week, count(*) AS trips
FROM ({FACT_TRIPS}) f WHERE pickup_datetime IS NOT NULL
GROUP BY ALL"""

ZONE_SERVICE_SHARE = f"""
WITH trips AS (
  SELECT pickup_location_id AS loc, pickup_datetime AS pickup, service_type AS service FROM ({FACT_TRIPS}) f
  UNION ALL SELECT pickup_location_id, pickup_datetime, 'Fhv' FROM (SELECT DISTINCT * FROM ({STG_FHV}) s) d)
SELECT loc AS pickup_location_id, any_value(z.Zone) AS pickup_zone, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month,
       count(*) FILTER (WHERE service = 'Yellow') AS yellow_trips, count(*) FILTER (WHERE service = 'Green') AS green_trips,
       count(*) FILTER (WHERE service = 'Fhv') AS fhv_trips, fhv_trips / count(*) AS fhv_share
FROM trips LEFT JOIN taxi_zones z ON z.LocationID = loc
WHERE pickup IS NOT NULL GROUP BY loc, pickup_month"""

PEAK_ACTIVE_TRIPS = f"""
WITH t AS (SELECT service_type AS s, pickup_datetime AS p, dropoff_datetime AS d FROM ({FACT_TRIPS}) f
           WHERE dropoff_datetime > pickup_datetime),
moments AS (SELECT DISTINCT s, CAST(p AS DATE) AS day, p AS m FROM t
            UNION SELECT s, CAST(p AS DATE), CAST(CAST(p AS DATE) AS TIMESTAMP) FROM t),
active AS (SELECT m.s, m.day, m.m, count(*) AS n FROM moments m JOIN t ON t.s = m.s AND t.p <= m.m AND t.d > m.m GROUP BY ALL)
SELECT s AS service_type, day AS trip_date, n AS peak_trips, m AS peak_at
FROM active QUALIFY row_number() OVER (PARTITION BY s, day ORDER BY n DESC, m) = 1"""

_IDENTITY = "vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, taxi_type"

STAGING_LOSS_AUDIT = f"""
WITH r AS (SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month FROM ingested_trips),
counted AS (
  SELECT taxi_type, month, count(*) AS raw_rows,
         count(*) FILTER (WHERE passenger_count + fare_amount + tip_amount + tolls_amount + total_amount IS NULL) AS null_rows,
         count(*) FILTER (WHERE least(CAST(passenger_count AS DOUBLE), fare_amount, tip_amount, tolls_amount, total_amount) < 0
           AND passenger_count + fare_amount + tip_amount + tolls_amount + total_amount IS NOT NULL) AS negative_rows
  FROM r GROUP BY ALL),
s AS (SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month FROM ({STREAMING_STAGED_TRIPS}) x),
staged AS (SELECT taxi_type, month, count(*) AS n FROM s GROUP BY ALL),
trips AS (SELECT taxi_type, month, count(*) AS n FROM (SELECT DISTINCT {_IDENTITY}, month FROM s) y GROUP BY ALL)
SELECT c.taxi_type, c.month AS pickup_month, raw_rows, null_rows, negative_rows,
       raw_rows - null_rows - negative_rows - coalesce(s.n, 0) AS repeated_rows, coalesce(s.n, 0) AS staged_rows,
       coalesce(s.n - t.n, 0) AS double_staged_rows
FROM counted c
LEFT JOIN staged s ON s.taxi_type = c.taxi_type AND s.month IS NOT DISTINCT FROM c.month
LEFT JOIN trips t ON t.taxi_type = c.taxi_type AND t.month IS NOT DISTINCT FROM c.month"""

_VALUES = ", ".join(_INGESTED_COLUMNS)

TRIP_CORRECTION_HISTORY = f"""
WITH states AS (
  SELECT * FROM ingested_trips QUALIFY row_number() OVER (
    PARTITION BY {_IDENTITY}, extracted_at ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in _INGESTED_COLUMNS)}) = 1),
marked AS (
  SELECT *, row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER (PARTITION BY {_IDENTITY} ORDER BY extracted_at) AS starts
  FROM states)
SELECT {_VALUES}, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY {_IDENTITY} ORDER BY extracted_at) AS valid_to
FROM marked WHERE starts"""

WAREHOUSE_RECONCILIATION = f"""
WITH fact AS ({FACT_TRIPS}), mart AS ({MONTHLY_ZONE_REVENUE}), staged AS ({STAGED_TRIPS_REFRESH}), report AS ({DAILY_TRIP_REPORT}),
checks AS (
  SELECT 'row_count_positive' AS check_name, CAST((SELECT count(*) FROM staged) > 0 AS INTEGER) AS actual, 1 AS expected
  UNION ALL SELECT 'landed_files', (SELECT count(DISTINCT source_file) FROM (SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM green_trips)), 36
  UNION ALL SELECT 'lost_fact_trips', (SELECT count(*) FROM ({KEYED}) k) - (SELECT count(*) FROM fact), 0
  UNION ALL SELECT 'lost_mart_trips', (SELECT count(*) FROM fact) - (SELECT coalesce(sum(total_monthly_trips), 0) FROM mart), 0
  UNION ALL SELECT 'lost_mart_revenue', (SELECT coalesce(sum(total_amount), 0) FROM fact) - (SELECT coalesce(sum(revenue_monthly_total_amount), 0) FROM mart), 0
  UNION ALL SELECT 'unplaced_trips', (SELECT count(*) FROM fact WHERE pickup_zone IS NULL), 0
  UNION ALL SELECT 'lost_report_trips', (SELECT count(*) FROM staged) - (SELECT coalesce(sum(trip_count), 0) FROM report), 0)
SELECT check_name, CAST(actual AS DECIMAL(38,4)) AS actual, CAST(expected AS DECIMAL(38,4)) AS expected, coalesce(actual = expected, false) AS passed
FROM checks"""
