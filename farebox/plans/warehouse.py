"""The trip warehouse: staging, union, keyed trips, zone dimension, trip fact and monthly
revenue mart, with its declared data tests.

Each model is a function of DataFrames, so the whole chain from landed rows to the mart is one
lazy plan: two shuffles (the dedup window and the mart aggregate) and three broadcast lookups
of checked size. Staging and intermediate models are views; the dimension, fact and mart are
stored tables (see :func:`build_warehouse`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas
from farebox.functions.codes import lenient_int, strict_int
from farebox.functions.dates import duration_minutes, in_window, month_start
from farebox.functions.keys import surrogate_key
from farebox.operators import quality as q
from farebox.operators.dedup import keep_first
from farebox.operators.joins import lookup, lookup_roles
from farebox.operators.sinks import Warehouse
from farebox.operators.transforms import conform

MONEY = T.DecimalType(18, 4)

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]


def _money(name: str) -> Column:
    return F.col(name).cast(MONEY)


def stg_green(raw: DataFrame, pickup_start=None, pickup_end=None) -> DataFrame:
    """Green trips typed and renamed; rows without a vendor dropped, repeated rows kept.

    Vendor and locations are strict integer conversions; rate code, trip type and payment type
    are lenient (``'1.0'`` gives 1, ``'x'`` gives NULL). A pickup window, if given, limits the
    rows (the development sample is one fixed month, not a random sample).
    """
    rows = raw.where(F.col("VendorID").isNotNull())
    if pickup_start is not None:
        rows = rows.where(in_window("lpep_pickup_datetime", pickup_start, pickup_end))
    return conform(rows, [
        ("vendor_id", strict_int("VendorID")),
        ("rate_code_id", lenient_int("RatecodeID")),
        ("pickup_location_id", strict_int("PULocationID")),
        ("dropoff_location_id", strict_int("DOLocationID")),
        ("pickup_datetime", F.col("lpep_pickup_datetime")),
        ("dropoff_datetime", F.col("lpep_dropoff_datetime")),
        ("store_and_fwd_flag", F.col("store_and_fwd_flag")),
        ("passenger_count", F.col("passenger_count").cast("bigint")),
        ("trip_distance", _money("trip_distance")),
        ("trip_type", lenient_int("trip_type")),
        *[(c, _money(c)) for c in _AMOUNTS],
        ("ehail_fee", _money("ehail_fee")),
        ("improvement_surcharge", _money("improvement_surcharge")),
        ("total_amount", _money("total_amount")),
        ("payment_type", lenient_int("payment_type")),
    ])


def stg_yellow(raw: DataFrame, pickup_start=None, pickup_end=None) -> DataFrame:
    """Yellow trips typed and renamed with strict conversions; rows without a vendor dropped."""
    rows = raw.where(F.col("VendorID").isNotNull())
    if pickup_start is not None:
        rows = rows.where(in_window("tpep_pickup_datetime", pickup_start, pickup_end))
    return conform(rows, [
        ("vendor_id", strict_int("VendorID")),
        ("rate_code_id", strict_int("RatecodeID")),
        ("pickup_location_id", strict_int("PULocationID")),
        ("dropoff_location_id", strict_int("DOLocationID")),
        ("pickup_datetime", F.col("tpep_pickup_datetime")),
        ("dropoff_datetime", F.col("tpep_dropoff_datetime")),
        ("store_and_fwd_flag", F.col("store_and_fwd_flag")),
        ("passenger_count", F.col("passenger_count").cast("bigint")),
        ("trip_distance", _money("trip_distance")),
        *[(c, _money(c)) for c in _AMOUNTS],
        ("improvement_surcharge", _money("improvement_surcharge")),
        ("total_amount", _money("total_amount")),
        ("payment_type", strict_int("payment_type")),
    ])


def stg_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips renamed only (values untouched); rows without a dispatching base dropped."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        "dispatching_base_num",
        "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").alias("pickup_location_id"),
        F.col("DOlocationID").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


UNIONED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "service_type",
]


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips stacked (bag union) and labelled by service; yellow rows
    get trip type 1 (street hail) and an e-hail fee of 0."""
    g = green.withColumn("service_type", F.lit("Green"))
    y = yellow.withColumns({
        "trip_type": F.lit(1).cast("bigint"),
        "ehail_fee": F.lit(0).cast(MONEY),
        "service_type": F.lit("Yellow"),
    })
    return g.select(UNIONED_COLUMNS).unionByName(y.select(UNIONED_COLUMNS))


KEYED_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]


def first_trip_order() -> list[Column]:
    """Which of several trips with one key stays: the earliest drop-off (NULL counts as earliest), then
    the smallest values of the other columns in output order, NULL first."""
    tie_break = [c for c in KEYED_COLUMNS
                 if c not in TRIP_KEY and c not in ("trip_id", "dropoff_datetime", "payment_type_description")]
    return [F.col(c).asc_nulls_first() for c in ["dropoff_datetime", *tie_break]]


def trips_keyed(unioned: DataFrame, payments: DataFrame, by_month: bool = False) -> DataFrame:
    """One trip per (vendor, pickup time, pickup zone, service), with a surrogate key and the
    payment description.

    :func:`first_trip_order` decides between trips with one key. A missing payment code becomes 0;
    a code without a name is described as 'Unknown'. ``by_month`` brings the trips of a pickup month
    together, for a table with these partitions. The month follows from the key, so one shuffle, before
    keys and names make the rows long, serves this and the choice; a month is dealt to several tasks.
    """
    rows = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0).cast("bigint")))
    together = []
    if by_month:
        shares = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
        together = ["pickup_month", "share_of_month"]
        rows = rows.withColumns({"pickup_month": month_start("pickup_datetime"),
                                 "share_of_month": F.pmod(F.xxhash64(*TRIP_KEY), F.lit(shares)).cast("int")}).repartition(*together)
    first = keep_first(rows, [*together, *TRIP_KEY], first_trip_order())
    named = lookup(first, payments, "payment_type", "payment_type_id", "left",
                   {"payment_type_name": "payment_type_description"})
    return named.select(
        surrogate_key(TRIP_KEY, named.schema).alias("trip_id"),
        *[c for c in KEYED_COLUMNS if c not in ("trip_id", "payment_type_description")],
        F.coalesce(F.col("payment_type_description"), F.lit("Unknown")).alias("payment_type_description"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup as the warehouse dimension; values unchanged."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        "service_zone",
    )


def fct_trips(keyed: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Keyed trips with pickup and drop-off borough and zone (NULL when unmatched, no trip
    dropped) and the duration in minute boundaries crossed."""
    joined = lookup_roles(keyed, zones_dim, "location_id",
                          {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"},
                          ["borough", "zone"], how="left")
    with_duration = joined.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime"))
    return with_duration.select([f.name for f in schemas.FACT_TRIPS.fields])


def _exact_mean(c: str) -> Column:
    """Mean as exact sum cast to double over the non-NULL count; NULL when none."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


REVENUE_MEASURES = [
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_ehail_fee", "ehail_fee"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
]


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone, month and service: exact sums of each fare component, trip count, and
    mean passengers and distance.

    A NULL zone becomes 'Unknown Zone' before grouping, so unmatched trips share a row with a
    zone of that name; zones sharing a name share a row.
    """
    zone = F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone"))
    grouped = fact.groupBy(
        zone.alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    )
    return grouped.agg(
        *[F.sum(src).cast(T.DecimalType(28, 4)).alias(out) for out, src in REVENUE_MEASURES],
        F.count("trip_id").cast("bigint").alias("total_monthly_trips"),
        _exact_mean("passenger_count").alias("avg_monthly_passenger_count"),
        _exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


def warehouse_checks(keyed: DataFrame, zones_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The warehouse's declared tests: 19 result rows over keyed trips, zones and fact."""
    required = ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]
    services = ["Green", "Yellow"]
    keyed_checks = ([q.unique("trip_id")] + [q.not_null(c) for c in required]
                    + [q.accepted_values("service_type", services)])
    zone_checks = [q.unique("location_id"), q.not_null("location_id")]
    fact_checks = keyed_checks + [q.accepted_values("payment_type", [1, 2, 3, 4, 5]),
                                  q.relationships("pickup_location_id", zones_dim, "location_id"),
                                  q.relationships("dropoff_location_id", zones_dim, "location_id")]
    return q.combine(fact.sparkSession, [
        q.run_checks(keyed, keyed_checks, "keyed_trips"),
        q.run_checks(zones_dim, zone_checks, "zone_dimension"),
        q.run_checks(fact, fact_checks, "fact_trips_build"),
    ])


@dataclass
class WarehouseBuild:
    warehouse: Warehouse
    fact: DataFrame
    mart: DataFrame
    tests: DataFrame
    failed: list


def build_fact(green_raw: DataFrame, yellow_raw: DataFrame, payments: DataFrame,
               zones: DataFrame, by_month: bool = False) -> DataFrame:
    """Landed green and yellow rows to the 27-column trip fact, as one lazy plan; for ``by_month``
    see :func:`trips_keyed`."""
    unioned = trips_unioned(stg_green(green_raw), stg_yellow(yellow_raw))
    keyed = trips_keyed(unioned, payments, by_month)
    return fct_trips(keyed, dim_zones(zones))


def store_fact(warehouse: Warehouse, fact: DataFrame, table: str = "fact_trips", clustered: bool = False) -> DataFrame:
    """Enforce the 27-column contract, then replace the fact table, partitioned by pickup
    month so later upserts rewrite only the months they touch. The trips of a ``clustered`` fact
    already lie together by month."""
    checked = q.enforce_contract(fact, schemas.FACT_TRIPS)
    stored = warehouse.replace_table(
        checked.withColumn("pickup_month", month_start("pickup_datetime")), table, ["pickup_month"], clustered=clustered)
    return stored.select([f.name for f in schemas.FACT_TRIPS.fields])


def store_mart(warehouse: Warehouse, fact: DataFrame, table: str = "fct_monthly_zone_revenue") -> None:
    """Replace the revenue mart, partitioned by month so that an update rewrites only some months."""
    warehouse.replace_table(monthly_zone_revenue(fact), table, ["revenue_month"])


def update_months(warehouse: Warehouse, arrived: DataFrame, payments: DataFrame, zones: DataFrame,
                  fact_table: str = "fact_trips", mart_table: str = "fct_monthly_zone_revenue") -> list:
    """Bring a stored fact and mart up to date with newly arrived trips, as :func:`trips_unioned` gives them.

    Only the pickup months of these trips are read and rewritten, late trips' months included. Between
    a stored and an arrived trip with one key the rule of :func:`first_trip_order` decides, so the result
    equals a build from all files at once, in whichever order they came, and a repeated update
    changes nothing. Returns the months.
    """
    months = warehouse.partition_values(arrived.select(month_start("pickup_datetime").alias("month")), "month")
    new = q.enforce_contract(fct_trips(trips_keyed(arrived, payments), dim_zones(zones)), schemas.FACT_TRIPS)
    stored = warehouse.table(fact_table).where(warehouse.in_partitions("pickup_month", months))
    both = stored.unionByName(new.withColumn("pickup_month", month_start("pickup_datetime")), allowMissingColumns=True)
    warehouse.overwrite_partitions(keep_first(both, TRIP_KEY, first_trip_order()), fact_table)
    fact = warehouse.table(fact_table).where(warehouse.in_partitions("pickup_month", months))
    warehouse.overwrite_partitions(monthly_zone_revenue(fact), mart_table)
    return months


def zone_service_share(fact: DataFrame, fhv: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Yellow, green and for-hire trips per pickup location and month, and the for-hire share.

    Each service is counted first; the small counts are then added up under their common key, whose
    location may be NULL. Repeated for-hire rows count once; trips without a pickup time are left out.
    """
    counts = []
    for rows, names in ((fact, {"yellow_trips": "Yellow", "green_trips": "Green"}), (fhv.distinct().withColumn("service_type", F.lit("Fhv")), {"fhv_trips": "Fhv"})):
        timed = rows.where(F.col("pickup_datetime").isNotNull())
        counts.append(timed.groupBy("pickup_location_id", month_start("pickup_datetime").alias("pickup_month")).agg(
            *[F.count_if(F.col("service_type") == service).alias(name) for name, service in names.items()]))
    columns = ["yellow_trips", "green_trips", "fhv_trips"]
    aligned = counts[0].unionByName(counts[1], allowMissingColumns=True).groupBy("pickup_location_id", "pickup_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])
    named = lookup(aligned, zones_dim, "pickup_location_id", "location_id", "left", {"zone": "pickup_zone"})
    return named.select("pickup_location_id", "pickup_zone", "pickup_month", *columns,
                        (F.col("fhv_trips") / (F.col("yellow_trips") + F.col("green_trips") + F.col("fhv_trips"))).alias("fhv_share"))


def build_warehouse(warehouse: Warehouse, green_raw: DataFrame, yellow_raw: DataFrame,
                    fhv_raw: DataFrame, payments: DataFrame, zones: DataFrame,
                    fail_on_test_failure: bool = True) -> WarehouseBuild:
    """Build every model in dependency order, test, and publish the monthly revenue mart.

    Staging and intermediate models are views; the zone dimension, fact and mart are tables.
    The tests run on the stored tables. Any failed test fails the build
    (:class:`~farebox.operators.quality.DataTestFailure`) unless ``fail_on_test_failure`` is
    False, in which case the failures are returned for the caller to report.
    """
    green = warehouse.create_view(stg_green(green_raw), "stg_green_tripdata")
    yellow = warehouse.create_view(stg_yellow(yellow_raw), "stg_yellow_tripdata")
    warehouse.create_view(stg_fhv(fhv_raw), "stg_fhv_tripdata")
    unioned = warehouse.create_view(trips_unioned(green, yellow), "int_trips_unioned")
    keyed = warehouse.create_view(trips_keyed(unioned, payments), "int_trips")
    zones_dim = warehouse.replace_table(dim_zones(zones), "dim_zones")
    fact = store_fact(warehouse, fct_trips(keyed, zones_dim))
    mart = warehouse.replace_table(monthly_zone_revenue(fact), "fct_monthly_zone_revenue")
    tests = warehouse.replace_table(warehouse_checks(keyed, zones_dim, fact), "test_results")
    failed = q.failures(tests)
    if failed and fail_on_test_failure:
        raise q.DataTestFailure(failed)
    return WarehouseBuild(warehouse, fact, mart, tests, failed)
