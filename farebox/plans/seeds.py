"""Lookup seeds: small CSV files kept with the project, loaded as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox import schemas
from farebox.operators import quality as q
from farebox.operators.sinks import Warehouse
from farebox.sources.files import load_seed

ZONES, PAYMENTS = "taxi_zone_lookup", "payment_lookup"


def load_seeds(warehouse: Warehouse, zones_csv: str, payments_csv: str) -> tuple[DataFrame, DataFrame]:
    """Replace the zone and payment lookups with the rows of their seed files.

    A value that does not fit its type fails the load, and so does an id that is missing or occurs
    twice, or a payment code without a name. The stored tables are replaced only after that.
    """
    spark = warehouse.spark
    seeds = {ZONES: (load_seed(spark, zones_csv, schemas.ZONE_SEED), q.primary_key("LocationID")),
             PAYMENTS: (load_seed(spark, payments_csv, schemas.PAYMENT_SEED), [*q.primary_key("payment_type_id"), q.not_null("payment_type_name")])}
    q.assert_passed(q.combine(spark, [q.run_checks(rows, checks, name) for name, (rows, checks) in seeds.items()]))
    zones, payments = (warehouse.replace_table(rows, name) for name, (rows, _) in seeds.items())
    return zones, payments
