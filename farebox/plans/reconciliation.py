"""Whether the layers of the warehouse and of the windowed pipeline account for the same trips and money."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.operators.quality import ValueCheck


def layer_checks(landed: DataFrame, keyed: DataFrame, fact: DataFrame, mart: DataFrame, staged: DataFrame,
                 report: DataFrame, files: int) -> list[ValueCheck]:
    """Checks between neighbouring layers. ``landed`` holds the ``source_file`` of every landed row, and
    ``files`` says how many files should have landed."""
    spark = fact.sparkSession
    rows = "coalesce((SELECT count(*) FROM {%s}), 0)"
    return [
        ValueCheck("row_count_positive", spark.sql("SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM {staged}", staged=staged), 1),
        ValueCheck("landed_files", spark.sql("SELECT count(DISTINCT source_file) FROM {landed}", landed=landed), files),
        ValueCheck("lost_fact_trips", spark.sql(f"SELECT {rows % 'keyed'} - {rows % 'fact'}", keyed=keyed, fact=fact), 0),
        ValueCheck("lost_mart_trips", spark.sql(
            f"SELECT {rows % 'fact'} - coalesce((SELECT sum(total_monthly_trips) FROM {{mart}}), 0)", fact=fact, mart=mart), 0),
        ValueCheck("lost_mart_revenue", spark.sql(
            "SELECT coalesce((SELECT sum(total_amount) FROM {fact}), 0) - coalesce((SELECT sum(revenue_monthly_total_amount) FROM {mart}), 0)",
            fact=fact, mart=mart), 0),
        ValueCheck("unplaced_trips", spark.sql("SELECT count(*) FROM {fact} WHERE pickup_zone IS NULL", fact=fact), 0),
        ValueCheck("lost_report_trips", spark.sql(
            f"SELECT {rows % 'staged'} - coalesce((SELECT sum(trip_count) FROM {{report}}), 0)", staged=staged, report=report), 0),
    ]
