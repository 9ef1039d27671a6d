"""farebox: a PySpark trip-record warehouse.

Monthly taxi trip files are read, harmonized, fingerprinted, deduplicated and loaded
incrementally into partitioned Parquet tables; a star schema with revenue reports, data checks,
audits and analytical questions are built on them. Everything is expressed as DataFrame plans.

Subpackages: ``functions`` (column expressions), ``sources`` (readers), ``operators``
(transforms, joins, dedup, checks, table write modes), ``plans`` (models and pipelines),
``streaming`` (file streams), ``jobs`` (one ``(spark, data_dir)`` function per query).
"""
