"""Stored tables and their incremental write modes, on plain Parquet.

A :class:`Warehouse` is one Spark database. Tables are managed Parquet tables whose
partitions the catalog tracks, which gives four write modes without a transactional format:

* ``append``: add all rows; a re-run adds them again.
* ``merge_insert``: add rows whose key the table lacks; never update. Only the partitions the
  batch can match are read, and only their key column.
* ``merge_upsert``: replace rows with a matching key and insert the rest, rewriting only the
  affected partitions; new batch columns are added to the table first.
* ``replace_interval``: delete a time window's rows and insert the recomputed ones; partition
  days of the window left without rows are dropped.

Upserts, interval replaces and rewrites write the new contents of the partitions they touch to a
folder of their own, and only then point the catalog to it. They may therefore read the table they
change, and a run that dies while it writes leaves every old row readable; the next run starts
afresh. The switch itself is one statement per partition, so a table may show some partitions new
and others old if a run dies within it, but never a partition that lost rows; a repeated run
completes it. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.dates import Instant, in_window, to_datetime
from farebox.session import new_database, several_open_files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Keys are hexadecimal digests: Snappy, Spark's default, finds nothing to shorten in them, this halves them.
COMPRESSION = "zstd"


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A database of stored tables and views for one pipeline run."""

    def __init__(self, spark: SparkSession, database: str | None = None, label: str = "warehouse"):
        self.spark = spark
        self.database = database or new_database(spark, label)

    # -- naming ---------------------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database)

    def table(self, table: str) -> DataFrame:
        """The table as stored now. The cached listing is refreshed first: writes made from
        another session (a streaming micro-batch runs in its own) do not update this
        session's cache, and a stale listing would miss their files."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    # -- create / replace -----------------------------------------------------------------
    def create_namespace(self, name: str) -> str:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        return name

    def ensure_table(self, table: str, schema: T.StructType, partition_by: Sequence[str] = (),
                     comments: Mapping[str, str] | None = None) -> DataFrame:
        """Create the table if absent, with column comments and partition columns."""
        comments = comments or {}
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            + (f" COMMENT {_sql_literal(comments[f.name])}" if f.name in comments else "")
            for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet{parts}")
        return self.table(table)

    def replace_table(self, df: DataFrame, table: str, partition_by: Sequence[str] = (),
                      sort_within: Sequence[str] = (), clustered: bool = False) -> DataFrame:
        """Create or replace the table with the rows of ``df`` (which must not read it).

        ``clustered`` rows already lie together by partition, as those read from a table with the same
        partitions do; they are written where they are, without a shuffle."""
        out = df if clustered else self.clustered_for_write(df, partition_by)
        out = out.sortWithinPartitions(*sort_within) if sort_within else out
        writer = out.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with several_open_files(self.spark) if clustered else nullcontext():
            writer.saveAsTable(self.name(table))
        return self.table(table)

    def write_clustered(self, df: DataFrame, table: str, partition_col: str,
                        cluster_by: Sequence[str]) -> DataFrame:
        """Partition by ``partition_col`` and sort rows by ``cluster_by`` inside each file, so
        readers skip row groups by the cluster columns' min/max statistics."""
        ranged = self.clustered_for_write(df, [partition_col]).sortWithinPartitions(partition_col, *cluster_by)
        ranged.write.mode("overwrite").format("parquet").partitionBy(partition_col).saveAsTable(self.name(table))
        return self.table(table)

    def create_view(self, df: DataFrame, view: str) -> DataFrame:
        """Publish ``df`` as a view of this run (no rows are stored)."""
        name = f"{self.database}__{view}"
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def drop_database(self) -> None:
        """Remove this run's database with all its tables (all made by this run)."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")

    # -- partitions -----------------------------------------------------------------------
    def clustered_for_write(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Rows grouped by the partition columns before a partitioned write (a rebalance).

        Each partition value goes to one task, so a task writes one file per partition instead
        of every task writing a small file into every partition; adaptive execution sizes the
        tasks and splits a value that holds a large share of the rows over several tasks."""
        if not partition_by:
            return df
        return df.hint("rebalance", *partition_by)

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition]

    def partitions(self, table: str) -> list[str]:
        """Partition values of a single-column-partitioned table, from the catalog."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [unquote(r[0].split("=", 1)[1]) for r in rows]

    def drop_partitions(self, table: str, column: str, values: Sequence[str]) -> None:
        for v in values:
            literal = _sql_literal(None if v == _NULL_PARTITION else v)
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({column} = {literal})")

    def overwrite_partitions(self, df: DataFrame, table: str, clustered: bool = False) -> list[str]:
        """Replace the target's partitions that ``df`` covers, leaving the others.

        ``df`` may read the target itself; for ``clustered`` see :meth:`replace_table`. Returns the
        partition values written, as text."""
        folders = self.write_version(df, table, clustered)
        self.switch_partitions(table, folders)
        return list(folders)

    def rewrite(self, df: DataFrame, table: str) -> None:
        """Replace all rows of a table with ``df``, which may read the table; partitions without
        new rows are dropped."""
        columns = self.partition_columns(table)
        if columns:
            written = self.overwrite_partitions(df, table)
            self.drop_partitions(table, columns[0], [p for p in self.partitions(table) if p not in written])
        else:
            self.switch_table(table, self.write_files(df, table))

    def write_files(self, df: DataFrame, table: str, clustered: bool = False) -> str:
        """Write rows in the table's layout to a new folder below the table's own, where no reader
        of the table looks until the catalog names it."""
        parts = self.partition_columns(table)
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        location = details.where("col_name = 'Location'").first()["data_type"].split("/_versions/")[0]
        folder = f"{location}/_versions/{uuid.uuid4().hex}"
        rows = df.select(self.table(table).columns)
        with several_open_files(self.spark) if clustered else nullcontext():
            (rows if clustered else self.clustered_for_write(rows, parts)).write.partitionBy(*parts).parquet(folder, compression=COMPRESSION)
        return folder

    def write_version(self, df: DataFrame, table: str, clustered: bool = False) -> dict[str, str]:
        """Write a new version of the partitions that ``df`` covers; returns the folder of each
        partition value. The table does not change."""
        folder = self.write_files(df, table, clustered)
        files = self.spark.read.schema(df.schema).parquet(folder).inputFiles()
        return {unquote(unquote(posixpath.basename(path).split("=", 1)[1])): unquote(path)
                for path in {posixpath.dirname(file) for file in files}}

    def switch_partitions(self, table: str, folders: Mapping[str, str]) -> None:
        """Point partitions to new folders; all new partitions are added in one statement."""
        if not folders:
            return
        column, = self.partition_columns(table)
        known = set(self.partitions(table))
        spec = {v: f"PARTITION ({column} = {_sql_literal(None if v == _NULL_PARTITION else v)})" for v in folders}
        new = [f"{spec[v]} LOCATION {_sql_literal(path)}" for v, path in folders.items() if v not in known]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {' '.join(new)}")
        for value in known & set(folders):
            self.spark.sql(f"ALTER TABLE {self.name(table)} {spec[value]} SET LOCATION {_sql_literal(folders[value])}")

    def switch_table(self, table: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_sql_literal(folder)}")

    def partition_values(self, df: DataFrame, column: str) -> list:
        """Distinct partition values of a batch; bounded by the calendar, not by rows."""
        return [r[0] for r in df.select(column).distinct().collect()]

    @staticmethod
    def in_partitions(column: str, values: Sequence) -> F.Column:
        present = [v for v in values if v is not None]
        cond = F.col(column).isin(present) if present else F.lit(False)
        return cond | F.col(column).isNull() if len(present) < len(values) else cond

    # -- write modes ----------------------------------------------------------------------
    def _insert(self, df: DataFrame, table: str) -> None:
        rows = self.clustered_for_write(df.select(self.table(table).columns), self.partition_columns(table))
        rows.write.insertInto(self.name(table))

    def append(self, df: DataFrame, table: str) -> None:
        """Add every row; a re-run adds them again."""
        self._insert(df, table)

    def merge_insert(self, batch: DataFrame, table: str, key: str, partition_col: str | None = None,
                     partition_source: DataFrame | None = None) -> None:
        """Insert the batch rows whose ``key`` the table lacks before this load.

        Batch rows sharing a key are all inserted; nothing is updated. When the key determines
        ``partition_col`` (a fingerprint over the pickup time determines the pickup date), the
        table is read only in the partitions the batch touches, and only its key column. The
        touched partitions come from ``partition_source`` when given (any frame with that
        column whose values include the batch's, e.g. a one-column scan of the raw files),
        else from the batch itself.
        """
        self._insert(self.rows_to_insert(batch, table, key, partition_col, partition_source), table)

    def rows_to_insert(self, batch: DataFrame, table: str, key: str, partition_col: str | None = None,
                       partition_source: DataFrame | None = None) -> DataFrame:
        """The batch rows whose ``key`` the table lacks, reading only the table partitions the
        batch can match (see :meth:`merge_insert`)."""
        source = partition_source if partition_source is not None else batch
        return batch.join(self.stored_keys(table, key, partition_col, source), key, "left_anti")

    def stored_keys(self, table: str, key: str, partition_col: str | None, source: DataFrame) -> DataFrame:
        """The table's keys in the partitions that ``source`` names."""
        target = self.table(table)
        if partition_col:
            target = target.where(self.in_partitions(partition_col, self.partition_values(source, partition_col)))
        return target.select(key)

    def add_columns(self, table: str, schema: T.StructType) -> list[str]:
        """Add the columns of ``schema`` the table lacks; older rows read them as NULL."""
        have = set(self.table(table).columns)
        new = [f for f in schema.fields if f.name not in have]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")
        return [f.name for f in new]

    def merge_upsert(self, batch: DataFrame, table: str, key: str, partition_col: str,
                     key_fixes_partition: bool = True, clustered: bool = False) -> None:
        """Replace rows whose ``key`` is in the batch and insert the others.

        Only partitions holding batch rows are rewritten, and only where the table has rows in them are
        keys compared. For a ``clustered`` batch see :meth:`replace_table`. If a key may move between partitions
        (``key_fixes_partition=False``), partitions holding old copies of batch keys are found
        first and rewritten too. Batch columns the table lacks are added; table columns the
        batch lacks are NULL in the batch rows; no column is dropped.
        """
        self.add_columns(table, batch.schema)
        target = self.table(table)
        values = self.partition_values(batch, partition_col)
        if not key_fixes_partition:
            moved = (target.where(~self.in_partitions(partition_col, values))
                     .join(batch.select(key), key, "left_semi"))
            values = values + self.partition_values(moved, partition_col)
        old = target.where(self.in_partitions(partition_col, values))
        shared = self.in_partitions(partition_col, self.partition_values(old, partition_col))
        kept = old.where(shared).join((batch.where(shared) if key_fixes_partition else batch).select(key), key, "left_anti")
        if clustered:
            kept = self.clustered_for_write(kept, [partition_col])
        merged = kept.unionByName(batch, allowMissingColumns=True).select(target.columns)
        self.overwrite_partitions(merged, table, clustered)

    def replace_interval(self, batch: DataFrame, table: str, ts_col: str, partition_col: str,
                         start: Instant, end: Instant) -> None:
        """Make the table's rows with ``start <= ts_col < end`` equal to the batch's.

        The table is partitioned by the calendar date of ``ts_col``. Rows outside the window on
        its first and last day are carried over; days of the window without new rows are dropped.
        """
        begin, finish = to_datetime(start), to_datetime(end)
        if finish <= begin:
            return
        last = (finish - dt.timedelta(microseconds=1)).date()
        days, day = [], begin.date()
        while day <= last:
            days.append(day)
            day += dt.timedelta(days=1)
        new_rows = batch.where(in_window(ts_col, begin, finish))
        edge_days = []
        if begin.time() != dt.time(0):
            edge_days.append(begin.date())
        if finish.time() != dt.time(0):
            edge_days.append(finish.date())
        if edge_days:
            carried = (self.table(table).where(F.col(partition_col).isin(edge_days))
                       .where(~F.coalesce(in_window(ts_col, begin, finish), F.lit(False))))
            new_rows = new_rows.unionByName(carried.select(new_rows.columns))
        target_cols = self.table(table).columns
        written = self.overwrite_partitions(new_rows.select(target_cols), table)
        existing = set(self.partitions(table)) - set(written)
        emptied = [d.isoformat() for d in days if d.isoformat() in existing]
        self.drop_partitions(table, partition_col, emptied)
