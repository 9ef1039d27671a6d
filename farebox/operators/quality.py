"""Declarative data checks.

A check reports how many rows (or values) violate it; it never filters. Row-level checks of
one table (not NULL, accepted values, non-negative) are answered together in one aggregation
pass; uniqueness and relationships are grouped before any join, so a hot value costs one row.

Failure counts:

* ``not_null``: rows with NULL.
* ``unique``: distinct non-NULL values (or value tuples) that occur more than once.
* ``accepted_values``: non-NULL rows outside the list.
* ``relationships``: rows whose non-NULL value has no parent.
* ``non_negative``: rows below zero; NULL passes.
* ``not_empty``: 1 if the table has no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.joins import small_side

RESULT_SCHEMA = "model string, check_name string, column_name string, failures bigint, passed boolean"


class DataTestFailure(RuntimeError):
    """One or more checks found violations."""

    def __init__(self, failed: list[tuple]):
        self.failed = failed
        lines = ", ".join(f"{m or ''}.{c}({col or ''})={n}" for m, c, col, n in failed)
        super().__init__(f"{len(failed)} data checks failed: {lines}")


@dataclass(frozen=True)
class Check:
    kind: str
    column: str | None = None
    columns: tuple[str, ...] = ()
    values: tuple = ()
    parent: DataFrame | None = field(default=None, compare=False)
    parent_column: str | None = None

    @property
    def column_label(self) -> str | None:
        return self.column if self.column is not None else (",".join(self.columns) or None)


def not_null(column: str) -> Check:
    return Check("not_null", column)


def unique(*columns: str) -> Check:
    if len(columns) == 1:
        return Check("unique", columns[0])
    return Check("unique", None, tuple(columns))


def accepted_values(column: str, values: Sequence) -> Check:
    return Check("accepted_values", column, values=tuple(values))


def relationships(column: str, parent: DataFrame, parent_column: str) -> Check:
    return Check("relationships", column, parent=parent, parent_column=parent_column)


def non_negative(column: str) -> Check:
    return Check("non_negative", column)


def not_empty() -> Check:
    return Check("not_empty")


def primary_key(*columns: str) -> list[Check]:
    """Declared key: every column not NULL, and the column tuple unique."""
    return [not_null(c) for c in columns] + [unique(*columns)]


_ROW_LEVEL = ("not_null", "accepted_values", "non_negative", "not_empty")


def _row_condition(check: Check):
    c = F.col(check.column) if check.column else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.kind == "non_negative":
        return F.coalesce(c < 0, F.lit(False))
    raise ValueError(check.kind)


def _row_level(df: DataFrame, checks: list[Check], model: str | None) -> DataFrame:
    aggs = []
    for i, chk in enumerate(checks):
        if chk.kind == "not_empty":
            aggs.append(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint").alias(f"c{i}"))
        else:
            aggs.append(F.count_if(_row_condition(chk)).cast("bigint").alias(f"c{i}"))
    counted = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(model).cast("string").alias("model"), F.lit(chk.kind).alias("check_name"),
                 F.lit(chk.column_label).cast("string").alias("column_name"),
                 F.col(f"c{i}").alias("failures"))
        for i, chk in enumerate(checks)
    ])
    return counted.select(F.inline(rows))


def _unique(df: DataFrame, chk: Check, model: str | None) -> DataFrame:
    cols = [chk.column] if chk.column else list(chk.columns)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    dupes = df.where(present).groupBy(*cols).count().where(F.col("count") > 1)
    return dupes.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(model).cast("string").alias("model"), F.lit("unique").alias("check_name"),
        F.lit(chk.column_label).cast("string").alias("column_name"), "failures")


def _relationship(df: DataFrame, chk: Check, model: str | None) -> DataFrame:
    values = (df.where(F.col(chk.column).isNotNull()).groupBy(F.col(chk.column).alias("__v"))
              .agg(F.count(F.lit(1)).alias("__n")))
    parents = chk.parent.select(F.col(chk.parent_column).alias("__v")).distinct()
    orphans = values.join(small_side(parents), "__v", "left_anti")
    return orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(model).cast("string").alias("model"), F.lit("relationships").alias("check_name"),
        F.lit(chk.column).alias("column_name"), "failures")


def run_checks(df: DataFrame, checks: Sequence[Check], model: str | None = None) -> DataFrame:
    """One ``(model, check_name, column_name, failures, passed)`` row per check."""
    row_level = [c for c in checks if c.kind in _ROW_LEVEL]
    parts = []
    if row_level:
        parts.append(_row_level(df, row_level, model))
    for chk in checks:
        if chk.kind == "unique":
            parts.append(_unique(df, chk, model))
        elif chk.kind == "relationships":
            parts.append(_relationship(df, chk, model))
    results = reduce(lambda a, b: a.unionByName(b), parts)
    return results.withColumn("passed", F.col("failures") == 0)


def combine(spark: SparkSession, results: Sequence[DataFrame]) -> DataFrame:
    if not results:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), results)


def failures(results: DataFrame) -> list[tuple]:
    """The failed checks, collected (one row per check, so the list is small)."""
    return [(r["model"], r["check_name"], r["column_name"], r["failures"])
            for r in results.where(~F.col("passed")).collect()]


def assert_passed(results: DataFrame) -> DataFrame:
    """Raise :class:`DataTestFailure` if any check failed; else return the results."""
    failed = failures(results)
    if failed:
        raise DataTestFailure(failed)
    return results


@dataclass(frozen=True)
class ValueCheck:
    """A query, as a DataFrame or SQL text, that must give one value, and what that value should be."""
    name: str
    query: DataFrame | str
    expected: int | Decimal


def check_values(spark: SparkSession, checks: Sequence[ValueCheck], fail: bool = False) -> DataFrame:
    """One ``(check_name, actual, expected, passed)`` row per check; a NULL value fails its check.

    A query that gives no row, several rows or several columns is rejected with a ValueError. With
    ``fail``, a failed check raises :class:`DataTestFailure` after all have been answered."""
    results = []
    for check in checks:
        query = spark.sql(check.query) if isinstance(check.query, str) else check.query
        found = query.take(2)
        if len(query.columns) != 1 or len(found) != 1:
            raise ValueError(f"check {check.name} must give exactly one value")
        actual = None if found[0][0] is None else Decimal(str(found[0][0]))
        results.append((check.name, actual, Decimal(check.expected), actual == check.expected))
    failed = [(None, name, None, actual) for name, actual, _, passed in results if not passed]
    if failed and fail:
        raise DataTestFailure(failed)
    return spark.createDataFrame(results, "check_name string, actual decimal(38,4), expected decimal(38,4), passed boolean")


def without_model(results: DataFrame) -> DataFrame:
    return results.drop("model")


def schema_differences(actual: T.StructType, contract: T.StructType) -> list[str]:
    """Missing, extra and mistyped columns of ``actual`` against a contract, as messages."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in contract.fields}
    out = [f"missing column {n}" for n in want if n not in have]
    out += [f"extra column {n}" for n in have if n not in want]
    out += [f"column {n} is {have[n].simpleString()}, contract says {t.simpleString()}"
            for n, t in want.items() if n in have and have[n] != t]
    return out


class ContractViolation(RuntimeError):
    pass


def enforce_contract(df: DataFrame, contract: T.StructType, more_columns: bool = False) -> DataFrame:
    """Fail before writing if names or types differ from the contract; else return the
    columns in contract order. ``more_columns`` lets others through, behind them."""
    names = {f.name for f in contract.fields}
    extra = [f for f in df.schema.fields if f.name not in names] if more_columns else []
    contract = T.StructType(contract.fields + extra)
    problems = schema_differences(df.schema, contract)
    if problems:
        raise ContractViolation("; ".join(problems))
    return df.select([f.name for f in contract.fields])
