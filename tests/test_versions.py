"""New versions of partitions: old rows stay readable until a version is complete."""

import datetime as dt

import pytest

from farebox.operators.sinks import Warehouse

SCHEMA = "id long, name string, day date"
DAYS = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), None]


class DiesBeforeSwitching(Warehouse):
    def switch_partitions(self, table, folders):
        raise ConnectionError("made up for the test")

    switch_table = switch_partitions


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


@pytest.mark.parametrize("partitioned", [True, False])
def test_failed_rewrite_keeps_every_old_row(spark, partitioned):
    w = Warehouse(spark, label="t_version")
    old = spark.createDataFrame([(i, "old", d) for i, d in enumerate(DAYS)], SCHEMA)
    w.ensure_table("t", old.schema, ["day"] if partitioned else [])
    w.append(old, "t")
    new = w.table("t").selectExpr("id + 10 as id", "'new' as name", "day").where("id < 12")
    with pytest.raises(ConnectionError):
        DiesBeforeSwitching(spark, w.database).rewrite(new, "t")
    assert rows(w.table("t")) == rows(old)
    for _ in range(2):
        w.rewrite(new if _ == 0 else w.table("t"), "t")
        assert rows(w.table("t")) == [(10, "new", DAYS[0]), (11, "new", DAYS[1])]
    w.append(old, "t")
    assert w.table("t").count() == 5
    w.rewrite(w.table("t").where("false"), "t")
    assert w.table("t").count() == 0


def test_partitions_of_any_name_can_be_replaced(spark):
    w = Warehouse(spark, label="t_names")
    names = ["a b", "50%", "x=y/z", "it's", "é", None]
    first = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, name string")
    w.replace_table(first, "t", ["name"])
    w.overwrite_partitions(w.table("t").selectExpr("id + 1 as id", "name"), "t")
    assert rows(w.table("t")) == rows(first.selectExpr("id + 1 as id", "name"))
