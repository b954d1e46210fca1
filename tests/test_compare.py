"""Comparing two versions of a table."""

from __future__ import annotations

from pyspark.sql import functions as F

from pressledger.operators.compare import changed_rows

SCHEMA = "id bigint, part string, amount bigint, note string"


def test_changes_are_found_by_key_and_column(spark):
    same = [(i, "x", i, None) for i in range(500)]
    before = spark.createDataFrame([*same, (900, "x", 1, "a"), (901, "x", 1, None), (902, None, 1, "a"), (903, "x", 1, "a")], SCHEMA)
    after = spark.createDataFrame([*same[::-1], (900, "x", 2, "b"), (901, "x", 1, "a"), (902, None, 1, None), (904, "x", 1, "a")], SCHEMA)
    found = {(r.id, r.part): (r.change, r.columns) for r in changed_rows(before.repartition(3), after, ["id", "part"], ranges=16).collect()}
    assert found == {
        (900, "x"): ("changed", ["amount", "note"]),
        (901, "x"): ("changed", ["note"]),
        (902, None): ("changed", ["note"]),
        (903, "x"): ("dropped", None),
        (904, "x"): ("added", None),
    }


def test_equal_tables_have_no_changes_and_no_rows_to_join(spark):
    table = spark.range(1000).select("id", F.lit(None).cast("string").alias("note"), (F.col("id") % 7).alias("n"))
    found = changed_rows(table, table.repartition(5), ["id"])
    assert found.columns == ["id", "change", "columns"] and found.count() == 0
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_values_that_swap_columns_are_seen(spark):
    before = spark.createDataFrame([(1, None, None, "a")], SCHEMA)
    after = spark.createDataFrame([(1, "a", None, None)], SCHEMA)
    assert changed_rows(before, after, ["id"]).first().columns == ["part", "note"]
