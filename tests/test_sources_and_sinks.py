"""Typing, file round trips, publishing, the restartable batch, streaming and
connected components, each checked against an exact expectation or a brute
force computed here. Input rows are made up for the tests."""

from __future__ import annotations

import io
import os
import random
import tempfile
import tracemalloc
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pressledger.operators.graph import connected_components
from pressledger.plans import northfield as N
from pressledger.plans import publishing
from pressledger.plans.inputs import Inputs
from pressledger.plans.publishing import publish_job_report, read_partitioned, run_partner_batch
from pressledger.sources.csv import read_csv_extract
from pressledger.sources.typing import market_job_lines_typed, order_lines_strict_typed
from pressledger.streaming.conflicts import current_conflicts, track_conflicts

from .conftest import data_root


def test_lenient_types_turn_junk_into_null(spark):
    lines = spark.createDataFrame(
        [("2025", "3.0", "19999999.0", "1,200.00", "2025-13-45", 1), ("x", None, "", "$45.00", "1/5/2025", 2)],
        "Year string, Period_No string, Job_Number string, Revenue string, First_Issue_Date string, src_row long",
    )
    out = market_job_lines_typed(lines).orderBy("src_row").collect()
    assert (out[0]["Year"], out[0]["Period_No"], out[0]["Job_Number"], out[0]["Revenue"], out[0]["First_Issue_Date"]) == (
        2025, 3, 19999999, None, None)
    assert (out[1]["Year"], out[1]["Period_No"], out[1]["Job_Number"], out[1]["Revenue"]) == (None, None, None, None)
    assert str(out[1]["First_Issue_Date"]) == "2025-01-05"


def test_fractional_whole_number_fails_the_job(spark):
    lines = spark.createDataFrame([("2.5", 1)], "Year string, src_row long")
    with pytest.raises(Exception, match="Year"):
        market_job_lines_typed(lines).collect()


def test_strict_types_fail_naming_the_first_offending_column(spark):
    lines = spark.createDataFrame(
        [(None, 5, "x", 1)], "Ad_No long, Order_No long, Gross string, src_row long"
    )
    with pytest.raises(ValueError, match="Ad_No"):
        order_lines_strict_typed(lines)


def test_csv_round_trip_keeps_rows_and_file_order(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up extract rows with quotes, commas, newlines and null tokens.
    frame = pd.DataFrame(
        {"OrderURN": ["1,200", "7", "NA", "9"], "Booking_Notes": ['said "hi"', "line1\nline2", "", "plain"]}
    )
    frame.to_csv(os.path.join(folder, "extract.csv"), index=False)
    back = read_csv_extract(spark, folder).orderBy("src_row").collect()
    assert [r["src_row"] for r in back] == [0, 1, 2, 3]
    assert [r["OrderURN"] for r in back] == ["1,200", "7", None, "9"]
    assert [r["Booking_Notes"] for r in back] == ['said "hi"', "line1\nline2", None, "plain"]


def test_partition_publish_replaces_only_written_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="publish-"), "table")
    inputs = Inputs(spark, os.path.join(data_root(), "sf0.001"))
    # A made-up partition of another partner that the publish must leave alone.
    spark.createDataFrame([("Other", 99, "keep")], "partner string, period bigint, Job_Number string").write.partitionBy(
        "partner", "period"
    ).parquet(path)
    first = sorted(map(tuple, publish_job_report(inputs, path).collect()))
    second = sorted(map(tuple, publish_job_report(inputs, path).collect()))
    assert first == second
    table = read_partitioned(spark, path)
    assert table.where("partner = 'Other'").count() == 1
    assert table.where("partner = 'Northfield'").count() == N.job_report(inputs).count()


def test_batch_resumes_without_rewriting_completed_partners(spark, monkeypatch):
    inputs = Inputs(spark, os.path.join(data_root(), "sf0.001"))
    root_a, root_b = tempfile.mkdtemp(prefix="batch-a-"), tempfile.mkdtemp(prefix="batch-b-")
    whole = sorted(map(tuple, run_partner_batch(inputs, root_a, "r1").collect()))

    def stop(_inputs):
        raise InterruptedError("stopped after the first partner")

    first, *rest = publishing.BATCH_REPORTS
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(publishing, "BATCH_REPORTS", (first, *[(partner, table, stop) for partner, table, _ in rest]))
        run_partner_batch(inputs, root_b, "r1")
    marker = os.path.join(root_b, "batch", "r1", "tables")
    assert os.listdir(marker) == [first[1]]
    before = {p: os.path.getmtime(os.path.join(marker, p)) for p in os.listdir(marker)}
    resumed = sorted(map(tuple, run_partner_batch(inputs, root_b, "r1").collect()))
    assert resumed == whole
    assert all(os.path.getmtime(os.path.join(marker, p)) == t for p, t in before.items())


def test_stream_tracker_survives_restarts_and_matches_the_batch_answer(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    source, state, out = (os.path.join(root, p) for p in ("source", "state", "output"))
    # Made-up insert lines arriving in three files.
    arrivals = [
        [("1,200", "Y", 1), ("77", "N", 2)],
        [("1200", "N", 3), ("77", " n ", 4), ("88", "nan", 5)],
        [("88", "Y", 6), ("88", "N", 7)],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, "OrderURN string, ImmigrationAD string, src_row long").coalesce(1).write.parquet(
            os.path.join(source, f"arrival={i}")
        )
        track_conflicts(spark, os.path.join(source, "*"), state, out)
    got = {r["order_key"]: (tuple(r["flags"]), r["lines"], r["first_row"]) for r in current_conflicts(spark, out).collect()}
    assert got == {"1200": (("N", "Y"), 2, 1), "88": (("N", "Y"), 3, 5)}


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 119)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _brute_components(nodes, edges)


def test_tagging_preserves_rows_and_repartitioning_does_not_change_results(spark):
    inputs = Inputs(spark, os.path.join(data_root(), "sf0.001"))
    rolled = N.job_revenue_rollup(inputs)
    assert N.job_report(inputs).count() == rolled.count()
    shuffled = Inputs(spark, inputs.data_dir)
    shuffled._tables["market_job_lines"] = inputs["market_job_lines"].repartition(7, F.rand(3))
    a = sorted(map(lambda r: tuple(map(str, r)), N.job_report(inputs).collect()))
    b = sorted(map(lambda r: tuple(map(str, r)), N.job_report(shuffled).collect()))
    assert a == b


def test_connected_components_join_stars_that_share_a_leaf(spark):
    # Two numbers share one name: a single group even though each edge alone looks like a star.
    edges = [("0a", "1x"), ("0b", "1x"), ("0c", "1y")]
    nodes = ["0a", "0b", "0c", "1x", "1y"]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == {
        "0a": "0a", "0b": "0a", "1x": "0a", "0c": "0c", "1y": "0c"}


def test_csv_row_numbers_match_with_and_without_a_broadcast(spark, monkeypatch):
    import pressledger.sources.csv as csv

    folder = tempfile.mkdtemp(prefix="csv-many-")
    # Several made-up files, one with a quoted multi-line cell, so rows span splits and files.
    for f in range(3):
        pd.DataFrame({"OrderURN": [str(f * 10 + i) for i in range(5)], "Notes": ["a\nb" if i == 2 else "x" for i in range(5)]}).to_csv(
            os.path.join(folder, f"part{f}.csv"), index=False
        )
    broadcast_rows = sorted((r["src_row"], r["OrderURN"]) for r in read_csv_extract(spark, folder).collect())
    monkeypatch.setattr(csv, "MAX_BROADCAST_ROWS", 0)
    shuffled_rows = sorted((r["src_row"], r["OrderURN"]) for r in read_csv_extract(spark, folder).collect())
    assert broadcast_rows == shuffled_rows
    assert [n for n, _ in broadcast_rows] == list(range(15))


def test_a_dominant_partition_is_written_by_several_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="publish-hot-"), "table")
    rows = spark.range(0, 200_000, 1, 8).selectExpr("sha2(cast(id as string), 256) as note", "if(id % 100 = 0, 2, 1) as period")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        publishing.publish_partitions(rows, path, ["period"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    files = {p: [f for f in os.listdir(os.path.join(path, p)) if f.endswith(".parquet")] for p in ("period=1", "period=2")}
    assert len(files["period=1"]) > 1 and len(files["period=2"]) == 1
    assert spark.read.parquet(path).count() == 200_000
