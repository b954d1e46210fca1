"""Jobs see the stored files as they are on every run, and check each list for each partner."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from pressledger.operators import lookups as L
from pressledger.plans import diagnostics, lists, northfield, quality
from pressledger.streaming.conflicts import LINE_SCHEMA, current_conflicts, track_conflicts


@pytest.fixture
def own_data(sf_tiny, tmp_path) -> str:
    """A copy of the smallest tables that a test may change."""
    copy = tmp_path / "tables"
    copy.mkdir()
    # contents alone: the stored tables may be read-only
    for name in os.listdir(sf_tiny):
        shutil.copyfile(os.path.join(sf_tiny, name), copy / name)
    return str(copy)


def replace_table(spark, folder: str, name: str, change) -> None:
    """Store ``change(table)`` in place of one table."""
    path = os.path.join(folder, f"{name}.parquet")
    rows = change(spark.read.parquet(path)).toArrow()
    os.remove(path)
    spark.createDataFrame(rows).coalesce(1).write.parquet(path)


def test_rows_added_between_two_runs_are_seen(spark, own_data):
    before = northfield.northfield_lines_with_market(spark, own_data).count()
    replace_table(spark, own_data, "market_job_lines", lambda lines: lines.unionByName(lines.withColumn("src_row", F.col("src_row") + 10**9)))
    assert northfield.northfield_lines_with_market(spark, own_data).count() == 2 * before


def test_a_calendar_without_dates_for_one_partner_fails_by_name(spark, own_data):
    lists.period_revenue_dates(spark, own_data).count()
    replace_table(spark, own_data, "revenue_calendar", lambda calendar: calendar.withColumn("Ridgeport_Rev_Date", F.lit("closed")))
    with pytest.raises(ValueError, match="Ridgeport"):
        lists.period_revenue_dates(spark, own_data)


def test_a_list_without_rows_for_a_partner_still_has_its_line(spark, own_data):
    replace_table(spark, own_data, "welcome_back_orders", lambda rows: rows.where("not lower(Company) like '%ridgeport%'"))
    found = {(r.list_name, r.partner): (r.listed, r.found) for r in quality.lookup_key_coverage(spark, own_data).collect()}
    assert len(found) == 7 and found["welcome_back_orders", "Ridgeport"] == (0, 0)


def test_the_last_row_of_a_listed_job_decides_even_without_an_agent(spark):
    rows = [("1", "Doe, Ann", 1), ("1", None, 2), ("2", None, 3), ("2", "Roe, Bo", 4), (None, "Poe, Cy", 5)]
    listed = spark.createDataFrame(rows, "Job_No string, MSP_Agent string, src_row bigint")
    assert {r.job_key: r.agent for r in L.unassigned_job_agents(listed).collect()} == {"1": None, "2": "Roe, Bo"}


def test_a_stream_without_conflicts_has_no_rows(spark, tmp_path):
    source, state, out = (str(tmp_path / name) for name in ("source", "state", "out"))
    line = {"OrderURN": "5", "ImmigrationAD": "Y", "src_row": 1}
    spark.createDataFrame([tuple(line.get(name) for name in LINE_SCHEMA.names)], LINE_SCHEMA).write.parquet(source)
    track_conflicts(spark, source, state, out)
    assert current_conflicts(spark, out).count() == 0


def test_diagnostics_count_every_usable_calendar_row(spark, own_data):
    def revenue_date_rows() -> int:
        counts = diagnostics.strategic_match_diagnostics(spark, own_data)
        return counts.where("partner = 'Northfield' and step = 'revenue_date'").first().lookup_rows

    before = revenue_date_rows()
    # Made-up copies of the calendar's rows: their periods are listed already, but each row can be used.
    replace_table(
        spark, own_data, "revenue_calendar", lambda rows: rows.unionByName(rows.withColumn("src_row", F.col("src_row") + 10**6))
    )
    assert revenue_date_rows() == 2 * before
