"""CSV extracts read in many pieces against pandas, which reads each file whole."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from pressledger.sources.csv import read_csv_rows

# Made-up notes with everything that a quoted cell may hold.
NOTES = ["plain", "", 'said "hi"', "a\nb", "\n", '\n"\n"\n', "x,y", ",\n,", "é ß", "a\n\n\nb", '"', "  padded  ", "line\n" * 60]


@pytest.fixture
def small_pieces(spark):
    """Lets Spark read files in pieces of a few hundred bytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_pieces_give_the_same_rows_as_whole_files(spark, small_pieces, tmp_path, ending):
    rng = random.Random(4)
    expected = []
    for name in ("a", "b", "c"):
        rows = [[str(rng.randint(0, 999)), rng.choice(NOTES), rng.choice(NOTES)] for _ in range(150)]
        pd.DataFrame(rows, columns=["id", "first `note`", "last"]).to_csv(tmp_path / f"{name}.csv", index=False, lineterminator=ending)
        expected += rows
    (tmp_path / "d.csv").write_text(f"id,first `note`,last{ending}")
    found = read_csv_rows(spark, str(tmp_path))
    assert found.columns == ["id", "first `note`", "last", "src_row"]
    assert found.rdd.getNumPartitions() > 20
    rows = sorted(found.collect(), key=lambda row: row.src_row)
    assert [row.src_row for row in rows] == list(range(450))
    assert [[cell or "" for cell in row[:3]] for row in rows] == expected


def test_empty_lines_and_short_rows(spark, small_pieces, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n\n1,2\n\n\n3\n"4\n\n",5\n6,7,8')
    rows = sorted(map(tuple, read_csv_rows(spark, str(tmp_path)).collect()), key=lambda row: row[2])
    assert rows == [("1", "2", 0), ("3", None, 1), ("4\n\n", "5", 2), ("6", "7", 3)]
