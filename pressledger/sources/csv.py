"""Reading headed CSV extracts in parallel, with cells that hold line breaks.

A line break ends a record only outside quotes, so a task that starts in the
middle of a file can't tell by itself whether its first line starts a record.
But a quote is the only thing that opens or closes a cell, and a quote inside a
cell is doubled. So whether a line lies inside a cell follows from the number of
quotes before it: each piece of a file counts its own, and a running sum over the
pieces gives every piece its state, and the number of its first record, before
the records are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.operators.joins import MAX_BROADCAST_ROWS, maybe_broadcast
from pressledger.sources.tables import ORDER_COLUMN, apply_null_tokens

OPTIONS = {"multiLine": True, "escape": '"', "emptyValue": ""}

PIECE = ["file", "piece"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines below a path with the piece of a file that each was read from, in the order of the file."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )


def _records(lines: Iterator[str], inside: bool) -> Iterator[tuple[str, bool, bool]]:
    """Put lines together to records: (text, starts here, ends here). Empty lines aren't records."""
    held, starts = [], not inside
    for line in lines:
        held.append(line)
        inside ^= line.count('"') % 2 == 1
        if not inside:
            text = "\n".join(held).removesuffix("\r")
            if text or not starts:
                yield text, starts, True
            held, starts = [], True
    if held:
        yield "\n".join(held), starts, False


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows of a task grouped by piece, without holding a piece in memory."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[:2])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per piece: whether its quotes are odd in number, and how many records start in it, outside or inside a cell."""
    for (file, piece), rows in _pieces(batches):
        odd, starts = False, [0, 0]
        for *_, line in rows:
            # an empty line outside a cell isn't a record
            starts[odd] += bool(line.removesuffix("\r"))
            odd ^= line.count('"') % 2 == 1
        yield pa.RecordBatch.from_pylist([{"file": file, "piece": piece, "odd": odd, "outside": starts[0], "inside": starts[1]}])


def _assemble(batches: Iterator[pa.RecordBatch], rows_at_once: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Records of each piece: ``row``, ``piece``, ``text``, and whether the record is ``whole``."""
    out = []

    def flush() -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.bool_()))]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, ["row", "piece", "text", "whole"])

    for (_, piece), rows in _pieces(batches):
        first = next(rows)
        *_, inside, number, following = first
        lines = (values[2] for part in ([first], rows) for values in part)
        header = piece == 0
        for text, starts, ends in _records(lines, inside):
            if starts and not header:
                number, following = following, following + 1
            header = False
            out.append((number, piece, text, starts and ends))
            if len(out) >= rows_at_once:
                yield flush()
    if out:
        yield flush()


def _piece_states(lines: DataFrame) -> tuple[list[tuple], bool]:
    """How each piece begins: inside a cell or not, and the numbers of the record before it and of its first own.

    Records are numbered from 0 over all files by name; headers have numbers below
    0. Also tells whether any record runs over several pieces. One row per piece is
    collected.
    """
    counts = lines.select("file", "piece", "value").mapInArrow(_count, "file string, piece bigint, odd boolean, outside bigint, inside bigint")
    states, following, torn = [], 0, False
    for header, (_, pieces) in enumerate(groupby(sorted(map(tuple, counts.collect())), key=lambda piece: piece[0]), 1):
        inside, number = False, -header
        for file, piece, odd, outside, within in pieces:
            states.append((file, piece, inside, number, following))
            started = (within if inside else outside) - (piece == 0)
            following += started
            number = following - 1 if started else number
            torn |= inside
            inside ^= odd
    return states, torn


def read_csv_rows(spark: SparkSession, path: str, *, row_column: str = ORDER_COLUMN) -> DataFrame:
    """Read headed CSV files as text, with ``row_column`` numbering their rows from 0 in file order.

    Files are ordered by name and have the columns of the first. Cells may hold
    line breaks, quotes (doubled) and separators if they are quoted; a quote in an
    unquoted cell isn't allowed. Large files are read by many tasks.
    """
    columns = spark.read.options(header=True, **OPTIONS).csv(path).columns
    lines = _lines(spark, path)
    states, torn = _piece_states(lines)
    small = len(states) <= MAX_BROADCAST_ROWS
    known = maybe_broadcast(spark.createDataFrame(states, "file string, piece bigint, inside boolean, number bigint, following bigint"), small)
    placed = lines.join(known, PIECE)
    if not small:
        placed = placed.sortWithinPartitions(*PIECE, "line")
    records = placed.select(*PIECE, "value", "inside", "number", "following").mapInArrow(_assemble, "row bigint, piece bigint, text string, whole boolean")
    texts = records.where("whole").select("row", "text")
    if torn:
        # at most two parts of records per piece are put together here
        parts = F.array_sort(F.collect_list(F.struct("piece", "text")))
        text = F.array_join(F.transform(parts, lambda part: part["text"]), "\n").alias("text")
        texts = texts.unionByName(records.where("not whole").groupBy("row").agg(text))
    schema = ", ".join("`" + name.replace("`", "``") + "` string" for name in columns)
    cells = F.from_csv("text", schema, {key: str(value) for key, value in OPTIONS.items()})
    return texts.where("row >= 0").select(cells.alias("cells"), "row").select("cells.*", F.col("row").alias(row_column))


def read_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export as ``read_csv_rows`` does, with null tokens applied."""
    return apply_null_tokens(read_csv_rows(spark, path))
