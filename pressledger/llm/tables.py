"""Reading the corpus tables, cutting lineage, and numbering rows in order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.session import checkpoint_dir

# One document in this many is held out of every training sample.
HOLD_OUT_ONE_IN = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored corpus table (``documents``, ``pages``, ``benchmark``, ``labels``)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scratch_path(spark: SparkSession, what: str) -> str:
    """A new folder name below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{what}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, what: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    The copy survives lost executors, is computed once however often it is
    read, and keeps column pruning, which a checkpoint does not. ``options``
    are those of the Parquet writer.
    """
    path = scratch_path(frame.sparkSession, what)
    frame.write.options(**options or {}).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT_ONE_IN == 0


def hash_fraction(*columns: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) per row."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def numbered(frame: DataFrame, order: list[str], what: str, name: str = "position") -> DataFrame:
    """Number all rows 0, 1, 2, ... in the given order without one sorting task.

    Rows are dealt into ranges, sorted within each, and stored, so that a
    row's range and place in it are fixed. Only one count per range is then
    summed up; ``frame`` should be narrow.
    """
    place = F.monotonically_increasing_id()
    ranged = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    fixed = stored(ranged.withColumn("_range", F.shiftright(place, 33)).withColumn("_place", place.bitwiseAND((1 << 33) - 1)), what)
    before, offsets = 0, []
    for part, rows in sorted(map(tuple, fixed.groupBy("_range").count().collect())):
        offsets.append((part, before))
        before += rows
    starts = frame.sparkSession.createDataFrame(offsets, "_range bigint, _before bigint")
    return fixed.join(F.broadcast(starts), "_range").withColumn(name, F.col("_before") + F.col("_place")).drop("_range", "_place", "_before")
