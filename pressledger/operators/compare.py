"""Comparing two large tables that mostly agree.

Both are first reduced to one small digest per key range: how many rows it has,
and sums of their hashes, which don't depend on the order of rows. Only ranges
whose digests differ are then joined row by row. Equal tables are compared
without sending any row through a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key ranges; their digests are collected.
RANGES = 4096


def _key_range(keys: Sequence[str], ranges: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(ranges))


def _digests(df: DataFrame, columns: Sequence[str], keys: Sequence[str], ranges: int) -> set[tuple]:
    """(range, rows, two sums of row hashes) of every range that holds rows."""
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    # nulls change no hash, so which cells are null is hashed too
    nulls = F.array(*[F.col(f"`{c}`").isNull() for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), row, nulls).cast("decimal(38,0)")) for seed in range(2)]
    return set(map(tuple, df.groupBy(_key_range(keys, ranges)).agg(F.count(F.lit(1)), *sums).collect()))


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], *, ranges: int = RANGES) -> DataFrame:
    """Keys whose rows differ: the keys, ``change`` (added, dropped or changed) and the changed ``columns``.

    Keys are unique in each table; a null key equals a null key. Columns that only
    one table has aren't compared.
    """
    columns = [c for c in before.columns if c in after.columns]
    differing = sorted({part for part, *_ in _digests(before, columns, keys, ranges) ^ _digests(after, columns, keys, ranges)})
    suspect = _key_range(keys, ranges).isin(differing) if differing else F.lit(False)

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(suspect).select(F.struct(*[F.col(f"`{k}`") for k in keys]).alias("key"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias(name))

    old, new = side(before, "old").alias("a"), side(after, "new").alias("b")
    joined = old.join(new, F.col("a.key").eqNullSafe(F.col("b.key")), "full")
    others = [c for c in columns if c not in keys]
    changed = F.filter(
        F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in others]), lambda c: c.isNotNull()
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").when(F.size(changed) > 0, "changed")
    found = joined.select(F.coalesce("a.key", "b.key").alias("key"), change.alias("change"), F.when(change == "changed", changed).alias("columns"))
    return found.where(F.col("change").isNotNull()).select("key.*", "change", "columns")
