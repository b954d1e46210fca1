"""Immigration-flag conflicts on Bayhaven orders.

An order conflicts when its lines carry two or more distinct normalised
flags. Conflicts are settled from the immigration order list: every line of
a conflicting order, null flags included, takes the list's flag. Orders the
list does not cover keep their raw values and are reported.

The per-order aggregate is partial (a set of at most a few flag values per
order and mapper), so a large order does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressledger.functions.text import canonical_order_key, normalize_flag
from pressledger.operators.joins import maybe_broadcast
from pressledger.sources.tables import ORDER_COLUMN, require_columns

ORDER_ID = "OrderURN"
FLAG = "ImmigrationAD"


def keyed_flags(lines: DataFrame) -> DataFrame:
    """Lines with ``_order_key`` (canonical id, null when blank) and ``_flag`` (normalised)."""
    require_columns(lines, [ORDER_ID, FLAG, ORDER_COLUMN], "insert lines")
    return lines.withColumns(
        {"_order_key": canonical_order_key(ORDER_ID), "_flag": normalize_flag(FLAG)}
    )


def flag_conflicts(lines: DataFrame) -> DataFrame:
    """One row per conflicting order: ``order_key``, sorted ``flags``, ``lines``, ``first_row``."""
    keyed = keyed_flags(lines)
    return (
        keyed.where(F.col("_order_key").isNotNull())
        .groupBy(F.col("_order_key").alias("order_key"))
        .agg(
            F.array_sort(F.collect_set("_flag")).alias("flags"),
            F.count(F.lit(1)).alias("lines"),
            F.min(ORDER_COLUMN).alias("first_row"),
        )
        .where(F.size("flags") >= 2)
    )


def resolve_flag_conflicts(lines: DataFrame, list_flags: DataFrame, *, small: bool = True) -> DataFrame:
    """Overwrite the flag on every line of a conflicting order the list covers.

    ``list_flags`` is ``lookups.immigration_order_flags``. Other lines keep
    their raw value. Output has the input's columns.
    """
    keyed = keyed_flags(lines)
    conflicts = flag_conflicts(lines).select(F.col("order_key").alias("_ck"))
    fixes = conflicts.join(
        maybe_broadcast(list_flags, small), F.col("_ck") == F.col("order_key"), "inner"
    ).select("_ck", F.col("list_flag").alias("_fix"))
    return (
        keyed.join(fixes, F.col("_order_key") == F.col("_ck"), "left")
        .withColumn(FLAG, F.coalesce(F.col("_fix"), F.col(FLAG)))
        .select(*lines.columns)
    )


def unresolved_conflict_lines(lines: DataFrame, list_flags: DataFrame, *, small: bool = True) -> DataFrame:
    """Lines of conflicting orders that the list does not cover: src_row, order key, raw id and flag.

    A listed order gets one flag on every line, so only orders that are not listed still conflict.
    """
    still = flag_conflicts(lines).join(maybe_broadcast(list_flags, small), "order_key", "left_anti")
    return (
        keyed_flags(lines)
        .join(still.select(F.col("order_key").alias("_ck")), F.col("_order_key") == F.col("_ck"), "left_semi")
        .select(ORDER_COLUMN, F.col("_order_key").alias("order_key"), ORDER_ID, FLAG)
    )


def first_conflicting_orders(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` conflicting orders met first in file order, with the raw id of that first line."""
    conflicts = flag_conflicts(lines).orderBy("first_row").limit(n)
    firsts = lines.select(F.col(ORDER_COLUMN).alias("first_row"), ORDER_ID)
    # At most n rows: broadcast them against the lines.
    ranked = firsts.join(F.broadcast(conflicts), "first_row", "inner")
    return ranked.select(
        F.row_number().over(Window.orderBy("first_row")).alias("rank"),
        "order_key",
        ORDER_ID,
    )
