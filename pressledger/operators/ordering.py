"""First and last row per key, by source order.

``dropDuplicates`` keeps an arbitrary row; these keep the row with the
smallest or largest ordering value. Both are plain aggregates with partial
(map-side) aggregation, so a key holding a large share of the rows is reduced
on each mapper before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressledger.sources.tables import ORDER_COLUMN


def _pick(df: DataFrame, keys: Sequence[str], order: Column, pick) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    return df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(pick(row, order).alias("_row")).select(
        *[F.col(f"`{k}`") for k in keys], "_row.*"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str = ORDER_COLUMN
) -> DataFrame:
    """Keep, per key, the whole row with the smallest ordering value (nulls kept)."""
    order = F.col(order) if isinstance(order, str) else order
    return _pick(df, keys, order, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str = ORDER_COLUMN
) -> DataFrame:
    """Keep, per key, the whole row with the largest ordering value (nulls kept)."""
    order = F.col(order) if isinstance(order, str) else order
    return _pick(df, keys, order, F.max_by)


def first_non_null(c: Column | str, order: Column) -> Column:
    """The first non-null value of ``c`` in source order, for use inside ``agg``."""
    c = F.col(f"`{c}`") if isinstance(c, str) else c
    return F.min_by(c, F.when(c.isNotNull(), order))
