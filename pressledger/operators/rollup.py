"""Rolling line items up to one row per job or order.

A roll-up sums one amount, counts lines and carries, for every other column,
the first non-null value in source order. One output row can therefore mix
values from different lines, exactly as the partner reports expect.
Everything is one ``groupBy().agg()``: sums, counts and ``min_by`` all
aggregate partially on the map side, so a standing job that holds a large
share of all lines does not concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressledger.functions.numbers import AMOUNT_TYPE
from pressledger.operators.ordering import first_non_null
from pressledger.sources.tables import ORDER_COLUMN, require_columns

COUNT_COLUMN = "Count of matches"


def rollup_first_sum_count(
    df: DataFrame,
    *,
    group_column: str,
    value_column: str,
    count_column: str = COUNT_COLUMN,
    order: Column | None = None,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Per key: first non-null of each carried column, sum of ``value_column``, row count.

    Null keys are dropped; an all-null sum is 0. Output columns: carried
    columns (input order), the key, the sum, the count.
    """
    require_columns(df, [group_column, value_column], "roll-up input")
    order = F.col(ORDER_COLUMN) if order is None else order
    if carry is None:
        carry = [c for c in df.columns if c not in (group_column, value_column)]
    value = F.col(f"`{value_column}`")
    zero = F.lit(0).cast(AMOUNT_TYPE) if value_column else F.lit(0)
    agg = df.where(F.col(f"`{group_column}`").isNotNull()).groupBy(F.col(f"`{group_column}`")).agg(
        *[first_non_null(c, order).alias(c) for c in carry],
        F.coalesce(F.sum(value), zero).cast(AMOUNT_TYPE).alias(value_column),
        F.count(F.lit(1)).alias(count_column),
    )
    return agg.select(
        *[F.col(f"`{c}`") for c in carry],
        F.col(f"`{group_column}`"),
        F.col(f"`{value_column}`"),
        F.col(f"`{count_column}`"),
    )
