"""Join helpers for tagging facts from lookup lists.

Lookup lists grow with the facts, so none is broadcast blindly: a side is
broadcast only when the size of its stored files, or a bound known at planning,
allows it. Beyond that the join stays a shuffle join, which adaptive execution
may still convert, and splits skewed partitions of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows, one narrow row per key, that a planned bound may allow to be sent to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast only for a side proven small."""
    return F.broadcast(df) if small else df
