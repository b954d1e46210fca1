"""Published report layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_layout(df: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Keep the layout's columns in layout order; absent ones are skipped, others dropped.

    Names are matched exactly (case-sensitive) and quoted, so report headers
    with dots, quotes or ``%`` are safe.
    """
    present = set(df.columns)
    return df.select(*[F.col(f"`{name}`") for name in layout if name in present])
