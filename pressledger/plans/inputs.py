"""The stored tables a report job reads, with size checks for broadcasting."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pressledger.sources.tables import read_table

# The as-of date the published reports are reproducible against; jobs may pass another.
DEFAULT_AS_OF = _dt.date(2025, 9, 17)

# Largest stored lookup, in bytes of its files, that is sent to every executor.
MAX_BROADCAST_BYTES = 32 << 20


# Reps whose death notices go to the pool; jobs may pass other names (exact, case-sensitive).
POOL_SECTION_REPS = (
    "Rasmussen, İlkay",
    "Engström, Rafael",
    "Baptiste, Jun",
    "Szabó, Elif",
    "Dunmore, Viktor",
)


class Inputs:
    """Tables of one data folder, opened once per job, so that every job sees the files as they are."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: _dt.date = DEFAULT_AS_OF,
        pool_section_reps: Sequence[str] = POOL_SECTION_REPS,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.pool_section_reps = tuple(pool_section_reps)
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def replaced(self, name: str, table: DataFrame) -> Inputs:
        """The same tables with another one under ``name``, such as an earlier extract."""
        other = Inputs(self.spark, self.data_dir, self.as_of, self.pool_section_reps)
        other._tables = self._tables | {name: table}
        return other

    def small(self, name: str) -> bool:
        """True when the stored lookup's files are small enough to broadcast what is derived from them."""
        stats = self[name]._jdf.queryExecution().optimizedPlan().stats()
        return int(stats.sizeInBytes()) <= MAX_BROADCAST_BYTES
