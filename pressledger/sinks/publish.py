"""Publishing tables: whole tables and ordered files in versions, and partition replacement.

Whole tables and files are published as new versions (see ``sinks.versions``), so
a run that fails leaves the previous one in place. Partitioned publishing
replaces only the partitions present in the written data (dynamic partition
overwrite); nothing is replaced before all of them are written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.session import publish_root
from pressledger.sinks.versions import VersionedFolder


def published_path(spark: SparkSession, name: str) -> str:
    return os.path.join(publish_root(spark), name)


def write_table(spark: SparkSession, df: DataFrame, name: str, *, fmt: str = "parquet") -> DataFrame:
    """Publish ``df`` as the new version of the table ``name``; return the table as written."""
    table = VersionedFolder(spark, published_path(spark, name))
    return table.read_table(table.publish_table(df, fmt), fmt)


def publish_partitions(
    df: DataFrame, path: str, partition_columns: list[str], *, fmt: str = "parquet"
) -> None:
    """Replace exactly the partitions ``df`` holds in the table at ``path``.

    Rows are gathered by the partition columns first, so that not every task
    writes a file per partition; large partitions are split over several tasks.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition_columns])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .format(fmt)
        .save(path)
    )


def write_ordered_csv(df: DataFrame, path: str, order_column: str, *, rows_per_file: int = 1_000_000) -> str:
    """Publish headed CSV files that, read in the order of their names, hold ``df`` sorted by a column.

    They become the new version below ``path``; returns their folder.
    """
    files = (
        df.orderBy(F.col(f"`{order_column}`"))
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file)
    )
    versions = VersionedFolder(df.sparkSession, path)
    return versions.folder(versions.publish(files.csv))
