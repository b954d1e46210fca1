"""Publishing jobs: partitioned report tables and the restartable three-report batch."""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressledger.functions.numbers import AMOUNT_TYPE
from pressledger.operators import lookups as L
from pressledger.operators.compare import changed_rows
from pressledger.plans import bayhaven as B
from pressledger.plans import northfield as N
from pressledger.plans import ridgeport as R
from pressledger.plans.inputs import Inputs
from pressledger.session import checkpoint_dir, publish_root
from pressledger.sinks.publish import publish_partitions
from pressledger.sinks.versions import VersionedFolder
from pressledger.sources.tables import table_path

PARTITION_SCHEMA = T.StructType(
    [T.StructField("partner", T.StringType()), T.StructField("period", T.LongType())]
)


def publish_job_report(inputs: Inputs, path: str) -> DataFrame:
    """Publish the Northfield report partitioned by partner and period; summarise what was written.

    The report is materialised once in the checkpoint folder (cutting its
    lineage), written with dynamic partition overwrite, and summarised from
    the same materialised rows, so the summary is exactly what was written.
    """
    checkpoint_dir(inputs.spark)
    report = N.job_report(inputs).withColumns(
        {"partner": F.lit(N.PARTNER), "period": F.col("Period_No").cast("bigint")}
    ).checkpoint(eager=True)
    publish_partitions(report, path, ["partner", "period"])
    return report.groupBy("partner", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(N.TOTAL).cast(AMOUNT_TYPE).alias("revenue")
    )


def report_partition_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Northfield report into the partitioned report table; one row per written partition."""
    path = os.path.join(publish_root(spark), "reports", "northfield_job_report")
    return publish_job_report(Inputs(spark, data_dir), path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table published by ``publish_partitions`` with its partition columns typed."""
    return spark.read.option("basePath", path).parquet(path).withColumn("period", F.col("period").cast("bigint"))


# ---------------------------------------------------------------- report in versions


def publish_report_version(inputs: Inputs, path: str) -> int:
    """Publish the Northfield report as a new version below ``path``; return its number."""
    return VersionedFolder(inputs.spark, path).publish_table(N.job_report(inputs))


def report_versions(spark: SparkSession, path: str) -> DataFrame:
    """What readers find below ``path``: ``version``, ``rows``, ``revenue``, ``current``, one row per complete version."""
    reports = VersionedFolder(spark, path)
    numbers = reports.versions()
    found = [
        reports.read_table(number).agg(F.count(F.lit(1)).alias("rows"), F.sum(N.TOTAL).cast(AMOUNT_TYPE).alias("revenue"))
        .select(F.lit(number).alias("version"), "rows", "revenue", F.lit(number == max(numbers)).alias("current"))
        for number in numbers
    ]
    if not found:
        return spark.createDataFrame([], "version int, rows bigint, revenue decimal(18,4), current boolean")
    return reduce(DataFrame.unionByName, found)


def report_version_changes(spark: SparkSession, path: str, before: int, after: int) -> DataFrame:
    """Jobs that two versions of the report state differently: ``Job_Number``, ``change`` and the changed ``columns``."""
    reports = VersionedFolder(spark, path)
    return changed_rows(reports.read_table(before), reports.read_table(after), ["Job_Number"])


# ---------------------------------------------------------------- restartable batch

# Report builders of the batch, in run order.
BATCH_REPORTS = (
    (L.NORTHFIELD, "northfield_job_report", N.job_report),
    (L.RIDGEPORT, "ridgeport_order_report", R.order_report),
    (L.BAYHAVEN, "bayhaven_insert_report", B.insert_report),
)

BATCH_TABLES = (
    "market_job_lines", "order_lines", "insert_lines", "pub_markets", "agent_roster", "unassigned_jobs",
    "strategic_accounts", "strategic_orders", "welcome_back_orders", "immigration_orders",
    "revenue_calendar", "section_classes",
)


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identify a batch by its inputs: path, size and modification time of every input file.

    Listing uses the binary-file source without reading any file content.
    """
    paths = [table_path(data_dir, t) for t in BATCH_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    # sums of hashes don't depend on the order of the files, so none are gathered
    file = F.struct("path", "length", "modificationTime")
    sums = files.agg(*[F.sum(F.xxhash64(F.lit(seed), file).cast("decimal(38,0)")) for seed in range(2)]).first()
    return hashlib.sha256(repr(tuple(sums)).encode()).hexdigest()[:16]


def _committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was committed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def run_partner_batch(inputs: Inputs, root: str, run_id: str) -> DataFrame:
    """Publish each partner report once per run; return rows written per partner.

    The commit of a partner's table records that it is complete, so there is no
    moment at which it is written but not recorded. A restarted run skips
    complete partners and publishes the rest.
    """
    spark = inputs.spark
    written = []
    for partner, table, build in BATCH_REPORTS:
        target = os.path.join(root, "batch", run_id, "tables", table)
        if not _committed(spark, target):
            build(inputs).write.mode("overwrite").parquet(target)
        rows = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_written"))
        written.append(rows.select(F.lit(partner).alias("partner"), "rows_written"))
    return reduce(DataFrame.unionByName, written)


def all_partner_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three partner reports as one restartable batch; rows written per partner."""
    inputs = Inputs(spark, data_dir)
    return run_partner_batch(inputs, publish_root(spark), input_fingerprint(spark, data_dir))
