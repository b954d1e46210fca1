"""Delivering the partner reports as CSV files whose rows stand in the readers' order."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.plans import bayhaven as B
from pressledger.plans import northfield as N
from pressledger.plans import ridgeport as R
from pressledger.plans.inputs import Inputs
from pressledger.session import publish_root
from pressledger.sinks.publish import write_ordered_csv
from pressledger.sources.csv import read_csv_rows
from pressledger.sources.tables import ORDER_COLUMN

# Partner, report, and the column that both orders the report and names its rows.
DELIVERIES = (
    (N.PARTNER, N.job_report, "Job_Number"),
    (R.PARTNER, R.order_report, "Order_No"),
    (B.PARTNER, B.insert_report, ORDER_COLUMN),
)


def delivered_rows(spark: SparkSession, path: str, partner: str, record: str) -> DataFrame:
    """The rows of delivered files: ``partner``, ``position`` from 1, ``record_id``."""
    # The files may hold a column of the same name as the row number that reading adds.
    rows = read_csv_rows(spark, path, row_column="_position")
    return rows.select(
        F.lit(partner).alias("partner"), (F.col("_position") + 1).alias("position"), F.col(record).alias("record_id")
    )


def reports_in_delivery_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three reports as ordered files, and return the order found in the files."""
    inputs = Inputs(spark, data_dir)
    delivered = []
    for partner, report, record in DELIVERIES:
        path = os.path.join(publish_root(spark), "delivery", partner.lower())
        folder = write_ordered_csv(report(inputs), path, record)
        delivered.append(delivered_rows(spark, folder, partner, record))
    return reduce(DataFrame.unionByName, delivered)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPORTS_IN_DELIVERY_ORDER_SQL = f"""
SELECT 'Northfield' AS partner, row_number() OVER (ORDER BY Job_Number) AS position, Job_Number AS record_id
FROM ({N.NORTHFIELD_JOB_REPORT_SQL})
UNION ALL
SELECT 'Ridgeport', row_number() OVER (ORDER BY Order_No), CAST(Order_No AS VARCHAR) FROM ({R.RIDGEPORT_ORDER_REPORT_SQL})
UNION ALL
SELECT 'Bayhaven', row_number() OVER (ORDER BY src_row), CAST(src_row AS VARCHAR) FROM ({B.BAYHAVEN_INSERT_REPORT_SQL})
"""
