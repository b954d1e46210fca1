"""Lakecrest invoice report: the invoice extract retyped strictly, projected
to the published layout and written out. No roll-up and no tagging: the
report is the extract itself, so the plan is a scan, one validation pass
and a projection (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressledger.functions import sqltext as Q
from pressledger.sinks.layout import project_layout
from pressledger.sinks.publish import write_table
from pressledger.sources.tables import read_table
from pressledger.sources.typing import apply_strict_types

# Declared invoice extract types: strict numbers and lenient dates; the rest is text.
INVOICE_DECIMAL = ("Parent_Acct_No", "Child_Acct_No", "Fiscal_Period_No", "Fiscal_Week_No", "Revenue")
INVOICE_DATES = ("Entry_Date", "Issue_Date", "Invoice_Date")

# Published column order.
REPORT_LAYOUT = (
    "Parent_Acct",
    "Parent_Acct_No",
    "Child_Acct",
    "Child_Acct_No",
    "Business_Unit",
    "Job_No",
    "Order_No",
    "Issue_Date",
    "Invoice_Date",
    "Invoice_No",
    "Revenue",
    "Channel_Group",
    "Edition_Pub",
    "Fiscal_Week_No",
    "Section",
    "Ad_Vertical",
    "Classification",
    "Sales_Team_Name",
    "Fiscal_Period_No",
    "Entry_Date",
    "Sales_Rep",
    "Order_Taker",
)


def invoice_report(invoices: DataFrame) -> DataFrame:
    """Strictly typed invoice lines in the published layout (fails on an unreadable number)."""
    typed = apply_strict_types(invoices, whole=(), decimal=INVOICE_DECIMAL, dates=INVOICE_DATES)
    return project_layout(typed, REPORT_LAYOUT)


def lakecrest_invoice_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, project and publish the invoice report; return the published table."""
    return write_table(spark, invoice_report(read_table(spark, data_dir, "lakecrest_invoices")), "reports/lakecrest_invoice_report")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LAKECREST_INVOICE_REPORT_SQL = f"""
SELECT {", ".join(REPORT_LAYOUT)} FROM (
  SELECT * REPLACE ({", ".join(f"{Q.date(c)} AS {c}" for c in INVOICE_DATES)}) FROM lakecrest_invoices)
"""
