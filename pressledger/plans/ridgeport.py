"""Ridgeport order report: ad lines rolled up to one row per order, tagged with
strategic and welcome-back flags, a section category and a revenue date.

Ridgeport's numbers are strictly typed: the job validates them in one pass
and fails, naming the column, before anything is produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.functions import sqltext as Q
from pressledger.functions.numbers import AMOUNT_TYPE
from pressledger.operators import lookups as L
from pressledger.operators import tagging as T
from pressledger.operators.rollup import COUNT_COLUMN, rollup_first_sum_count
from pressledger.plans.inputs import Inputs
from pressledger.sinks.layout import project_layout
from pressledger.sources.typing import order_lines_strict_typed

PARTNER = L.RIDGEPORT
TOTAL = "Sum of 'Net'"
ORDER_COPY = "Order # +"
FLAG = "Verified Strategic"
WELCOME = "WB 3-6"
CATEGORY = "MSP"
REVENUE_DATE = "Revenue Date"

# Published column order; names not produced by the job are skipped.
REPORT_LAYOUT = (
    "Order_No",
    TOTAL,
    "Booking_Person",
    "Commission Rep",
    "Pat",
    "Publication_Date",
    "Media",
    "Section",
    CATEGORY,
    "Customer",
    "Ad_No",
    ORDER_COPY,
    "Gross",
    "Extra",
    "Discount",
    "Agency_Comm",
    "Net",
    "Pct_Disc",
    COUNT_COLUMN,
    REVENUE_DATE,
    WELCOME,
    "WB 7-12",
    "WB 12+",
    FLAG,
)


def order_revenue_rollup(inputs: Inputs, *, validate: bool = True) -> DataFrame:
    """One row per order: first non-null line values, exact net total, line count.

    ``Net`` is summed (null counts 0) into ``Sum of 'Net'`` and dropped;
    ``Order # +`` repeats the order number; orders netting to exactly zero
    are dropped.
    """
    typed = order_lines_strict_typed(inputs["order_lines"], validate=validate)
    lines = typed.withColumn(TOTAL, F.coalesce(F.col("Net").cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))).drop(
        "Net"
    )
    rolled = rollup_first_sum_count(lines, group_column="Order_No", value_column=TOTAL)
    return rolled.withColumn(ORDER_COPY, F.col("Order_No")).where(F.col(f"`{TOTAL}`") != F.lit(0).cast(AMOUNT_TYPE))


AUDIT_COLUMNS = ("_account_flag", "_matched_by", "_end_date", "_order_listed", "_welcome_listed")


def order_tags_audit(inputs: Inputs, *, validate: bool = True) -> DataFrame:
    """Orders with strategic, welcome-back and section-category tags, and how each list matched."""
    orders = T.tag_strategic_accounts(
        order_revenue_rollup(inputs, validate=validate),
        L.strategic_account_keys(L.partner_strategic_accounts(inputs["strategic_accounts"], PARTNER)),
        key_pairs=[("Customer", "name")],
        date_column="Publication_Date",
        output_column=FLAG,
        keep_match=True,
        small=inputs.small("strategic_accounts"),
    ).withColumn("_account_flag", F.col(f"`{FLAG}`"))
    orders = T.enforce_strategic_orders(
        orders,
        L.strategic_order_keys(inputs["strategic_orders"], PARTNER),
        order_column="Order_No",
        flag_column=FLAG,
        keep_match=True,
        small=inputs.small("strategic_orders"),
    )
    orders = T.tag_welcome_back(
        orders,
        L.welcome_back_end_dates(inputs["welcome_back_orders"], PARTNER),
        order_column="Order_No",
        date_column="Publication_Date",
        output_column=WELCOME,
        keep_match=True,
        small=inputs.small("welcome_back_orders"),
    )
    return T.classify_section(
        orders,
        L.section_category_map(inputs["section_classes"]),
        section_column="Section",
        output_column=CATEGORY,
        small=inputs.small("section_classes"),
    )


def order_section_category(inputs: Inputs, *, validate: bool = True) -> DataFrame:
    """Orders with strategic, welcome-back and section-category tags (before the revenue date)."""
    return order_tags_audit(inputs, validate=validate).drop(*AUDIT_COLUMNS)


def order_report_unprojected(inputs: Inputs, *, validate: bool = True) -> DataFrame:
    """All report columns plus the audit columns of its steps, before the published layout is applied."""
    return T.stamp_month_start(order_tags_audit(inputs, validate=validate), inputs.as_of, output_column=REVENUE_DATE)


def check_lookups(inputs: Inputs) -> None:
    """Prove the dated lists usable, in one small Spark job."""
    L.require_rows_together(
        [
            (L.partner_strategic_accounts(inputs["strategic_accounts"], PARTNER, check=False),
             f"strategic account list for {PARTNER}"),
            (L.welcome_back_usable(inputs["welcome_back_orders"], PARTNER), f"welcome-back list for {PARTNER}"),
        ]
    )


def order_report(inputs: Inputs, *, validate: bool = True) -> DataFrame:
    """The published Ridgeport report, in its fixed column order."""
    check_lookups(inputs)
    return project_layout(order_report_unprojected(inputs, validate=validate), REPORT_LAYOUT)


# ---------------------------------------------------------------- jobs over a data folder


def ridgeport_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridgeport report: one row per order with non-zero net total."""
    return order_report(Inputs(spark, data_dir))


def ridgeport_order_section_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridgeport orders with tags and section category."""
    return order_section_category(Inputs(spark, data_dir))


def ridgeport_order_lines_strict_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridgeport ad lines with strict declared types (fails on an unreadable value)."""
    return order_lines_strict_typed(Inputs(spark, data_dir)["order_lines"])



# ---------------------------------------------------------------- reference SQL (DuckDB)

_CARRIED = (
    "Booking_Person", "Pat", "Publication_Date", "Media", "Section", "Customer", "Ad_No", "Gross", "Extra",
    "Discount", "Agency_Comm", "Pct_Disc", "src_row",
)

ORDER_STEPS_SQL = f"""
WITH typed AS (
  SELECT * REPLACE ({Q.date('Publication_Date')} AS Publication_Date),
         coalesce(CAST(Net AS DECIMAL(18,4)), 0::DECIMAL(18,4)) AS amount
  FROM order_lines),
orders AS (
  SELECT {", ".join(f'arg_min("{c}", src_row) AS "{c}"' for c in _CARRIED)}, Order_No,
         CAST(sum(amount) AS DECIMAL(18,4)) AS "Sum of 'Net'", count(*) AS "Count of matches"
  FROM typed GROUP BY Order_No HAVING sum(amount) <> 0),
names AS (
  SELECT {Q.key_fold_numeric('Complete_Name')} AS key, arg_min(end_date, src_row) AS end_date FROM (
    SELECT *, {Q.timestamp('Strategic_End_Date')} AS end_date FROM strategic_accounts
    WHERE {Q.contains_folded('Company', "'Ridgeport'")})
  WHERE end_date IS NOT NULL AND {Q.key_fold_numeric('Complete_Name')} IS NOT NULL GROUP BY 1),
listed AS (SELECT DISTINCT {Q.fold(Q.strip('Order_Number'))} AS key FROM strategic_orders
           WHERE {Q.contains_folded('Company', "'Ridgeport'")} AND Order_Number IS NOT NULL),
welcome AS (
  SELECT key, arg_min(end_date, src_row) AS end_date FROM (
    SELECT {Q.fold(Q.strip('Order_Number'))} AS key, {Q.timestamp('Welcome_Back_End_Date')} AS end_date, src_row
    FROM welcome_back_orders WHERE {Q.contains_folded('Company', "'Ridgeport'")})
  WHERE end_date IS NOT NULL AND key IS NOT NULL GROUP BY key),
categories AS (
  SELECT section_key, arg_min_null(Ad_Category, src_row) AS category FROM (
    SELECT {Q.key_fold('Class_Code_In_Client_Data')} AS section_key, Ad_Category, src_row FROM section_classes)
  WHERE section_key IS NOT NULL GROUP BY 1),
tagged AS (
  SELECT o.*, coalesce(c.category, 'Other') AS MSP, o.Order_No AS "Order # +",
         CASE WHEN CAST(o.Publication_Date AS TIMESTAMP) < w.end_date THEN 1 ELSE 0 END AS "WB 3-6",
         CASE WHEN l.key IS NOT NULL THEN 1
              WHEN CAST(o.Publication_Date AS TIMESTAMP) < n.end_date THEN 1 ELSE 0 END AS "Verified Strategic"
  FROM orders o
  LEFT JOIN names n ON {Q.key_fold_numeric('o.Customer')} = n.key
  LEFT JOIN listed l ON {Q.fold(Q.strip('CAST(o.Order_No AS VARCHAR)'))} = l.key
  LEFT JOIN welcome w ON {Q.fold(Q.strip('CAST(o.Order_No AS VARCHAR)'))} = w.key
  LEFT JOIN categories c ON {Q.key_fold('o.Section')} = c.section_key)
"""

ORDER_SECTION_CATEGORY_SQL = ORDER_STEPS_SQL + """
SELECT * FROM tagged
"""

RIDGEPORT_ORDER_REPORT_SQL = ORDER_STEPS_SQL + """
SELECT Order_No, "Sum of 'Net'", Booking_Person, Pat, Publication_Date, Media, Section, MSP, Customer, Ad_No,
       "Order # +", Gross, Extra, Discount, Agency_Comm, Pct_Disc, "Count of matches", '9/1/25' AS "Revenue Date",
       "WB 3-6", "Verified Strategic"
FROM tagged
"""

SECTION_REVENUE_BY_CATEGORY_SQL = ORDER_STEPS_SQL + """
SELECT MSP, CAST(date_trunc('month', Publication_Date) AS DATE) AS month, count(*) AS orders,
       CAST(sum("Sum of 'Net'") AS DECIMAL(18,4)) AS net,
       CAST(coalesce(sum("Sum of 'Net'") FILTER (WHERE "Verified Strategic" = 1), 0) AS DECIMAL(18,4)) AS strategic_net
FROM tagged GROUP BY 1, 2
"""
