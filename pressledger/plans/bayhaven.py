"""Bayhaven insert report: CSV insert lines kept at line grain, with
immigration-flag conflicts settled from the immigration list, a strategic
flag from the account and order lists, and operator credit moved to the
listed salesperson where the lists say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.functions import sqltext as Q
from pressledger.operators import lookups as L
from pressledger.operators import tagging as T
from pressledger.operators.conflicts import resolve_flag_conflicts
from pressledger.plans.inputs import Inputs
from pressledger.sinks.layout import project_layout
from pressledger.sources.csv import read_csv_extract
from pressledger.sources.tables import ORDER_COLUMN, apply_null_tokens

PARTNER = L.BAYHAVEN
FLAG = "Strategic_Flag"
OPERATOR = "OperatorName"

# Published column order; names not produced by the job are skipped. The
# line's file position is kept last so every report row traces to its line.
REPORT_LAYOUT = (
    "OrderURN", "CustomerURN", "Customer_Number", "Customer_Name", "Agency_URN", "Agency_Number",
    "Agency_Name", "TitleType1", "Title", "PageGroup", "Class", "Position", "Style", "Border",
    "FT_Campaign_ID", "Insert_Date", "Stop_Date", "Number_Dates", "Size", "HJ_Columns", "HJ_Depth",
    "HJ_Width", "HJ_Lines", "Insert_Net_Price", "Insert_Gross_Price", "Insert_Tax", "Insert_Tax_Rate",
    "Row_Net_Price", "Row_Gross_Price", "Reason_Code", "Reason_Description", "Ad_Color", "PONumber",
    "StyleType", "First_Date", "Last_Date", "Edzone", "Invoice_Text", "Physical_Inserts",
    "Number_Of_Pages", "Advertiser_Type", "Create_Time", "UpdateTime", "Booking_Notes", "PackageName",
    "Payment", "AdSource", "Scrutiny", "ImmigrationAD", "SummaryClass", "External_AD_ID", "OrderKeyer",
    "Team_Keyer", "OperatorName", "Scrutiny_Release_Operator", "Team_Name", "OrderTaker", "Sales_Rep",
    "SRWork_Responsibility", "HouseAD", "Insert_Text_Version", "Contract_ID", "Revenue_Date",
    "Strategic_Flag", ORDER_COLUMN,
)


def insert_lines_read(inputs: Inputs) -> DataFrame:
    """Insert lines as the CSV reader sees them: "no value" tokens become nulls."""
    return apply_null_tokens(inputs["insert_lines"])


def read_insert_extract(spark: SparkSession, path: str) -> DataFrame:
    """Insert lines straight from Bayhaven's CSV export, numbered by ``src_row`` in file order.

    Has the columns of ``insert_lines_read``, so the jobs of this module take either.
    """
    return read_csv_extract(spark, path)


def insert_flag_resolution(inputs: Inputs) -> DataFrame:
    """Insert lines with conflicting immigration flags settled from the list."""
    return resolve_flag_conflicts(
        insert_lines_read(inputs),
        L.immigration_order_flags(inputs["immigration_orders"]),
        small=inputs.small("immigration_orders"),
    )


# What tagging reads of a line.
TAGGING_COLUMNS = (ORDER_COLUMN, "OrderURN", "ImmigrationAD", "CustomerURN", "Customer_Name", "Insert_Date", OPERATOR)


def insert_line_tags(inputs: Inputs) -> DataFrame:
    """The tagging columns of every line with flags settled, ``Strategic_Flag`` and credit, and the operator
    before tagging (``_op_before``) and after the account step (``_op_accounts``)."""
    lines = resolve_flag_conflicts(
        insert_lines_read(inputs).select(*TAGGING_COLUMNS),
        L.immigration_order_flags(inputs["immigration_orders"]),
        small=inputs.small("immigration_orders"),
    ).withColumn("_op_before", F.col(OPERATOR))
    lines = T.tag_strategic_accounts(
        lines,
        L.strategic_account_keys(L.partner_strategic_accounts(inputs["strategic_accounts"], PARTNER)),
        key_pairs=[("CustomerURN", "account"), ("Customer_Name", "name")],
        date_column="Insert_Date",
        output_column=FLAG,
        rep_column=OPERATOR,
        keep_match=True,
        small=inputs.small("strategic_accounts"),
    ).withColumns({"_op_accounts": F.col(OPERATOR), "_account_flag": F.col(FLAG)})
    return T.enforce_strategic_orders(
        lines,
        L.strategic_order_keys(inputs["strategic_orders"], PARTNER),
        order_column="OrderURN",
        flag_column=FLAG,
        rep_column=OPERATOR,
        keep_match=True,
        small=inputs.small("strategic_orders"),
    )


AUDIT_COLUMNS = ("_account_flag", "_matched_by", "_order_listed")


def insert_report_unprojected(inputs: Inputs) -> DataFrame:
    """Insert lines with ``Strategic_Flag``, re-credited ``OperatorName`` and how each list matched.

    The lists are joined to narrow rows; the wide lines are shuffled once, to
    take up their tags. Lines that share a ``src_row`` are copies, with equal tags.
    """
    lines = insert_lines_read(inputs)
    tags = insert_line_tags(inputs).select(ORDER_COLUMN, "ImmigrationAD", OPERATOR, FLAG, *AUDIT_COLUMNS).dropDuplicates([ORDER_COLUMN])
    return lines.drop("ImmigrationAD", OPERATOR).join(tags, ORDER_COLUMN).select(*lines.columns, FLAG, *AUDIT_COLUMNS)


def insert_strategic_flags(inputs: Inputs) -> DataFrame:
    """Insert lines with ``Strategic_Flag`` and re-credited ``OperatorName``."""
    return insert_report_unprojected(inputs).drop(*AUDIT_COLUMNS)


def insert_report(inputs: Inputs) -> DataFrame:
    """The published Bayhaven report, in its fixed column order."""
    return project_layout(insert_strategic_flags(inputs), REPORT_LAYOUT)


# ---------------------------------------------------------------- jobs over a data folder


def bayhaven_insert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayhaven report: one row per insert line."""
    return insert_report(Inputs(spark, data_dir))


def bayhaven_insert_lines_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayhaven insert lines with CSV null tokens applied."""
    return insert_lines_read(Inputs(spark, data_dir))


def bayhaven_insert_flag_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayhaven insert lines after settling immigration-flag conflicts."""
    return insert_flag_resolution(Inputs(spark, data_dir))


def bayhaven_insert_strategic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayhaven insert lines with strategic flag and operator credit."""
    return insert_strategic_flags(Inputs(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NULL_TOKENS_SQL = Q.csv_null("COLUMNS(* EXCLUDE (src_row))")

INSERT_STEPS_SQL = f"""
WITH read AS (SELECT {_NULL_TOKENS_SQL}, src_row FROM insert_lines),
keyed AS (
  SELECT *, nullif({Q.canonical_order_id('OrderURN')}, '') AS order_key,
         CASE WHEN upper({Q.strip('ImmigrationAD')}) IN ('', 'NAN') THEN NULL ELSE upper({Q.strip('ImmigrationAD')}) END AS flag
  FROM read),
conflicts AS (SELECT order_key FROM keyed WHERE order_key IS NOT NULL GROUP BY 1 HAVING count(DISTINCT flag) >= 2),
listed_flags AS (
  SELECT order_key, arg_min(f, src_row) AS f FROM (
    SELECT nullif({Q.canonical_order_id('Order_Number')}, '') AS order_key,
           CASE WHEN lower({Q.strip('Immigration_Order')}) IN ('true', '1') THEN 'Y' ELSE 'N' END AS f, src_row
    FROM immigration_orders) WHERE order_key IS NOT NULL GROUP BY 1),
fixed AS (
  SELECT k.* REPLACE (coalesce(lf.f, k.ImmigrationAD) AS ImmigrationAD)
  FROM keyed k LEFT JOIN (SELECT c.order_key, lf.f FROM conflicts c JOIN listed_flags lf USING (order_key)) lf
    ON k.order_key = lf.order_key),
usable AS (
  SELECT *, {Q.timestamp('Strategic_End_Date')} AS end_date FROM strategic_accounts
  WHERE {Q.contains_folded('Company', "'Bayhaven'")} AND {Q.timestamp('Strategic_End_Date')} IS NOT NULL),
acct AS (SELECT {Q.key_fold_numeric('Account_Number')} AS key, arg_min(end_date, src_row) AS end_date,
                arg_max_null(Salesperson, src_row) AS sp FROM usable WHERE {Q.key_fold_numeric('Account_Number')} IS NOT NULL GROUP BY 1),
nm AS (SELECT {Q.key_fold_numeric('Complete_Name')} AS key, arg_min(end_date, src_row) AS end_date,
              arg_max_null(Salesperson, src_row) AS sp FROM usable WHERE {Q.key_fold_numeric('Complete_Name')} IS NOT NULL GROUP BY 1),
listed AS (
  SELECT {Q.fold(Q.strip('Order_Number'))} AS key, arg_max_null(Salesperson, src_row) AS sp FROM strategic_orders
  WHERE {Q.contains_folded('Company', "'Bayhaven'")} AND Order_Number IS NOT NULL GROUP BY 1),
accounts AS (
  SELECT f.*,
         CASE WHEN {Q.timestamp('f.Insert_Date')} < coalesce(a.end_date, n.end_date) THEN 1 ELSE 0 END AS flag0,
         a.sp AS asp, n.sp AS nsp
  FROM fixed f
  LEFT JOIN acct a ON {Q.key_fold_numeric('f.CustomerURN')} = a.key
  LEFT JOIN nm n ON {Q.key_fold_numeric('f.Customer_Name')} = n.key),
credited AS (
  SELECT a.*, CASE WHEN flag0 = 1 THEN coalesce(asp, nsp, OperatorName) ELSE OperatorName END AS op1,
         l.key IS NOT NULL AS hit, l.sp AS osp
  FROM accounts a LEFT JOIN listed l ON {Q.fold(Q.strip('a.OrderURN'))} = l.key)
"""

BAYHAVEN_INSERT_REPORT_SQL = INSERT_STEPS_SQL + """
SELECT * EXCLUDE (lineitem_id, Original_Sold_Amount, order_key, flag, flag0, asp, nsp, op1, hit, osp, src_row)
       REPLACE (CASE WHEN hit AND flag0 <> 1 AND osp IS NOT NULL THEN osp ELSE op1 END AS OperatorName),
       CASE WHEN hit THEN 1 ELSE flag0 END AS Strategic_Flag, src_row
FROM credited
"""

INSERT_LINES_READ_SQL = INSERT_STEPS_SQL + """
SELECT * FROM read
"""

INSERT_FLAG_RESOLUTION_SQL = INSERT_STEPS_SQL + """
SELECT * EXCLUDE (order_key, flag) FROM fixed
"""

INSERT_STRATEGIC_FLAGS_SQL = INSERT_STEPS_SQL + """
SELECT * EXCLUDE (order_key, flag, flag0, asp, nsp, op1, hit, osp)
       REPLACE (CASE WHEN hit AND flag0 <> 1 AND osp IS NOT NULL THEN osp ELSE op1 END AS OperatorName),
       CASE WHEN hit THEN 1 ELSE flag0 END AS Strategic_Flag
FROM credited
"""

OPERATOR_CREDIT_CHANGES_SQL = INSERT_STEPS_SQL + """
, final AS (
  SELECT src_row, OperatorName AS before, op1,
         CASE WHEN hit AND flag0 <> 1 AND osp IS NOT NULL THEN osp ELSE op1 END AS after FROM credited)
SELECT src_row, before, after, CASE WHEN after IS DISTINCT FROM op1 THEN 'order' ELSE 'account' END AS source
FROM final WHERE before IS DISTINCT FROM after
"""

UNRESOLVED_IMMIGRATION_CONFLICTS_SQL = INSERT_STEPS_SQL + f"""
, rekeyed AS (
  SELECT src_row, order_key, OrderURN, ImmigrationAD,
         CASE WHEN upper({Q.strip('ImmigrationAD')}) IN ('', 'NAN') THEN NULL ELSE upper({Q.strip('ImmigrationAD')}) END AS f2
  FROM fixed),
still AS (SELECT order_key FROM rekeyed WHERE order_key IS NOT NULL GROUP BY 1 HAVING count(DISTINCT f2) >= 2)
SELECT src_row, order_key, OrderURN, ImmigrationAD FROM rekeyed WHERE order_key IN (SELECT order_key FROM still)
"""
