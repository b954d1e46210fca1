"""Jobs that resolve the shared lookup lists per partner, for review before
they tag a report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressledger.functions import sqltext as Q
from pressledger.operators import lookups as L
from pressledger.plans.inputs import Inputs


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def partner_strategic_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable strategic account rows for each report partner (fails if a partner has none)."""
    accounts = Inputs(spark, data_dir)["strategic_accounts"]
    return _union([L.partner_strategic_accounts(accounts, p) for p in L.REPORT_PARTNERS])


def strategic_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """End date and salesperson per partner, key kind and normalised key."""
    accounts = Inputs(spark, data_dir)["strategic_accounts"]
    usable = _union([L.partner_strategic_accounts(accounts, p, check=False) for p in L.REPORT_PARTNERS])
    return L.strategic_account_keys(usable)


def strategic_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salesperson to credit per partner and listed order key."""
    orders = Inputs(spark, data_dir)["strategic_orders"]
    return _union([L.strategic_order_keys(orders, p) for p in L.REPORT_PARTNERS])


def welcome_back_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """End date per partner and welcome-back order key."""
    welcome = Inputs(spark, data_dir)["welcome_back_orders"]
    return _union([L.welcome_back_end_dates(welcome, p, check=False) for p in L.REPORT_PARTNERS])


def partner_agent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised agent names counting as MSP, per partner."""
    roster = Inputs(spark, data_dir)["agent_roster"]
    return _union([L.partner_agent_keys(roster, p) for p in L.REPORT_PARTNERS])


def section_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category per normalised section key."""
    return L.section_category_map(Inputs(spark, data_dir)["section_classes"])


def period_revenue_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue date text per partner and billing period."""
    inputs = Inputs(spark, data_dir)
    calendar = inputs["revenue_calendar"]
    return _union([L.period_revenue_dates(calendar, p, inputs.as_of) for p in L.REPORT_PARTNERS])


def duplicate_agent_names(spark: SparkSession, data_dir: str, partner: str = L.NORTHFIELD) -> DataFrame:
    """Agent names (exactly as stored, missing ones aside) listed more than once for a partner, most frequent first."""
    roster = Inputs(spark, data_dir)["agent_roster"]
    counts = (
        L.for_partner(roster, "Systems", partner)
        .where(F.col("Agent_Names").isNotNull())
        .groupBy("Agent_Names")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    # Bounded by the roster's distinct names: a single ordered window is fine.
    order = Window.orderBy(F.col("occurrences").desc(), F.col("Agent_Names"))
    return counts.select(F.row_number().over(order).alias("rank"), "Agent_Names", "occurrences")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PARTNER_STRATEGIC_ACCOUNTS_SQL = f"""
WITH {Q.PARTNERS_CTE}
SELECT p.partner, a.src_row, a.Account_Number, a.Complete_Name, a.Salesperson,
       {Q.timestamp('a.Strategic_End_Date')} AS end_date
FROM strategic_accounts a JOIN partners p ON {Q.contains_folded('a.Company', 'p.partner')}
WHERE {Q.timestamp('a.Strategic_End_Date')} IS NOT NULL
"""

STRATEGIC_ACCOUNT_KEYS_SQL = f"""
WITH {Q.PARTNERS_CTE},
usable AS (
  SELECT p.partner, a.*, {Q.timestamp('a.Strategic_End_Date')} AS end_date
  FROM strategic_accounts a JOIN partners p ON {Q.contains_folded('a.Company', 'p.partner')}
  WHERE {Q.timestamp('a.Strategic_End_Date')} IS NOT NULL),
keyed AS (
  SELECT partner, 'account' AS key_kind, {Q.key_fold_numeric('Account_Number')} AS key, end_date, Salesperson, src_row FROM usable
  UNION ALL
  SELECT partner, 'name', {Q.key_fold_numeric('Complete_Name')}, end_date, Salesperson, src_row FROM usable)
SELECT partner, key_kind, key, arg_min(end_date, src_row) AS end_date, arg_max_null(Salesperson, src_row) AS salesperson
FROM keyed WHERE key IS NOT NULL GROUP BY partner, key_kind, key
"""

STRATEGIC_ORDER_KEYS_SQL = f"""
WITH {Q.PARTNERS_CTE}
SELECT p.partner, {Q.fold(Q.strip('o.Order_Number'))} AS order_key,
       arg_max_null(o.Salesperson, o.src_row) AS salesperson, count(*) AS rows
FROM strategic_orders o JOIN partners p ON {Q.contains_folded('o.Company', 'p.partner')}
WHERE o.Order_Number IS NOT NULL
GROUP BY 1, 2
"""

WELCOME_BACK_END_DATES_SQL = f"""
WITH {Q.PARTNERS_CTE},
usable AS (
  SELECT p.partner, {Q.fold(Q.strip('w.Order_Number'))} AS order_key,
         {Q.timestamp('w.Welcome_Back_End_Date')} AS end_date, w.src_row
  FROM welcome_back_orders w JOIN partners p ON {Q.contains_folded('w.Company', 'p.partner')})
SELECT partner, order_key, arg_min(end_date, src_row) AS end_date
FROM usable WHERE end_date IS NOT NULL AND order_key IS NOT NULL GROUP BY 1, 2
"""

PARTNER_AGENT_KEYS_SQL = f"""
WITH {Q.PARTNERS_CTE}
SELECT p.partner, {Q.fold(Q.strip('r.Agent_Names'))} AS agent_key, count(*) AS rows
FROM agent_roster r JOIN partners p ON {Q.contains_folded('r.Systems', 'p.partner')}
WHERE r.Agent_Names IS NOT NULL AND {Q.fold(Q.strip('r.Agent_Names'))} <> 'pool, pool'
GROUP BY 1, 2
"""

SECTION_CATEGORY_MAP_SQL = f"""
SELECT section_key, arg_min_null(Ad_Category, src_row) AS category
FROM (SELECT {Q.key_fold('Class_Code_In_Client_Data')} AS section_key, Ad_Category, src_row FROM section_classes)
WHERE section_key IS NOT NULL GROUP BY 1
"""

PERIOD_REVENUE_DATES_SQL = f"""
WITH dated AS (
  SELECT 'Northfield' AS partner, {Q.key_fold_numeric('Period_No')} AS period_key,
         {Q.timestamp('Northfield_Rev_Date')} AS d, src_row FROM revenue_calendar
  UNION ALL
  SELECT 'Ridgeport', {Q.key_fold_numeric('Period_No')}, {Q.timestamp('Ridgeport_Rev_Date')}, src_row FROM revenue_calendar
  UNION ALL
  SELECT 'Bayhaven', {Q.key_fold_numeric('Period_No')}, {Q.timestamp('Bayhaven_Rev_Date')}, src_row FROM revenue_calendar),
chosen AS (
  SELECT partner, period_key, CAST(arg_max(d, src_row) AS DATE) AS d
  FROM dated WHERE period_key IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2)
SELECT partner, period_key,
       strftime(make_date(2025, month(d), CASE WHEN month(d) = 2 AND day(d) = 29 THEN 28 ELSE day(d) END),
                '%-m/%-d/%y') AS revenue_date
FROM chosen
"""

DUPLICATE_AGENT_NAMES_SQL = f"""
WITH counted AS (
  SELECT Agent_Names, count(*) AS occurrences FROM agent_roster
  WHERE {Q.contains_folded('Systems', "'Northfield'")} AND Agent_Names IS NOT NULL GROUP BY Agent_Names HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, Agent_Names) AS INTEGER) AS rank,
       Agent_Names, occurrences
FROM counted
"""
