"""Audits of the report jobs: what a step dropped, changed or could not match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.functions import sqltext as Q
from pressledger.functions.numbers import AMOUNT_TYPE, amount_or_zero, plain_amount
from pressledger.functions.text import canonical_order_id, fold, strip
from pressledger.operators import conflicts as C
from pressledger.operators import lookups as L
from pressledger.operators import tagging as T
from pressledger.plans import bayhaven as B
from pressledger.plans import northfield as N
from pressledger.plans.inputs import Inputs
from pressledger.sources.tables import ORDER_COLUMN
from pressledger.sources.typing import market_job_lines_typed


# ---------------------------------------------------------------- Northfield


def unlisted_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lost because a line's publication code has no market (or no code)."""
    inputs = Inputs(spark, data_dir)
    lines = inputs["market_job_lines"].withColumn("_pub_key", F.lower(strip("Pub")))
    listed = inputs["pub_markets"].select(F.lower(strip("Pub")).alias("_pub_key")).distinct()
    lost = lines.join(F.broadcast(listed) if inputs.small("pub_markets") else listed, "_pub_key", "left_anti")
    return lost.groupBy(F.col("_pub_key").alias("pub_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("Job_Number").alias("jobs"),
        F.sum(amount_or_zero("Revenue")).cast(AMOUNT_TYPE).alias("revenue"),
    )


def zero_total_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job keys the report drops because their exact total is zero."""
    inputs = Inputs(spark, data_dir)
    keyed = N.job_lines_keyed(inputs)
    return (
        keyed.groupBy("Job_Number")
        .agg(
            F.sum(N.TOTAL).alias("_total"),
            F.count(F.lit(1)).alias("line_count"),
            F.coalesce(F.sum(F.when(F.col(f"`{N.TOTAL}`") > 0, F.col(f"`{N.TOTAL}`"))), F.lit(0))
            .cast(AMOUNT_TYPE)
            .alias("gross_positive"),
        )
        .where(F.col("_total") == 0)
        .select("Job_Number", "line_count", "gross_positive")
    )


def exact_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating an earlier line in every stored column, with copy counts."""
    lines = Inputs(spark, data_dir)["market_job_lines"]
    cols = [c for c in lines.columns if c != ORDER_COLUMN]
    # Grouping compares nulls as equal, exactly as the contract for copies requires.
    return (
        lines.groupBy(*[F.col(f"`{c}`") for c in cols])
        .agg(F.min(ORDER_COLUMN).alias("first_row"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_row", "copies", "Job_Number", "Revenue")
    )


def late_billed_lines(spark: SparkSession, data_dir: str, min_days: int = 90) -> DataFrame:
    """Lines billed in a period starting more than ``min_days`` after their issue date."""
    typed = market_job_lines_typed(Inputs(spark, data_dir)["market_job_lines"])
    valid = (
        F.col("Year").isNotNull()
        & F.col("Period_No").between(1, 12)
        & F.col("First_Issue_Date").isNotNull()
    )
    start = F.make_date(F.col("Year").cast("int"), F.col("Period_No").cast("int"), F.lit(1))
    return (
        typed.where(valid)
        .select(ORDER_COLUMN, "Job_Number", "First_Issue_Date", start.alias("period_start"))
        .withColumn("days_late", F.datediff("period_start", "First_Issue_Date"))
        .where(F.col("days_late") > min_days)
    )


def unmatched_reference_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unassigned-job list rows whose job has no row in the rolled-up report."""
    inputs = Inputs(spark, data_dir)
    jobs = N.job_revenue_rollup(inputs).select(F.col(f"`{N.BARE_JOB}`").alias("_job")).where(F.col("_job").isNotNull()).distinct()
    reference = inputs["unassigned_jobs"].where(F.col("Job_No").isNotNull())
    return reference.join(jobs, strip("Job_No") == F.col("_job"), "left_anti").select(ORDER_COLUMN, "Job_No", "MSP_Agent")


def expired_strategic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs matching a strategic account whose chosen end date is not after the issue date."""
    inputs = Inputs(spark, data_dir)
    accounts = L.strategic_account_keys(L.partner_strategic_accounts(inputs["strategic_accounts"], N.PARTNER))
    tagged = T.tag_strategic_accounts(
        N.job_revenue_rollup(inputs),
        accounts,
        key_pairs=[("Child_Acct_No", "account"), ("Child_Acct_Name", "name")],
        date_column="First_Issue_Date",
        output_column="_flag",
        keep_match=True,
        small=inputs.small("strategic_accounts"),
    )
    expired = F.col("_matched_by").isNotNull() & (
        F.col("First_Issue_Date").isNull() | (F.col("First_Issue_Date").cast("timestamp_ntz") >= F.col("_end_date"))
    )
    return tagged.where(expired).select(
        "Job_Number", F.col("_matched_by").alias("matched_by"), F.col("_end_date").alias("end_date"), "First_Issue_Date"
    )


def legal_ad_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose strategic flag was cleared as legal ads, and whether the order list re-flagged them."""
    audit = N.job_strategic_audit(Inputs(spark, data_dir))
    cleared = (F.col("_account_flag") == 1) & F.coalesce(F.instr(fold("Ad_Type"), "legal") > 0, F.lit(False))
    return audit.where(cleared).select(
        "Job_Number", "Ad_Type", (F.col(f"`{N.FLAG}`") == 1).alias("reflagged")
    )


def placeholder_revenue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue held by placeholder reps before and after re-crediting from the unassigned-job list."""
    inputs = Inputs(spark, data_dir)

    def stage(name: str, jobs: DataFrame) -> DataFrame:
        held = T.is_placeholder_rep(F.col(N.REP))
        total = F.col(f"`{N.TOTAL}`")
        return jobs.agg(
            F.count_if(held).alias("placeholder_jobs"),
            F.coalesce(F.sum(F.when(held, total)), F.lit(0)).cast(AMOUNT_TYPE).alias("placeholder_revenue"),
            F.coalesce(F.sum(total), F.lit(0)).cast(AMOUNT_TYPE).alias("total_revenue"),
        ).select(F.lit(name).alias("stage"), "*")

    return stage("before", N.job_rep_tags(inputs)).unionByName(stage("after", N.job_placeholder_reps(inputs)))


# ---------------------------------------------------------------- Bayhaven


def canonical_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw order id text of the insert lines and immigration list, with its canonical id."""
    inputs = Inputs(spark, data_dir)
    raw = (
        inputs["insert_lines"].select(F.col("OrderURN").alias("raw"))
        .unionByName(inputs["immigration_orders"].select(F.col("Order_Number").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return raw.select("raw", canonical_order_id("raw").alias("canonical"))


def immigration_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines carry more than one distinct immigration flag."""
    return C.flag_conflicts(B.insert_lines_read(Inputs(spark, data_dir)))


def unresolved_immigration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of orders still conflicting after the immigration list was applied."""
    inputs = Inputs(spark, data_dir)
    return C.unresolved_conflict_lines(
        B.insert_lines_read(inputs),
        L.immigration_order_flags(inputs["immigration_orders"]),
        small=inputs.small("immigration_orders"),
    )


def conflict_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five conflicting orders in file order, for the run log."""
    return C.first_conflicting_orders(B.insert_lines_read(Inputs(spark, data_dir)), 5)


def insert_price_mismatch(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Lines whose row net price is not the insert net price times the number of dates."""
    lines = Inputs(spark, data_dir)["insert_lines"]
    parsed = lines.select(
        ORDER_COLUMN,
        "OrderURN",
        plain_amount("Insert_Net_Price").alias("Insert_Net_Price"),
        plain_amount("Number_Dates").alias("Number_Dates"),
        plain_amount("Row_Net_Price").alias("Row_Net_Price"),
    )
    diff = F.abs(F.col("Row_Net_Price") - F.col("Insert_Net_Price") * F.col("Number_Dates"))
    return parsed.where(diff > F.lit(tolerance))


def operator_credit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose credited operator changed through account or order crediting."""
    audit = B.insert_line_tags(Inputs(spark, data_dir))
    changed = ~F.col("_op_before").eqNullSafe(F.col(B.OPERATOR))
    by_order = ~F.col("_op_accounts").eqNullSafe(F.col(B.OPERATOR))
    return audit.where(changed).select(
        ORDER_COLUMN,
        F.col("_op_before").alias("before"),
        F.col(B.OPERATOR).alias("after"),
        F.when(by_order, F.lit("order")).otherwise(F.lit("account")).alias("source"),
    )


# ---------------------------------------------------------------- Ridgeport


def order_net_mismatch(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Ad lines whose net differs from gross plus extra less discount and commission."""
    lines = Inputs(spark, data_dir)["order_lines"]
    def term(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    expected = term("Gross") + term("Extra") - term("Discount") - term("Agency_Comm")
    return (
        lines.where(F.col("Net").isNotNull())
        .select(ORDER_COLUMN, "Order_No", "Ad_No", "Net", expected.alias("expected"))
        .where(F.abs(F.col("Net") - F.col("expected")) > F.lit(tolerance))
    )



# ---------------------------------------------------------------- reference SQL (DuckDB)

LINES_WITH_MARKET_SQL = f"""
SELECT l.src_row, m.src_row AS market_row, l.Pub, l.Job_Number, m.Market, {Q.amount_or_zero('l.Revenue')} AS amount
FROM market_job_lines l JOIN pub_markets m ON lower({Q.strip('l.Pub')}) = lower({Q.strip('m.Pub')})
"""

UNLISTED_PUBLICATIONS_SQL = f"""
SELECT lower({Q.strip('Pub')}) AS pub_key, count(*) AS lines, count(DISTINCT Job_Number) AS jobs,
       sum({Q.amount_or_zero('Revenue')})::DECIMAL(18,4) AS revenue
FROM market_job_lines
WHERE Pub IS NULL OR lower({Q.strip('Pub')}) NOT IN (SELECT lower({Q.strip('Pub')}) FROM pub_markets WHERE Pub IS NOT NULL)
GROUP BY 1
"""

EXACT_REPEATED_LINES_SQL = """
SELECT min(src_row) AS first_row, count(*) AS copies, Job_Number, Revenue
FROM market_job_lines
GROUP BY Year, Period_No, Job_Number, Child_Acct_No, Inches, Ad_Type, Section, Class_Code, WoRev_Bill_Cycle,
         Child_Acct_Name, First_Issue_Date, Full_Name_LF, Business_Unit_GL, GL_LOB_L1, Pub, Revenue
HAVING count(*) > 1
"""

LATE_BILLED_LINES_SQL = f"""
WITH typed AS (
  SELECT src_row,
         CASE WHEN regexp_full_match({Q.strip('Year')}, '{Q.DECIMAL_OR_SCIENTIFIC}') THEN CAST(CAST({Q.strip('Year')} AS DECIMAL(38,10)) AS BIGINT) END AS y,
         CASE WHEN regexp_full_match({Q.strip('Period_No')}, '{Q.DECIMAL_OR_SCIENTIFIC}') THEN CAST(CAST({Q.strip('Period_No')} AS DECIMAL(38,10)) AS BIGINT) END AS p,
         CASE WHEN regexp_full_match({Q.strip('Job_Number')}, '{Q.DECIMAL_OR_SCIENTIFIC}') THEN CAST(CAST({Q.strip('Job_Number')} AS DECIMAL(38,10)) AS BIGINT) END AS Job_Number,
         {Q.date('First_Issue_Date')} AS First_Issue_Date
  FROM market_job_lines)
SELECT src_row, Job_Number, First_Issue_Date, make_date(y, p, 1) AS period_start,
       CAST(date_diff('day', First_Issue_Date, make_date(y, p, 1)) AS INTEGER) AS days_late
FROM typed
WHERE y IS NOT NULL AND p BETWEEN 1 AND 12 AND First_Issue_Date IS NOT NULL
  AND date_diff('day', First_Issue_Date, make_date(y, p, 1)) > 90
"""

AMOUNT_JUNK_QUARANTINE_SQL = f"""
SELECT src_row, Job_Number, Revenue FROM market_job_lines
WHERE Revenue IS NOT NULL AND NOT regexp_full_match({Q.strip('Revenue')}, '{Q.DECIMAL_OR_SCIENTIFIC}')
"""

CANONICAL_ORDER_IDS_SQL = f"""
WITH raw AS (
  SELECT DISTINCT raw FROM (
    SELECT OrderURN AS raw FROM insert_lines UNION ALL SELECT Order_Number FROM immigration_orders)
  WHERE raw IS NOT NULL)
SELECT raw, {Q.canonical_order_id('raw')} AS canonical FROM raw
"""

IMMIGRATION_FLAG_CONFLICTS_SQL = f"""
WITH read AS (
  SELECT src_row, {Q.csv_null('OrderURN')} AS o, {Q.csv_null('ImmigrationAD')} AS f FROM insert_lines),
keyed AS (
  SELECT src_row, nullif({Q.canonical_order_id('o')}, '') AS order_key,
         CASE WHEN upper({Q.strip('f')}) IN ('', 'NAN') THEN NULL ELSE upper({Q.strip('f')}) END AS flag
  FROM read)
SELECT order_key, list_sort(list(DISTINCT flag) FILTER (WHERE flag IS NOT NULL)) AS flags,
       count(*) AS lines, min(src_row) AS first_row
FROM keyed WHERE order_key IS NOT NULL GROUP BY 1 HAVING count(DISTINCT flag) >= 2
"""

CONFLICT_ORDER_SAMPLE_SQL = f"""
WITH conflicts AS ({IMMIGRATION_FLAG_CONFLICTS_SQL}),
firsts AS (SELECT * FROM conflicts ORDER BY first_row LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY c.first_row) AS INTEGER) AS rank, c.order_key, i.OrderURN
FROM firsts c JOIN insert_lines i ON i.src_row = c.first_row
"""

INSERT_PRICE_MISMATCH_SQL = f"""
WITH parsed AS (
  SELECT src_row, OrderURN, {Q.plain_amount('Insert_Net_Price')} AS Insert_Net_Price,
         {Q.plain_amount('Number_Dates')} AS Number_Dates, {Q.plain_amount('Row_Net_Price')} AS Row_Net_Price
  FROM insert_lines)
SELECT * FROM parsed WHERE abs(Row_Net_Price - Insert_Net_Price * Number_Dates) > 0.01
"""

ORDER_NET_MISMATCH_SQL = """
SELECT src_row, Order_No, Ad_No, Net,
       coalesce(Gross, 0) + coalesce(Extra, 0) - coalesce(Discount, 0) - coalesce(Agency_Comm, 0) AS expected
FROM order_lines
WHERE Net IS NOT NULL
  AND abs(Net - (coalesce(Gross, 0) + coalesce(Extra, 0) - coalesce(Discount, 0) - coalesce(Agency_Comm, 0))) > 0.01
"""

ZERO_TOTAL_JOBS_SQL = f"""
WITH keyed AS ({N.JOB_LINES_KEYED_SQL})
SELECT job_key AS Job_Number, count(*) AS line_count,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(18,4)) AS gross_positive
FROM keyed GROUP BY job_key HAVING sum(amount) = 0
"""
