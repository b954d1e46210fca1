"""Analyses over Northfield job lines: revenue by account, month, market,
rep and section, and sketches for dashboards.

All of them aggregate with partial (map-side) aggregation before any
shuffle, so the standing job that carries a large share of the lines never
concentrates in one task. Ordered windows run only over already-aggregated,
bounded tables (months, reps within a market).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressledger.functions import sqltext as Q
from pressledger.functions.dates import month_start, parse_date
from pressledger.functions.numbers import AMOUNT_TYPE, amount_or_zero, is_plain_decimal
from pressledger.functions.text import blank_to_null, fold, key_fold_numeric, strip
from pressledger.plans.inputs import Inputs
from pressledger.plans.northfield import attach_markets


def _lines(spark: SparkSession, data_dir: str) -> tuple[Inputs, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs, inputs["market_job_lines"]


def _account_key() -> F.Column:
    return key_fold_numeric("Child_Acct_No")


def top_accounts_by_revenue(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most line revenue (ties by key), with lines and distinct jobs."""
    _, lines = _lines(spark, data_dir)
    per_account = (
        lines.select(_account_key().alias("account_key"), amount_or_zero("Revenue").alias("amount"), "Job_Number")
        .where(F.col("account_key").isNotNull())
        .groupBy("account_key")
        .agg(
            F.sum("amount").cast(AMOUNT_TYPE).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("Job_Number").alias("jobs"),
        )
    )
    # A top-n report: the limit is the feature; Spark plans it as a per-partition top-n.
    top = per_account.orderBy(F.col("revenue").desc(), F.col("account_key").asc()).limit(n)
    order = Window.orderBy(F.col("revenue").desc(), F.col("account_key").asc())
    return top.select(F.row_number().over(order).alias("rank"), "account_key", "revenue", "lines", "jobs")


def monthly_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per issue month and the running total through each month."""
    _, lines = _lines(spark, data_dir)
    monthly = (
        lines.select(month_start(parse_date("First_Issue_Date")).alias("month"), amount_or_zero("Revenue").alias("amount"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(AMOUNT_TYPE).alias("revenue"))
    )
    # One row per month: the unpartitioned running window sees a few dozen rows.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "lines", "revenue", F.sum("revenue").over(running).cast(AMOUNT_TYPE).alias("running"))


def rep_rank_within_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reps ranked (dense) by line revenue within each market, fan-out of repeated codes kept."""
    inputs, lines = _lines(spark, data_dir)
    joined = attach_markets(lines, inputs["pub_markets"], small=inputs.small("pub_markets"))
    per_rep = (
        joined.select(
            blank_to_null(strip("Market")).alias("market_key"),
            fold(strip("Full_Name_LF")).alias("rep_key"),
            amount_or_zero("Revenue").alias("amount"),
        )
        .where(F.col("rep_key").isNotNull())
        .groupBy("market_key", "rep_key")
        .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("revenue"))
    )
    order = Window.partitionBy("market_key").orderBy(F.col("revenue").desc())
    return per_rep.select("market_key", "rep_key", "revenue", F.dense_rank().over(order).alias("rank"))


def account_first_last_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: first and last issue dates, line count and distinct jobs."""
    _, lines = _lines(spark, data_dir)
    return (
        lines.select(_account_key().alias("account_key"), parse_date("First_Issue_Date").alias("d"), "Job_Number")
        .where(F.col("account_key").isNotNull())
        .groupBy("account_key")
        .agg(
            F.min("d").alias("first_issue"),
            F.max("d").alias("last_issue"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("Job_Number").alias("jobs"),
        )
    )


def account_reactivation_gaps(spark: SparkSession, data_dir: str, min_gap_months: int = 4) -> DataFrame:
    """Accounts returning after at least three empty months: the return month and the gap."""
    _, lines = _lines(spark, data_dir)
    active = (
        lines.select(_account_key().alias("account_key"), month_start(parse_date("First_Issue_Date")).alias("month"))
        .where(F.col("account_key").isNotNull() & F.col("month").isNotNull())
        .distinct()
    )
    previous = F.lag("month").over(Window.partitionBy("account_key").orderBy("month"))
    gaps = active.select(
        "account_key", F.col("month").alias("return_month"), previous.alias("previous_month")
    ).withColumn("gap_months", F.months_between("return_month", "previous_month").cast("int"))
    return gaps.where(F.col("gap_months") >= min_gap_months)


def approx_distinct_accounts_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per market (HyperLogLog++, about 1% error) and exact line counts."""
    inputs, lines = _lines(spark, data_dir)
    joined = attach_markets(lines, inputs["pub_markets"], small=inputs.small("pub_markets"))
    return (
        joined.select(blank_to_null(strip("Market")).alias("market_key"), _account_key().alias("account_key"))
        .groupBy("market_key")
        .agg(
            F.approx_count_distinct("account_key", rsd=0.01).alias("accounts"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def approx_revenue_quantiles_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile line revenue per section (rank error 1e-4)."""
    _, lines = _lines(spark, data_dir)
    values = lines.where(is_plain_decimal("Revenue")).select(
        fold(strip("Section")).alias("section_key"), strip("Revenue").cast("double").alias("v")
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], 10000)
    return (
        values.groupBy("section_key")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("section_key", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_frequent_reps(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Reps named on at least ``share`` of all lines, with their line counts.

    Counted exactly per rep with map-side combining; the total is one
    footer-level count, so no pair of tables is ever crossed.
    """
    _, lines = _lines(spark, data_dir)
    total = lines.count()
    return (
        lines.select(fold(strip("Full_Name_LF")).alias("rep_key"))
        .where(F.col("rep_key").isNotNull())
        .groupBy("rep_key")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= F.lit(share * total))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOP_ACCOUNTS_BY_REVENUE_SQL = f"""
WITH per_account AS (
  SELECT {Q.key_fold_numeric('Child_Acct_No')} AS account_key, sum({Q.amount_or_zero('Revenue')})::DECIMAL(18,4) AS revenue,
         count(*) AS lines, count(DISTINCT Job_Number) AS jobs
  FROM market_job_lines WHERE {Q.key_fold_numeric('Child_Acct_No')} IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, account_key ASC) AS INTEGER) AS rank, account_key, revenue, lines, jobs
FROM per_account ORDER BY rank LIMIT 20
"""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH monthly AS (
  SELECT {Q.month(Q.date('First_Issue_Date'))} AS month, count(*) AS lines,
         sum({Q.amount_or_zero('Revenue')})::DECIMAL(18,4) AS revenue
  FROM market_job_lines WHERE {Q.date('First_Issue_Date')} IS NOT NULL GROUP BY 1)
SELECT month, lines, revenue, (sum(revenue) OVER (ORDER BY month))::DECIMAL(18,4) AS running FROM monthly
"""

REP_RANK_WITHIN_MARKET_SQL = f"""
WITH joined AS (
  SELECT nullif({Q.strip('m.Market')}, '') AS market_key, {Q.fold(Q.strip('l.Full_Name_LF'))} AS rep_key,
         {Q.amount_or_zero('l.Revenue')} AS amount
  FROM market_job_lines l JOIN pub_markets m ON lower({Q.strip('l.Pub')}) = lower({Q.strip('m.Pub')})),
per_rep AS (
  SELECT market_key, rep_key, sum(amount)::DECIMAL(18,4) AS revenue FROM joined WHERE rep_key IS NOT NULL GROUP BY 1, 2)
SELECT market_key, rep_key, revenue,
       CAST(dense_rank() OVER (PARTITION BY market_key ORDER BY revenue DESC) AS INTEGER) AS rank
FROM per_rep
"""

ACCOUNT_FIRST_LAST_ISSUE_SQL = f"""
SELECT {Q.key_fold_numeric('Child_Acct_No')} AS account_key, min({Q.date('First_Issue_Date')}) AS first_issue,
       max({Q.date('First_Issue_Date')}) AS last_issue, count(*) AS lines, count(DISTINCT Job_Number) AS jobs
FROM market_job_lines WHERE {Q.key_fold_numeric('Child_Acct_No')} IS NOT NULL GROUP BY 1
"""

ACCOUNT_REACTIVATION_GAPS_SQL = f"""
WITH active AS (
  SELECT DISTINCT {Q.key_fold_numeric('Child_Acct_No')} AS account_key, {Q.month(Q.date('First_Issue_Date'))} AS month
  FROM market_job_lines
  WHERE {Q.key_fold_numeric('Child_Acct_No')} IS NOT NULL AND {Q.date('First_Issue_Date')} IS NOT NULL),
gaps AS (
  SELECT account_key, month AS return_month, lag(month) OVER (PARTITION BY account_key ORDER BY month) AS previous_month
  FROM active)
SELECT account_key, return_month, previous_month, CAST(date_diff('month', previous_month, return_month) AS INTEGER) AS gap_months
FROM gaps WHERE previous_month IS NOT NULL AND date_diff('month', previous_month, return_month) >= 4
"""

APPROX_DISTINCT_ACCOUNTS_BY_MARKET_EXACT_SQL = f"""
SELECT nullif({Q.strip('m.Market')}, '') AS market_key,
       count(DISTINCT {Q.key_fold_numeric('l.Child_Acct_No')}) AS accounts, count(*) AS lines
FROM market_job_lines l JOIN pub_markets m ON lower({Q.strip('l.Pub')}) = lower({Q.strip('m.Pub')})
GROUP BY 1
"""
