"""Reconciling the Northfield report with its extract and with the report before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressledger.functions import sqltext as Q
from pressledger.functions.numbers import AMOUNT_TYPE, amount_or_zero
from pressledger.functions.text import strip
from pressledger.operators.joins import maybe_broadcast
from pressledger.operators.rollup import COUNT_COLUMN
from pressledger.plans import northfield as N
from pressledger.plans.inputs import Inputs
from pressledger.sources.typing import market_job_lines_typed


def _total(c: Column) -> Column:
    """Exact sum that is 0 when there are no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT_TYPE)


def _lines(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def revenue_bridge(inputs: Inputs) -> DataFrame:
    """Five steps from the extract's revenue to the report's: ``position``, ``step``, ``lines``, ``revenue``.

    Lines without a market and jobs that net to zero are taken away, and what
    codes listed more than once repeat is added; the first four rows add up to
    the last, which is read from the report itself.
    """
    listings = inputs["pub_markets"].groupBy(F.lower(strip("Pub")).alias("_pub_key")).agg(F.count(F.lit(1)).alias("_n"))
    amounts = inputs["market_job_lines"].select(
        F.lower(strip("Pub")).alias("_pub_key"), amount_or_zero("Revenue").alias("_amount")
    )
    listed = amounts.join(maybe_broadcast(listings, inputs.small("pub_markets")), "_pub_key", "left")
    amount, n = F.col("_amount"), F.col("_n")
    extract = listed.agg(
        F.count(F.lit(1)).alias("extract_lines"),
        _total(amount).alias("extract_revenue"),
        (-F.count_if(n.isNull())).alias("unlisted_lines"),
        (-_total(F.when(n.isNull(), amount))).alias("unlisted_revenue"),
        _lines(n - 1).alias("repeated_lines"),
        _total(amount * (n - 1)).alias("repeated_revenue"),
    )
    total, count = F.col(f"`{N.TOTAL}`"), F.col(f"`{COUNT_COLUMN}`")
    dropped = N.job_totals_before_filter(inputs).where(total == 0).agg(
        (-_lines(count)).alias("zero_jobs_lines"), (-_total(total)).alias("zero_jobs_revenue")
    )
    report = N.job_report(inputs).agg(_lines(count).alias("report_lines"), _total(total).alias("report_revenue"))

    def steps(figures: DataFrame, *names: tuple[int, str]) -> DataFrame:
        """The one row of ``figures`` as a row per named step."""
        rows = [
            F.struct(
                F.lit(position).alias("position"),
                F.lit(name).alias("step"),
                F.col(f"{name}_lines").cast("bigint").alias("lines"),
                F.col(f"{name}_revenue").cast(AMOUNT_TYPE).alias("revenue"),
            )
            for position, name in names
        ]
        return figures.select(F.inline(F.array(*rows)))

    return reduce(
        DataFrame.unionByName,
        [
            steps(extract, (1, "extract"), (2, "unlisted"), (3, "repeated")),
            steps(dropped, (4, "zero_jobs")),
            steps(report, (5, "report")),
        ],
    )


def restated_jobs(keyed_lines: DataFrame, is_new: Column) -> DataFrame:
    """Jobs whose reported total changes when the lines marked ``is_new`` arrive.

    ``keyed_lines`` comes from ``northfield.job_lines_keyed``. Both reports are
    totalled in one aggregate; a job with a zero total is absent from a report.
    """
    new = F.coalesce(is_new, F.lit(False))
    total = F.col(f"`{N.TOTAL}`")
    reported = keyed_lines.groupBy("Job_Number").agg(
        F.nullif(F.sum(F.when(~new, total)).cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE)).alias("before"),
        F.nullif(F.sum(total).cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE)).alias("after"),
    )
    before, after = F.col("before"), F.col("after")
    return reported.where(~before.eqNullSafe(after)).select(
        "Job_Number",
        F.when(before.isNull(), "added").when(after.isNull(), "dropped").otherwise("restated").alias("change"),
        "before",
        "after",
        (F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).cast(AMOUNT_TYPE).alias("difference"),
    )


def close_history(inputs: Inputs) -> DataFrame:
    """What the report said about each job after every monthly close: ``Job_Number``, ``valid_from``, ``valid_to``, ``total``.

    A close covers all lines billed up to its month, and lines whose year and
    period name no month. Only months in which a job has lines can change its
    total, so the history is built from these: one row per job and month at most.
    """

    def month() -> Column:
        named = F.col("Year").between(1, 9999) & F.col("Period_No").between(1, 12)
        return F.when(named, F.make_date(F.col("Year").cast("int"), F.col("Period_No").cast("int"), F.lit(1)))

    typed = market_job_lines_typed(inputs["market_job_lines"].select("Year", "Period_No"))
    first_close = typed.agg(F.min(month()).alias("first_close"))
    billed = N.job_lines_keyed(inputs).select("Job_Number", month().alias("month"), F.col(f"`{N.TOTAL}`").alias("amount"))
    # one row, so always small enough to broadcast
    monthly = billed.crossJoin(F.broadcast(first_close)).groupBy("Job_Number", F.coalesce("month", "first_close").alias("valid_from"))
    closes = Window.partitionBy("Job_Number").orderBy("valid_from")
    zero = F.lit(0).cast(AMOUNT_TYPE)
    stated = (
        monthly.agg(F.sum("amount").alias("amount"))
        .where(F.col("valid_from").isNotNull())
        .withColumn("total", F.sum("amount").over(closes).cast(AMOUNT_TYPE))
        .withColumn("before", F.coalesce(F.lag("total").over(closes), zero))
        .where(F.col("total") != F.col("before"))
    )
    runs = stated.withColumn("valid_to", F.lead("valid_from").over(closes))
    return runs.where(F.col("total") != zero).select("Job_Number", "valid_from", "valid_to", "total")


# ---------------------------------------------------------------- jobs over a data folder


def northfield_close_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported total of every job through all monthly closes."""
    return close_history(Inputs(spark, data_dir))


def northfield_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every amount between the Northfield extract and its report."""
    return revenue_bridge(Inputs(spark, data_dir))


def northfield_restated_jobs(spark: SparkSession, data_dir: str, year: int = 2025, period: int = 12) -> DataFrame:
    """Jobs added, dropped or restated by the lines billed in one period."""
    billed_then = (F.col("Year") == year) & (F.col("Period_No") == period)
    return restated_jobs(N.job_lines_keyed(Inputs(spark, data_dir)), billed_then)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NORTHFIELD_REVENUE_BRIDGE_SQL = f"""
WITH keyed AS ({N.JOB_LINES_KEYED_SQL}),
jobs AS (SELECT job_key, count(*) AS lines, sum(amount) AS total FROM keyed GROUP BY job_key),
lines AS (SELECT src_row, Pub, {Q.amount_or_zero('Revenue')} AS amount FROM market_job_lines),
codes AS (SELECT DISTINCT lower({Q.strip('Pub')}) AS code FROM pub_markets WHERE Pub IS NOT NULL),
marked AS (SELECT l.*, c.code IS NOT NULL AS listed FROM lines l LEFT JOIN codes c ON lower({Q.strip('l.Pub')}) = c.code),
steps AS (
  SELECT 1 AS position, 'extract' AS step, count(*) AS lines, sum(amount) AS revenue FROM lines
  UNION ALL SELECT 2, 'unlisted', -count(*), -sum(amount) FROM marked WHERE NOT listed
  UNION ALL SELECT 3, 'repeated', (SELECT count(*) FROM keyed) - count(*),
                   (SELECT coalesce(sum(amount), 0) FROM keyed) - coalesce(sum(amount), 0) FROM marked WHERE listed
  UNION ALL SELECT 4, 'zero_jobs', -sum(lines), -sum(total) FROM jobs WHERE total = 0
  UNION ALL SELECT 5, 'report', sum(lines), sum(total) FROM jobs WHERE total <> 0)
SELECT position, step, CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(revenue, 0) AS DECIMAL(18,4)) AS revenue
FROM steps
"""

NORTHFIELD_RESTATED_JOBS_SQL = f"""
WITH keyed AS ({N.JOB_LINES_KEYED_SQL}),
later AS (SELECT job_key, sum(amount) AS total FROM keyed GROUP BY job_key HAVING sum(amount) <> 0),
earlier AS (
  SELECT job_key, sum(amount) AS total FROM keyed
  WHERE (CAST(Year AS BIGINT) = 2025 AND CAST(Period_No AS BIGINT) = 12) IS NOT TRUE
  GROUP BY job_key HAVING sum(amount) <> 0)
SELECT coalesce(l.job_key, e.job_key) AS Job_Number,
       CASE WHEN e.job_key IS NULL THEN 'added' WHEN l.job_key IS NULL THEN 'dropped' ELSE 'restated' END AS change,
       CAST(e.total AS DECIMAL(18,4)) AS before, CAST(l.total AS DECIMAL(18,4)) AS after,
       CAST(coalesce(l.total, 0) - coalesce(e.total, 0) AS DECIMAL(18,4)) AS difference
FROM later l FULL JOIN earlier e ON l.job_key = e.job_key
WHERE l.total IS DISTINCT FROM e.total
"""

NORTHFIELD_CLOSE_HISTORY_SQL = f"""
WITH keyed AS ({N.JOB_LINES_KEYED_SQL}),
typed AS ({Q.typed_job_lines()}),
closes AS (SELECT DISTINCT make_date(Year, Period_No, 1) AS close FROM typed WHERE Period_No BETWEEN 1 AND 12 AND Year BETWEEN 1 AND 9999),
billed AS (
  SELECT job_key, amount, CASE WHEN Period_No BETWEEN 1 AND 12 AND Year BETWEEN 1 AND 9999 THEN make_date(Year, Period_No, 1) END AS month
  FROM keyed),
stated AS (
  SELECT job_key, close, coalesce(sum(amount) FILTER (WHERE month IS NULL OR month <= close), 0) AS total
  FROM billed, closes GROUP BY job_key, close),
changes AS (
  SELECT *, total IS DISTINCT FROM lag(total, 1, 0) OVER (PARTITION BY job_key ORDER BY close) AS new FROM stated QUALIFY new)
SELECT job_key AS Job_Number, close AS valid_from, next AS valid_to, CAST(total AS DECIMAL(18,4)) AS total
FROM (SELECT *, lead(close) OVER (PARTITION BY job_key ORDER BY close) AS next FROM changes) WHERE total <> 0
"""
