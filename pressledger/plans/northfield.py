"""Northfield job report: line items rolled up to one row per market and job,
then tagged with rep credit, strategic and welcome-back flags and a revenue date.

Plan shape: one scan of the job lines, a broadcast join to the fixed
publication-market list, one partial aggregate (the only shuffle of the
facts), then row-preserving lookup joins on the much smaller job table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.functions import sqltext as Q
from pressledger.functions.numbers import AMOUNT_TYPE, amount_or_zero
from pressledger.functions.text import strip
from pressledger.operators import lookups as L
from pressledger.operators import tagging as T
from pressledger.operators.joins import maybe_broadcast
from pressledger.operators.rollup import COUNT_COLUMN, rollup_first_sum_count
from pressledger.plans.inputs import POOL_SECTION_REPS, Inputs
from pressledger.sinks.layout import project_layout
from pressledger.sources.tables import ORDER_COLUMN, require_columns
from pressledger.sources.typing import market_job_lines_typed

PARTNER = L.NORTHFIELD
TOTAL = "Sum of 'Revenue'"
BARE_JOB = "Job Number +"
REP = "Full_Name_LF"
REP_TAG = "MSP/non-MSP"
FLAG = "Verified Strategic"
WELCOME = "Welcome Back"
REVENUE_DATE = "Revenue Date"

# Section whose death notices are credited to the pool for the listed reps.
POOL_SECTION = "Pool Death Notices"

# Published column order; names not produced by the job are skipped.
REPORT_LAYOUT = (
    "Job_Number",
    TOTAL,
    "Year",
    "Period_No",
    BARE_JOB,
    "Child_Acct_No",
    "Inches",
    "Ad_Type",
    "Section",
    "Class_Code",
    "WoRev_Bill_Cycle",
    "Child_Acct_Name",
    "First_Issue_Date",
    REP,
    "Commission Rep",
    REP_TAG,
    "Business_Unit_GL",
    "GL_LOB_L1",
    "Pub",
    "Revenue",
    COUNT_COLUMN,
    FLAG,
    WELCOME,
    "Renewal",
    REVENUE_DATE,
    "Pool Prior Bill",
)


# ---------------------------------------------------------------- building blocks


def attach_markets(lines: DataFrame, markets: DataFrame, *, small: bool = True) -> DataFrame:
    """Inner join of lines to the publication-market list on the lower-cased stripped code.

    Every listed row for a code yields a row, so a code listed twice doubles
    its lines (the report keeps that fan-out). Adds ``market_row`` (the list
    row's ``src_row``) and ``Market``.
    """
    require_columns(lines, ["Pub", ORDER_COLUMN], "job lines")
    require_columns(markets, ["Pub", "Market", ORDER_COLUMN], "publication-market list")
    side = maybe_broadcast(
        markets.select(
            F.lower(strip("Pub")).alias("_pub_key"),
            F.col(ORDER_COLUMN).alias("market_row"),
            "Market",
        ),
        small,
    )
    return lines.join(side, F.lower(strip("Pub")) == F.col("_pub_key"), "inner").drop("_pub_key")


def lines_with_market(inputs: Inputs) -> DataFrame:
    """Every job line with its market, one row per matching list row."""
    joined = attach_markets(inputs["market_job_lines"], inputs["pub_markets"], small=inputs.small("pub_markets"))
    return joined.select(
        ORDER_COLUMN,
        "market_row",
        "Pub",
        "Job_Number",
        "Market",
        amount_or_zero("Revenue").alias("amount"),
    )


def composite_job_key(market: F.Column, job_text: F.Column) -> F.Column:
    """Market followed by the job number, no separator; the job alone when the market is missing.

    A missing job number is spelled ``<NA>`` so its lines still roll up per market.
    """
    m = strip(market)
    job = F.coalesce(job_text, F.lit("<NA>"))
    missing = m.isNull() | m.isin("", "nan", "None")
    return F.when(missing, job).otherwise(F.concat(m, job))


def job_lines_keyed(inputs: Inputs) -> DataFrame:
    """Typed job lines with market, composite key and amount, before the roll-up."""
    raw = inputs["market_job_lines"]
    typed = market_job_lines_typed(raw.withColumn("_raw_revenue", F.col("Revenue")))
    joined = attach_markets(typed, inputs["pub_markets"], small=inputs.small("pub_markets"))
    job_text = F.col("Job_Number").cast("string")
    return joined.select(
        *[F.col(f"`{c}`") for c in typed.columns if c not in ("Job_Number", "_raw_revenue")],
        job_text.alias(BARE_JOB),
        "Market",
        "market_row",
        composite_job_key(F.col("Market"), job_text).alias("Job_Number"),
        amount_or_zero("_raw_revenue").alias(TOTAL),
    )


def job_totals_before_filter(inputs: Inputs) -> DataFrame:
    """One row per composite job key with first values, exact total and line count."""
    keyed = job_lines_keyed(inputs)
    carry = [c for c in keyed.columns if c not in ("Job_Number", TOTAL, "market_row")]
    order = F.struct(F.col(ORDER_COLUMN), F.col("market_row"))
    return rollup_first_sum_count(keyed, group_column="Job_Number", value_column=TOTAL, order=order, carry=carry)


def check_lookups(inputs: Inputs) -> None:
    """Prove the dated lists usable, in one small Spark job."""
    L.require_rows_together(
        [
            (L.partner_strategic_accounts(inputs["strategic_accounts"], PARTNER, check=False),
             f"strategic account list for {PARTNER}"),
            (L.welcome_back_usable(inputs["welcome_back_orders"], PARTNER), f"welcome-back list for {PARTNER}"),
            (L.calendar_usable(inputs["revenue_calendar"], PARTNER), f"revenue calendar for {PARTNER}"),
        ]
    )


def job_revenue_rollup(inputs: Inputs) -> DataFrame:
    """Job table of the report: composite key in ``Job_Number``, bare number in
    ``Job Number +``, jobs whose total is exactly zero dropped."""
    return job_totals_before_filter(inputs).where(F.col(TOTAL) != F.lit(0).cast(AMOUNT_TYPE))


def job_rep_tags(inputs: Inputs) -> DataFrame:
    """Jobs tagged ``MSP`` when the rep is a listed Northfield agent."""
    agents = L.partner_agent_keys(inputs["agent_roster"], PARTNER)
    return T.tag_rep_membership(
        job_revenue_rollup(inputs), agents, rep_column=REP, output_column=REP_TAG, small=inputs.small("agent_roster")
    )


def jobs_with_rep_tag(inputs: Inputs, tag: str) -> DataFrame:
    """Jobs whose rep carries a tag, with what a reviewer needs to judge it."""
    return job_rep_tags(inputs).where(F.col(f"`{REP_TAG}`") == tag).select(
        "Job_Number", "Pub", "Section", "Child_Acct_Name", REP, F.col(f"`{TOTAL}`").alias("revenue")
    )


def listed_agent_credit(inputs: Inputs) -> DataFrame:
    """Every job with rep and tag before and after listed jobs go to their listed agents."""
    before = job_rep_tags(inputs).withColumns({"rep_before": F.col(REP), "tag_before": F.col(f"`{REP_TAG}`")})
    after = T.recredit_listed_jobs(
        before,
        inputs["unassigned_jobs"],
        section=POOL_SECTION,
        job_column=BARE_JOB,
        section_column="Section",
        rep_column=REP,
        tag_column=REP_TAG,
        small=inputs.small("unassigned_jobs"),
    )
    return after.select(
        "Job_Number",
        F.col(f"`{TOTAL}`").alias("revenue"),
        "rep_before",
        "tag_before",
        F.col(REP).alias("rep_after"),
        F.col(f"`{REP_TAG}`").alias("tag_after"),
        "source",
    )


def job_placeholder_reps(inputs: Inputs, *, keep_match: bool = False) -> DataFrame:
    """Jobs after re-crediting placeholder reps and the pool-section override."""
    jobs = T.reassign_placeholder_reps(
        job_rep_tags(inputs),
        L.unassigned_job_agents(inputs["unassigned_jobs"]),
        job_column=BARE_JOB,
        rep_column=REP,
        tag_column=REP_TAG,
        keep_match=keep_match,
        small=inputs.small("unassigned_jobs"),
    )
    return T.override_section_reps(
        jobs,
        section=POOL_SECTION,
        rep_names=inputs.pool_section_reps,
        section_column="Section",
        rep_column=REP,
        tag_column=REP_TAG,
    )


def job_strategic_audit(inputs: Inputs) -> DataFrame:
    """Strategic tagging with audit columns kept.

    ``_account_flag`` is the account-or-name test before legal ads are
    cleared, ``_matched_by`` and ``_end_date`` the match it used; the others tell
    what the lists of orders and unassigned jobs held.
    """
    accounts = L.strategic_account_keys(L.partner_strategic_accounts(inputs["strategic_accounts"], PARTNER))
    small = inputs.small("strategic_accounts")
    jobs = T.tag_strategic_accounts(
        job_placeholder_reps(inputs, keep_match=True),
        accounts,
        key_pairs=[("Child_Acct_No", "account"), ("Child_Acct_Name", "name")],
        date_column="First_Issue_Date",
        output_column=FLAG,
        keep_match=True,
        small=small,
    ).withColumn("_account_flag", F.col(f"`{FLAG}`"))
    jobs = T.clear_legal_ads(jobs, ad_type_column="Ad_Type", flag_column=FLAG).withColumn(
        "_after_legal", F.col(f"`{FLAG}`")
    )
    return T.enforce_strategic_orders(
        jobs,
        L.strategic_order_keys(inputs["strategic_orders"], PARTNER),
        order_column=BARE_JOB,
        flag_column=FLAG,
        keep_match=True,
        small=inputs.small("strategic_orders"),
    )


AUDIT_COLUMNS = (
    "_account_flag", "_after_legal", "_matched_by", "_end_date", "_order_listed", "_placeholder", "_job_listed", "_agent_listed",
)


def job_strategic_flags(inputs: Inputs) -> DataFrame:
    """Jobs with ``Verified Strategic``: account test, legal ads cleared, order list enforced."""
    return job_strategic_audit(inputs).drop(*AUDIT_COLUMNS)


def job_report_unprojected(inputs: Inputs) -> DataFrame:
    """All report columns plus the audit columns of its steps, before the published layout is applied."""
    jobs = T.tag_welcome_back(
        job_strategic_audit(inputs),
        L.welcome_back_end_dates(inputs["welcome_back_orders"], PARTNER),
        order_column=BARE_JOB,
        date_column="First_Issue_Date",
        output_column=WELCOME,
        keep_match=True,
        small=inputs.small("welcome_back_orders"),
    )
    return T.attach_revenue_date(
        jobs,
        L.period_revenue_dates(inputs["revenue_calendar"], PARTNER, inputs.as_of),
        period_column="Period_No",
        output_column=REVENUE_DATE,
        small=inputs.small("revenue_calendar"),
    )


def job_report(inputs: Inputs) -> DataFrame:
    """The published Northfield report, in its fixed column order."""
    check_lookups(inputs)
    return project_layout(job_report_unprojected(inputs), REPORT_LAYOUT)


# ---------------------------------------------------------------- jobs over a data folder


def northfield_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Northfield report: one row per market and job with non-zero total."""
    return job_report(Inputs(spark, data_dir))


def northfield_lines_with_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Northfield job line with its market (fan-out of repeated codes kept)."""
    return lines_with_market(Inputs(spark, data_dir))


def northfield_job_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Northfield jobs rolled up, before any tagging."""
    return job_revenue_rollup(Inputs(spark, data_dir))


def northfield_job_rep_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Northfield jobs tagged by rep membership."""
    return job_rep_tags(Inputs(spark, data_dir))


def non_msp_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Northfield jobs whose rep isn't a listed agent, for review."""
    return jobs_with_rep_tag(Inputs(spark, data_dir), T.NON_MSP)


def listed_agent_recredit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes if every job on the unassigned-job list goes to its listed agent."""
    return listed_agent_credit(Inputs(spark, data_dir))


def northfield_job_placeholder_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Northfield jobs after placeholder re-crediting."""
    return job_placeholder_reps(Inputs(spark, data_dir))


def northfield_job_strategic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Northfield jobs with the strategic flag."""
    return job_strategic_flags(Inputs(spark, data_dir))


def northfield_market_job_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Northfield job lines with declared lenient types."""
    return market_job_lines_typed(Inputs(spark, data_dir)["market_job_lines"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

MARKET_JOB_LINES_TYPED_SQL = f"""
SELECT * EXCLUDE (raw_revenue) FROM ({Q.typed_job_lines()})
"""

_CARRIED = (
    "Year", "Period_No", "Child_Acct_No", "Inches", "Ad_Type", "Section", "Class_Code", "WoRev_Bill_Cycle",
    "Child_Acct_Name", "First_Issue_Date", "Full_Name_LF", "Business_Unit_GL", "GL_LOB_L1", "Pub", "Revenue",
    "src_row", "job_text", "Market",
)

JOB_LINES_KEYED_SQL = f"""
WITH typed AS ({Q.typed_job_lines()}),
joined AS (
  SELECT t.*, m.src_row AS market_row, m.Market, CAST(t.Job_Number AS VARCHAR) AS job_text
  FROM typed t JOIN pub_markets m ON lower({Q.strip('t.Pub')}) = lower({Q.strip('m.Pub')}))
SELECT *,
  CASE WHEN {Q.strip('Market')} IS NULL OR {Q.strip('Market')} IN ('', 'nan', 'None') THEN coalesce(job_text, '<NA>')
       ELSE {Q.strip('Market')} || coalesce(job_text, '<NA>') END AS job_key,
  {Q.amount_or_zero('raw_revenue')} AS amount
FROM joined
"""

JOB_REVENUE_ROLLUP_SQL = (
    f"WITH keyed AS ({JOB_LINES_KEYED_SQL}), rolled AS (SELECT "
    + ", ".join(f'arg_min("{c}", [src_row, market_row]) AS "{c}"' for c in _CARRIED)
    + """, job_key, CAST(sum(amount) AS DECIMAL(18,4)) AS total, count(*) AS lines FROM keyed GROUP BY job_key)
SELECT * EXCLUDE (job_text, job_key, total, lines), job_text AS "Job Number +", job_key AS Job_Number,
       total AS "Sum of 'Revenue'", lines AS "Count of matches"
FROM rolled WHERE total <> 0
"""
)

def _period_dates_sql() -> str:
    from pressledger.plans.lists import PERIOD_REVENUE_DATES_SQL

    return PERIOD_REVENUE_DATES_SQL


_POOL_NAMES_SQL = ", ".join("'" + n.replace("'", "''") + "'" for n in POOL_SECTION_REPS)

JOB_STEPS_SQL = f"""
WITH jobs AS ({JOB_REVENUE_ROLLUP_SQL}),
agents AS (
  SELECT DISTINCT {Q.fold(Q.strip('Agent_Names'))} AS agent_key FROM agent_roster
  WHERE {Q.contains_folded('Systems', "'Northfield'")} AND Agent_Names IS NOT NULL
    AND {Q.fold(Q.strip('Agent_Names'))} <> 'pool, pool'),
job_agents AS (
  SELECT job_key, arg_max_null(agent, src_row) AS agent FROM (
    SELECT nullif({Q.strip('Job_No')}, '') AS job_key, nullif({Q.strip('MSP_Agent')}, '') AS agent, src_row
    FROM unassigned_jobs) WHERE job_key IS NOT NULL GROUP BY job_key),
tagged AS (
  SELECT j.*, CASE WHEN a.agent_key IS NOT NULL THEN 'MSP' ELSE 'Non-MSP' END AS tag0,
         coalesce({Q.fold(Q.strip('j.Full_Name_LF'))} IN ('assigned, not', 'pool, pool'), false) AS placeholder
  FROM jobs j LEFT JOIN agents a ON {Q.fold(Q.strip('j.Full_Name_LF'))} = a.agent_key),
recredited AS (
  SELECT t.*,
         CASE WHEN t.placeholder THEN coalesce(ja.agent, 'Pool, Pool') ELSE t.Full_Name_LF END AS rep1,
         CASE WHEN t.placeholder AND ja.agent IS NOT NULL THEN 'MSP' WHEN t.placeholder THEN 'Non-MSP' ELSE t.tag0 END AS tag1
  FROM tagged t LEFT JOIN job_agents ja ON t.placeholder AND nullif({Q.strip('t."Job Number +"')}, '') = ja.job_key),
pooled AS (
  SELECT r.*, coalesce({Q.strip('Section')} = '{POOL_SECTION}' AND {Q.strip('rep1')} IN ({_POOL_NAMES_SQL}), false) AS pool_hit
  FROM recredited r),
usable AS (
  SELECT a.*, {Q.timestamp('a.Strategic_End_Date')} AS end_date FROM strategic_accounts a
  WHERE {Q.contains_folded('a.Company', "'Northfield'")} AND {Q.timestamp('a.Strategic_End_Date')} IS NOT NULL),
acct AS (SELECT {Q.key_fold_numeric('Account_Number')} AS key, arg_min(end_date, src_row) AS end_date FROM usable
         WHERE {Q.key_fold_numeric('Account_Number')} IS NOT NULL GROUP BY 1),
nm AS (SELECT {Q.key_fold_numeric('Complete_Name')} AS key, arg_min(end_date, src_row) AS end_date FROM usable
       WHERE {Q.key_fold_numeric('Complete_Name')} IS NOT NULL GROUP BY 1),
orders AS (SELECT DISTINCT {Q.fold(Q.strip('Order_Number'))} AS key FROM strategic_orders
           WHERE {Q.contains_folded('Company', "'Northfield'")} AND Order_Number IS NOT NULL),
welcome AS (
  SELECT key, arg_min(end_date, src_row) AS end_date FROM (
    SELECT {Q.fold(Q.strip('Order_Number'))} AS key, {Q.timestamp('Welcome_Back_End_Date')} AS end_date, src_row
    FROM welcome_back_orders WHERE {Q.contains_folded('Company', "'Northfield'")})
  WHERE end_date IS NOT NULL AND key IS NOT NULL GROUP BY key),
calendar AS (SELECT period_key, revenue_date FROM ({_period_dates_sql()}) WHERE partner = 'Northfield'),
flagged AS (
  SELECT p.*,
    CASE WHEN CAST(p.First_Issue_Date AS TIMESTAMP) < coalesce(acct.end_date, nm.end_date) THEN 1 ELSE 0 END AS f0,
    coalesce(strpos(lower(p.Ad_Type), 'legal') > 0, false) AS legal,
    o.key IS NOT NULL AS listed,
    CASE WHEN CAST(p.First_Issue_Date AS TIMESTAMP) < w.end_date THEN 1 ELSE 0 END AS wb,
    c.revenue_date
  FROM pooled p
  LEFT JOIN acct ON {Q.key_fold_numeric('p.Child_Acct_No')} = acct.key
  LEFT JOIN nm ON {Q.key_fold_numeric('p.Child_Acct_Name')} = nm.key
  LEFT JOIN orders o ON {Q.fold(Q.strip('p."Job Number +"'))} = o.key
  LEFT JOIN welcome w ON {Q.fold(Q.strip('p."Job Number +"'))} = w.key
  LEFT JOIN calendar c ON {Q.key_fold_numeric('CAST(p.Period_No AS VARCHAR)')} = c.period_key)
"""

NORTHFIELD_JOB_REPORT_SQL = JOB_STEPS_SQL + """
SELECT Job_Number, "Sum of 'Revenue'", Year, Period_No, "Job Number +", Child_Acct_No, Inches, Ad_Type, Section,
       Class_Code, WoRev_Bill_Cycle, Child_Acct_Name, First_Issue_Date,
       CASE WHEN pool_hit THEN 'Pool, Pool' ELSE rep1 END AS Full_Name_LF,
       CASE WHEN pool_hit THEN 'Non-MSP' ELSE tag1 END AS "MSP/non-MSP",
       Business_Unit_GL, GL_LOB_L1, Pub, Revenue, "Count of matches",
       CASE WHEN listed THEN 1 WHEN legal THEN 0 ELSE f0 END AS "Verified Strategic",
       wb AS "Welcome Back", revenue_date AS "Revenue Date"
FROM flagged
"""

_JOB_COLUMNS = (
    "Year, Period_No, Child_Acct_No, Inches, Ad_Type, Section, Class_Code, WoRev_Bill_Cycle, Child_Acct_Name, "
    "First_Issue_Date, Business_Unit_GL, GL_LOB_L1, Pub, Revenue, src_row, \"Job Number +\", Market, Job_Number, "
    "\"Sum of 'Revenue'\", \"Count of matches\""
)

JOB_REP_TAGS_SQL = JOB_STEPS_SQL + f"""
SELECT {_JOB_COLUMNS}, Full_Name_LF, tag0 AS "MSP/non-MSP" FROM flagged
"""

NON_MSP_JOBS_SQL = JOB_STEPS_SQL + """
SELECT Job_Number, Pub, Section, Child_Acct_Name, Full_Name_LF, "Sum of 'Revenue'" AS revenue FROM flagged WHERE tag0 = 'Non-MSP'
"""

LISTED_AGENT_RECREDIT_SQL = JOB_STEPS_SQL + f"""
, agent_of AS (SELECT Job_No, arg_max(MSP_Agent, src_row) AS agent FROM unassigned_jobs WHERE MSP_Agent IS NOT NULL GROUP BY Job_No),
steps AS (
  SELECT f.*, a.agent, coalesce(contains(Section, '{POOL_SECTION}'), false) AS in_section
  FROM flagged f LEFT JOIN agent_of a ON a.Job_No = f."Job Number +")
SELECT Job_Number, "Sum of 'Revenue'" AS revenue, Full_Name_LF AS rep_before, tag0 AS tag_before,
       CASE WHEN agent IS NOT NULL THEN agent WHEN in_section THEN 'Pool, Pool' ELSE Full_Name_LF END AS rep_after,
       CASE WHEN agent IS NOT NULL OR in_section THEN 'Non-MSP' ELSE tag0 END AS tag_after,
       CASE WHEN agent IS NOT NULL THEN 'list' WHEN in_section THEN 'section' ELSE 'none' END AS source
FROM steps
"""

JOB_PLACEHOLDER_REPS_SQL = JOB_STEPS_SQL + f"""
SELECT {_JOB_COLUMNS}, CASE WHEN pool_hit THEN 'Pool, Pool' ELSE rep1 END AS Full_Name_LF,
       CASE WHEN pool_hit THEN 'Non-MSP' ELSE tag1 END AS "MSP/non-MSP"
FROM flagged
"""

JOB_STRATEGIC_FLAGS_SQL = JOB_STEPS_SQL + f"""
SELECT {_JOB_COLUMNS}, CASE WHEN pool_hit THEN 'Pool, Pool' ELSE rep1 END AS Full_Name_LF,
       CASE WHEN pool_hit THEN 'Non-MSP' ELSE tag1 END AS "MSP/non-MSP",
       CASE WHEN listed THEN 1 WHEN legal THEN 0 ELSE f0 END AS "Verified Strategic"
FROM flagged
"""

LEGAL_AD_FLAG_CHANGES_SQL = JOB_STEPS_SQL + """
SELECT Job_Number, Ad_Type, listed AS reflagged FROM flagged WHERE f0 = 1 AND coalesce(strpos(""" + Q.fold("Ad_Type") + """, 'legal') > 0, false)
"""

EXPIRED_STRATEGIC_MATCHES_SQL = JOB_STEPS_SQL + f"""
, matched AS (
  SELECT p.Job_Number, p.First_Issue_Date,
         CASE WHEN acct.key IS NOT NULL THEN 'account' WHEN nm.key IS NOT NULL THEN 'name' END AS matched_by,
         coalesce(acct.end_date, nm.end_date) AS end_date
  FROM jobs p
  LEFT JOIN acct ON {Q.key_fold_numeric('p.Child_Acct_No')} = acct.key
  LEFT JOIN nm ON {Q.key_fold_numeric('p.Child_Acct_Name')} = nm.key)
SELECT Job_Number, matched_by, end_date, First_Issue_Date FROM matched
WHERE matched_by IS NOT NULL AND (First_Issue_Date IS NULL OR CAST(First_Issue_Date AS TIMESTAMP) >= end_date)
"""

PLACEHOLDER_REVENUE_EXPOSURE_SQL = JOB_STEPS_SQL + f"""
SELECT 'before' AS stage, count(*) FILTER (WHERE placeholder) AS placeholder_jobs,
       CAST(coalesce(sum("Sum of 'Revenue'") FILTER (WHERE placeholder), 0) AS DECIMAL(18,4)) AS placeholder_revenue,
       CAST(coalesce(sum("Sum of 'Revenue'"), 0) AS DECIMAL(18,4)) AS total_revenue
FROM flagged
UNION ALL
SELECT 'after', count(*) FILTER (WHERE held),
       CAST(coalesce(sum("Sum of 'Revenue'") FILTER (WHERE held), 0) AS DECIMAL(18,4)),
       CAST(coalesce(sum("Sum of 'Revenue'"), 0) AS DECIMAL(18,4))
FROM (SELECT *, coalesce({Q.fold(Q.strip("CASE WHEN pool_hit THEN 'Pool, Pool' ELSE rep1 END"))}
                         IN ('assigned, not', 'pool, pool'), false) AS held FROM flagged)
"""

UNMATCHED_REFERENCE_JOBS_SQL = f"""
WITH jobs AS ({JOB_REVENUE_ROLLUP_SQL})
SELECT src_row, Job_No, MSP_Agent FROM unassigned_jobs u
WHERE Job_No IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j."Job Number +" = {Q.strip('u.Job_No')})
"""

MSP_REVENUE_SHARE_BY_PUB_SQL = f"""
WITH r AS ({NORTHFIELD_JOB_REPORT_SQL})
SELECT upper({Q.strip('Pub')}) AS pub_key, CAST(sum("Sum of 'Revenue'") AS DECIMAL(18,4)) AS total,
       CAST(coalesce(sum("Sum of 'Revenue'") FILTER (WHERE "MSP/non-MSP" = 'MSP'), 0) AS DECIMAL(18,4)) AS msp,
       CASE WHEN sum("Sum of 'Revenue'") <> 0
            THEN CAST(coalesce(sum("Sum of 'Revenue'") FILTER (WHERE "MSP/non-MSP" = 'MSP'), 0) AS DOUBLE)
                 / CAST(sum("Sum of 'Revenue'") AS DOUBLE) END AS share
FROM r GROUP BY 1
"""

REPORT_PARTITION_PUBLISH_SQL = f"""
WITH r AS ({NORTHFIELD_JOB_REPORT_SQL})
SELECT 'Northfield' AS partner, Period_No AS period, count(*) AS rows,
       CAST(sum("Sum of 'Revenue'") AS DECIMAL(18,4)) AS revenue
FROM r GROUP BY Period_No
"""
