"""Resolving hand-maintained lookup lists to one row per normalised key.

Each list is shared by several publishing partners: a row serves every
partner its ``Company`` (or ``Systems``) text names, ignoring case. Rows that
cannot be used (unreadable dates, missing keys) are removed *before* the
first or last row per key is chosen, because that order changes the answer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressledger.functions.dates import format_short_date, parse_timestamp, rebase_year
from pressledger.functions.text import (
    canonical_order_key,
    contains_folded,
    fold,
    key_fold,
    key_fold_numeric,
    key_strip,
    strip,
    to_yes_no,
)
from pressledger.operators.ordering import first_per_key, last_per_key
from pressledger.sources.tables import ORDER_COLUMN, require_columns

# Publishing partners whose extracts the reports cover.
NORTHFIELD = "Northfield"
RIDGEPORT = "Ridgeport"
BAYHAVEN = "Bayhaven"
LAKECREST = "Lakecrest"
REPORT_PARTNERS = (NORTHFIELD, RIDGEPORT, BAYHAVEN)

# Placeholder rep names that stand for "nobody credited yet" (compared folded).
PLACEHOLDER_REPS = ("assigned, not", "pool, pool")
POOL_REP = "Pool, Pool"

# Header candidates for the billing period in the revenue calendar, in priority order.
CALENDAR_PERIOD_CANDIDATES = ("Period_No", "Period", "Period#", "Period Num")


def for_partner(df: DataFrame, column: str, partner: str) -> DataFrame:
    """Rows whose ``column`` names ``partner`` as a literal substring, ignoring case."""
    return df.where(contains_folded(F.col(f"`{column}`"), partner))


def require_rows_together(checks: list[tuple[DataFrame, str]]) -> None:
    """``require_rows`` for several lookups in one Spark job (a union of one-row probes)."""
    probe = None
    for i, (df, _what) in enumerate(checks):
        part = df.limit(1).select(F.lit(i).alias("probe"))
        probe = part if probe is None else probe.unionByName(part)
    found = {row["probe"] for row in probe.collect()} if probe is not None else set()
    for i, (_df, what) in enumerate(checks):
        if i not in found:
            raise ValueError(f"{what} has no usable rows")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when a lookup has no usable row (one cheap probe of a small list)."""
    if df.isEmpty():
        raise ValueError(f"{what} has no usable rows")
    return df


# ---------------------------------------------------------------- strategic accounts


def partner_strategic_accounts(accounts: DataFrame, partner: str, *, check: bool = True) -> DataFrame:
    """Strategic account rows usable for ``partner``: named in Company, readable end date.

    Repeated and duplicate-key rows all stay; ``end_date`` keeps any time of day.
    """
    require_columns(
        accounts,
        ["Company", "Account_Number", "Complete_Name", "Strategic_End_Date", ORDER_COLUMN],
        "strategic account list",
    )
    usable = for_partner(accounts, "Company", partner).select(
        F.lit(partner).alias("partner"),
        F.col(ORDER_COLUMN),
        "Account_Number",
        "Complete_Name",
        F.col("Salesperson") if "Salesperson" in accounts.columns else F.lit(None).cast("string").alias("Salesperson"),
        parse_timestamp("Strategic_End_Date").alias("end_date"),
    ).where(F.col("end_date").isNotNull())
    if check:
        require_rows(usable, f"strategic account list for {partner}")
    return usable


def strategic_account_keys(usable: DataFrame) -> DataFrame:
    """One row per partner, key kind and key: first row's end date, last row's salesperson.

    ``usable`` comes from ``partner_strategic_accounts`` (any number of
    partners). Keys are folded, stripped and lose a trailing ``.0``.
    """
    by_kind = usable.select(
        "partner",
        F.explode(
            F.array(
                F.struct(F.lit("account").alias("key_kind"), key_fold_numeric("Account_Number").alias("key")),
                F.struct(F.lit("name").alias("key_kind"), key_fold_numeric("Complete_Name").alias("key")),
            )
        ).alias("k"),
        "end_date",
        "Salesperson",
        ORDER_COLUMN,
    ).select("partner", "k.key_kind", "k.key", "end_date", "Salesperson", ORDER_COLUMN)
    return (
        by_kind.where(F.col("key").isNotNull())
        .groupBy("partner", "key_kind", "key")
        .agg(
            F.min_by("end_date", F.col(ORDER_COLUMN)).alias("end_date"),
            F.max_by("Salesperson", F.col(ORDER_COLUMN)).alias("salesperson"),
        )
    )


# ---------------------------------------------------------------- order lists


def strategic_order_keys(orders: DataFrame, partner: str) -> DataFrame:
    """One row per listed order key for ``partner``, with the last row's salesperson.

    The key is the folded, stripped text; ``.0`` is kept (``123.0`` is not ``123``).
    """
    require_columns(orders, ["Company", "Order_Number", ORDER_COLUMN], "strategic order list")
    sales = F.col("Salesperson") if "Salesperson" in orders.columns else F.lit(None).cast("string")
    return (
        for_partner(orders, "Company", partner)
        .where(F.col("Order_Number").isNotNull())
        .select(fold(strip("Order_Number")).alias("order_key"), sales.alias("Salesperson"), ORDER_COLUMN)
        .groupBy("order_key")
        .agg(
            F.max_by("Salesperson", F.col(ORDER_COLUMN)).alias("salesperson"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(F.lit(partner).alias("partner"), "order_key", "salesperson", "rows")
    )


def welcome_back_usable(welcome: DataFrame, partner: str) -> DataFrame:
    """Welcome-back rows usable for ``partner``: named in Company, readable end date."""
    require_columns(
        welcome, ["Company", "Order_Number", "Welcome_Back_End_Date", ORDER_COLUMN], "welcome-back list"
    )
    return (
        for_partner(welcome, "Company", partner)
        .select(
            fold(strip("Order_Number")).alias("order_key"),
            parse_timestamp("Welcome_Back_End_Date").alias("end_date"),
            ORDER_COLUMN,
        )
        .where(F.col("end_date").isNotNull())
    )


def welcome_back_end_dates(welcome: DataFrame, partner: str, *, check: bool = True) -> DataFrame:
    """One end date per order key for ``partner``: that of the first usable row.

    Rows with an unreadable date are removed before choosing. The key is the
    folded, stripped text (``.0`` kept); rows without an order number give none.
    """
    usable = welcome_back_usable(welcome, partner)
    if check:
        require_rows(usable, f"welcome-back list for {partner}")
    return (
        usable.where(F.col("order_key").isNotNull())
        .groupBy("order_key")
        .agg(F.min_by("end_date", F.col(ORDER_COLUMN)).alias("end_date"))
        .select(F.lit(partner).alias("partner"), "order_key", "end_date")
    )


# ---------------------------------------------------------------- small reference lists


def section_category_map(classes: DataFrame) -> DataFrame:
    """One category per folded section key, taken whole from the key's first row."""
    require_columns(
        classes, ["Class_Code_In_Client_Data", "Ad_Category", ORDER_COLUMN], "section class list"
    )
    keyed = classes.select(
        key_fold("Class_Code_In_Client_Data").alias("section_key"),
        F.col("Ad_Category").alias("category"),
        ORDER_COLUMN,
    ).where(F.col("section_key").isNotNull())
    return first_per_key(keyed, ["section_key"]).select("section_key", "category")


def partner_agent_keys(roster: DataFrame, partner: str) -> DataFrame:
    """Distinct folded agent names that count as MSP for ``partner``, with row counts."""
    require_columns(roster, ["Systems", "Agent_Names"], "agent roster")
    return (
        for_partner(roster, "Systems", partner)
        .select(fold(strip("Agent_Names")).alias("agent_key"))
        .where(F.col("agent_key").isNotNull() & (F.col("agent_key") != POOL_REP.lower()))
        .groupBy("agent_key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(partner).alias("partner"), "agent_key", "rows")
    )


def unassigned_job_agents(unassigned: DataFrame) -> DataFrame:
    """The agent to credit per job (case-sensitive stripped key), from the job's last row.

    A job whose last row names no agent stays listed with a null agent: it is
    on the list, but there is nobody to credit.
    """
    require_columns(unassigned, ["Job_No", "MSP_Agent", ORDER_COLUMN], "unassigned job list")
    keyed = unassigned.select(
        key_strip("Job_No").alias("job_key"), key_strip("MSP_Agent").alias("agent"), ORDER_COLUMN
    ).where(F.col("job_key").isNotNull())
    return keyed.groupBy("job_key").agg(F.max_by("agent", F.col(ORDER_COLUMN)).alias("agent"))


def immigration_order_flags(immigration: DataFrame) -> DataFrame:
    """One ``Y``/``N`` flag per canonical order id, from the id's first listed row."""
    require_columns(immigration, ["Order_Number", "Immigration_Order", ORDER_COLUMN], "immigration list")
    keyed = immigration.select(
        canonical_order_key("Order_Number").alias("order_key"),
        to_yes_no("Immigration_Order").alias("list_flag"),
        ORDER_COLUMN,
    ).where(F.col("order_key").isNotNull())
    return keyed.groupBy("order_key").agg(F.min_by("list_flag", F.col(ORDER_COLUMN)).alias("list_flag"))


# ---------------------------------------------------------------- revenue calendar


def _calendar_columns(calendar: DataFrame, partner: str) -> tuple[str, str]:
    stripped = {c.strip(): c for c in reversed(calendar.columns)}
    period = next((stripped[c] for c in CALENDAR_PERIOD_CANDIDATES if c in stripped), None)
    if period is None:
        raise KeyError("revenue calendar has no period column")
    needle = partner.upper().lower()
    date_col = next((c for c in calendar.columns if needle in c.strip().upper().lower()), None)
    if date_col is None:
        raise KeyError(f"revenue calendar has no date column for {partner}")
    return period, date_col


def calendar_usable(calendar: DataFrame, partner: str) -> DataFrame:
    """Calendar rows with a period key and a readable date for ``partner``."""
    period, date_col = _calendar_columns(calendar, partner)
    return calendar.select(
        key_fold_numeric(F.col(f"`{period}`")).alias("period_key"),
        parse_timestamp(F.col(f"`{date_col}`")).alias("cal_date"),
        ORDER_COLUMN,
    ).where(F.col("period_key").isNotNull() & F.col("cal_date").isNotNull())


def period_revenue_dates(
    calendar: DataFrame, partner: str, as_of: _dt.date, *, check: bool = True
) -> DataFrame:
    """Billing period key to the partner's revenue date text, moved into ``as_of``'s year.

    The last usable calendar row per period wins. Dates print as ``M/d/yy``.
    """
    usable = calendar_usable(calendar, partner)
    if check:
        require_rows(usable, f"revenue calendar for {partner}")
    chosen = last_per_key(usable, ["period_key"])
    return chosen.select(
        F.lit(partner).alias("partner"),
        "period_key",
        format_short_date(rebase_year("cal_date", as_of)).alias("revenue_date"),
    )
