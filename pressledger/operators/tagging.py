"""Tagging facts from lookup lists: reps, strategic accounts and orders,
welcome-back orders, revenue dates and section categories.

Every step is a left join of the facts to a one-row-per-key lookup followed
by ``withColumns`` of ``when`` expressions, so it never changes the row count
and fuses with its neighbours into one stage. Lookup sides are broadcast only
when the caller has proven them small (see ``operators.joins``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressledger.functions.dates import format_short_date, parse_timestamp
from pressledger.functions.text import fold, key_fold, key_fold_numeric, key_strip, strip
from pressledger.operators.joins import maybe_broadcast
from pressledger.operators.lookups import PLACEHOLDER_REPS, POOL_REP
from pressledger.sources.tables import ORDER_COLUMN, require_columns

MSP = "MSP"
NON_MSP = "Non-MSP"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _moment(df: DataFrame, name: str) -> Column:
    """A fact date column with its time of day, whether stored typed or as text."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_timestamp(_c(name))
    return _c(name).cast("timestamp_ntz")


# ---------------------------------------------------------------- reps


def tag_rep_membership(
    facts: DataFrame, agent_keys: DataFrame, *, rep_column: str, output_column: str, small: bool = True
) -> DataFrame:
    """``MSP`` when the folded rep is one of the partner's agents, else ``Non-MSP``."""
    require_columns(facts, [rep_column], "facts")
    agents = maybe_broadcast(agent_keys.select(F.col("agent_key").alias("_agent_key")).distinct(), small)
    joined = facts.join(agents, fold(strip(_c(rep_column))) == F.col("_agent_key"), "left")
    return joined.withColumn(
        output_column, F.when(F.col("_agent_key").isNotNull(), MSP).otherwise(NON_MSP)
    ).drop("_agent_key")


def is_placeholder_rep(rep: Column) -> Column:
    return F.coalesce(fold(strip(rep)).isin(*PLACEHOLDER_REPS), F.lit(False))


def reassign_placeholder_reps(
    facts: DataFrame,
    job_agents: DataFrame,
    *,
    job_column: str,
    rep_column: str,
    tag_column: str | None,
    keep_match: bool = False,
    small: bool = True,
) -> DataFrame:
    """Re-credit placeholder reps from the unassigned-job list.

    A placeholder row whose job is listed takes the listed agent and ``MSP``;
    an unlisted one becomes ``Pool, Pool`` and ``Non-MSP``. Other rows are
    untouched. Both columns change in one step, on one condition. With
    ``keep_match``, ``_placeholder``, ``_job_listed`` and ``_agent_listed`` are kept.
    """
    require_columns(facts, [job_column, rep_column], "facts")
    lookup = maybe_broadcast(job_agents.select(F.col("job_key").alias("_job_key"), F.col("agent").alias("_agent")), small)
    placeholder = is_placeholder_rep(_c(rep_column))
    joined = facts.join(
        lookup, placeholder & (key_strip(_c(job_column).cast("string")) == F.col("_job_key")), "left"
    )
    hit = F.col("_agent").isNotNull()
    updates = {rep_column: F.when(placeholder, F.coalesce(F.col("_agent"), F.lit(POOL_REP))).otherwise(_c(rep_column))}
    if tag_column is not None and tag_column in facts.columns:
        updates[tag_column] = (
            F.when(placeholder & hit, MSP).when(placeholder, NON_MSP).otherwise(_c(tag_column))
        )
    if keep_match:
        updates |= {"_placeholder": placeholder, "_job_listed": F.col("_job_key").isNotNull(), "_agent_listed": hit}
    return joined.withColumns(updates).drop("_job_key", "_agent")


def override_section_reps(
    facts: DataFrame,
    *,
    section: str,
    rep_names: Sequence[str],
    section_column: str,
    rep_column: str,
    tag_column: str | None,
) -> DataFrame:
    """On the named section, credit listed reps to the pool: ``Pool, Pool`` and ``Non-MSP``.

    Section and names compare after stripping, case-sensitively.
    """
    hit = F.coalesce(
        (strip(_c(section_column)) == section) & strip(_c(rep_column)).isin(*rep_names), F.lit(False)
    )
    updates = {rep_column: F.when(hit, F.lit(POOL_REP)).otherwise(_c(rep_column))}
    if tag_column is not None and tag_column in facts.columns:
        updates[tag_column] = F.when(hit, F.lit(NON_MSP)).otherwise(_c(tag_column))
    return facts.withColumns(updates)


def recredit_listed_jobs(
    facts: DataFrame,
    unassigned: DataFrame,
    *,
    section: str,
    job_column: str,
    section_column: str,
    rep_column: str,
    tag_column: str,
    small: bool = True,
) -> DataFrame:
    """Credit every listed job to its listed agent, whoever its rep is; adds ``source``.

    First, jobs whose section contains ``section`` (case-sensitive) go to the pool.
    Then listed jobs go to the agent of their last row that names one; the job
    number must match exactly. Both count as ``Non-MSP``. ``source`` tells which
    step decided: ``list``, ``section`` or ``none``.
    """
    agents = (
        unassigned.where(F.col("MSP_Agent").isNotNull())
        .groupBy(F.col("Job_No").alias("_listed_job"))
        .agg(F.max_by("MSP_Agent", ORDER_COLUMN).alias("_agent"))
    )
    out = facts.join(maybe_broadcast(agents, small), _c(job_column) == F.col("_listed_job"), "left")
    pooled = F.coalesce(F.contains(_c(section_column), F.lit(section)), F.lit(False))
    source = F.when(F.col("_agent").isNotNull(), "list").when(pooled, "section").otherwise("none")
    updates = {
        "source": source,
        rep_column: F.coalesce("_agent", F.when(pooled, POOL_REP), _c(rep_column)),
        tag_column: F.when(source != "none", NON_MSP).otherwise(_c(tag_column)),
    }
    return out.withColumns(updates).drop("_listed_job", "_agent")


# ---------------------------------------------------------------- strategic accounts


def tag_strategic_accounts(
    facts: DataFrame,
    account_keys: DataFrame,
    *,
    key_pairs: Sequence[tuple[str, str]],
    date_column: str,
    output_column: str,
    rep_column: str | None = None,
    keep_match: bool = False,
    small: bool = True,
) -> DataFrame:
    """Flag rows dated strictly before the strategic end date of their account.

    ``key_pairs`` maps fact columns to key kinds (``account``, ``name``) in
    priority order: the first kind with a listed key supplies the end date,
    even when that date has passed (an expired match does not fall through).
    The flag is 1 or 0, never null. With ``rep_column``, flagged rows are
    credited to the first non-null salesperson across the kinds (each kind's
    last listed row). With ``keep_match``, ``_matched_by`` and ``_end_date``
    are kept for audits.
    """
    if not key_pairs:
        raise ValueError("strategic tagging needs at least one key pair")
    require_columns(facts, [date_column, *[c for c, _ in key_pairs]], "facts")
    if rep_column is not None:
        require_columns(facts, [rep_column], "facts")
    out = facts
    ends, sales, kinds = [], [], []
    for i, (fact_col, kind) in enumerate(key_pairs):
        side = maybe_broadcast(
            account_keys.where(F.col("key_kind") == kind).select(
                F.col("key").alias(f"_k{i}"),
                F.col("end_date").alias(f"_end{i}"),
                F.col("salesperson").alias(f"_sp{i}"),
            ),
            small,
        )
        out = out.join(side, key_fold_numeric(_c(fact_col).cast("string")) == F.col(f"_k{i}"), "left")
        ends.append(F.col(f"_end{i}"))
        sales.append(F.col(f"_sp{i}"))
        kinds.append((F.col(f"_k{i}").isNotNull(), kind))
    end = F.coalesce(*ends)
    flag = F.when(_moment(facts, date_column) < end, F.lit(1)).otherwise(F.lit(0))
    updates = {"_end_date": end, output_column: flag}
    matched = F.lit(None).cast("string")
    for hit, kind in reversed(kinds):
        matched = F.when(hit, F.lit(kind)).otherwise(matched)
    updates["_matched_by"] = matched
    if rep_column is not None:
        updates[rep_column] = F.when(flag == 1, F.coalesce(*sales, _c(rep_column))).otherwise(_c(rep_column))
    out = out.withColumns(updates)
    helper = [c for i in range(len(key_pairs)) for c in (f"_k{i}", f"_end{i}", f"_sp{i}")]
    out = out.drop(*helper)
    if not keep_match:
        out = out.drop("_matched_by", "_end_date")
    return out


def clear_legal_ads(facts: DataFrame, *, ad_type_column: str, flag_column: str) -> DataFrame:
    """Legal notices are never strategic: reset the flag where the ad type mentions legal."""
    legal = F.coalesce(F.instr(F.lower(_c(ad_type_column)), "legal") > 0, F.lit(False))
    return facts.withColumn(flag_column, F.when(legal, F.lit(0)).otherwise(_c(flag_column)))


def enforce_strategic_orders(
    facts: DataFrame,
    order_keys: DataFrame,
    *,
    order_column: str,
    flag_column: str,
    rep_column: str | None = None,
    keep_match: bool = False,
    small: bool = True,
) -> DataFrame:
    """Flag every listed order strategic, with no date test; never clears a flag.

    With ``rep_column``, rows the list newly flags are credited to the order's
    last listed salesperson when there is one. Flag and rep change together.
    With ``keep_match``, ``_order_listed`` is kept.
    """
    require_columns(facts, [order_column, flag_column], "facts")
    side = maybe_broadcast(
        order_keys.select(F.col("order_key").alias("_ok"), F.col("salesperson").alias("_osp")), small
    )
    out = facts.join(side, fold(strip(_c(order_column).cast("string"))) == F.col("_ok"), "left")
    hit = F.col("_ok").isNotNull()
    newly = hit & (F.coalesce(_c(flag_column), F.lit(0)) != 1)
    updates = {flag_column: F.when(hit, F.lit(1)).otherwise(_c(flag_column))}
    if rep_column is not None:
        require_columns(facts, [rep_column], "facts")
        updates[rep_column] = F.when(newly & F.col("_osp").isNotNull(), F.col("_osp")).otherwise(_c(rep_column))
    if keep_match:
        updates["_order_listed"] = hit
    return out.withColumns(updates).drop("_ok", "_osp")


def tag_welcome_back(
    facts: DataFrame,
    end_dates: DataFrame,
    *,
    order_column: str,
    date_column: str,
    output_column: str,
    keep_match: bool = False,
    small: bool = True,
) -> DataFrame:
    """1 when the row's order is on the welcome-back list and dated strictly before its end date.

    With ``keep_match``, ``_welcome_listed`` is kept.
    """
    require_columns(facts, [order_column, date_column], "facts")
    side = maybe_broadcast(end_dates.select(F.col("order_key").alias("_wk"), F.col("end_date").alias("_wend")), small)
    out = facts.join(side, fold(strip(_c(order_column).cast("string"))) == F.col("_wk"), "left")
    updates = {output_column: F.when(_moment(facts, date_column) < F.col("_wend"), F.lit(1)).otherwise(F.lit(0))}
    if keep_match:
        updates["_welcome_listed"] = F.col("_wk").isNotNull()
    return out.withColumns(updates).drop("_wk", "_wend")


# ---------------------------------------------------------------- dates and categories


def attach_revenue_date(
    facts: DataFrame, period_dates: DataFrame, *, period_column: str, output_column: str, small: bool = True
) -> DataFrame:
    """Revenue date text from the calendar by billing period; an unknown period gives null.

    The calendar holds one row per period; it is broadcast when proven small.
    """
    require_columns(facts, [period_column], "facts")
    side = maybe_broadcast(
        period_dates.select(F.col("period_key").alias("_pk"), F.col("revenue_date").alias("_rd")), small
    )
    out = facts.join(side, key_fold_numeric(_c(period_column).cast("string")) == F.col("_pk"), "left")
    return out.withColumn(output_column, F.col("_rd")).drop("_pk", "_rd")


def stamp_month_start(facts: DataFrame, as_of: _dt.date, *, output_column: str) -> DataFrame:
    """Stamp every row with the first day of ``as_of``'s month, as report text."""
    return facts.withColumn(output_column, format_short_date(F.lit(as_of.replace(day=1))))


def classify_section(
    facts: DataFrame, categories: DataFrame, *, section_column: str, output_column: str, small: bool = True
) -> DataFrame:
    """Category of the row's section; a miss or null category keeps the existing value or ``Other``."""
    require_columns(facts, [section_column], "facts")
    side = maybe_broadcast(categories.select(F.col("section_key").alias("_sk"), F.col("category").alias("_cat")), small)
    out = facts.join(side, key_fold(_c(section_column)) == F.col("_sk"), "left")
    fallback = _c(output_column) if output_column in facts.columns else F.lit("Other")
    return out.withColumn(output_column, F.coalesce(F.col("_cat"), fallback)).drop("_sk", "_cat")
