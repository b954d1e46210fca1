"""How the lookup lists match the partner reports, counted while the reports run.

The counts ride along with the run that produces a report, so a report and its
diagnostics always describe the same data, and cost one execution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pressledger.functions.dates import parse_timestamp
from pressledger.functions.text import contains_folded
from pressledger.operators import lookups as L
from pressledger.plans import bayhaven as B
from pressledger.plans import northfield as N
from pressledger.plans import ridgeport as R
from pressledger.plans.inputs import Inputs
from pressledger.sinks.layout import project_layout


def _flagged(name: str) -> Column:
    return F.col(f"`{name}`") == 1


def report_steps() -> dict[str, tuple]:
    """Per partner: its report with audit columns, its layout, and (step, target, matched, flagged) conditions."""
    every = F.lit(True)
    accounts = ("accounts", every, F.col("_matched_by").isNotNull(), _flagged("_account_flag"))
    dated = F.col(f"`{N.REVENUE_DATE}`").isNotNull()

    def orders(flag: str) -> tuple:
        return "orders", every, F.col("_order_listed"), _flagged(flag)

    def welcome(flag: str) -> tuple:
        return "welcome_back", every, F.col("_welcome_listed"), _flagged(flag)

    placeholders = ("placeholders", F.col("_placeholder"), F.col("_job_listed"), F.col("_agent_listed"))
    north = [accounts, orders(N.FLAG), welcome(N.WELCOME), ("revenue_date", every, dated, dated), placeholders]
    return {
        L.NORTHFIELD: (N.job_report_unprojected, N.REPORT_LAYOUT, north),
        L.RIDGEPORT: (R.order_report_unprojected, R.REPORT_LAYOUT, [accounts, orders(R.FLAG), welcome(R.WELCOME)]),
        L.BAYHAVEN: (B.insert_report_unprojected, B.REPORT_LAYOUT, [accounts, orders(B.FLAG)]),
    }


def lookup_rows(inputs: Inputs) -> dict[tuple[str, str], int]:
    """Usable rows of each list per partner and step, from one pass over each list."""

    def counted(table: str, usable: Column, step: str, partners: tuple[str, ...]) -> dict[tuple[str, str], int]:
        counts = [F.count_if(contains_folded(F.col("Company"), partner) & usable) for partner in partners]
        return {(partner, step): n for partner, n in zip(partners, inputs[table].agg(*counts).first())}

    return {
        **counted("strategic_accounts", parse_timestamp("Strategic_End_Date").isNotNull(), "accounts", L.REPORT_PARTNERS),
        **counted("strategic_orders", F.col("Order_Number").isNotNull(), "orders", L.REPORT_PARTNERS),
        **counted("welcome_back_orders", parse_timestamp("Welcome_Back_End_Date").isNotNull(), "welcome_back", (L.NORTHFIELD, L.RIDGEPORT)),
        (L.NORTHFIELD, "revenue_date"): L.calendar_usable(inputs["revenue_calendar"], L.NORTHFIELD).count(),
        (L.NORTHFIELD, "placeholders"): inputs["unassigned_jobs"].count(),
    }


def run_only(partner: str, report: DataFrame) -> None:
    """Run a report for its diagnostics alone: columns that these don't need aren't read."""
    report.select(F.lit(1)).write.format("noop").mode("overwrite").save()


def run_with_diagnostics(inputs: Inputs, write: Callable[[str, DataFrame], None] = run_only) -> DataFrame:
    """Run each partner report once and return how its lists matched in that run.

    ``write(partner, report)`` publishes a report and must read each row once.
    Returns per partner and step: ``lookup_rows`` (usable rows of the list),
    ``targets`` (report rows the step looks at), ``matched`` and ``flagged``.
    """
    usable, rows = lookup_rows(inputs), []
    for partner, (report, layout, steps) in report_steps().items():
        seen = Observation(f"matches-{partner}")
        counts = [
            F.count_if(condition).alias(f"{step}-{name}")
            for step, target, matched, flagged in steps
            for name, condition in (("targets", target), ("matched", target & matched), ("flagged", target & flagged))
        ]
        write(partner, project_layout(report(inputs).observe(seen, *counts), layout))
        rows += [(partner, step, usable[partner, step], *(seen.get[f"{step}-{n}"] for n in ("targets", "matched", "flagged"))) for step, *_ in steps]
    return inputs.spark.createDataFrame(rows, "partner string, step string, lookup_rows bigint, targets bigint, matched bigint, flagged bigint")


def strategic_match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner and tagging step: usable lookup rows, targets, matches and rows flagged."""
    return run_with_diagnostics(Inputs(spark, data_dir))
