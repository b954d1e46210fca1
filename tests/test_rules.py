"""Hand-derived cases for every tie-break and rule of the tagging steps.

All inputs are tiny tables built here; names, numbers and dates are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pressledger.functions.text import canonical_order_id, to_yes_no
from pressledger.operators import conflicts as C
from pressledger.operators import lookups as L
from pressledger.operators import tagging as T
from pressledger.operators.rollup import rollup_first_sum_count
from pressledger.plans import lakecrest
from pressledger.sinks.layout import project_layout


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("src_row").collect()]


def test_rollup_takes_first_non_null_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [(1, None, 10.0, "1"), (2, "b", 5.0, "1"), (3, "c", 7.0, None)],
        "src_row long, rep string, amount double, key string",
    ).withColumn("amount", F.col("amount").cast("decimal(18,4)"))
    out = rollup_first_sum_count(df, group_column="key", value_column="amount", carry=["rep"]).collect()
    assert [(r["rep"], r["key"], float(r["amount"]), r["Count of matches"]) for r in out] == [("b", "1", 15.0, 2)]


def test_strategic_flag_is_strictly_before_and_never_null(spark):
    facts = spark.createDataFrame(
        [(1, "42", "2024-06-29"), (2, "42", "2024-06-30"), (3, "42", None)], "src_row long, acct string, d string"
    )
    accounts = spark.createDataFrame(
        [("Northfield", "42", "x", "2024-06-30", None, 10)],
        "Company string, Account_Number string, Complete_Name string, Strategic_End_Date string, Salesperson string, src_row long",
    )
    keys = L.strategic_account_keys(L.partner_strategic_accounts(accounts, "Northfield"))
    out = T.tag_strategic_accounts(facts, keys, key_pairs=[("acct", "account")], date_column="d", output_column="f")
    assert rows(out, "f") == [(1,), (0,), (0,)]


def test_expired_account_match_does_not_fall_through_to_name(spark):
    facts = spark.createDataFrame([(1, "42", "Acme", "2024-06-01")], "src_row long, acct string, name string, d string")
    accounts = spark.createDataFrame(
        [("Northfield", "42", None, "2024-01-01", None, 10), ("Northfield", None, "acme", "2025-01-01", None, 11)],
        "Company string, Account_Number string, Complete_Name string, Strategic_End_Date string, Salesperson string, src_row long",
    )
    keys = L.strategic_account_keys(L.partner_strategic_accounts(accounts, "Northfield"))
    out = T.tag_strategic_accounts(
        facts, keys, key_pairs=[("acct", "account"), ("name", "name")], date_column="d", output_column="f"
    )
    assert rows(out, "f") == [(0,)]


def test_unreadable_dates_are_removed_before_the_first_row_is_chosen(spark):
    facts = spark.createDataFrame([(1, "42.0", "2024-06-01")], "src_row long, acct string, d string")
    accounts = spark.createDataFrame(
        [("Northfield", "42", None, "TBD", None, 10), ("Northfield", "42", None, "2025-01-01", None, 11)],
        "Company string, Account_Number string, Complete_Name string, Strategic_End_Date string, Salesperson string, src_row long",
    )
    keys = L.strategic_account_keys(L.partner_strategic_accounts(accounts, "Northfield"))
    out = T.tag_strategic_accounts(facts, keys, key_pairs=[("acct", "account")], date_column="d", output_column="f")
    assert rows(out, "f") == [(1,)]


def test_salesperson_comes_from_the_last_row_while_the_date_comes_from_the_first(spark):
    facts = spark.createDataFrame([(1, "42", "2024-06-01", "rep")], "src_row long, acct string, d string, op string")
    accounts = spark.createDataFrame(
        [("Bayhaven", "42", None, "2025-01-01", "a", 10), ("Bayhaven", "42", None, "2024-01-01", "b", 11)],
        "Company string, Account_Number string, Complete_Name string, Strategic_End_Date string, Salesperson string, src_row long",
    )
    keys = L.strategic_account_keys(L.partner_strategic_accounts(accounts, "Bayhaven"))
    out = T.tag_strategic_accounts(
        facts, keys, key_pairs=[("acct", "account")], date_column="d", output_column="f", rep_column="op"
    )
    assert rows(out, "f", "op") == [(1, "b")]


def test_legal_ads_are_cleared_then_re_flagged_by_the_order_list(spark):
    facts = spark.createDataFrame([(1, "7", "Legal Notice", 1)], "src_row long, job string, ad string, f int")
    cleared = T.clear_legal_ads(facts, ad_type_column="ad", flag_column="f")
    assert rows(cleared, "f") == [(0,)]
    orders = spark.createDataFrame([("Northfield", "7", None, 1)], "Company string, Order_Number string, Salesperson string, src_row long")
    out = T.enforce_strategic_orders(cleared, L.strategic_order_keys(orders, "Northfield"), order_column="job", flag_column="f")
    assert rows(out, "f") == [(1,)]


def test_order_list_credits_only_newly_flagged_rows(spark):
    facts = spark.createDataFrame([(1, "7", 1, "x"), (2, "8", 0, "y")], "src_row long, job string, f int, op string")
    orders = spark.createDataFrame(
        [("Bayhaven", "7", "s1", 1), ("Bayhaven", "8", "s2", 2)], "Company string, Order_Number string, Salesperson string, src_row long"
    )
    out = T.enforce_strategic_orders(
        facts, L.strategic_order_keys(orders, "Bayhaven"), order_column="job", flag_column="f", rep_column="op"
    )
    assert rows(out, "f", "op") == [(1, "x"), (1, "s2")]


def test_welcome_back_uses_the_first_usable_row(spark):
    facts = spark.createDataFrame([(1, "9", "2024-06-01")], "src_row long, job string, d string")
    welcome = spark.createDataFrame(
        [("Northfield", "9", "2024-01-01", 1), ("Northfield", "9", "2025-01-01", 2)],
        "Company string, Order_Number string, Welcome_Back_End_Date string, src_row long",
    )
    out = T.tag_welcome_back(
        facts, L.welcome_back_end_dates(welcome, "Northfield"), order_column="job", date_column="d", output_column="w"
    )
    assert rows(out, "w") == [(0,)]


def test_revenue_date_takes_the_last_calendar_row_and_moves_it_into_the_as_of_year(spark):
    facts = spark.createDataFrame([(1, "3.0"), (2, "4")], "src_row long, period string")
    calendar = spark.createDataFrame(
        [("3", "2023-03-05", 1), ("3", "2023-03-06", 2)], "Period_No string, Northfield_Rev_Date string, src_row long"
    )
    dates = L.period_revenue_dates(calendar, "Northfield", dt.date(2025, 9, 17))
    out = T.attach_revenue_date(facts, dates, period_column="period", output_column="rd")
    assert rows(out, "rd") == [("3/6/25",), (None,)]


def test_leap_day_moves_to_the_28th_in_a_common_year(spark):
    calendar = spark.createDataFrame([("2", "2024-02-29", 1)], "Period_No string, Northfield_Rev_Date string, src_row long")
    out = L.period_revenue_dates(calendar, "Northfield", dt.date(2025, 9, 17)).collect()
    assert out[0]["revenue_date"] == "2/28/25"


def test_month_start_stamp(spark):
    facts = spark.createDataFrame([(1,)], "src_row long")
    out = T.stamp_month_start(facts, dt.date(2025, 9, 17), output_column="rd")
    assert rows(out, "rd") == [("9/1/25",)]


def test_unlisted_section_without_a_category_column_is_other(spark):
    facts = spark.createDataFrame([(1, "Unknown")], "src_row long, Section string")
    classes = spark.createDataFrame([("Obits", "MSP", 1)], "Class_Code_In_Client_Data string, Ad_Category string, src_row long")
    out = T.classify_section(facts, L.section_category_map(classes), section_column="Section", output_column="MSP")
    assert rows(out, "MSP") == [("Other",)]


def test_conflicting_order_ids_written_differently_are_one_order_and_are_settled(spark):
    lines = spark.createDataFrame(
        [("1,200", "y", 1), ("1200.0", "N", 2), ("1200", None, 3)], "OrderURN string, ImmigrationAD string, src_row long"
    )
    listed = spark.createDataFrame([("1200", "true", 1)], "Order_Number string, Immigration_Order string, src_row long")
    out = C.resolve_flag_conflicts(lines, L.immigration_order_flags(listed))
    assert rows(out, "ImmigrationAD") == [("Y",), ("Y",), ("Y",)]


def test_agreeing_flags_are_not_a_conflict(spark):
    lines = spark.createDataFrame(
        [("5", "y", 1), ("5", "Y ", 2), ("5", None, 3)], "OrderURN string, ImmigrationAD string, src_row long"
    )
    listed = spark.createDataFrame([("5", "false", 1)], "Order_Number string, Immigration_Order string, src_row long")
    out = C.resolve_flag_conflicts(lines, L.immigration_order_flags(listed))
    assert rows(out, "ImmigrationAD") == [("y",), ("Y ",), (None,)]


def test_yes_no_truth_set_is_narrow(spark):
    df = spark.createDataFrame([("1",), ("TRUE",), (" 1 ",), ("Y",), ("yes",), ("2",), (None,)], "v string")
    assert [r[0] for r in df.select(to_yes_no("v")).collect()] == ["Y", "Y", "Y", "N", "N", "N", "N"]


@pytest.mark.parametrize(
    "raw,canonical",
    [("1,200.0", "1200"), ("001200", "1200"), ("1e3", "1000"), (" AbC ", "abc"), ("", ""), (None, ""), ("12.5", "12.5")],
)
def test_canonical_order_id(spark, raw, canonical):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(canonical_order_id("v")).first()[0] == canonical


def test_layout_keeps_listed_columns_in_order_and_skips_absent_ones(spark):
    df = spark.createDataFrame([(1, 2, 3)], "B int, A int, C int")
    assert project_layout(df, ["A", "B", "D"]).columns == ["A", "B"]


def test_rep_membership_ignores_case_and_padding_but_not_the_pool(spark):
    facts = spark.createDataFrame([(1, " DOE, JO "), (2, "Pool, Pool")], "src_row long, rep string")
    roster = spark.createDataFrame(
        [("Northfield", "doe, jo", None, 1), ("Northfield", "Pool, Pool", None, 2)],
        "Systems string, Agent_Names string, Full_Name string, src_row long",
    )
    out = T.tag_rep_membership(facts, L.partner_agent_keys(roster, "Northfield"), rep_column="rep", output_column="tag")
    assert rows(out, "tag") == [("MSP",), ("Non-MSP",)]


def test_placeholder_reps_take_the_last_listed_agent_or_the_pool(spark):
    facts = spark.createDataFrame(
        [(1, "7", "Assigned, Not", "Non-MSP"), (2, "8", "Assigned, Not", "Non-MSP")], "src_row long, job string, rep string, tag string"
    )
    listed = spark.createDataFrame([("7", "a", 1), ("7", "b", 2)], "Job_No string, MSP_Agent string, src_row long")
    out = T.reassign_placeholder_reps(
        facts, L.unassigned_job_agents(listed), job_column="job", rep_column="rep", tag_column="tag"
    )
    assert rows(out, "rep", "tag") == [("b", "MSP"), ("Pool, Pool", "Non-MSP")]


# ---------------------------------------------------------------- error contract


def test_missing_fact_column_names_it(spark):
    facts = spark.createDataFrame([(1,)], "src_row long")
    with pytest.raises(KeyError, match="job"):
        T.enforce_strategic_orders(facts, spark.createDataFrame([], "order_key string, salesperson string"), order_column="job", flag_column="f")


def test_no_usable_strategic_rows_fails(spark):
    accounts = spark.createDataFrame(
        [("Northfield", "42", None, "TBD", None, 10)],
        "Company string, Account_Number string, Complete_Name string, Strategic_End_Date string, Salesperson string, src_row long",
    )
    with pytest.raises(ValueError, match="no usable rows"):
        L.partner_strategic_accounts(accounts, "Northfield")


def test_calendar_without_a_partner_column_fails(spark):
    calendar = spark.createDataFrame([("1", "2024-01-01", 1)], "Period_No string, Other_Rev_Date string, src_row long")
    with pytest.raises(KeyError):
        L.period_revenue_dates(calendar, "Northfield", dt.date(2025, 9, 17))


def test_no_key_pairs_fails(spark):
    facts = spark.createDataFrame([(1, "x")], "src_row long, d string")
    with pytest.raises(ValueError):
        T.tag_strategic_accounts(facts, facts, key_pairs=[], date_column="d", output_column="f")


def test_death_notices_of_named_reps_go_to_the_pool(spark):
    section = "Pool Death Notices"
    facts = spark.createDataFrame(
        [(1, section, "Doe, Ann", "MSP"), (2, f" {section} ", " Doe, Ann ", "MSP"), (3, section, "doe, ann", "MSP"),
         (4, section.lower(), "Doe, Ann", "MSP"), (5, f"{section} East", "Doe, Ann", "MSP"), (6, None, "Doe, Ann", "MSP"), (7, section, None, "MSP")],
        "src_row long, section string, rep string, tag string",
    )
    out = T.override_section_reps(
        facts, section=section, rep_names=["Doe, Ann"], section_column="section", rep_column="rep", tag_column="tag"
    )
    changed = [("Pool, Pool", "Non-MSP")] * 2
    assert rows(out, "rep", "tag") == [*changed, *[("doe, ann", "MSP")], *[("Doe, Ann", "MSP")] * 3, (None, "MSP")]


def test_every_listed_job_goes_to_its_last_named_agent(spark):
    facts = spark.createDataFrame(
        [(1, "7", "News", "Doe, Ann"), (2, "8", "x Pool Death Notices", "Doe, Ann"), (3, "9", "Pool Death Notices", None), (4, None, None, "Doe, Ann")],
        "src_row long, job string, section string, rep string",
    ).withColumn("tag", F.lit("MSP"))
    listed = spark.createDataFrame(
        [("7", " Roe, Bo ", 1), ("7", None, 2), ("9", "Roe, Bo", 3), ("9", "Poe, Cy", 4), (" 8", "Roe, Bo", 5), ("8.0", "Roe, Bo", 6), (None, "Roe, Bo", 7)],
        "Job_No string, MSP_Agent string, src_row long",
    )
    out = T.recredit_listed_jobs(
        facts, listed, section="Pool Death Notices", job_column="job", section_column="section", rep_column="rep", tag_column="tag"
    )
    assert rows(out, "rep", "tag", "source") == [
        (" Roe, Bo ", "Non-MSP", "list"), ("Pool, Pool", "Non-MSP", "section"), ("Poe, Cy", "Non-MSP", "list"), ("Doe, Ann", "MSP", "none")]


def test_the_time_of_day_counts_when_dates_are_compared(spark):
    facts = spark.createDataFrame([(1, "42", "2024-06-30 11:59:59"), (2, "42", "2024-06-30 12:00:00")], "src_row long, acct string, d string")
    accounts = spark.createDataFrame(
        [("Bayhaven", "42", None, "2024-06-30 12:00:00", None, 10)],
        "Company string, Account_Number string, Complete_Name string, Strategic_End_Date string, Salesperson string, src_row long",
    )
    keys = L.strategic_account_keys(L.partner_strategic_accounts(accounts, "Bayhaven"))
    out = T.tag_strategic_accounts(facts, keys, key_pairs=[("acct", "account")], date_column="d", output_column="f")
    assert rows(out, "f") == [(1,), (0,)]


def test_invoices_keep_their_values_and_fail_on_a_bad_number(spark):
    invoices = spark.createDataFrame(
        [(" Acme ", "12.0", "1/5/2025", "-3.5", "x")], "Parent_Acct string, Parent_Acct_No string, Issue_Date string, Revenue string, extra string"
    )
    out = lakecrest.invoice_report(invoices)
    assert out.columns == ["Parent_Acct", "Parent_Acct_No", "Issue_Date", "Revenue"]
    assert tuple(out.first()) == (" Acme ", 12.0, dt.date(2025, 1, 5), -3.5)
    with pytest.raises(ValueError, match="Revenue"):
        lakecrest.invoice_report(invoices.withColumn("Revenue", F.lit("1,200.00")))
