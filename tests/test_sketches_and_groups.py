"""Approximate dashboard queries within their stated error of the exact
answer, and advertiser identity groups against a union-find over the same
number-name pairs (exact answers computed with DuckDB over the same tables)."""

from __future__ import annotations

import math
import os

import pytest

from pressledger.functions import sqltext as Q
from pressledger.plans import identity, line_analytics, quality

from .compare import assert_same, duckdb_over
from .conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_accounts_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {r["market_key"]: (r["accounts"], r["lines"]) for r in line_analytics.approx_distinct_accounts_by_market(spark, path).collect()}
    exact = duckdb_over(path).sql(line_analytics.APPROX_DISTINCT_ACCOUNTS_BY_MARKET_EXACT_SQL).fetchall()
    assert set(got) == {r[0] for r in exact}
    for market, accounts, lines in exact:
        assert got[market][1] == lines
        assert abs(got[market][0] - accounts) <= 0.05 * accounts


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_quantiles_within_rank_error(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {r["section_key"]: r for r in line_analytics.approx_revenue_quantiles_by_section(spark, path).collect()}
    values = duckdb_over(path).sql(
        f"SELECT {Q.fold(Q.strip('Section'))} AS k, CAST({Q.strip('Revenue')} AS DOUBLE) AS v FROM market_job_lines "
        f"WHERE regexp_full_match({Q.strip('Revenue')}, '{Q.PLAIN_DECIMAL}')"
    ).fetchall()
    groups: dict = {}
    for k, v in values:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_reps_meet_the_thresholds(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {r["rep_key"]: r["lines"] for r in line_analytics.approx_frequent_reps(spark, path).collect()}
    con = duckdb_over(path)
    total = con.sql("SELECT count(*) FROM market_job_lines").fetchall()[0][0]
    exact = dict(con.sql(
        f"SELECT {Q.fold(Q.strip('Full_Name_LF'))}, count(*) FROM market_job_lines WHERE Full_Name_LF IS NOT NULL GROUP BY 1"
    ).fetchall())
    for rep, lines in exact.items():
        if lines >= 0.01 * total:
            assert rep in got
        if lines < 0.009 * total:
            assert rep not in got
    for rep, lines in got.items():
        assert abs(lines - exact[rep]) <= 0.001 * total


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for number, name in pairs:
        nodes = [n for n in (("0", number) if number else None, ("1", name) if name else None) if n]
        for node in nodes:
            find(node)
        if len(nodes) == 2:
            a, b = find(nodes[0]), find(nodes[1])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for group in members.values():
        root = min(group)
        for kind, key in group:
            out[("number" if kind == "0" else "name", key)] = (root[1], len(group))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_groups_match_union_find(spark, folder):
    path = os.path.join(data_root(), folder)
    pairs = duckdb_over(path).sql(
        f"SELECT DISTINCT {Q.key_fold_numeric('Account_Number')}, {Q.key_fold_numeric('Complete_Name')} FROM strategic_accounts "
        f"UNION SELECT DISTINCT {Q.key_fold_numeric('Child_Acct_No')}, {Q.key_fold_numeric('Child_Acct_Name')} FROM market_job_lines"
    ).fetchall()
    expected = _union_find_groups(pairs)
    got = {(r["kind"], r["node"]): (r["group_id"], r["members"]) for r in identity.account_identity_groups(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_profile_matches_reference_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same(quality.column_type_profile(spark, path), duckdb_over(path), quality.COLUMN_TYPE_PROFILE_SQL)
