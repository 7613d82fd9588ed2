"""Approximate and sampled reports stay within their stated error against exact counts."""

from __future__ import annotations

import math

from tables import data_dir, duck
from sluice.plans import crm_reports

CURRENT_OPEN = (
    "SELECT tenant, upper(trim(currency)) AS currency, CAST(value AS DOUBLE) AS v FROM (SELECT *, row_number() OVER "
    "(PARTITION BY tenant, id ORDER BY update_time DESC NULLS LAST, fetched_at DESC, page_start DESC, page_pos DESC, "
    "slice, pull_status) AS rn FROM deal_pulls) WHERE rn = 1 AND status = 'open' AND value IS NOT NULL"
)


def test_distinct_deals_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = dict(((t, d), n) for t, d, n in duck(base).execute(
        "SELECT tenant, CAST(fetched_at AS DATE), count(DISTINCT id) FROM deal_pulls GROUP BY ALL").fetchall())
    got = {(r[0], r[1]): r[2] for r in crm_reports.approx_distinct_deals_daily(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    values = {}
    for t, c, v in duck(base).execute(CURRENT_OPEN).fetchall():
        values.setdefault((t, c), []).append(v)
    rows = crm_reports.approx_value_quantiles(spark, base).collect()
    assert {(r["tenant"], r["currency"]) for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[(r["tenant"], r["currency"])])
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            share = sum(x <= v for x in vals) / len(vals)
            assert abs(share - q) <= 0.01 + 1.0 / len(vals)


def test_top_owners_cover_heavy_hitters(spark):
    base = data_dir("sf0.01")
    sql = (
        "WITH o AS (SELECT CASE WHEN regexp_matches(trim(user_id), '^-?[0-9]+$') THEN TRY_CAST(trim(user_id) AS BIGINT) "
        "WHEN starts_with(trim(user_id), '{') THEN TRY_CAST(json_extract_string(user_id, '$.value') AS BIGINT) END AS owner "
        "FROM deal_pulls) SELECT owner, count(*) FROM o WHERE owner IS NOT NULL GROUP BY owner"
    )
    exact = dict(duck(base).execute(sql).fetchall())
    n = sum(exact.values())
    got = {r["owner_id"]: r["rows"] for r in crm_reports.approx_top_owners(spark, base).collect()}
    assert {o for o, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[o] >= 0.005 * n and abs(got[o] - exact[o]) <= 0.001 * n for o in got)


def test_audit_sample_is_reproducible_and_sized(spark):
    base = data_dir("sf0.1")
    a = crm_reports.deal_audit_sample(spark, base)
    b = crm_reports.deal_audit_sample(spark, base)
    assert sorted(a.collect()) == sorted(b.collect())
    current = duck(base).execute(
        "SELECT count(*) FROM (SELECT DISTINCT tenant, id FROM deal_pulls)").fetchone()[0]
    k = a.count()
    sd = math.sqrt(current * 0.01 * 0.99)
    assert abs(k - 0.01 * current) <= 4 * sd
    exact = {(t, i): (st, v) for t, i, st, v in duck(base).execute(
        "SELECT tenant, id, status, value FROM (SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY "
        "update_time DESC NULLS LAST, fetched_at DESC, page_start DESC, page_pos DESC, slice, pull_status) AS rn "
        "FROM deal_pulls) WHERE rn = 1").fetchall()}
    assert all(exact[(r["tenant"], r["id"])] == (r["status"], r["value"]) for r in a.collect())
