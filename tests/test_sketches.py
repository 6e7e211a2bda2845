"""Sketch-based estimates checked against exact answers computed by brute force."""

import math

from vereda.plans import marts, sketches

from .helpers import duck


def test_distinct_accounts_within_error(spark, sf001):
    est = {r["merchant_name"]: r for r in sketches.approx_distinct_accounts_per_merchant(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT merchant_name, count(DISTINCT account_id), count(*) FROM bank_transactions GROUP BY 1"
    ).fetchall()
    errors = []
    for name, distinct, rows in exact:
        e = est[name]
        assert e["rows"] == rows
        if distinct == 0:
            assert e["approx_accounts"] == 0
            continue
        err = abs(e["approx_accounts"] - distinct) / distinct
        assert err <= 0.10, (name, e, distinct)
        errors.append(err)
    assert sum(errors) / len(errors) <= 0.05


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["merchant_name"]: r for r in sketches.approx_amount_quantiles_per_merchant(spark, sf001).collect()}
    rows = duck(sf001).sql(
        "SELECT merchant_name, list(transaction_amount ORDER BY transaction_amount) FROM bank_transactions "
        "WHERE transaction_amount IS NOT NULL AND NOT isnan(transaction_amount) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(rows)
    for name, values in rows:
        n = len(values)
        assert got[name]["amounts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[name][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, q, v, target, lo, hi)


def test_heavy_hitters(spark, sf001):
    got = {r["merchant_name"]: r for r in sketches.approx_heavy_hitter_merchants(spark, sf001).collect()}
    con = duck(sf001)
    n = con.sql("SELECT count(*) FROM bank_transactions").fetchall()[0][0]
    for name, c in con.sql("SELECT merchant_name, count(*) FROM bank_transactions GROUP BY 1").fetchall():
        if c >= 0.01 * n:
            assert abs(got[name]["approx_rows"] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert name not in got


def test_sampled_estimate_total(spark, sf001):
    rows = marts.sampled_merchant_sentiment_estimate(spark, sf001).collect()
    exact = duck(sf001).sql(
        f"SELECT count(*) FROM ({marts.SILVER_ALL_TRANSACTIONS_SQL})"
    ).fetchall()[0][0]
    est = sum(r["est_transactions"] for r in rows)
    assert abs(est - exact) / exact < 0.15
