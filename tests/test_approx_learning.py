"""Approximate and learned queries, checked against exact answers computed in DuckDB or numpy."""

import datetime
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.plans import activity, approx
from oracle import run_sql


@pytest.fixture(params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_approx_buyers_within_five_percent(spark, base):
    got = {r["country"]: r["approx_buyers"] for r in approx.approx_buyers_by_country_job(spark, base).collect()}
    exact = run_sql(base, """
        WITH c AS (SELECT DISTINCT CustomerId, COALESCE(Country, 'Unknown') AS country FROM store_customers)
        SELECT c.country, COUNT(DISTINCT i.CustomerId) AS n FROM invoices i JOIN c ON c.CustomerId = i.CustomerId
        GROUP BY 1""")
    want = dict(zip(exact["country"], exact["n"]))
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_approx_track_reach_within_five_percent(spark, base):
    got = {r["track_id"]: r["approx_buyers"] for r in approx.approx_track_reach_job(spark, base).collect()}
    exact = run_sql(base, """
        SELECT l.TrackId AS t, COUNT(DISTINCT i.CustomerId) AS n
        FROM invoice_lines l JOIN invoices i ON i.InvoiceId = l.InvoiceId GROUP BY 1""")
    want = dict(zip(exact["t"], exact["n"]))
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_spend_quantiles_rank_bound(spark, base):
    spends = np.sort(run_sql(base, """
        WITH i AS (SELECT DISTINCT * FROM invoices)
        SELECT CAST(SUM(Total) AS DOUBLE) AS s FROM i GROUP BY CustomerId HAVING SUM(Total) IS NOT NULL""")["s"].to_numpy())
    n = len(spends)
    rows = approx.approx_spend_quantiles_job(spark, base).collect()
    assert [r["p"] for r in rows] == list(approx.SPEND_PROBABILITIES)
    for r in rows:
        ranks = np.nonzero(np.isclose(spends, r["spend"], atol=1e-9))[0] + 1
        assert len(ranks), "quantile must be one of the values"
        target = math.ceil(r["p"] * n)
        assert min(abs(ranks - target)) <= 0.01 * n


def test_heavy_hitters(spark, base):
    got = {r["track_id"]: r["approx_lines"] for r in approx.approx_heavy_hitter_tracks_job(spark, base).collect()}
    exact = run_sql(base, "SELECT TrackId AS t, COUNT(*) AS c FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1")
    total = exact["c"].sum()
    counts = dict(zip(exact["t"], exact["c"]))
    for t, c in counts.items():
        if c >= 0.01 * total:
            assert t in got
        if c < 0.009 * total:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.001 * total


def test_median_rank_bound(spark, base):
    got = {r["billing_country"]: r["median_total"] for r in approx.approx_median_invoice_by_country_job(spark, base).collect()}
    exact = run_sql(base, """
        SELECT BillingCountry AS k, LIST(CAST(Total AS DOUBLE) ORDER BY Total) AS v
        FROM (SELECT DISTINCT * FROM invoices) WHERE Total IS NOT NULL GROUP BY 1""")
    want = {k: np.array(v) for k, v in zip(exact["k"], exact["v"])}
    assert set(got) == set(want)
    for key, values in want.items():
        n = len(values)
        ranks = np.nonzero(np.isclose(values, got[key], atol=1e-9))[0] + 1
        assert len(ranks) and min(abs(ranks - math.ceil(0.5 * n))) <= 0.01 * n


def test_track_reach_matches_exact_sql(spark, base):
    from oracle import assert_same_rows

    assert_same_rows(approx.approx_track_reach_job(spark, base), run_sql(base, approx.APPROX_TRACK_REACH_SQL))


def test_thousands_of_small_groups_are_counted_exactly(spark):
    buyers = spark.range(60_000).selectExpr("id AS CustomerId", "CAST(id DIV 15 AS STRING) AS Country")
    got = approx.approx_buyers_by_country(buyers, buyers.union(buyers))
    assert got.count() == 4000 and got.where("approx_buyers <> 15").count() == 0


ACTIVE_SQL = """
WITH i AS (SELECT DISTINCT BillingCountry AS c, CAST(InvoiceDate AS DATE) AS d, CustomerId AS b FROM invoices WHERE InvoiceDate IS NOT NULL),
p AS (SELECT c, CAST(d + CAST(k AS INTEGER) AS DATE) AS day, b FROM i, range({days}) r(k))
SELECT c, day, COUNT(DISTINCT b) AS n FROM p WHERE day <= (SELECT MAX(d) FROM i) GROUP BY 1, 2
"""


@pytest.mark.parametrize("days", [30, 7])
def test_active_buyers_in_any_deliveries(spark, base, scratch_dir, days):
    invoices = spark.read.parquet(f"{base}/invoices.parquet")
    target = os.path.join(scratch_dir, "daily")
    for part in (F.col("InvoiceId") % 5 == 0, F.col("InvoiceId") % 5 > 0, F.col("InvoiceId") % 5 == 1):  # some twice
        activity.add_daily_buyers(invoices.where(part), target)
    got = {(r[0], r[1]): r[2] for r in activity.active_buyers_by_day(spark, target, days).collect()}
    exact = run_sql(base, ACTIVE_SQL.format(days=days)).astype(object)
    assert got == {(None if c != c else c, d.date()): n for c, d, n in exact.itertuples(index=False)}


def auc(scores, labels):
    ranks = scores.rank()
    return (ranks[labels].sum() - labels.sum() * (labels.sum() + 1) / 2) / (labels.sum() * (~labels).sum())
