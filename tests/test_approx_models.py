"""Approximate, sampled and learnt results held to their error and quality bounds against exact values."""

import math
import os

import pytest
from pyspark.sql import functions as F

from retail_kpi.operators import approx, kpis
from retail_kpi.plans.reports import fact_from_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def fact(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} data")
    fact = fact_from_tables(spark, folder).cache()
    yield fact
    fact.unpersist()


def _rank_ok(values, got, q, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol * n + 1e-9 for r in ranks) or (
        ranks and min(ranks) - tol * n <= target <= max(ranks) + tol * n)


def test_approx_summary_within_two_percent(fact):
    exact = kpis.kpi_summary(fact).first()
    got = approx.approx_kpi_summary(fact).first()
    assert got.total_revenue == exact.total_revenue and got.profit_margin_pct == exact.profit_margin_pct
    for col in ("total_orders", "unique_customers"):
        assert abs(got[col] - exact[col]) <= 0.02 * exact[col]


def test_approx_customers_by_month_within_three_percent(fact):
    exact = {r.order_ym: (r.c, r.n) for r in fact.groupBy("order_ym").agg(
        F.countDistinct("customer_name").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    got = {r.order_ym: (r.customers, r.lines) for r in approx.approx_customers_by_month(fact).collect()}
    assert set(got) == set(exact)
    for k, (c, n) in exact.items():
        assert got[k][1] == n and abs(got[k][0] - c) <= 0.03 * c


def test_quantiles_have_ranks_within_bounds(fact):
    days = {}
    for r in fact.filter(F.col("fulfillment_days").isNotNull()).select("ship_mode", "fulfillment_days").collect():
        days.setdefault(r.ship_mode, []).append(r.fulfillment_days)
    for r in approx.approx_fulfillment_quantiles(fact).collect():
        vals = days[r.ship_mode]
        assert r.lines == len(vals)
        assert _rank_ok(vals, r.median_days, 0.5, 0.01) and _rank_ok(vals, r.p90_days, 0.9, 0.01)
    orders = [r.v for r in fact.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.sum(F.col("sales").cast("decimal(18,4)")).cast("double").alias("v")).collect()]
    q = approx.approx_order_value_quantiles(fact).first()
    assert q.orders == len(orders)
    for val, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        assert _rank_ok(orders, val, p, 0.005)


def test_top_customers_cover_heavy_hitters(fact):
    counts = {r.customer_name: r.n for r in fact.filter(F.col("customer_name").isNotNull())
              .groupBy("customer_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r.customer_name: r.lines for r in approx.approx_top_customers(fact).collect()}
    assert {c for c, k in counts.items() if k >= 0.002 * n} <= set(got)
    for c, k in got.items():
        assert counts[c] >= 0.001 * n and abs(k - counts[c]) <= 0.001 * n


def test_sampled_revenue_within_bound(fact):
    f = 0.25
    stats = {r.region: (r.s, r.s2) for r in fact.groupBy("region").agg(
        F.sum("sales").alias("s"), F.sum(F.col("sales") * F.col("sales")).alias("s2")).collect()}
    first = approx.sampled_revenue_by_region(fact, fraction=f, seed=7).collect()
    again = approx.sampled_revenue_by_region(fact.repartition(3), fraction=f, seed=7).collect()
    assert {r.region: tuple(r) for r in first} == {r.region: tuple(r) for r in again}
    for r in first:
        s, s2 = stats[r.region]
        assert abs(r.est_revenue - s) <= 4 * math.sqrt((1 - f) / f * s2)
