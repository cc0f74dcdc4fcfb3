"""Approximate jobs against their exact counterparts and stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopfloor.plans import approx as P
from shopfloor.plans import segments as SG
from shopfloor.sources.tables import Tables


def test_daily_buyers_within_five_percent(spark, sf001):
    exact = {r.sale_date: r.n for r in Tables(spark, sf001).purchases.groupBy("sale_date")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    got = {r.sale_date: r.buyers_estimate for r in P.approx_daily_buyers(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    sales = Tables(spark, sf001).purchases
    units = {r.product_id: r.u for r in sales.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.units_estimate for r in P.approx_top_products(spark, sf001).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - units[p]) <= 0.005 * total for p in got)


def test_heavy_hitters_with_tiny_summaries(spark, sf001):
    from shopfloor.operators.approx import heavy_hitters
    sales = Tables(spark, sf001).purchases.repartition(16)
    units = {r.product_id: r.u for r in sales.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id for r in heavy_hitters(sales, counters=400).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= got


def test_approx_quintiles_differ_by_at_most_one(spark, sf001):
    exact = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in SG.rfm_quintile_scores(spark, sf001).collect()}
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in P.approx_rfm_quintiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    diffs = [max(abs(a - b) for a, b in zip(got[c], exact[c])) for c in exact]
    assert max(diffs) <= 1
    assert sum(1 for d in diffs if d) <= 0.06 * len(exact)
