"""Approximate jobs for very large inputs: distinct buyers, heavy hitters, quintile scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import approx as AP
from shopfloor.operators import rfm as R
from shopfloor.operators.sales import known_sales
from shopfloor.sources.tables import Tables


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per day over all recorded sales."""
    return AP.daily_distinct_buyers(Tables(spark, root).purchases)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter products by units (at least 1% of all units), found in one pass."""
    return AP.heavy_hitters(Tables(spark, root).purchases)


def approx_rfm_quintiles(spark: SparkSession, root: str) -> DataFrame:
    """Quintile RFM scores from approximate positions (error at most 1% of buyers)."""
    t = Tables(spark, root)
    metrics = R.rfm_metrics(R.buyer_state(known_sales(t.purchases, t.products, t.customers)))
    return AP.approx_quintile_scores(metrics)
