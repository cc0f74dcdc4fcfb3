"""Approximate aggregates for very large inputs, each with a stated error bound."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.rfm import METRICS


def daily_distinct_buyers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per sale date (HyperLogLog++ with relative
    standard deviation ``rsd``; small days are counted nearly exactly)."""
    return sales.groupBy("sale_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate"))


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict = {}
        units = 0
        for pdf in batches:
            pdf = pdf.dropna(subset=["product_id", "quantity"])
            units += int(pdf["quantity"].sum())
            for pid, q in pdf.groupby("product_id")["quantity"].sum().items():
                totals[pid] = totals.get(pid, 0) + int(q)
            if len(totals) > 4 * counters:
                totals = _shrink(totals, counters)
        totals = _shrink(totals, counters)
        rows = [(int(k), int(v)) for k, v in totals.items()] + [(None, units)]
        yield pd.DataFrame(rows, columns=["product_id", "count"]).astype({"product_id": "Int64"})
    return summarise


def _shrink(totals: dict, counters: int) -> dict:
    """Weighted Misra-Gries reduction: subtract the (counters+1)-th largest
    count and keep what stays positive.  Each unit subtracted is matched by
    counters+1 units, so the undercount is at most total / (counters + 1)."""
    if len(totals) <= counters:
        return totals
    cut = sorted(totals.values(), reverse=True)[counters]
    return {k: v - cut for k, v in totals.items() if v > cut}


def heavy_hitters(sales: DataFrame, share: float = 0.01, slack: float = 0.5, counters: int = 1000) -> DataFrame:
    """Products whose units may reach ``share`` of all units, from one pass.

    Every partition keeps a Misra-Gries summary of at most ``counters``
    products; summaries are merged by summing (the merged undercount stays
    below U / (counters + 1)).  A product is returned when its estimate is at
    least ``share`` of U minus that bound, so every true heavy hitter is
    returned, and nothing under ``share * slack`` of U when the bound is
    below ``share * (1 - slack)`` of U.
    """
    summaries = sales.select("product_id", "quantity").mapInPandas(
        _misra_gries(counters), "product_id bigint, count bigint")
    merged = summaries.groupBy("product_id").agg(F.sum("count").alias("est"))
    total = merged.where(F.col("product_id").isNull()).select(F.col("est").alias("_u"))
    bound = F.col("_u") / (counters + 1)
    return (merged.where(F.col("product_id").isNotNull()).crossJoin(F.broadcast(total))
            .where(F.col("est") >= F.col("_u") * share - bound)
            .select("product_id", (F.col("est") + bound / 2).cast("double").alias("units_estimate")))


def approx_quintile_scores(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quintile scores from approximate positions, without sorting the buyers.

    For each metric the score boundaries are the rows at positions
    floor(j (n - 1) / 5) + 1, j = 1..4, in (value, customer id) order.  They
    are located with ``percentile_approx`` (rank error at most n / accuracy)
    on a double key: the value in hundredths, the smallest step of money, plus
    the id scaled into [0, 1), which keeps ties ordered by id.  Each buyer's score then counts the boundaries below
    it, a map-side comparison against one broadcast row.  Only the buyer
    count reaches the driver, to fix the sketch's quantile fractions.
    """
    stats = metrics.agg(F.count(F.lit(1)).alias("_n"), F.max("customer_id").alias("_maxid"))
    keyed = metrics.crossJoin(F.broadcast(stats))
    frac = F.col("customer_id").cast("double") / (F.col("_maxid").cast("double") + 1)
    keys = {m: F.round(F.col(m).cast("double") * 100) + frac for m in METRICS}
    keyed = keyed.select("customer_id", "_n", *[keys[m].alias(f"_{m}") for m in METRICS])
    n = int(stats.first()["_n"] or 0)
    fractions = [(((j * (n - 1)) // 5) + 1) / n for j in range(1, 5)] if n else [1.0] * 4
    bounds = keyed.groupBy("_n").agg(*[
        F.percentile_approx(f"_{m}", F.array(*[F.lit(p) for p in fractions]), accuracy).alias(f"q_{m}")
        for m in METRICS])
    scored = keyed.join(F.broadcast(bounds), "_n", "inner")

    def b(m):
        above = sum(F.when(F.col(f"_{m}") > F.col(f"q_{m}").getItem(j), 1).otherwise(0) for j in range(4))
        return (F.lit(1) + above).cast("int")

    return scored.select("customer_id", (6 - b("recency")).cast("int").alias("r_score"),
                         b("frequency").alias("f_score"), b("monetary").alias("m_score"))
