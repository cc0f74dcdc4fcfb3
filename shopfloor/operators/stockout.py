"""How likely products are to sell out, judged by what became of similar expectations before.

A product's expected demand comes from its last year, with the last 60 days counted twice and a part of the average product's
sales mixed in, so that products sold rarely or never have an expectation too.  How far demand then departs from such an
expectation is taken from all products at two earlier dates, among products expected to sell about as much.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR, RECENT, AVERAGE_DAYS = 365, 60, 100
POINTS = 200
LEAST_HISTORIES = 30


def _units(after: dt.date, until: dt.date) -> Column:
    return F.coalesce(F.sum(F.when((F.col("sale_date") > F.lit(after)) & (F.col("sale_date") <= F.lit(until)), F.col("quantity"))), F.lit(0))


def expected_demand(sales: DataFrame, products: DataFrame, as_of: dt.date, days_ahead: int) -> DataFrame:
    """(product_id, expected, sold): units expected in the ``days_ahead`` days after ``as_of``, and those ``sales`` has there."""
    day = functools.partial(dt.timedelta)
    units = sales.where(F.col("sale_date") > F.lit(as_of - dt.timedelta(YEAR))).groupBy("product_id").agg(
        _units(as_of - dt.timedelta(YEAR), as_of).alias("year"), _units(as_of - dt.timedelta(RECENT), as_of).alias("recent"),
        _units(as_of, as_of + dt.timedelta(days_ahead)).alias("sold"))
    every = products.select("product_id").join(units, "product_id", "left").fillna(0)
    average = every.agg((F.avg("year") / YEAR).alias("average"))
    expected = days_ahead * (F.col("year") + F.col("recent") + AVERAGE_DAYS * F.col("average")) / (YEAR + RECENT + AVERAGE_DAYS)
    return every.crossJoin(F.broadcast(average)).select("product_id", expected.alias("expected"), "sold")


def stockout_probability(sales: DataFrame, products: DataFrame, as_of: dt.date, days_ahead: int = 90) -> DataFrame:
    """(product_id, probability) that each product in stock sells at least that stock in the ``days_ahead`` days after ``as_of``.

    Only sales up to ``as_of`` are used.  Earlier expectations are those made ``days_ahead`` days and a year before, the
    latter for the same season.  Without any, the probability follows from the expectation alone, and it is 0 without sales.
    """
    past = sales.where(F.col("sale_date") <= F.lit(as_of))
    size = F.floor(F.log2("expected"))
    earlier = [expected_demand(past, products, as_of - dt.timedelta(days=d), days_ahead) for d in sorted({days_ahead, max(YEAR, days_ahead)})]
    ratios = functools.reduce(DataFrame.unionByName, earlier).where("expected > 0").select(size.alias("size"), (F.col("sold") / F.col("expected")).alias("ratio"))
    points = [(i + 0.5) / POINTS for i in range(POINTS)]
    # One row for each power of two, and one under null for all sizes together.
    spread = ratios.rollup("size").agg(F.count("*").alias("histories"), F.percentile_approx("ratio", points, 10_000).alias("ratios"))
    own = spread.where(F.col("size").isNotNull() & (F.col("histories") >= LEAST_HISTORIES)).select("size", "ratios")
    every = spread.where("size is null").agg(F.first("ratios").alias("all_ratios"))
    stocked = expected_demand(past, products, as_of, days_ahead).join(products.where("stock > 0").select("product_id", "stock"), "product_id")
    judged = stocked.withColumn("size", size).join(own, "size", "left").crossJoin(F.broadcast(every))
    reached = F.size(F.filter(F.coalesce("ratios", "all_ratios"), lambda r: r * F.col("expected") >= F.col("stock"))) / POINTS
    known = F.coalesce("ratios", "all_ratios").isNotNull()
    return judged.select("product_id", F.when(F.col("expected") <= 0, 0.0).when(known, reached).otherwise(
        F.col("expected") / (F.col("expected") + F.col("stock"))).alias("probability"))
