"""Seasonal forecasts and stockout risk: held against what happened afterwards, and on small made-up histories."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.operators import forecast as FC
from shopfloor.operators.sales import known_sales
from shopfloor.operators.seasonal import seasonal_forecast
from shopfloor.operators.stockout import stockout_probability
from shopfloor.plans.forecast import seasonal_sales_forecast
from shopfloor.sources.tables import Tables

CUT = dt.date(2024, 9, 30)


def test_forecast_follows_week_and_year(spark):
    # Made-up revenue: a trend, busy Saturdays and a wave over the year.
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(1000)]

    def revenue(d):
        return 1000 + (d - days[0]).days + 400 * (d.weekday() == 5) + 300 * float(np.sin(2 * np.pi * (d.timetuple().tm_yday - 1) / 365.25))

    rows = [(days[-1], d, revenue(d)) for d in days]
    got = seasonal_forecast(spark.createDataFrame(rows, "cutoff date, sale_date date, total_amount double"), "cutoff").collect()
    assert [r.date for r in sorted(got, key=lambda r: r.date)] == [days[-1] + dt.timedelta(days=i) for i in range(1, 31)]
    # The busiest days count in part only, so Saturdays may fall a little short.
    assert all(abs(r.predicted_sales - revenue(r.date)) < 100 for r in got)


def test_short_histories_have_no_forecast_and_none_is_negative(spark):
    kind = "cutoff date, sale_date date, total_amount double"
    falling = [(dt.date(2024, 1, 20), dt.date(2024, 1, d), 2000.0 - 100 * d) for d in range(1, 21)]
    assert seasonal_forecast(spark.createDataFrame(falling[:6], kind), "cutoff").count() == 0
    assert seasonal_forecast(spark.createDataFrame([], kind), "cutoff").count() == 0
    assert all(r.predicted_sales >= 0 for r in seasonal_forecast(spark.createDataFrame(falling, kind), "cutoff").collect())


def test_season_beats_the_line(spark, sf001):
    t = Tables(spark, sf001)
    daily = known_sales(t.purchases, t.products, t.customers).groupBy("sale_date").agg(F.sum("total_amount").alias("total_amount")).cache()
    found = seasonal_sales_forecast(spark, sf001).cache()
    assert found.groupBy("cutoff").count().where("count <> 30").isEmpty() and found.select("cutoff").distinct().count() == 7
    ends = [r.cutoff for r in found.where("cutoff < '2024-12-01'").select("cutoff").distinct().collect()]
    rows = daily.crossJoin(spark.createDataFrame([(e,) for e in ends], "cutoff date")).where("sale_date <= cutoff")
    line = FC.sales_forecast(FC.daily_series(rows, ["cutoff"]), group_cols=["cutoff"]).select("cutoff", "date", F.col("predicted_sales").alias("line"))
    error = found.join(line, ["cutoff", "date"]).join(daily.withColumnRenamed("sale_date", "date"), "date").agg(
        F.avg(F.abs(F.col("predicted_sales") - F.col("total_amount"))).alias("season"), F.avg(F.abs(F.col("line") - F.col("total_amount"))).alias("line")).first()
    assert error.season < error.line


@pytest.mark.parametrize("sales", [[], [(1, 5, dt.date(2024, 9, 1))]])
def test_risk_without_a_past(spark, sales):
    products = spark.createDataFrame([(1, 2), (2, 500), (3, 0)], "product_id bigint, stock bigint")
    got = dict(stockout_probability(spark.createDataFrame(sales, "product_id bigint, quantity bigint, sale_date date"), products, CUT).collect())
    assert set(got) == {1, 2} and (got[1] > got[2] if sales else got == {1: 0.0, 2: 0.0})


def test_later_sales_do_not_matter(spark, tiny):
    t = Tables(spark, tiny)
    whole = stockout_probability(t.purchases, t.products, CUT)
    assert whole.exceptAll(stockout_probability(t.purchases.where(F.col("sale_date") <= F.lit(CUT)), t.products, CUT)).isEmpty()
