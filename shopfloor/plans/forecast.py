"""Revenue forecast jobs: the daily series, trend fits, the 30-day forecast and its views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import forecast as FC
from shopfloor.operators.sales import known_sales
from shopfloor.operators.seasonal import seasonal_forecast
from shopfloor.plans.segments import month_ends
from shopfloor.session import cut_lineage, new_work_dir
from shopfloor.sources.files import export_csv
from shopfloor.sources.tables import Tables


def _series(t: Tables) -> DataFrame:
    return FC.daily_series(known_sales(t.purchases, t.products, t.customers))


def forecast_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with a day index from the first known sale."""
    return _series(Tables(spark, root))


def fit_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line through daily revenue."""
    return FC.fit_linear(_series(Tables(spark, root)))


def fit_quadratic(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares quadratic through daily revenue."""
    return FC.fit_quadratic(_series(Tables(spark, root)))


def fit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """In-sample error of both fits."""
    return FC.fit_metrics(_series(Tables(spark, root)))


def _forecast(spark, root, days_ahead=30, model="linear", confidence=90):
    return FC.sales_forecast(_series(Tables(spark, root)), days_ahead, model, confidence)


def sales_forecast(spark: SparkSession, root: str, days_ahead: int = 30, model: str = "linear",
                   confidence: int = 90) -> DataFrame:
    """Daily forecast with its band; exported as CSV (with week and month
    columns) beside the fit metrics."""
    series = cut_lineage(_series(Tables(spark, root)), "daily_series")
    forecast = cut_lineage(FC.sales_forecast(series, days_ahead, model, confidence), "forecast")
    out = new_work_dir(spark, "sales_forecast")
    export_csv(FC.forecast_export(forecast), f"{out}/forecast")
    export_csv(FC.fit_metrics(series).where(F.col("model") == model), f"{out}/fit_metrics")
    return forecast


def quadratic_sales_forecast(spark: SparkSession, root: str, days_ahead: int = 30,
                             confidence: int = 90) -> DataFrame:
    """The forecast with the quadratic trend model (the band still uses sale days - 2
    degrees of freedom)."""
    return _forecast(spark, root, days_ahead, "quadratic", confidence)


def forecast_bands(spark: SparkSession, root: str, days_ahead: int = 30,
                   levels: tuple[int, ...] = (80, 90, 95)) -> DataFrame:
    """The linear forecast with its band at each offered confidence level, one
    row per (confidence, date); the series is reduced once and reused."""
    series = cut_lineage(_series(Tables(spark, root)), "daily_series")
    parts = [FC.sales_forecast(series, days_ahead, "linear", c).select(F.lit(c).alias("confidence"), "*")
             for c in levels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_total(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the clipped 30-day predictions."""
    return FC.forecast_total(_forecast(spark, root))


def forecast_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Predicted revenue per ISO week."""
    return FC.forecast_weekly(_forecast(spark, root))


def forecast_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Predicted revenue per calendar month."""
    return FC.forecast_monthly(_forecast(spark, root))


def forecast_preview(spark: SparkSession, root: str) -> DataFrame:
    """First ten forecast days for display."""
    return FC.forecast_preview(_forecast(spark, root))


def history_and_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Actual daily revenue and the forecast as one tagged series."""
    t = Tables(spark, root)
    series = _series(t)
    return FC.history_and_forecast(series, FC.sales_forecast(series))


def category_forecast(spark: SparkSession, root: str, days_ahead: int = 30,
                      confidence: int = 90) -> DataFrame:
    """The linear forecast fitted separately for every exact category text.

    Sales are summed per (product, day) before the catalogue join, then every
    step of the forecast runs grouped by category in one job.
    """
    t = Tables(spark, root)
    per_product_day = (known_sales(t.purchases, t.products, t.customers)
                       .groupBy("product_id", "sale_date").agg(F.sum("total_amount").alias("total_amount")))
    by_category = per_product_day.join(t.products.select("product_id", "category"), "product_id", "inner")
    series = cut_lineage(FC.daily_series(by_category, ["category"]), "category_series")
    return FC.sales_forecast(series, days_ahead, "linear", confidence, ["category"])


def forecast_backtest(spark: SparkSession, root: str, first: str = "2024-06-30",
                      last: str = "2024-11-30", days_ahead: int = 30) -> DataFrame:
    """Out-of-sample error of the linear forecast made at several month-end cut-offs.

    Each daily revenue row is copied to the cut-offs on or after its date (an
    array filter, no join), and all forecasts are fitted in one grouped job.
    """
    t = Tables(spark, root)
    cutoffs = month_ends(dt.date.fromisoformat(first).replace(day=1), dt.date.fromisoformat(last))
    daily = (known_sales(t.purchases, t.products, t.customers)
             .groupBy("sale_date").agg(F.sum("total_amount").alias("total_amount")))
    options = F.array(*[F.lit(c) for c in cutoffs])
    per_cutoff = daily.select("sale_date", "total_amount",
                              F.explode(F.filter(options, lambda c: c >= F.col("sale_date"))).alias("cutoff"))
    series = cut_lineage(FC.daily_series(per_cutoff, ["cutoff"]), "cutoff_series")
    forecast = FC.sales_forecast(series, days_ahead, "linear", 90, ["cutoff"])
    actual = daily.select(F.col("sale_date").alias("date"), F.col("total_amount").cast("double").alias("_actual"))
    diff = forecast.join(actual, "date", "inner").select(
        "cutoff", (F.col("predicted_sales") - F.col("_actual")).alias("_d"))
    scored = diff.groupBy("cutoff").agg(F.count(F.lit(1)).alias("days_compared"),
                                        F.avg(F.abs("_d")).alias("mae"), F.avg("_d").alias("bias"))
    grid = spark.createDataFrame([(c,) for c in cutoffs], "cutoff date")
    return grid.join(scored, "cutoff", "left").select(
        "cutoff", F.coalesce("days_compared", F.lit(0)).cast("bigint").alias("days_compared"), "mae", "bias")


def seasonal_sales_forecast(spark: SparkSession, root: str, first: str = "2024-06-30", last: str = "2024-11-30",
                            days_ahead: int = 30) -> DataFrame:
    """Daily revenue expected after each month end and after the latest sale, by weekday and season.

    The forecasts from earlier month ends show what the method would have said then; month ends without later sales are left out.
    """
    t = Tables(spark, root)
    daily = cut_lineage(known_sales(t.purchases, t.products, t.customers).groupBy("sale_date").agg(
        F.sum("total_amount").alias("total_amount")), "daily_revenue")
    latest = daily.agg(F.max("sale_date")).first()[0]
    ends = [c for c in month_ends(dt.date.fromisoformat(first).replace(day=1), dt.date.fromisoformat(last)) if latest and c < latest]
    cutoffs = F.array(*[F.lit(c).cast("date") for c in [*ends, latest]])
    series = daily.select("sale_date", "total_amount", F.explode(F.filter(cutoffs, lambda c: c >= F.col("sale_date"))).alias("cutoff"))
    return seasonal_forecast(series, "cutoff", days_ahead)


# Student-t 0.95 quantile from the normal quantile z by the asymptotic
# expansion in 1/v (Abramowitz and Stegun 26.7.5); exact to ~1e-12 for v > 500.
_Z95 = 1.6448536269514722


def _t95(v: str) -> str:
    z = _Z95
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
    return f"({z!r} + {g1!r} / {v} + {g2!r} / ({v} * {v}) + {g3!r} / ({v} * {v} * {v}) + {g4!r} / ({v} * {v} * {v} * {v}))"


def forecast_sql(group: str | None = None) -> str:
    """CTEs ending in ``fc``: the 30-day linear 90% forecast, optionally per ``group``."""
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    src = ("(SELECT p.category, s.sale_date, s.total_amount FROM known s JOIN products p USING (product_id))"
           if group == "category" else "known")
    return f"""
known AS (SELECT s.* FROM purchases s
          WHERE s.product_id IN (SELECT product_id FROM products)
            AND s.customer_id IN (SELECT customer_id FROM customers)),
daily AS (SELECT {g}sale_date, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount FROM {src} k
          GROUP BY {g}sale_date),
series AS (SELECT {g}sale_date, CAST(sale_date - min(sale_date) OVER ({part}) AS INT) AS days_since_start,
                  total_amount FROM daily),
xy AS (SELECT {g}sale_date, CAST(days_since_start AS DOUBLE) AS x, CAST(total_amount AS DOUBLE) AS y FROM series),
fit AS (SELECT {g}regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, count(*) AS n,
               max(sale_date) AS last_date, max(x) AS last_x FROM xy {'GROUP BY ' + group if group else ''}),
res AS (SELECT {g}stddev_pop(y - (intercept + slope * x)) AS s FROM xy JOIN fit {on}
        {'GROUP BY ' + group if group else ''}),
par AS (SELECT fit.*, res.s * {_t95('(n - 2)')} AS margin FROM fit JOIN res {on} WHERE n >= 7),
raw AS (SELECT {g}CAST(last_date + CAST(d AS INT) AS DATE) AS date, intercept + slope * (last_x + d) AS yhat, margin
        FROM par CROSS JOIN range(1, 31) r(d)),
fc AS (SELECT {g}date, greatest(yhat, 0) AS predicted_sales, greatest(yhat - margin, 0) AS lower_bound,
              yhat + margin AS upper_bound FROM raw)
"""


_FC = forecast_sql()

FORECAST_SERIES_SQL = f"WITH {_FC} SELECT * FROM series"
FIT_LINEAR_SQL = f"WITH {_FC} SELECT intercept, slope FROM fit"
FIT_QUADRATIC_SQL = f"""WITH {_FC},
c AS (SELECT x - avg(x) OVER () AS u, avg(x) OVER () AS m, y FROM xy),
mo AS (SELECT max(m) AS m, covar_pop(u, u) AS suu, covar_pop(u, u * u) AS suw, covar_pop(u * u, u * u) AS sww,
              covar_pop(u, y) AS suy, covar_pop(u * u, y) AS swy, avg(y) AS my, avg(u * u) AS mw FROM c),
sol AS (SELECT m, (suy * sww - swy * suw) / (suu * sww - suw * suw) AS b_, 
               (swy * suu - suy * suw) / (suu * sww - suw * suw) AS c_, my, mw FROM mo)
SELECT (my - c_ * mw) - b_ * m + c_ * m * m AS a, b_ - 2 * c_ * m AS b, c_ AS c FROM sol"""
SALES_FORECAST_SQL = f"WITH {_FC} SELECT * FROM fc"
FORECAST_TOTAL_SQL = f"WITH {_FC} SELECT coalesce(sum(predicted_sales), 0) AS total FROM fc"
FORECAST_WEEKLY_SQL = f"""WITH {_FC}
SELECT CAST(isoyear(date) AS INT) AS iso_year, CAST(weekofyear(date) AS INT) AS iso_week,
       round_even(sum(predicted_sales), 2) AS predicted FROM fc GROUP BY 1, 2"""
FORECAST_MONTHLY_SQL = f"""WITH {_FC}
SELECT strftime(date, '%Y-%m') AS month, round_even(sum(predicted_sales), 2) AS predicted FROM fc GROUP BY 1"""
FORECAST_PREVIEW_SQL = f"""WITH {_FC}
SELECT strftime(date, '%Y-%m-%d') AS date, round_even(predicted_sales, 2) AS predicted_sales, lower_bound,
       upper_bound FROM fc ORDER BY fc.date LIMIT 10"""
HISTORY_AND_FORECAST_SQL = f"""WITH {_FC}
SELECT sale_date AS date, 'actual' AS kind, CAST(total_amount AS DOUBLE) AS value, NULL::DOUBLE AS lower_bound,
       NULL::DOUBLE AS upper_bound FROM series
UNION ALL SELECT date, 'forecast', predicted_sales, lower_bound, upper_bound FROM fc"""
CATEGORY_FORECAST_SQL = f"WITH {forecast_sql('category')} SELECT * FROM fc"

# Two-sided 80% and 95% bands use the 0.90 and 0.975 normal quantiles in the same expansion.
_Z = {80: 1.2815515655446004, 90: _Z95, 95: 1.959963984540054}


def _t_expansion(z: float, v: str) -> str:
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
    return f"({z!r} + {g1!r} / {v} + {g2!r} / ({v} * {v}) + {g3!r} / ({v} * {v} * {v}) + {g4!r} / ({v} * {v} * {v} * {v}))"


FORECAST_BANDS_SQL = f"""WITH {_FC},
lv(confidence, z) AS (VALUES {", ".join(f"({c}, {z!r})" for c, z in _Z.items())}),
bp AS (SELECT fit.*, lv.confidence, res.s * CASE lv.confidence
         {" ".join(f"WHEN {c} THEN {_t_expansion(z, '(n - 2)')}" for c, z in _Z.items())} END AS margin
       FROM fit JOIN res ON TRUE CROSS JOIN lv WHERE n >= 7),
br AS (SELECT confidence, CAST(last_date + CAST(d AS INT) AS DATE) AS date, intercept + slope * (last_x + d) AS yhat,
              margin FROM bp CROSS JOIN range(1, 31) r(d))
SELECT confidence, date, greatest(yhat, 0) AS predicted_sales, greatest(yhat - margin, 0) AS lower_bound,
       yhat + margin AS upper_bound FROM br"""

_QUAD = """
c AS (SELECT x, y, sale_date, x - avg(x) OVER () AS u, avg(x) OVER () AS m FROM xy),
mo AS (SELECT max(m) AS m, covar_pop(u, u) AS suu, covar_pop(u, u * u) AS suw, covar_pop(u * u, u * u) AS sww,
              covar_pop(u, y) AS suy, covar_pop(u * u, y) AS swy, avg(y) AS my, avg(u * u) AS mw FROM c),
sol AS (SELECT m, (suy * sww - swy * suw) / (suu * sww - suw * suw) AS b_,
               (swy * suu - suy * suw) / (suu * sww - suw * suw) AS c_, my, mw FROM mo),
qfit AS (SELECT (my - c_ * mw) - b_ * m + c_ * m * m AS a, b_ - 2 * c_ * m AS b, c_ AS c FROM sol)
"""

FIT_METRICS_SQL = f"""WITH {_FC}, {_QUAD.strip()},
e AS (SELECT 'linear' AS model, y, y - (intercept + slope * x) AS e FROM xy, fit
      UNION ALL SELECT 'quadratic', y, y - (a + b * x + c * x * x) FROM xy, qfit)
SELECT model, avg(abs(e)) AS mae,
       CASE WHEN sum((y - my) * (y - my)) = 0 THEN 1.0 ELSE 1 - sum(e * e) / sum((y - my) * (y - my)) END AS r2,
       stddev_pop(e) AS residual_std, count(*) AS points
FROM (SELECT *, avg(y) OVER (PARTITION BY model) AS my FROM e) GROUP BY model"""

QUADRATIC_SALES_FORECAST_SQL = f"""WITH {_FC}, {_QUAD.strip()},
qres AS (SELECT stddev_pop(y - (a + b * x + c * x * x)) AS s, count(*) AS n, max(sale_date) AS last_date,
                max(x) AS last_x FROM xy, qfit),
qpar AS (SELECT *, s * {_t95('(n - 2)')} AS margin FROM qres, qfit WHERE n >= 7),
qraw AS (SELECT CAST(last_date + CAST(d AS INT) AS DATE) AS date,
                a + b * (last_x + d) + c * (last_x + d) * (last_x + d) AS yhat, margin
         FROM qpar CROSS JOIN range(1, 31) r(d))
SELECT date, greatest(yhat, 0) AS predicted_sales, greatest(yhat - margin, 0) AS lower_bound,
       yhat + margin AS upper_bound FROM qraw"""


def _backtest_sql() -> str:
    cuts = month_ends(dt.date(2024, 6, 1), dt.date(2024, 11, 30))
    values = ", ".join(f"(DATE '{c.isoformat()}')" for c in cuts)
    return f"""WITH {_FC},
cuts(cutoff) AS (VALUES {values}),
cs AS (SELECT cutoff, sale_date, x, y FROM xy JOIN cuts ON xy.sale_date <= cuts.cutoff),
cf AS (SELECT cutoff, regr_intercept(y, x) AS i, regr_slope(y, x) AS sl, count(*) AS n, max(sale_date) AS last_date,
              max(x) AS last_x FROM cs GROUP BY cutoff),
cr AS (SELECT cs.cutoff, stddev_pop(y - (i + sl * x)) AS s FROM cs JOIN cf USING (cutoff) GROUP BY cs.cutoff),
cp AS (SELECT cf.*, cr.s FROM cf JOIN cr USING (cutoff) WHERE n >= 7),
pred AS (SELECT cutoff, CAST(last_date + CAST(d AS INT) AS DATE) AS date, greatest(i + sl * (last_x + d), 0) AS p
         FROM cp CROSS JOIN range(1, 31) r(d)),
cmp AS (SELECT pred.cutoff, pred.p - xy.y AS diff FROM pred JOIN xy ON xy.sale_date = pred.date)
SELECT cuts.cutoff, count(cmp.diff) AS days_compared, avg(abs(cmp.diff)) AS mae, avg(cmp.diff) AS bias
FROM cuts LEFT JOIN cmp USING (cutoff) GROUP BY cuts.cutoff"""


FORECAST_BACKTEST_SQL = _backtest_sql()
