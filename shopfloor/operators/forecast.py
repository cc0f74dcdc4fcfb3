"""Revenue trend fits and forecasts, kept in Spark as aggregates.

The series is reduced to one row per sale date; fits are single aggregates
(``regr_slope`` / ``regr_intercept`` for the line, centred covariances for
the quadratic), broadcast back as one row per group.  Every function takes
optional ``group_cols`` so that per-category or per-cut-off forecasts run as
one job.  Days without sales are absent from the series, not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.stats import t_quantile_col

MONEY = "decimal(28,2)"
MIN_SALE_DAYS = 7


def _attach(df: DataFrame, one_per_group: DataFrame, group_cols: list[str]) -> DataFrame:
    """Attach per-group values.  A single group is one row and is broadcast;
    per-group frames (categories, cut-offs) are joined normally and adaptive
    execution broadcasts them only when their measured size is small."""
    if group_cols:
        return df.join(one_per_group, group_cols, "inner")
    return df.crossJoin(F.broadcast(one_per_group))


def daily_series(known: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Revenue per (group, sale date) and ``days_since_start`` from the group's first sale."""
    group_cols = list(group_cols)
    daily = known.groupBy(*group_cols, "sale_date").agg(F.sum("total_amount").cast(MONEY).alias("total_amount"))
    first = daily.groupBy(*group_cols).agg(F.min("sale_date").alias("_first"))
    return _attach(daily, first, group_cols).select(
        *group_cols, "sale_date", F.datediff("sale_date", "_first").cast("int").alias("days_since_start"),
        "total_amount")


def _xy(series: DataFrame, group_cols):
    return series.select(*group_cols, F.col("days_since_start").cast("double").alias("x"),
                         F.col("total_amount").cast("double").alias("y"), "sale_date", "days_since_start")


def fit_linear(series: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Least-squares line y = intercept + slope * x per group."""
    group_cols = list(group_cols)
    return _xy(series, group_cols).groupBy(*group_cols).agg(
        F.regr_intercept("y", "x").alias("intercept"), F.regr_slope("y", "x").alias("slope"))


def fit_quadratic(series: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Least-squares quadratic y = a + b x + c x^2 per group.

    x is centred on its mean (u = x - m) before squaring, the 2x2 normal
    equations in (u, u^2) are solved from population covariances, and the
    coefficients are mapped back to x.
    """
    group_cols = list(group_cols)
    xy = _xy(series, group_cols)
    means = xy.groupBy(*group_cols).agg(F.avg("x").alias("_m"))
    centred = _attach(xy, means, group_cols).select(
        *group_cols, "y", "_m", (F.col("x") - F.col("_m")).alias("u"))
    centred = centred.withColumn("w", F.col("u") * F.col("u"))
    mom = centred.groupBy(*group_cols, "_m").agg(
        F.covar_pop("u", "u").alias("suu"), F.covar_pop("u", "w").alias("suw"),
        F.covar_pop("w", "w").alias("sww"), F.covar_pop("u", "y").alias("suy"),
        F.covar_pop("w", "y").alias("swy"), F.avg("y").alias("my"), F.avg("w").alias("mw"))
    det = F.col("suu") * F.col("sww") - F.col("suw") * F.col("suw")
    beta = F.try_divide(F.col("suy") * F.col("sww") - F.col("swy") * F.col("suw"), det)
    gamma = F.try_divide(F.col("swy") * F.col("suu") - F.col("suy") * F.col("suw"), det)
    solved = mom.select(*group_cols, "_m", beta.alias("_b"), gamma.alias("_c"),
                        (F.col("my") - gamma * F.col("mw")).alias("_a"))
    m = F.col("_m")
    return solved.select(*group_cols,
                         (F.col("_a") - F.col("_b") * m + F.col("_c") * m * m).alias("a"),
                         (F.col("_b") - 2 * F.col("_c") * m).alias("b"), F.col("_c").alias("c"))


def _fitted(xy: DataFrame, fit: DataFrame, model: str, group_cols) -> DataFrame:
    joined = _attach(xy, fit, group_cols)
    if model == "linear":
        yhat = F.col("intercept") + F.col("slope") * F.col("x")
    else:
        yhat = F.col("a") + F.col("b") * F.col("x") + F.col("c") * F.col("x") * F.col("x")
    return joined.withColumn("yhat", yhat)


def fit_metrics(series: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """In-sample MAE, R squared (1 for a constant series) and population
    deviation of residuals, one row per (group, model)."""
    group_cols = list(group_cols)
    xy = _xy(series, group_cols)
    parts = []
    for model, fit in (("linear", fit_linear(series, group_cols)),
                       ("quadratic", fit_quadratic(series, group_cols))):
        e = _fitted(xy, fit, model, group_cols).withColumn("e", F.col("y") - F.col("yhat"))
        mean_y = e.groupBy(*group_cols).agg(F.avg("y").alias("_my"))
        e = _attach(e, mean_y, group_cols)
        agg = e.groupBy(*group_cols).agg(
            F.avg(F.abs("e")).alias("mae"), F.sum(F.col("e") * F.col("e")).alias("_sse"),
            F.sum((F.col("y") - F.col("_my")) * (F.col("y") - F.col("_my"))).alias("_sst"),
            F.stddev_pop("e").alias("residual_std"), F.count(F.lit(1)).alias("points"))
        parts.append(agg.select(*group_cols, F.lit(model).alias("model"), "mae",
                                F.when(F.col("_sst") == 0, F.lit(1.0))
                                .otherwise(1 - F.col("_sse") / F.col("_sst")).alias("r2"),
                                "residual_std", "points"))
    return parts[0].unionByName(parts[1])


def sales_forecast(series: DataFrame, days_ahead: int = 30, model: str = "linear",
                   confidence: int = 90, group_cols: list[str] = ()) -> DataFrame:
    """Daily forecast for the ``days_ahead`` days after the last sale date.

    predicted = max(yhat, 0); the band is yhat -/+ residual_std * t, t the
    Student quantile at 0.5 + confidence/200 with (sale days - 2) degrees of
    freedom; the lower bound is clipped at 0, the upper bound is not.  Groups
    with fewer than seven sale dates get no rows.  The band has constant width
    and is not a true prediction interval.
    """
    if model not in ("linear", "quadratic"):
        raise ValueError(f"unknown model {model!r}; use 'linear' or 'quadratic'")
    group_cols = list(group_cols)
    fit = fit_linear(series, group_cols) if model == "linear" else fit_quadratic(series, group_cols)
    metrics = fit_metrics(series, group_cols).where(F.col("model") == model).drop("model")
    span = series.groupBy(*group_cols).agg(
        F.max("sale_date").alias("_last"),
        F.max("days_since_start").alias("_last_x"))
    params = fit.join(metrics, group_cols, "inner") if group_cols else fit.crossJoin(metrics)
    params = params.join(span, group_cols, "inner") if group_cols else params.crossJoin(span)
    params = params.where(F.col("points") >= MIN_SALE_DAYS).withColumn(
        "_margin", F.col("residual_std") * t_quantile_col(F.lit(0.5 + confidence / 200.0),
                                                          F.col("points") - 2))
    horizon = params.select("*", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("_d"))
    x = (F.col("_last_x") + F.col("_d")).cast("double")
    if model == "linear":
        yhat = F.col("intercept") + F.col("slope") * x
    else:
        yhat = F.col("a") + F.col("b") * x + F.col("c") * x * x
    return horizon.select(
        *group_cols, F.date_add("_last", F.col("_d")).alias("date"), yhat.alias("_y"), "_margin").select(
        *group_cols, "date",
        F.greatest(F.col("_y"), F.lit(0.0)).alias("predicted_sales"),
        F.greatest(F.col("_y") - F.col("_margin"), F.lit(0.0)).alias("lower_bound"),
        (F.col("_y") + F.col("_margin")).alias("upper_bound"))


def forecast_total(forecast: DataFrame) -> DataFrame:
    return forecast.agg(F.coalesce(F.sum("predicted_sales"), F.lit(0.0)).alias("total"))


def forecast_weekly(forecast: DataFrame) -> DataFrame:
    """Predicted revenue per ISO week-numbering year and week, rounded after summing."""
    return (forecast.groupBy(F.expr("extract(YEAROFWEEK FROM date)").cast("int").alias("iso_year"),
                             F.weekofyear("date").cast("int").alias("iso_week"))
            .agg(F.bround(F.sum("predicted_sales"), 2).alias("predicted")))


def forecast_monthly(forecast: DataFrame) -> DataFrame:
    return (forecast.groupBy(F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.bround(F.sum("predicted_sales"), 2).alias("predicted")))


def forecast_preview(forecast: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` earliest forecast days, date as text and prediction rounded."""
    return forecast.orderBy("date").limit(k).select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.bround("predicted_sales", 2).alias("predicted_sales"), "lower_bound", "upper_bound")


def forecast_export(forecast: DataFrame) -> DataFrame:
    """Forecast rows with ISO ``week`` and ``month`` columns, as exported."""
    return forecast.withColumn("week", F.weekofyear("date")).withColumn(
        "month", F.date_format("date", "yyyy-MM"))


def history_and_forecast(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actuals and predictions as one tagged series for charting."""
    actual = series.select(F.col("sale_date").alias("date"), F.lit("actual").alias("kind"),
                           F.col("total_amount").cast("double").alias("value"),
                           F.lit(None).cast("double").alias("lower_bound"),
                           F.lit(None).cast("double").alias("upper_bound"))
    predicted = forecast.select("date", F.lit("forecast").alias("kind"),
                                F.col("predicted_sales").alias("value"), "lower_bound", "upper_bound")
    return actual.unionByName(predicted)


def forecast_horizon(series: DataFrame, fit: DataFrame, days_ahead: int, model: str = "linear",
                     group_cols: list[str] = ()) -> DataFrame:
    """Raw predictions for each calendar day after the last sale date."""
    group_cols = list(group_cols)
    span = series.groupBy(*group_cols).agg(F.max("sale_date").alias("_last"),
                                           F.max("days_since_start").alias("_last_x"))
    params = span.join(fit, group_cols, "inner") if group_cols else span.crossJoin(fit)
    days = params.select("*", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("_d"))
    x = (F.col("_last_x") + F.col("_d")).cast("double")
    yhat = (F.col("intercept") + F.col("slope") * x if model == "linear"
            else F.col("a") + F.col("b") * x + F.col("c") * x * x)
    return days.select(*group_cols, F.date_add("_last", F.col("_d")).alias("date"), yhat.alias("yhat"))
