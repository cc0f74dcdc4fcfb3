"""Daily revenue forecasts that follow the week and the year.

The model is a straight line plus one effect for each weekday and a yearly wave of six harmonics.  Seasonal effects are held
back by a penalty that generalised cross-validation chooses, so a short or noisy history falls back towards the line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

HARMONICS = 6
MIN_SALE_DAYS = 7
# Revenue of exceptional days counts up to this share of all days.
ORDINARY_DAYS = 0.98
PENALTIES = 10.0 ** np.arange(-1, 5, 0.5)


def _terms(dates: pd.DatetimeIndex, first: pd.Timestamp) -> np.ndarray:
    """Level, trend, weekday and yearly terms of each date."""
    years = np.asarray((dates - first).days) / 365.25
    angle = 2 * np.pi * np.asarray(dates.dayofyear - 1) / 365.25
    waves = [f(k * angle) for k in range(1, HARMONICS + 1) for f in (np.sin, np.cos)]
    return np.column_stack([np.ones(len(dates)), years, np.eye(7)[np.asarray(dates.weekday)], *waves])


def fit_season(terms: np.ndarray, revenue: np.ndarray) -> np.ndarray:
    """Coefficients by ridge regression that leaves level and trend free."""
    n, free = len(revenue), np.array([1e-9, 1e-9])
    best, chosen = np.inf, np.zeros(terms.shape[1])
    for penalty in PENALTIES:
        held = np.diag(np.concatenate([free, np.full(terms.shape[1] - 2, penalty)]))
        solve = np.linalg.solve(terms.T @ terms + held, terms.T)
        used = np.einsum("ij,ji->", terms, solve)  # effective number of coefficients
        error = np.sum((revenue - terms @ (solve @ revenue)) ** 2) / max(n - used, 1e-6) ** 2
        if error < best:
            best, chosen = error, solve @ revenue
    return chosen


def seasonal_forecast(daily: DataFrame, group: str, days_ahead: int = 30) -> DataFrame:
    """(group, date, predicted_sales) for the ``days_ahead`` days after each group's date, never below 0.

    ``daily`` has ``sale_date`` and ``total_amount`` for each group, whose value is the date the forecast is made on.  A group
    is one row for each day with sales, however many sales there are, so one task fits it.  Groups with under seven such days
    get no rows.
    """

    def forecast(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        ahead = pd.date_range(pd.Timestamp(key[0]) + pd.Timedelta(days=1), periods=days_ahead)
        if len(days) < MIN_SALE_DAYS:
            return pd.DataFrame()
        days = days.sort_values("sale_date")
        dates, revenue = pd.DatetimeIndex(days["sale_date"]), days["total_amount"].to_numpy(dtype=float)
        ordinary = np.minimum(revenue, np.quantile(revenue, ORDINARY_DAYS))
        predicted = _terms(ahead, dates[0]) @ fit_season(_terms(dates, dates[0]), ordinary)
        return pd.DataFrame({group: key[0], "date": ahead.date, "predicted_sales": np.maximum(predicted, 0.0)})

    typed = daily.selectExpr(group, "sale_date", "cast(total_amount as double) as total_amount")
    return typed.groupBy(group).applyInPandas(forecast, f"{group} date, date date, predicted_sales double")
