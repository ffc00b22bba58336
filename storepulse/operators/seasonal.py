"""One seasonal ARIMA model for each store: daily sales with a season of seven calendar days.

The model is (1,0,0)(0,1,1) with period 7. A day's expected sales are

    y[t-7] + phi * (y[t-1] - y[t-8]) - theta * e[t-7]

where e is what the model missed. A day without sales data counts as it was expected. Spark deals stores
to tasks; a task holds one store's days at a time, at most one row for each day that it traded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = 7
#: Forecasts know sales up to this many store-days before their own, as the baseline does.
STEP = 7
#: Values of phi and theta that are tried; the pair with the least squared error is the store's model.
PHI = np.linspace(0.0, 0.9, 10)
THETA = np.linspace(0.0, 0.98, 15)
#: A longer gap is cut by whole weeks: by then phi has faded and every further week is alike.
LONGEST_GAP = 20 * SEASON
FORECAST_SCHEMA = (
    "store long, date date, promo int, actual_sales double, baseline double, forecast_sales double, model string"
)


def day_positions(dates: np.ndarray) -> np.ndarray:
    """Days since the first of the ascending ``dates``, with very long gaps cut by whole weeks."""
    gaps = np.diff(dates.astype("datetime64[D]").astype(np.int64))
    weeks = np.maximum(gaps - LONGEST_GAP, 0) // SEASON
    return np.concatenate([[0], np.cumsum(gaps - weeks * SEASON)])


def _expected(level, error, t, phi, theta):
    """Expected sales at offset ``t`` of arrays that hold the eight days before it."""
    return level[t - 7] + phi * (level[t - 1] - level[t - 8]) - theta * error[t - 7]


def follow(days: np.ndarray, sales: np.ndarray, start: np.ndarray, phi, theta):
    """Run the model over a store's days. Returns, for each calendar day after eight made of the weekday
    means ``start``, the sales (or what was expected) and the error (0 if unknown).

    ``phi`` and ``theta`` are arrays of one length: one column of the result for each pair.
    """
    before = SEASON + 1
    level = np.empty((days[-1] + 1 + before, len(phi)))
    error = np.zeros_like(level)
    level[:before] = start[(np.arange(before) - before) % SEASON, None]
    known = np.full(days[-1] + 1, np.nan)
    known[days] = sales
    for t, value in enumerate(known, before):
        expected = _expected(level, error, t, phi, theta)
        if np.isfinite(value):
            level[t], error[t] = value, value - expected
        else:
            level[t] = expected
    return level, error


def weekday_means(days: np.ndarray, sales: np.ndarray) -> np.ndarray:
    """Mean sales by position in the week; the mean of all where a weekday has none."""
    usable = np.isfinite(sales)
    overall = sales[usable].mean() if usable.any() else 0.0
    count = np.bincount(days[usable] % SEASON, minlength=SEASON)
    total = np.bincount(days[usable] % SEASON, weights=sales[usable], minlength=SEASON)
    return np.where(count > 0, total / np.maximum(count, 1), overall)


def store_forecasts(dates: np.ndarray, sales: np.ndarray, n_train: int) -> np.ndarray:
    """Forecasts of the store-days from position ``n_train`` on; the model is fitted to those before.

    The last six days before the split are left out of the fit as well, since the first forecast may not
    know them. Later sales move the forecasts, but phi and theta stay.
    """
    days = day_positions(dates)
    fitted = n_train - (STEP - 1)
    first = slice(0, min(4 * SEASON, fitted))
    start = weekday_means(days[first], sales[first])
    phi, theta = (grid.ravel() for grid in np.meshgrid(PHI, THETA))
    _, error = follow(days[:fitted], sales[:fitted], start, phi, theta)
    best = np.argmin((error**2).sum(axis=0))
    phi, theta = phi[best], theta[best]

    level, error = (part[:, 0] for part in follow(days, sales, start, np.array([phi]), np.array([theta])))
    ahead = np.arange(n_train, len(days))
    origin = days[ahead - STEP]
    horizon = days[ahead] - origin
    # The eight days up to each origin, then day by day without new errors, for all origins at once.
    window = np.arange(SEASON + 1)[:, None] + origin + 1
    path = np.concatenate([level[window], np.zeros((horizon.max(), len(ahead)))])
    missed = np.concatenate([error[window], np.zeros((horizon.max(), len(ahead)))])
    for t in range(SEASON + 1, len(path)):
        path[t] = _expected(path, missed, t, phi, theta)
    return np.maximum(path[SEASON + horizon, np.arange(len(ahead))], 0.0)


def seasonal_forecasts(baseline: DataFrame, split_date: str, min_train: int) -> DataFrame:
    """Forecasts of all store-days on or after ``split_date`` that have a baseline, from the output of
    ``features.baseline_forecast``. Stores with fewer than ``min_train`` store-days before the split keep
    the baseline as their forecast (``model``: 'baseline', else 'sarima'). ``min_train`` must be 14 or more."""
    split = np.datetime64(split_date)

    def forecast(store: pd.DataFrame) -> pd.DataFrame:
        store = store.sort_values("date", ignore_index=True)
        dates = store["date"].to_numpy("datetime64[D]")
        n_train = int((dates < split).sum())
        rows = store.iloc[n_train:].rename(columns={"sales": "actual_sales"})
        if n_train < min_train or rows.empty:
            return rows.assign(forecast_sales=rows["baseline"], model="baseline")
        sales = store["sales"].to_numpy(float)
        return rows.assign(forecast_sales=store_forecasts(dates, sales, n_train), model="sarima")

    return (
        baseline.groupBy("store")
        .applyInPandas(forecast, FORECAST_SCHEMA)
        .filter(F.col("baseline").isNotNull())
    )
