"""Seasonal models of single stores: known patterns, a plain day-by-day version, and what they may know."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from rows import day
from storepulse.operators import seasonal

SPLIT = "2024-01-01"
N_TRAIN, N_TEST = 100, 20


def _dates(n_days=N_TRAIN + N_TEST, closed=()):
    """Days around the split without the weekdays ``closed`` (Monday 0)."""
    first = np.datetime64(SPLIT)
    every = first + np.arange(-400, 400)
    trading = every[~np.isin((every.astype(int) + 3) % 7, closed)]
    start = int((trading < first).sum()) - N_TRAIN
    return trading[start:start + n_days]


def _series(spark, stores):
    rows = [(store, d.item(), 0, float(s)) for store, (dates, sales) in stores.items()
            for d, s in zip(dates, sales, strict=True)]
    return spark.createDataFrame(rows, "store long, date date, promo int, sales double")


def test_forecast_is_the_same_as_day_by_day():
    """One origin at a time, with plain dictionaries of days instead of arrays."""
    rng = np.random.default_rng(5)
    dates = np.delete(_dates(140, closed=[6]), [20, 21, 22, 50, 110])
    n_train = int((dates < np.datetime64(SPLIT)).sum())
    sales = rng.uniform(50, 150, len(dates))
    days = seasonal.day_positions(dates)
    start = seasonal.weekday_means(days[:28], sales[:28])
    fitted = n_train - 6

    def run(phi, theta, n_known, until):
        known = dict(zip(days[:n_known], sales[:n_known], strict=True))
        y = {d: start[d % 7] for d in range(-8, 0)}
        e = dict.fromkeys(range(-8, 0), 0.0)
        for d in range(until + 1):
            expected = y[d - 7] + phi * (y[d - 1] - y[d - 8]) - theta * e[d - 7]
            y[d] = known.get(d, expected)
            e[d] = y[d] - expected
        return y[until], sum(x * x for x in e.values())

    pairs = [(phi, theta) for phi in seasonal.PHI for theta in seasonal.THETA]
    best = min(pairs, key=lambda pair: run(*pair, fitted, days[fitted - 1])[1])
    want = [max(run(*best, i - 6, days[i])[0], 0.0) for i in range(n_train, len(dates))]
    assert seasonal.store_forecasts(dates, sales, n_train) == pytest.approx(want)


def test_very_long_gaps_are_cut_by_whole_weeks():
    dates = np.array(["1900-01-01", "2023-01-02", "2023-01-04"], "datetime64[D]")  # two Mondays, a Wednesday
    positions = seasonal.day_positions(dates)
    assert positions[1] % 7 == 0 and positions[1] <= seasonal.LONGEST_GAP
    assert positions[2] - positions[1] == 2
