"""Builders for small hand-made feed tables used by the unit tests."""

from __future__ import annotations

import datetime as dt

from storepulse.sources.schemas import DEMAND_FORECASTS, OUTLETS, STORE_DAYS

_LOADED = dt.datetime(2024, 1, 1, 6, 0, 0)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def feed_row(
    store=1,
    date="2024-01-01",
    sales=100.0,
    customers=10,
    open_=1,
    promo=0,
    batch=0,
    loaded_at=None,
    load_id=1,
    remark=None,
):
    d = day(date) if isinstance(date, str) else date
    dow = d.isoweekday() if d else None
    return (
        store,
        d,
        batch,
        dow,
        sales,
        customers,
        open_,
        promo,
        "0",
        0,
        loaded_at or _LOADED,
        load_id,
        "feeds/test.csv",
        remark,
    )


def feed(spark, rows):
    return spark.createDataFrame(rows, STORE_DAYS)


def outlets(spark, rows):
    """rows: (store, store_type, assortment, competition_distance)."""
    full = [
        (s, t, a, c, None, "R01", day("2020-01-01"), None) for (s, t, a, c) in rows
    ]
    return spark.createDataFrame(full, OUTLETS)


def forecasts(spark, rows):
    """rows: (store, date, promo, forecast, actual, model, run_id, created_at)."""
    full = [
        (s, day(d), p, f, a, m, r, c or _LOADED) for (s, d, p, f, a, m, r, c) in rows
    ]
    return spark.createDataFrame(full, DEMAND_FORECASTS)


def weekly_feed(spark, weekly_sales, start="2024-01-01", store=1):
    """One open Monday row per week carrying that week's sales."""
    first = day(start)
    rows = [
        feed_row(store=store, date=first + dt.timedelta(days=7 * i), sales=float(s), load_id=i)
        for i, s in enumerate(weekly_sales)
    ]
    return feed(spark, rows)
