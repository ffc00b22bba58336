"""Measures, reports and chart statistics against values worked out by hand."""

from __future__ import annotations

import os

import pytest

from rows import day, feed, feed_row, forecasts, outlets
from storepulse.operators import explore, facts, kpi, measures, reports, star


def _clean(spark, rows):
    """rows: (store, date, sales) and more arguments of ``feed_row``, by name."""
    return facts.clean_rows(feed(spark, [
        feed_row(store=s, date=d, sales=float(v), load_id=n, **(more[0] if more else {}))
        for n, (s, d, v, *more) in enumerate(rows)]))


def _by(df, *keys):
    """Other columns of each row, in order, by its keys; fractions may differ in the last digits."""
    rest, rows = [c for c in df.columns if c not in keys], df.collect()
    near = [[pytest.approx(r[c]) if isinstance(r[c], float) else r[c] for c in rest] for r in rows]
    names = [tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]] for r in rows]
    return dict(zip(names, near, strict=True))


CLOSED = {"open_": 0, "customers": 0}
PROMO = {"promo": 1}


def test_calendar_windows_of_28_days(spark):
    clean = _clean(spark, [(1, "2024-01-01", 100), (1, "2024-01-08", 200), (1, "2024-01-09", 60), (1, "2024-01-29", 40)])
    # 28 days up to and with the Monday: 100; 100 + 200; 200 + 60 + 40
    assert _by(measures.calendar_revenue_index(clean).drop("store"), "week") == {
        day("2024-01-01"): [100.0, 25.0, 4.0],
        day("2024-01-08"): [260.0, 75.0, 260 / 75],
        day("2024-01-29"): [40.0, 75.0, 40 / 75]}
    # 28 days before the last trading day: nothing; 100 + 200; all but the day itself
    assert _by(measures.trailing_28d_revenue_ratio(clean).drop("store", "last_date"), "week") == {
        day("2024-01-01"): [100.0, 0.0, None],
        day("2024-01-08"): [260.0, 300.0, 260 / 300],
        day("2024-01-29"): [40.0, 360.0, 40 / 360]}


def test_base_measures_slices_and_labels(spark):
    clean = _clean(spark, [
        (1, "2023-12-25", 70), (1, "2024-01-01", 100), (1, "2024-01-08", 0, CLOSED), (2, "2024-01-01", 50),
        (3, "2024-01-01", 5)])
    fact = star.sales_fact(clean, outlets(spark, [(1, "a", "a", None), (2, " A ", "a", None)]))
    # the closed week counts as a week, but not as an open day
    assert _by(measures.slice_base_measures(fact, ["year", "store_type"]), "year", "store_type") == {
        (2023, "a"): [70.0, 10, 1, 70.0, 70.0, 7.0],
        (2024, "a"): [150.0, 20, 2, 75.0, 75.0, 7.5],
        (2024, None): [5.0, 10, 1, 5.0, 5.0, 0.5]}
    assert _by(star.star_slice(fact), "level", "year", "store_type") == {
        ("year_type", 2023, "a"): [70.0, 10, 1], ("year_type", 2024, "a"): [150.0, 20, 2],
        ("year_type", 2024, None): [5.0, 10, 1], ("year", 2023, None): [70.0, 10, 1],
        ("year", 2024, None): [155.0, 30, 3], ("all", None, None): [225.0, 40, 4]}
    assert _by(star.slice_label(fact), "level", "year", "store_type") == {
        ("year_type", 2023, "a"): ["2023 | a"], ("year_type", 2024, "a"): ["2024 | a"],
        ("year", 2023, None): ["2023 | a"], ("year", 2024, None): ["2024 | All Types"],
        ("all", None, None): ["All Years | All Types"]}


def test_growth_over_years(spark):
    clean = _clean(spark, [
        (1, "2023-01-10", 100), (1, "2023-03-10", 50), (1, "2024-02-10", 120), (1, "2024-03-10", 60),
        (1, "2024-04-10", 20), (2, "2022-12-10", 10), (2, "2024-01-10", 5)])
    months = {(1, 2023, 1): 100, (1, 2023, 3): 150, (1, 2024, 2): 120, (1, 2024, 3): 180, (1, 2024, 4): 200,
              (2, 2022, 12): 10, (2, 2024, 1): 5}
    running = _by(measures.sales_ytd(clean).drop("sales"), "store", "month")
    assert {(s, m.year, m.month): v for (s, m), (v,) in running.items()} == months
    # February is held against January's total of the year before, as that February sold nothing
    found = _by(measures.yoy_growth_ytd(clean).drop("sales_ytd"), "store", "month")
    assert {(s, m.year, m.month): v for (s, m), v in found.items() if v[0] is not None} == {
        (1, 2024, 2): [100.0, 20.0], (1, 2024, 3): [150.0, 20.0], (1, 2024, 4): [150.0, 100 / 3]}
    found = _by(measures.yoy_growth_ytd(clean, base="period").drop("sales_ytd"), "store", "month")
    assert [v for v in found.values() if v[0] is not None] == [[50.0, 260.0]]
    found = _by(measures.yoy_growth(clean).drop("sales"), "store", "month")
    assert {k: v for k, v in found.items() if v[0] is not None} == {(1, day("2024-03-01")): [50.0, 0.2]}


def test_promotion_by_daily_totals(spark):
    clean = _clean(spark, [
        (1, "2024-01-01", 100), (1, "2024-01-02", 50, PROMO), (2, "2024-01-01", 100), (2, "2024-01-02", 200, PROMO),
        (3, "2024-01-01", 0, CLOSED), (4, "2024-01-01", 9, {"promo": None})])
    fact = star.sales_fact(clean, outlets(spark, [(1, "a", "a", None), (2, "a", "a", None), (4, "b", "a", None)]))
    # only store 1 sells less on promotion days; all four stores count
    assert _by(measures.negative_lift_store_share(fact), "month") == {day("2024-01-01"): [4, 1, 0.25]}
    # 250 on the promotion day against 200
    assert _by(reports.promo_by_store_type(fact), "store_type") == {"a": [250.0, 200.0, 0.25]}
    assert _by(star.dim_promo(clean), "promo") == {0: ["No Promo"], 1: ["Promo"]}


def test_shares_of_company_and_tier(spark):
    clean = _clean(spark, [(1, "2024-01-01", 100), (2, "2024-01-09", 300), (2, "2024-02-01", 7), (3, "2024-02-01", 0, CLOSED)])
    assert _by(measures.store_revenue_share(clean), "store", "month") == {
        (1, day("2024-01-01")): [100.0, 400.0, 0.25], (2, day("2024-01-01")): [300.0, 400.0, 0.75],
        (2, day("2024-02-01")): [7.0, 7.0, 1.0]}
    tiers = spark.createDataFrame([(1, 100.0, "Top"), (2, 300.0, "Top"), (3, 5.0, "Mid")], "store long, annual_sales double, tier string")
    assert _by(measures.revenue_vs_tier_avg(tiers).select("store", "tier_avg", "revenue_vs_tier_avg"), "store") == {
        1: [200.0, -0.5], 2: [200.0, 0.5], 3: [5.0, 0.0]}


def test_forecast_errors(spark):
    made = forecasts(spark, [(1, "2024-01-01", 0, 110.0, 100.0, "m", 1, None), (2, "2024-01-02", 1, 50.0, None, "m", 1, None)])
    typed = measures.typed_forecasts(made, outlets(spark, [(1, "a", "a", None), (2, "a", "a", None)]))
    # a missing actual counts as nothing sold
    assert _by(measures.forecast_error(typed, ["store_type"]), "store_type") == {"a": [160.0, 60.0, 100.0, 0.6, 0.6, 0]}
    clean = _clean(spark, [(1, "2024-01-01", 100), (3, "2024-01-05", 300)])
    assert _by(measures.forecast_accuracy_all_sales(clean, made), "month") == {
        day("2024-01-01"): [160.0, 60.0, 400.0, 15.0, -60.0]}
    assert _by(kpi.forecast_accuracy_by_promo(clean, made), "promo") == {0: [1, 10.0, 10.0, 10.0]}


def test_scorecard_and_action_list(spark):
    clean = _clean(spark, [(1, "2023-05-01", 100), (1, "2024-05-01", 50), (1, "2024-05-02", 60, PROMO)])
    master = outlets(spark, [(1, "a", "a", None)])
    typed = measures.typed_forecasts(forecasts(spark, [(1, "2024-05-01", 0, 75.0, 50.0, "m", 1, None)]), master)
    assert _by(reports.kpi_scorecard(star.sales_fact(clean, master), typed), "year", "store_type") == {
        (2023, "a"): [100.0, None, None, None, None, None, None, None],
        (2024, "a"): [110.0, 100.0, 10.0, "GREEN", 20.0, "GREEN", 50.0, "RED"]}
    tiers = spark.createDataFrame([(s, 1.0, "Top Tier") for s in (1, 2, 3)], "store long, annual_sales double, tier string")
    index = spark.createDataFrame([(1, day("2024-01-01"), 0.5), (1, day("2024-01-08"), 1.5), (2, day("2024-01-01"), 0.9)],
                                  "store long, week date, weekly_revenue_index double")
    growth = spark.createDataFrame([(2, day("2024-01-01"), 5.0)], "store long, month date, mom_growth_pct double")
    assert _by(reports.store_action_list(tiers, index, growth).drop("tier", "annual_sales"), "store") == {
        2: [0.9, 5.0, 1], 1: [1.5, None, 2], 3: [None, None, 3]}


def test_revenue_charts(spark):
    clean = _clean(spark, [
        (1, "2023-01-02", 100), (1, "2023-01-02", 20), (2, "2024-01-02", 60), (2, "2024-02-02", 300), (3, "2024-02-05", 0, CLOSED)])
    assert tuple(explore.dataset_overview(clean).first()) == (5, 3, day("2023-01-02"), day("2024-02-05"))
    master = outlets(spark, [(1, "a", "a", None), (2, " b", "a", None)])
    assert _by(explore.revenue_by_store_type(clean, master), "store_type") == {"B": [360.0, 180.0, 1], "A": [120.0, 120.0, 2]}
    assert _by(explore.monthly_revenue_trend(clean), "year", "month") == {(2023, 1): [120.0], (2024, 1): [60.0], (2024, 2): [300.0]}
    profile = explore.seasonality_profile(clean)
    # January: 120 and 60 are two store-days
    assert _by(profile, "month") == {1: ["Jan", 90.0, 195.0], 2: ["Feb", 300.0, 195.0]}
    assert tuple(explore.seasonal_peak_trough(profile).first()) == (2, "Feb", 1, "Jan")


def test_lift_charts(spark):
    lifts = [-70.0, -10.0, 0.0, 10.0, 20.0, 200.0, 251.0]
    table = spark.createDataFrame([(1, day(f"2024-0{n + 1}-01"), v) for n, v in enumerate(lifts)],
                                  "store long, month date, promo_lift_pct double")
    trimmed = explore.promo_lift_trimmed(table, outlets(spark, [(1, "a", "a", None)]))
    assert sorted(r.promo_lift_pct for r in trimmed.collect()) == lifts[1:6]
    assert tuple(explore.promo_lift_summary(trimmed).first()) == (5, 10.0, 20.0)
    # quartiles 0 and 20 put the fences at -30 and 50
    assert _by(explore.promo_lift_box_stats(trimmed), "store_type") == {"A": [5, 0.0, 10.0, 20.0, -10.0, 20.0, 1, 1]}
    # three bins of 70 from -10 to 200
    assert _by(explore.promo_lift_histogram(trimmed, bins=3), "bin") == {
        1: [-10.0, 60.0, 4], 2: [60.0, 130.0, 0], 3: [130.0, 200.0, 1]}


def test_tier_growth_and_index_charts(spark):
    tiers = spark.createDataFrame([(1, "Top Tier"), (2, "Top Tier"), (3, "Mid Tier")], "store long, tier string")
    weeks = [(1, "2024-01-01", 1.0), (1, "2024-01-08", 2.0), (2, "2024-02-05", 3.0)]
    index = spark.createDataFrame([(s, day(d), v) for s, d, v in weeks], "store long, week date, weekly_revenue_index double")
    conversion = spark.createDataFrame([(1, 4.0, 40.0), (2, 6.0, 80.0), (3, 9.0, 90.0)],
                                       "store long, sales_per_customer double, total_sales double")
    # the middle tier has no index, the bottom tier no store
    assert _by(explore.tier_benchmark(tiers, conversion, index), "tier") == {
        "Top Tier": [1, 5.0, 60.0, 2.0], "Mid Tier": [2, 0.0, 0.0, 0.0], "Bottom Tier": [3, 0.0, 0.0, 0.0]}
    top = explore.top_stores_by_index(index, top_n=1)
    assert tuple(top.first()) == (1, 2, 3.0)
    both = explore.top_stores_by_index(index)
    assert _by(explore.index_heatmap(index, both, last_months=1), "store", "month") == {(2, day("2024-02-01")): [3.0]}
    assert _by(explore.index_heatmap(index, both), "store", "month")[1, day("2024-01-01")] == [1.5]
    growth = spark.createDataFrame([(1, day("2024-01-01"), 10.0), (2, day("2024-01-01"), 30.0), (1, day("2024-02-01"), 4.0)],
                                   "store long, month date, mom_growth_pct double")
    deviation = 200**0.5
    assert _by(explore.mom_volatility(growth), "month") == {
        day("2024-01-01"): [2, 20.0, deviation, 20 - deviation, 20 + deviation, 12.0, deviation],
        day("2024-02-01"): [1, 4.0, None, None, None, 12.0, deviation]}
