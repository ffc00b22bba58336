"""Exact expected values of the KPIs on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rows import day, feed, feed_row, forecasts, outlets, weekly_feed
from storepulse.functions.numeric import round_half_even, round_half_up
from storepulse.operators import facts, kpi, measures, star


def _collect(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_promo_lift_alternating_days(spark):
    # 60 days, promo on odd days: sales 100 without and 200 with promotion
    rows = [
        feed_row(date=day("2024-01-01") + dt.timedelta(days=i), sales=100.0 + 100.0 * (i % 2),
                 customers=50, promo=i % 2, load_id=i)
        for i in range(60)
    ]
    out = _collect(kpi.promo_lift(facts.clean_rows(feed(spark, rows))), "month")
    assert [r["month"] for r in out] == [day("2024-01-01"), day("2024-02-01")]
    for r in out:
        assert (r["sales_no_promo"], r["sales_promo"], r["promo_lift_pct"]) == (100.0, 200.0, 100.0)


def test_promo_lift_needs_both_sides(spark):
    rows = [feed_row(date=day("2024-01-01") + dt.timedelta(days=i), promo=0, load_id=i)
            for i in range(10)]
    assert kpi.promo_lift(facts.clean_rows(feed(spark, rows))).count() == 0


def test_region_lift_pools_store_days(spark):
    # region R01: store 1 (two promo days at 300, one plain day at 100) and store 2 (one plain
    # day at 200, two batch rows of the same day); store 9 is missing from the store master
    rows = [
        feed_row(store=1, date="2024-03-04", sales=300.0, promo=1, load_id=1),
        feed_row(store=1, date="2024-03-05", sales=300.0, promo=1, load_id=2),
        feed_row(store=1, date="2024-03-06", sales=100.0, promo=0, load_id=3),
        feed_row(store=2, date="2024-03-06", sales=150.0, promo=0, batch=0, load_id=4),
        feed_row(store=2, date="2024-03-06", sales=50.0, promo=0, batch=1, load_id=5),
        feed_row(store=9, date="2024-03-06", sales=80.0, promo=1, load_id=6),
        feed_row(store=9, date="2024-03-07", sales=0.0, promo=0, load_id=7),
    ]
    master = outlets(spark, [(1, "a", "a", 10.0), (2, "b", "a", 20.0)])
    out = _collect(kpi.promo_lift_by_region(facts.clean_rows(feed(spark, rows)), master), "region")
    assert [(r["region"], r["promo_days"], r["no_promo_days"]) for r in out] == [
        (None, 1, 1), ("R01", 2, 2)]
    missing, r01 = out
    assert (r01["sales_promo"], r01["sales_no_promo"]) == (300.0, 150.0)
    assert r01["promo_lift_pct"] == 100.0
    assert (missing["sales_no_promo"], missing["promo_lift_pct"]) == (0.0, None)


def test_run_accuracy_counts_a_repeated_run_row_once(spark):
    rows = [
        (1, "2024-01-01", 0, 110.0, 100.0, "gbt_no_promo", 7, None),
        (1, "2024-01-01", 0, 110.0, 100.0, "gbt_no_promo", 7, None),
        (1, "2024-01-02", 0, 90.0, 100.0, "gbt_no_promo", 7, None),
        (2, "2024-01-02", 1, None, 100.0, "gbt_promo", 7, None),
        (1, "2024-01-08", 0, 50.0, 100.0, "gbt_no_promo", 8, None),
    ]
    out = _collect(kpi.forecast_run_accuracy_by_week(forecasts(spark, rows)), "run_id")
    assert [(r["run_id"], r["week"], r["n_rows"], r["n_stores"]) for r in out] == [
        (7, day("2024-01-01"), 2, 1), (8, day("2024-01-08"), 1, 1)]
    assert (out[0]["wape_pct"], out[0]["bias_pct"], out[0]["mape_pct"]) == (10.0, 0.0, 10.0)
    assert (out[1]["wape_pct"], out[1]["bias_pct"]) == (50.0, -50.0)


def test_weekly_index_minimum_history(spark):
    clean = facts.clean_rows(weekly_feed(spark, [100, 200, 300]))
    governed = _collect(kpi.weekly_revenue_index(clean), "week")
    assert [(r["week"], r["weekly_revenue_index"]) for r in governed] == [(day("2024-01-15"), 2.0)]
    variant = _collect(kpi.weekly_revenue_index_sql(clean), "week_start")
    assert [r["weekly_revenue_index"] for r in variant] == [2.0, 2.0]


def test_weekly_index_zero_baseline(spark):
    clean = facts.clean_rows(weekly_feed(spark, [0, 0, 100]))
    assert kpi.weekly_revenue_index(clean).count() == 0
    variant = _collect(kpi.weekly_revenue_index_sql(clean), "week_start")
    assert [r["weekly_revenue_index"] for r in variant] == [None, None]


def test_unequal_promo_days_lift_forms(spark):
    # one promotion day of 200, three other days of 100, in one month
    rows = [
        feed_row(date="2024-03-04", sales=200.0, promo=1, load_id=1),
        feed_row(date="2024-03-05", sales=100.0, promo=0, load_id=2),
        feed_row(date="2024-03-06", sales=100.0, promo=0, load_id=3),
        feed_row(date="2024-03-07", sales=100.0, promo=0, load_id=4),
    ]
    clean = facts.clean_rows(feed(spark, rows))
    assert kpi.promo_lift(clean).first()["promo_lift_pct"] == 100.0
    fact = facts.with_periods(clean).withColumn("store_type", F.lit("a"))
    assert measures.promo_lift_daily(fact, ["store_type", "month"]).first()["promo_lift"] == 1.0
    totals = measures.promo_lift_totals(fact, ["year", "store_type"]).first()["promo_lift_pct"]
    assert abs(totals - (-100.0 / 3.0)) < 1e-9


def test_missing_month_growth_forms(spark):
    rows = [feed_row(date="2024-01-10", sales=100.0, load_id=1),
            feed_row(date="2024-03-10", sales=150.0, load_id=2)]
    clean = facts.clean_rows(feed(spark, rows))
    observed = kpi.mom_growth(clean).collect()
    assert [(r["month"], r["mom_growth_pct"]) for r in observed] == [(day("2024-03-01"), 50.0)]
    calendar = {r["month"]: r["mom_growth_pct"] for r in measures.mom_growth_calendar(clean).collect()}
    assert calendar[day("2024-03-01")] is None


def test_tier_methods(spark):
    rows = [feed_row(store=s, sales=float(10 * s), load_id=s) for s in range(1, 6)]
    clean = facts.clean_rows(feed(spark, rows))
    quantile = {r["store"]: r["tier"] for r in kpi.store_tier_quantile(clean).collect()}
    assert [quantile[s] for s in range(1, 6)] == [
        "Bottom Tier", "Bottom Tier", "Mid Tier", "Top Tier", "Top Tier"]
    ntile = {r["store"]: r["performance_tier"] for r in kpi.store_tier_ntile(clean).collect()}
    assert [ntile[s] for s in range(1, 6)] == [
        "Bottom Tier", "Bottom Tier", "Mid Tier", "Mid Tier", "Top Tier"]


def test_equal_tier_edges_take_lowest_tier(spark):
    rows = [feed_row(store=s, sales=50.0, load_id=s) for s in range(1, 4)]
    tiers = kpi.store_tier_quantile(facts.clean_rows(feed(spark, rows))).collect()
    assert {r["tier"] for r in tiers} == {"Bottom Tier"}


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (-0.001,)], "x double")
    got = df.select(round_half_even(F.col("x"), 2).alias("e"),
                    round_half_up(F.col("x"), 2).alias("u")).collect()
    assert (got[0]["e"], got[0]["u"]) == (0.12, 0.13)
    # 1.015 is stored just below the tie, so both rules give 1.01 on the scaled double
    assert (got[1]["e"], got[1]["u"]) == (1.01, 1.01)
    assert str(got[2]["e"]) == "0.0" and str(got[2]["u"]) == "0.0"


def test_null_open_row_is_kept_but_ignored(spark):
    rows = [feed_row(sales=5.0, customers=1, open_=None, load_id=1),
            feed_row(date="2024-01-02", sales=7.0, load_id=2)]
    clean = facts.clean_rows(feed(spark, rows))
    assert clean.count() == 2
    weeks = kpi.weekly_sales(clean).collect()
    assert [r["sales"] for r in weeks] == [7.0]


def test_week_start_and_calendar_of_a_sunday(spark):
    rows = [feed_row(date="2024-01-07", load_id=1)]
    periods = facts.with_periods(feed(spark, rows)).first()
    assert (periods["week"], periods["month"], periods["year"]) == (
        day("2024-01-01"), day("2024-01-01"), 2024)
    dims = star.dim_date(facts.clean_rows(feed(spark, rows))).first()
    assert (dims["day_of_week"], dims["week_num"], dims["is_weekend"]) == (6, 1, True)


def test_conversion_skips_rows_without_customers(spark):
    rows = [feed_row(sales=100.0, customers=0, load_id=1),
            feed_row(date="2024-01-02", sales=90.0, customers=30, load_id=2),
            feed_row(date="2024-01-03", sales=10.0, customers=3, load_id=3)]
    out = kpi.customer_conversion(facts.clean_rows(feed(spark, rows))).first()
    assert (out["total_sales"], out["total_customers"], out["sales_per_customer"]) == (100.0, 33, 3.03)


def test_slicers_apply_after_the_measure(spark):
    rows = [feed_row(store=1, date="2024-01-10", sales=100.0, load_id=1),
            feed_row(store=2, date="2024-01-11", sales=300.0, load_id=2),
            feed_row(store=1, date="2024-02-10", sales=150.0, load_id=3)]
    clean = facts.clean_rows(feed(spark, rows))
    share = measures.slice_rows(measures.store_revenue_share(clean), {"store": 1})
    got = {r["month"].isoformat(): (r["company_sales"], r["share"]) for r in share.collect()}
    assert got == {"2024-01-01": (400.0, 0.25), "2024-02-01": (150.0, 1.0)}
    growth = measures.slice_rows(measures.mom_growth_calendar(clean),
                                 {"store": [1], "month": [day("2024-02-01")]}).collect()
    assert [(r["sales_prior_month"], r["mom_growth_pct"]) for r in growth] == [(100.0, 50.0)]


def test_closed_slices_keep_their_row_in_the_totals_lift(spark):
    rows = [feed_row(date="2023-05-01", sales=0.0, open_=0, load_id=1),
            feed_row(date="2024-05-01", sales=30.0, promo=1, load_id=2),
            feed_row(date="2024-05-02", sales=20.0, promo=0, load_id=3)]
    fact = facts.with_periods(facts.clean_rows(feed(spark, rows)))
    got = _collect(measures.promo_lift_totals(fact, ["year"]), "year")
    assert [tuple(r.values()) for r in got] == [(2023, 0.0, 0.0, None), (2024, 30.0, 20.0, 50.0)]


def test_a_store_on_the_tier_edge_with_fractional_sales(spark):
    # four stores: the first edge is exactly the second total, which is summed from fractions
    parts = {1: [0.1], 2: [0.1, 0.2, 0.3, 0.7, 1.1], 3: [5.5], 4: [9.9]}
    rows = [feed_row(store=s, date=day("2024-01-01") + dt.timedelta(days=k), sales=x, load_id=k)
            for s, xs in parts.items() for k, x in enumerate(xs)]
    clean = facts.clean_rows(feed(spark, rows)).repartition(5)
    tiers = {r["store"]: r["tier"] for r in kpi.store_tier_quantile(clean).collect()}
    assert tiers == {1: "Bottom Tier", 2: "Bottom Tier", 3: "Mid Tier", 4: "Top Tier"}


def test_store_history_has_twelve_months(spark):
    rows = [feed_row(date="2023-06-15", sales=70.0, load_id=1),
            feed_row(date="2024-03-04", sales=100.0, promo=0, load_id=2),
            feed_row(date="2024-03-05", sales=150.0, promo=1, load_id=3)]
    got = _collect(measures.store_history(facts.clean_rows(feed(spark, rows))), "month")
    assert [r["month"] for r in got] == [
        day(f"{2023 + (m > 12)}-{(m - 1) % 12 + 1:02d}-01") for m in range(4, 16)]
    assert {r["month"].isoformat(): r["sales"] for r in got if r["sales"] is not None} == {
        "2023-06-01": 70.0, "2024-03-01": 250.0}
    # one week of 250 against a quarter of the 28 days up to its Monday, which sold 100
    assert (got[-1]["revenue_index"], got[-1]["promo_lift"]) == (10.0, 0.5)
