"""Values of two definitions side by side, worked out by hand."""

from __future__ import annotations

import os

import pytest

from rows import day, feed, feed_row
from storepulse.operators import definitions
from storepulse.operators.facts import clean_rows
from storepulse.plans import kpis

SCHEMA = "kpi string, variant string, store long, period date, value double, name string"


def test_keys_of_one_side_rounding_and_differences(spark):
    january, february, march = (day(f"2024-0{n}-01") for n in (1, 2, 3))
    rows = [
        ("promo_lift", None, 1, january, 10.0, None), ("promo_lift", "sql", 1, january, 10.01, None),
        ("promo_lift", "totals", 1, january, 12.0, None),
        ("promo_lift", None, 1, february, 5.0, None), ("promo_lift", "totals", 1, february, 8.0, None),
        ("promo_lift", "sql", 2, march, 7.0, None),
        ("store_tier_quantile", None, 1, None, None, "Mid Tier"),
        ("store_tier_quantile", "ntile", 1, None, None, "Top Tier"),
        ("store_tier_quantile", None, 2, None, None, "Top Tier"),
        ("store_tier_quantile", "ntile", 2, None, None, "Top Tier"),
    ]
    compared = definitions.compare_definitions(spark.createDataFrame(rows, SCHEMA))
    found = {(r.kpi, r.variant): tuple(r)[2:] for r in definitions.definition_summary(compared).collect()}
    assert found == {
        ("weekly_revenue_index", "sql"): (0, 0, 0, 0, None),
        ("weekly_revenue_index", "calendar"): (0, 0, 0, 0, None),
        ("promo_lift", "sql"): (1, 1, 1, 0, None),
        ("promo_lift", "totals"): (2, 0, 0, 2, 2.5),
        ("mom_growth", "sql"): (0, 0, 0, 0, None),
        ("mom_growth", "calendar"): (0, 0, 0, 0, None),
        ("store_tier_quantile", "ntile"): (2, 0, 0, 1, None),
    }


def test_lift_of_totals(spark):
    rows = [
        feed_row(sales=30.0, promo=1), feed_row(sales=10.0, promo=0), feed_row(sales=10.0, promo=0),
        feed_row(store=2, sales=30.0, promo=1), feed_row(store=2, sales=5.0, promo=None),
        feed_row(store=3, sales=30.0, promo=1), feed_row(store=3, sales=0.0, promo=0),
    ]
    lifts = definitions.lift_of_totals(clean_rows(feed(spark, rows))).collect()
    assert {r.store: r.promo_lift_pct for r in lifts} == {1: 50.0, 2: None, 3: None}


def test_audit_writes_the_keys_that_differ(spark, scratch, tmp_path):
    # A gap: January is the month observed before March, but not the month before it.
    rows = [feed_row(date=d, sales=s, promo=p) for d, s, p in [
        ("2024-01-01", 100.0, 0), ("2024-01-02", 150.0, 1), ("2024-01-03", 60.0, 1),
        ("2024-03-04", 200.0, 0), ("2024-04-01", 100.0, 0)]]
    feed(spark, rows).write.parquet(os.path.join(tmp_path, "store_days.parquet"))
    found = {(r.kpi, r.variant): tuple(r)[2:]
             for r in kpis.kpi_definition_audit(spark, str(tmp_path), out_dir=scratch).collect()}
    assert len(found) == 7
    assert found["mom_growth", "sql"] == (2, 0, 0, 0, None)
    assert found["mom_growth", "calendar"] == (1, 1, 0, 0, None)
    # mean of 150 and 60 against 100 is 5 %; their total against 100 is 110 %
    assert found["promo_lift", "totals"] == (1, 0, 0, 1, pytest.approx(105.0))
    review = spark.read.parquet(os.path.join(scratch, "review")).filter("kpi = 'promo_lift'").collect()
    assert [(r.variant, r.period, r.governed_value, r.variant_value) for r in review] == [
        ("totals", day("2024-01-01"), 5.0, pytest.approx(110.0))]
