"""KPIs that follow the feed in batches against the KPIs of all records at once."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from rows import day, feed, feed_row
from storepulse.operators import facts, kpi
from storepulse.plans import ingest
from storepulse.streaming.kpi_refresh import KpiRefresh


def _values(rows):
    return {(r["kpi"], r["store"], r["period"]): pytest.approx(r["value"], abs=1e-9) for r in rows.collect()}


def _full_run(records):
    clean = facts.clean_rows(facts.latest_records(records))
    tables = [
        ("weekly_revenue_index", kpi.weekly_revenue_index(clean), "week", "weekly_revenue_index"),
        ("customer_conversion", kpi.customer_conversion(clean), "week", "sales_per_customer"),
        ("promo_lift", kpi.promo_lift(clean), "month", "promo_lift_pct"),
        ("mom_growth", kpi.mom_growth(clean), "month", "mom_growth_pct"),
    ]
    return {
        (name, r["store"], r[period]): r[value]
        for name, table, period, value in tables for r in table.collect()
    }


def _made_up_records():
    """Records with repeats, restatements, withdrawn values and missing dates, made up for the test."""
    rng, rows = random.Random(5), []
    for n in range(700):
        date = None if rng.random() < 0.02 else day("2024-01-01") + dt.timedelta(days=rng.randrange(130))
        rows.append(feed_row(
            store=rng.randrange(1, 5), date=date, batch=rng.randrange(2),
            sales=rng.choice([None, -1.0, 0.0, *map(float, range(50, 90))]),
            customers=rng.choice([None, 0, 5, 8]), open_=rng.choice([0, 1, 1, 1, None]),
            promo=rng.choice([0, 1, None]), load_id=n,
            loaded_at=dt.datetime(2024, 6, 1) + dt.timedelta(minutes=rng.randrange(400)),
        ))
    return rows + rows[:40]


def test_any_cut_and_order_gives_the_full_run(spark, scratch):
    rows = _made_up_records()
    want = _full_run(feed(spark, rows))
    assert len({name for name, _, _ in want}) == 4
    late_first = [rows[500:], rows[200:500], rows[:200]]
    for name, batches in (("late_first", late_first), ("halves", [rows[::2], rows[1::2]])):
        refresh = KpiRefresh(spark, os.path.join(scratch, name))
        for version, batch in enumerate(batches):
            refresh.apply(feed(spark, batch), version)
        assert _values(refresh.values.latest()) == want
    # the last batch ran but was not noted as done, so it comes again after a restart
    refresh = KpiRefresh(spark, os.path.join(scratch, "halves"))
    refresh.apply(feed(spark, rows[1::2]), 1)
    assert _values(refresh.values.latest()) == want


def test_late_record_changes_later_weeks_and_withdrawn_values_go(spark, scratch):
    def week(n, sales, load_id, store=1):
        return feed_row(store=store, date=day("2024-01-01") + dt.timedelta(weeks=n), sales=sales,
                        load_id=load_id, loaded_at=dt.datetime(2024, 3, 1, 0, load_id))

    refresh = KpiRefresh(spark, scratch)

    def index(store=1):
        rows = refresh.values.latest().filter("kpi = 'weekly_revenue_index'").collect()
        return {r["period"].isoformat(): r["value"] for r in rows if r["store"] == store}

    refresh.apply(feed(spark, [week(0, 100.0, 1), week(1, 100.0, 2), week(3, 150.0, 3), week(0, 9.0, 4, 2)]), 0)
    assert index() == {"2024-01-22": 1.5}
    # week 3 arrives late: it gets a value, and the week after it another baseline
    refresh.apply(feed(spark, [week(2, 400.0, 5)]), 1)
    assert index() == {"2024-01-15": 4.0, "2024-01-22": 0.75}
    # a correction takes back the first week, so that only one week lies before the third
    refresh.apply(feed(spark, [week(0, None, 6)]), 2)
    assert index() == {"2024-01-22": 0.6}
    # stores without new records keep the version they had
    written = spark.read.parquet(os.path.join(scratch, "values", "slices"))
    assert {r["version"] for r in written.filter("store = 2").collect()} == {0}
    # a batch without dates changes nothing
    refresh.apply(feed(spark, [feed_row(date=None)]), 3)
    assert index() == {"2024-01-22": 0.6}


def test_stream_job_matches_all_records(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    want = _full_run(spark.read.parquet(os.path.join(data_dir, "store_days.parquet")))
    for _ in range(2):  # the second run finds nothing new
        assert _values(ingest.kpi_stream_refresh(spark, data_dir, out_dir=scratch)) == want
