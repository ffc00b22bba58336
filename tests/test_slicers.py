"""The slicer cube against a plain loop over all subsets of the slicers."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from rows import feed, feed_row, outlets
from storepulse.functions.calendar import week_start
from storepulse.operators import slicers
from storepulse.operators.facts import clean_rows
from pyspark.sql import functions as F


def _made_up_feed():
    """Open and closed days of six stores, some without date or promotion flag, made up for the test."""
    rng = random.Random(9)
    dates = ["2022-12-30", "2022-12-31", "2023-01-01", "2023-01-02", "2023-12-04", None]
    return [
        feed_row(store=rng.randrange(1, 7), date=rng.choice(dates), sales=s, customers=rng.choice([0, 4]),
                 open_=1 if s else rng.choice([0, None]), promo=rng.choice([0, 1, None]), load_id=n)
        for n, s in enumerate(rng.choice([0.0, 10.0, 25.0]) for _ in range(160))
    ]


def test_cube_matches_a_loop_over_all_subsets(spark):
    clean = clean_rows(feed(spark, _made_up_feed()))
    # store 6 is not in the master, store 5 has no type
    master = outlets(spark, [(1, "A", "a", 1.0), (2, " a ", "a", 1.0), (3, "b", "a", 1.0),
                             (4, "b", "a", 1.0), (5, None, "a", 1.0)])
    sums = slicers.store_week_sums(clean)
    stores = slicers.store_slicers(sums, master)
    kinds = {r["store"]: (r["store_type"], r["tier"]) for r in stores.collect()}
    assert kinds[1][0] == kinds[2][0] == "a" and {t for _, t in kinds.values()} > {"Top Tier", "Mid Tier"}
    facts = []
    for r in clean.withColumn("week", week_start(F.col("date"))).collect():
        if r["date"]:
            store_type, tier = kinds.get(r["store"], (None, None))
            facts.append((dict(year=r["date"].year, month=r["date"].month, store_type=store_type, tier=tier,
                               promo=r["promo"]), r))
    want = {}
    for n in range(6):
        for used in combinations(slicers.SLICERS, n):
            groups = {}
            for values, r in facts:
                key = tuple(values[s] if s in used else None for s in slicers.SLICERS)
                groups.setdefault(key, []).append(r)
            for key, rows in groups.items():
                opened = [r for r in rows if r["open"] == 1]
                sales, customers = sum(r["sales"] for r in opened), sum(r["customers"] for r in opened)
                want[(",".join(used), *key)] = pytest.approx((
                    sales, customers, len(opened), sales / len({r["week"] for r in rows}),
                    sales / len({r["store"] for r in rows}), sales / customers if customers else None))
    found = slicers.slicer_cube(sums, stores).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found} == want and len(found) == len(want)


def test_no_rows_give_no_slices(spark):
    sums = slicers.store_week_sums(feed(spark, [feed_row(date=None)]))
    stores = slicers.store_slicers(sums, outlets(spark, [(1, "a", "a", 1.0)]))
    assert slicers.slicer_cube(sums, stores).count() == 0


def _looked_up(rows, kinds, where, store, year, month):
    """The row of one store and month, each measure filtered on its own."""
    def total(ignored=(), by=("store",), **fixed):
        limits = {k: v for k, v in where.items() if k not in ignored} | fixed
        found = [r for r in rows if r["open"] == 1 and all(r[k] == v for k, v in limits.items())
                 and ("store" not in by or r["store"] == store)]
        return found

    def summed(found):
        return sum(r["sales"] for r in found) if found else None

    now, dates = dict(year=year, month=month), ("year", "month")
    before = dict(year=year - (month == 1), month=month - 1 or 12)
    to_date = [r for m in range(1, month + 1) for r in total(dates, year=year, month=m)]
    tier, peers = kinds.get(store, (None, None))[1], {}
    for r in total(("store_type",), (), **now, tier=tier) if tier else ():
        peers[r["store"]] = peers.get(r["store"], 0) + r["sales"]
    return (
        summed(total(**now)) or 0, summed(total(dates, **before)),
        summed(total(dates, year=year - 1, month=month)), summed(to_date),
        summed(total(("promo",), **now, promo=1)), summed(total(("promo",), **now, promo=0)),
        summed(total(("store_type", "tier"), (), **now)),
        sum(peers.values()) / len(peers) if peers else None,
    )


@pytest.mark.parametrize("where", [
    {}, {"year": 2023, "store_type": "a", "promo": 1}, {"year": 2023, "month": 1},
    {"month": 1, "tier": "Top Tier"}, {"year": 2023, "month": 12, "promo": 0, "store_type": None},
])
def test_sliced_months_match_filters_applied_one_by_one(spark, where):
    clean = clean_rows(feed(spark, _made_up_feed()))
    kinds = {1: ("a", "Top Tier"), 2: ("a", "Low"), 3: ("b", "Top Tier"), 4: ("b", None), 5: (None, "Low")}
    stores = spark.createDataFrame(
        [(s, *kind) for s, kind in kinds.items()], "store long, store_type string, tier string")
    found = {(r["store"], r["month"]): tuple(r)[2:]
             for r in slicers.sliced_store_months(
                 slicers.store_month_sums(clean, where), stores, where).collect()}
    where = {k: v for k, v in where.items() if v is not None}
    rows = [
        r.asDict() | dict(year=r["date"].year, month=r["date"].month,
                          store_type=kinds.get(r["store"], (None, None))[0],
                          tier=kinds.get(r["store"], (None, None))[1])
        for r in clean.collect() if r["date"]
    ]
    shown = {(r["store"], r["date"].replace(day=1)) for r in rows if all(r[k] == v for k, v in where.items())}
    assert found == {
        (store, start): pytest.approx(_looked_up(rows, kinds, where, store, start.year, start.month))
        for store, start in shown
    }


def test_a_sliced_month_reads_only_the_months_it_needs(spark, tmp_path, capsys):
    feed(spark, _made_up_feed()).write.parquet(f"{tmp_path}/feed")
    rows = clean_rows(spark.read.parquet(f"{tmp_path}/feed"))
    slicers.store_month_sums(rows, {"year": 2023, "month": 3}).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(date,2022-03-01)" in plan and "GreaterThanOrEqual(date,2023-01-01)" in plan
    with pytest.raises(ValueError, match="region"):
        slicers.store_month_sums(rows, {"region": "R01"})
