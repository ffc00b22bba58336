"""The sales history completed from the legacy drop; all lines are made up for the test."""

from __future__ import annotations

import os

import pytest
from rows import day, feed, feed_row
from storepulse.plans import ingest
from storepulse.sources.schemas import LANDING_LINES


def _inputs(spark, folder, rows, lines):
    feed(spark, rows).write.mode("overwrite").parquet(os.path.join(folder, "store_days.parquet"))
    numbered = [(f"file-{n % 2}.csv", n, text) for n, text in enumerate(lines)]
    spark.createDataFrame(numbered, LANDING_LINES).write.mode("overwrite").parquet(
        os.path.join(folder, "landing_lines.parquet"))


ROWS = [
    feed_row(date="2022-01-03", sales=60.0, batch=1, load_id=1),
    feed_row(date="2022-01-03", sales=40.0, batch=2, load_id=2),
    feed_row(date="2022-01-04", sales=50.0, load_id=3),
    feed_row(date="2022-01-05", sales=None, load_id=4),
]
LINES = [
    "1,2022-01-03,100,9,1,0,0,0",  # the feed's total
    "1,2022-01-04,55,9,1,0,0,0",  # another total than the feed's
    "1,2022-01-05,70,9,1,1,a,0",  # the feed has no usable record, and this one comes twice
    "1,2022-01-05,\"70\",9,1,1,a,0",
    "1,2022-01-06,80,9,1,0,0,0",  # two lines that disagree
    "1,2022-01-06,80,8,1,0,0,0",
    "1,2022-01-07,90,9,0,0,0,0",  # sales on a closed day
    "1,2022-01-08,NA,9,1,0,0,0",
    "1,2022-01-32,90,9,1,0,0,0",
]


def test_gaps_are_filled_by_whole_days(spark, scratch, tmp_path):
    _inputs(spark, str(tmp_path), ROWS, LINES)
    want = [
        (day("2022-01-03"), 1, 60.0, 0, "0", "feed"), (day("2022-01-03"), 2, 40.0, 0, "0", "feed"),
        (day("2022-01-04"), 0, 50.0, 0, "0", "feed"), (day("2022-01-05"), 0, 70.0, 1, "a", "legacy"),
    ]
    for lines in (LINES, LINES, LINES[::-1]):
        _inputs(spark, str(tmp_path), ROWS, lines)
        found = ingest.legacy_backfill(spark, str(tmp_path), out_dir=scratch)
        columns = ["date", "batch", "sales", "promo", "state_holiday", "source"]
        assert sorted(map(tuple, found.select(columns).collect())) == want
    review = spark.read.parquet(os.path.join(scratch, "review")).collect()
    assert sorted((r.date, r.customers) for r in review) == [(day("2022-01-06"), 8), (day("2022-01-06"), 9)]
    differences = spark.read.parquet(os.path.join(scratch, "differences")).collect()
    assert [tuple(r) for r in differences] == [(1, day("2022-01-04"), 50.0, 55.0, 1)]


def test_a_feed_record_takes_its_day_back(spark, scratch, tmp_path):
    _inputs(spark, str(tmp_path), ROWS, LINES)
    ingest.legacy_backfill(spark, str(tmp_path), out_dir=scratch)
    _inputs(spark, str(tmp_path), ROWS + [feed_row(date="2022-01-05", sales=71.0, load_id=9)], LINES)
    found = ingest.legacy_backfill(spark, str(tmp_path), out_dir=scratch).filter("date = '2022-01-05'")
    assert [(r.sales, r.source) for r in found.collect()] == [(71.0, "feed")]


def test_one_source_is_empty(spark, scratch, tmp_path):
    for rows, lines, sources in [(ROWS, [], ["feed"] * 3), ([], LINES[:1], ["legacy"]), ([], [], [])]:
        _inputs(spark, str(tmp_path), rows, lines)
        found = ingest.legacy_backfill(spark, str(tmp_path), out_dir=scratch)
        assert [r.source for r in found.collect()] == sources
        assert len(found.columns) == 10
