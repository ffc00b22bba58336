"""Legacy CSV parsing against an independent line-by-line parser, and the latest-record merge
(idempotent, order-independent, streaming restarts)."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rows import day, feed, feed_row
from storepulse.operators import facts
from storepulse.plans import ingest
from storepulse.sources import csv_lines, versioned_table
from storepulse.sources.sales_table import SalesTable
from storepulse.sources.schemas import LANDING_LINES
from storepulse.streaming.sales_upsert import start_sales_upsert

HEADER = "store,date,sales,customers,open,promo,state_holiday,school_holiday"


def _brute_force(text):
    """Independent parse of one line: None when skipped, ('bad', None) or ('good', fields)."""
    line = text[:-1] if text.endswith("\r") else text
    line = line[1:] if line.startswith("﻿") else line
    if line == "" or line.startswith("#") or line == HEADER:
        return None
    fields = [f.strip() for f in next(csv.reader([line]))]
    if len(fields) != 8:
        return ("bad", None)
    store, date, sales, customers, open_, promo, holiday, school = fields
    if not re.fullmatch(r"[+-]?\d+", store):
        return ("bad", None)
    try:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", date):
            raise ValueError
        parsed_date = dt.date.fromisoformat(date)
    except ValueError:
        return ("bad", None)
    if sales in ("", "NA"):
        sales_v = None
    elif re.fullmatch(r"[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?", sales):
        sales_v = float(sales.replace(",", ""))
    else:
        return ("bad", None)
    if customers in ("", "NA"):
        cust_v = None
    elif re.fullmatch(r"\d+", customers):
        cust_v = int(customers)
    else:
        return ("bad", None)
    if not all(v in ("0", "1") for v in (open_, promo, school)):
        return ("bad", None)
    return ("good", (int(store), parsed_date, sales_v, cust_v, int(open_), int(promo), holiday,
                     int(school)))


# Made-up legacy lines for the test, each carrying one kind of defect.
ODD_LINES = [
    "﻿" + HEADER,
    "101,2021-01-04,4683,511,1,1,0,1",
    '101,2021-07-19,"4,540",469,1,1,0,0',
    "101,2021-02-22,3.6k,343,1,1,0,0",
    "101,2021-04-28,NA,488,1,1,0,0",
    "101,2021-06-02, 3381 ,353,1,0,0,0",
    "112,2021-06-13,0,0,0",
    "120,2021-07-05,7364,682,1,1,0,0,extra",
    "104,02/08/2021,9559,824,1,0,0,0",
    "104,2021-06-31,9559,824,1,0,0,0",
    "104,2021-06-30,9559,,1,0,a,0",
    "108,2021-05-04,4084,413,1,0,0,0\r",
    "# comment line",
    "",
    HEADER,
    "1x,2021-06-30,10,1,1,0,0,0",
    "105,2021-06-30,10,1,2,0,0,0",
    "   ",
    HEADER + " ",
]


def test_parse_matches_line_by_line_parser(spark, data_root):
    made_up = spark.createDataFrame(
        [("landing/test.csv", i + 1, t) for i, t in enumerate(ODD_LINES)], LANDING_LINES)
    real = spark.read.schema(LANDING_LINES).parquet(
        os.path.join(data_root, "sf0.01", "landing_lines.parquet"))
    for lines in (made_up, real):
        parsed = csv_lines.parse_lines(lines)
        got_good = {(r["file"], r["line_no"]): tuple(r)[2:] for r in csv_lines.good_rows(parsed).collect()}
        got_bad = {(r["file"], r["line_no"]) for r in csv_lines.quarantined(parsed).collect()}
        want_good, want_bad = {}, set()
        for r in lines.collect():
            res = _brute_force(r["text"])
            if res is None:
                continue
            if res[0] == "good":
                want_good[(r["file"], r["line_no"])] = res[1]
            else:
                want_bad.add((r["file"], r["line_no"]))
        assert got_good == want_good
        assert got_bad == want_bad


def test_quarantine_reasons(spark):
    lines = spark.createDataFrame(
        [("f", i + 1, t) for i, t in enumerate(ODD_LINES)], LANDING_LINES)
    reasons = {r["line_no"]: r["reason"] for r in
               csv_lines.quarantined(csv_lines.parse_lines(lines)).collect()}
    assert reasons == {4: "bad_sales", 7: "bad_field_count", 8: "bad_field_count",
                       9: "bad_date", 10: "bad_date", 16: "bad_store", 17: "bad_open",
                       18: "bad_field_count", 19: "bad_store"}


def _restated_feed(spark):
    t0 = dt.datetime(2024, 1, 2, 6, 0, 0)
    rows = [
        feed_row(store=1, date="2024-01-01", sales=100.0, loaded_at=t0, load_id=1),
        feed_row(store=1, date="2024-01-01", sales=100.0, loaded_at=t0, load_id=1),
        feed_row(store=1, date="2024-01-01", sales=110.0, loaded_at=t0 + dt.timedelta(days=40), load_id=7),
        feed_row(store=1, date="2024-01-01", batch=3, sales=5.0, loaded_at=t0, load_id=2),
        feed_row(store=2, date="2024-03-05", sales=50.0, loaded_at=t0, load_id=3),
        feed_row(store=2, date="2024-03-05", sales=55.0, loaded_at=t0, load_id=4),
        feed_row(store=3, date=None, sales=9.0, loaded_at=t0, load_id=5),
    ]
    return feed(spark, rows)


def _rows(df):
    """Key columns and sales of a current table, NaN made comparable."""
    picked = df.select("store", "date", "batch", "sales", "load_id").collect()
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                  for r in picked)


def test_numbers_beyond_64_bits_are_quarantined(spark):
    # made-up lines with 20-digit numbers
    texts = ["12345678901234567890,2021-01-04,5,1,1,1,0,1", "7,2021-01-04,5,12345678901234567890,1,1,0,1"]
    lines = spark.createDataFrame([("f", n, t) for n, t in enumerate(texts)], "file string, line_no bigint, text string")
    parsed = csv_lines.parse_lines(lines)
    assert csv_lines.good_rows(parsed).count() == 0
    assert [r["reason"] for r in csv_lines.quarantined(parsed).orderBy("line_no").collect()] == [
        "bad_store", "bad_customers"]


def test_merge_is_idempotent_and_order_free(spark, scratch):
    df = _restated_feed(spark)
    want = _rows(facts.latest_records(df))
    assert [w[-1] for w in want] == [7, 2, 4]
    one = SalesTable(spark, os.path.join(scratch, "one"))
    for version in (0, 0, 1):
        one.merge(df, version)
        assert _rows(one.current()) == want
    two = SalesTable(spark, os.path.join(scratch, "two"))
    late, early = df.filter(F.col("load_id") >= 4), df.filter(F.col("load_id") < 4)
    for version, part in enumerate((late, early, late)):
        two.merge(part, version)
    assert _rows(two.current()) == want
    assert [(r["load_id"], r["version"]) for r in two.rejected().orderBy("version").collect()] == [(5, 0), (5, 2)]


def test_a_load_merged_again_replaces_what_it_held(spark, scratch):
    df = _restated_feed(spark)
    table = SalesTable(spark, scratch)
    table.merge(df, 0)
    rest = df.filter(F.col("store") == 2)
    table.merge(rest, 0)
    assert _rows(table.current()) == _rows(facts.latest_records(rest))


def test_folded_loads_are_not_needed_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(versioned_table, "FOLD_EVERY", 2)
    df = _restated_feed(spark)
    table = SalesTable(spark, scratch)
    # load 1 comes twice, as after a stop before it was noted as done
    for version, ids in ((0, (1, 3)), (1, (2, 7)), (1, (2, 7)), (2, (4, 5))):
        table.merge(df.filter(F.col("load_id").isin(*ids)), version)
    for part in ("rows", "slices"):
        for version in (0, 1):
            shutil.rmtree(os.path.join(scratch, "current", part, f"version={version}"))
    assert _rows(table.current()) == _rows(facts.latest_records(df))


def test_stream_restart_gives_the_batch_result(spark, scratch, data_root):
    src = os.path.join(data_root, "sf0.001", "store_days.parquet")
    feed_df = spark.read.parquet(src)
    # split the feed into arrival-ordered files so the stream sees several batches
    staged = os.path.join(scratch, "incoming")
    ordered = feed_df.withColumn("_slice", F.ntile(4).over(Window.orderBy("loaded_at", "load_id")))
    source = os.path.join(staged, "part=*")
    table, ckpt = SalesTable(spark, scratch), os.path.join(scratch, "ckpt")

    def arrive(k):
        ordered.filter(F.col("_slice") == k).drop("_slice").coalesce(1).write.parquet(
            os.path.join(staged, f"part={k}"))

    def run():
        q = start_sales_upsert(spark, source, table, ckpt, max_files_per_trigger=1)
        q.awaitTermination()

    arrive(1)
    arrive(2)
    run()
    # the stream stops; more records arrive; the restart resumes from the checkpoint
    arrive(3)
    arrive(4)
    run()
    first = _rows(table.current())
    run()
    assert _rows(table.current()) == first
    want = _rows(facts.latest_records(feed_df))
    assert first == want
    # a stop while the last batch was written: its list of slices is missing and the batch not committed
    last = max(int(f) for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    shutil.rmtree(os.path.join(scratch, "current", "slices", f"version={last}"))
    assert _rows(table.current()) != want
    run()
    assert _rows(table.current()) == want
    n_null = feed_df.filter(F.col("date").isNull()).count()
    assert table.rejected().count() == n_null


@pytest.mark.parametrize("job", ["sales_merge_latest", "sales_stream_upsert"])
def test_jobs_return_current_table(spark, scratch, data_root, job):
    data_dir = os.path.join(data_root, "sf0.001")
    out = getattr(ingest, job)(spark, data_dir, out_dir=scratch)
    feed_df = spark.read.parquet(os.path.join(data_dir, "store_days.parquet"))
    assert out.count() == facts.latest_records(feed_df).count()


def test_csv_export_is_conformed_to_the_schema(spark, tmp_path):
    from storepulse.sources.tables import read_csv_table
    # a made-up CSV export with a bad number and a NaN
    path = tmp_path / "outlets.csv"
    path.write_text(
        "store,store_type,assortment,competition_distance,region,opened_on,extra\n"
        "1,a,c,120.5,R01,2020-01-31,x\n"
        "2,b,a,NaN,R02,2021-02-30,y\n"
        "zz,c,b,abc,R03,2019-05-01,z\n")
    df = read_csv_table(spark, str(path), "outlets")
    assert df.columns[:8] == ["store", "store_type", "assortment", "competition_distance",
                              "competition_open_since", "region", "opened_on", "remark"]
    rows = [tuple(r) for r in df.select("store", "competition_distance", "opened_on").collect()]
    assert rows[0] == (1, 120.5, day("2020-01-31"))
    assert rows[1][1] is None and rows[1][2] is None
    assert rows[2][0] is None and rows[2][1] is None
    assert df.columns[-1] == "extra"
