"""Week scores and forecast features kept by batch against one pass over all records."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from rows import day, feed, feed_row
from storepulse.streaming.week_gate import WeekGate


def _made_up_records(n_days: int, n: int):
    """Records of three stores with repeats, restatements and missing values, made up for the test."""
    rng, rows = random.Random(n_days), []
    for load_id in range(n):
        date = None if rng.random() < 0.02 else day("2024-01-01") + dt.timedelta(days=rng.randrange(n_days))
        rows.append(feed_row(
            store=rng.randrange(1, 4), date=date, sales=rng.choice([None, *map(float, range(50, 60))]),
            customers=rng.choice([None, 5, 8, 9]), open_=rng.choice([0, 1, 1, 1]), promo=rng.choice([0, 1, None]),
            load_id=load_id, loaded_at=dt.datetime(2024, 6, 1) + dt.timedelta(minutes=rng.randrange(400)),
        ))
    return rows + rows[:20]


def _rows(table):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in table.collect()),
        key=lambda r: [(v is None, v) for v in r],
    )


def test_review_opens_and_closes(spark, scratch):
    gate = WeekGate(spark, scratch)
    gate.apply(feed(spark, [feed_row(sales=None, customers=None, load_id=1)]), 0)
    assert [r["load_id"] for r in gate.review.latest().collect()] == [1]
    # the rest of the week is complete and lifts its score
    gate.apply(feed(spark, [feed_row(date=f"2024-01-0{n}", load_id=n) for n in range(2, 8)]), 1)
    assert gate.review.latest().count() == 0 and gate.scores().first()["gate_status"] == "GREEN"


def test_received_rows_are_dealt_by_week_before_they_are_written(spark, scratch):
    rows = [feed_row(date=f"2024-01-{n:02}", load_id=n) for n in range(1, 29)]
    gate = WeekGate(spark, scratch)
    gate.apply(feed(spark, rows).repartition(4), 0)
    received = spark.read.parquet(gate.received)
    assert received.count() == 28 and len(received.inputFiles()) == 4  # one file for each week
