"""Column builders: forecast metrics on the classic cases, status colours and bands at their
limits, calendar helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse.functions import calendar


def _metric(spark, pairs, fn, **kw):
    df = spark.createDataFrame(pairs, "actual double, forecast double")
    return df.agg(fn(F.col("actual"), F.col("forecast"), **kw).alias("m")).first()["m"]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-12-31",)], "s string").select(
        F.to_date("s").alias("d"))
    rows = df.select(
        calendar.week_start(F.col("d")).alias("w"),
        calendar.month_start(F.col("d")).alias("m"),
        calendar.day_of_week(F.col("d")).alias("dow"),
        calendar.iso_week(F.col("d")).alias("iso"),
        calendar.is_month_end(F.col("d")).alias("end"),
        calendar.month_name(F.month(F.col("d"))).alias("name"),
    ).collect()
    assert [(str(r["w"]), str(r["m"]), r["dow"], r["iso"], r["end"], r["name"]) for r in rows] == [
        ("2024-02-26", "2024-02-01", 3, 9, 1, "Feb"),
        ("2023-12-25", "2023-12-01", 6, 52, 1, "Dec"),
    ]
