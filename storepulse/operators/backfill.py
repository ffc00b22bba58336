"""Fill gaps of the sales feed from the legacy drop, one whole store-day at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.facts import clean_rule

VALUES = ["sales", "customers", "open", "promo", "state_holiday", "school_holiday"]
HISTORY_SCHEMA = (
    "store long, date date, batch int, sales double, customers long, open int, promo int, "
    "state_holiday string, school_holiday int, source string"
)
#: Totals at least this far apart differ; sums of the same numbers may vary by far less.
TOLERANCE = 0.005


def legacy_days(legacy: DataFrame, feed: DataFrame) -> DataFrame:
    """Different clean rows of the legacy drop, each with the number of such rows of its store-day
    (``n_rows``) and the store-day's sales in the feed (``feed_sales``; NULL: the feed lacks the day).

    Rows equal in every field but file and line are one. ``feed`` holds clean latest records. The drop is far
    smaller, so tasks hold its rows and let the feed's pass by, and sum only the days that the drop has.
    """
    rows = legacy.filter(clean_rule()).select("store", "date", *VALUES).distinct()
    sold = feed.select("store", "date", F.col("sales").alias("feed_sales"))
    totals = rows.hint("shuffle_hash").join(sold, ["store", "date"], "left").groupBy(rows.columns)
    return totals.agg(F.sum("feed_sales").alias("feed_sales")).withColumn(
        "n_rows", F.count("*").over(Window.partitionBy("store", "date"))
    )


def missing_days(days: DataFrame) -> DataFrame:
    """Legacy rows of store-days that the feed lacks and on which the drop agrees with itself."""
    return days.filter(F.col("feed_sales").isNull() & (F.col("n_rows") == 1)).select(
        "store", "date", F.lit(0).alias("batch"), *VALUES
    )


def contradictory_days(days: DataFrame) -> DataFrame:
    """Legacy rows that tell different things of one store-day that the feed lacks."""
    return days.filter(F.col("feed_sales").isNull() & (F.col("n_rows") > 1)).drop("feed_sales")


def differing_days(days: DataFrame) -> DataFrame:
    """Store-days of both sources whose total sales differ, with both totals. Where the drop has several
    rows for the day (``n_rows``), its total is their sum."""
    both = days.filter(F.col("feed_sales").isNotNull()).groupBy("store", "date").agg(
        F.max("feed_sales").alias("feed_sales"),
        F.sum("sales").alias("legacy_sales"),
        F.count("*").alias("n_rows"),
    )
    return both.filter(F.abs(F.col("feed_sales") - F.col("legacy_sales")) >= TOLERANCE)
