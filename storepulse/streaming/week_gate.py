"""Readiness scores of store-weeks while their records arrive.

Counts of rows and missing values add up, so a batch only needs the counts of the weeks it touches, not
their older rows. These are kept as they came, and are read again only for weeks under review.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.calendar import week_start
from storepulse.operators.quality import REQUIRED_COLUMNS, score_weeks, week_counts
from storepulse.session import checkpointed
from storepulse.sources.schemas import STORE_DAYS
from storepulse.sources.versioned_table import VersionedTable, read_versions, write_version

COUNTS = ["n_rows", *(f"missing_{name}" for name in REQUIRED_COLUMNS)]
ROWS_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORE_DAYS) + ", week date"


class WeekGate:
    """Three tables below one folder: all dated rows as received, the counts of each store-week, and the
    rows of the store-weeks under review. Every received row counts once, repeats and late ones too."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.received = spark, os.path.join(path, "received")
        keys = ["store", "week"]
        counts_schema = "store long, week date, " + ", ".join(f"{name} long" for name in COUNTS)
        self.counts = VersionedTable(spark, os.path.join(path, "counts"), counts_schema, keys)
        self.review = VersionedTable(spark, os.path.join(path, "review"), ROWS_SCHEMA, keys, ("week",))

    def apply(self, batch: DataFrame, version: int) -> None:
        """Count a batch in, then open and close the reviews of the store-weeks it touches."""
        dated = batch.filter(F.col("date").isNotNull()).withColumn("week", week_start(F.col("date")))
        # dealt by week first, so that no task sorts a whole input split into folders
        write_version(dated.hint("rebalance", "week"), self.received, version, ["week"])
        new = checkpointed(week_counts(dated))
        if new.isEmpty():
            return
        touched = new.select("store", "week")
        both = self.counts.latest(before=version, slices=touched).unionByName(new)
        totals = both.groupBy("store", "week").agg(*[F.sum(name).alias(name) for name in COUNTS])
        self.counts.replace(totals, touched, version)
        scores = score_weeks(self.counts.latest(before=version + 1, slices=touched))
        flagged = scores.filter("needs_review").select("store", "week")
        weeks = [row[0] for row in flagged.select("week").distinct().collect()]
        received = read_versions(self.spark, self.received, ROWS_SCHEMA)
        rows = received.filter((F.col("version") <= version) & F.col("week").isin(weeks))
        self.review.replace(rows.join(flagged, ["store", "week"], "left_semi"), touched, version)

    def scores(self) -> DataFrame:
        return score_weeks(self.counts.latest())
