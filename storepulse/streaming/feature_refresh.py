"""Forecast features that follow the sales feed.

Lags and rolling means count a store's open days, so a late record also moves the features of later days.
A batch therefore computes the touched stores again from their first touched month on, out of a series of
one row a day, and leaves earlier months and other stores as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_start
from storepulse.operators.facts import clean_rows, store_day_series
from storepulse.operators.features import series_features
from storepulse.session import checkpointed
from storepulse.sources.record_table import RecordTable
from storepulse.sources.versioned_table import VersionedTable

SERIES_SCHEMA = "store long, month date, date date, promo int, sales double"
FEATURES_SCHEMA = SERIES_SCHEMA + (
    ", lag_1w double, lag_2w double, lag_4w double, lag_52w double, rolling_mean_4w double, "
    "rolling_std_4w double, rolling_mean_12w double, baseline double"
)


class FeatureRefresh:
    """Latest records, store-day series and features below one folder, in slices of a store's month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        keys = ["store", "month"]
        self.records = RecordTable(spark, os.path.join(path, "records"))
        self.series = VersionedTable(spark, os.path.join(path, "series"), SERIES_SCHEMA, keys)
        self.features = VersionedTable(spark, os.path.join(path, "features"), FEATURES_SCHEMA, keys)

    def apply(self, batch: DataFrame, version: int) -> None:
        touched = self.records.merge(batch, version)
        if touched.isEmpty():
            return
        month = month_start(F.col("date")).alias("month")
        days = store_day_series(clean_rows(self.records.latest(before=version + 1, slices=touched)))
        self.series.replace(days.select("*", month), touched, version)
        first = touched.groupBy("store").agg(F.min("month").alias("first_month"))
        history = self.series.latest(before=version + 1, slices=first.select("store"))
        changed = checkpointed(
            series_features(history)
            .select("*", month)
            .join(first, "store")
            .filter(F.col("month") >= F.col("first_month"))
        )
        # Touched months without a day left are replaced as well, by nothing.
        slices = changed.select("store", "month").union(touched.select("store", "month")).distinct()
        self.features.replace(changed, slices, version)
