"""Store KPIs that follow the sales feed: each batch of records updates the stores it mentions.

Three tables build on each other. Records holds the latest record of each store, date and batch;
sums, a row for each store and part of a week; values, the KPIs. A batch reads the records of the stores
and months it touches, sums those months anew, and takes the KPIs of the touched stores from their sums.
So a late record also changes the later periods that look back on its own, and a value that no longer holds
disappears. Nothing is dropped for lateness, and since the latest record counts, neither the order of
records nor the cut into batches matters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.facts import clean_rows
from storepulse.operators.kpi_sums import SUMS_SCHEMA, store_kpis, week_parts
from storepulse.sources.record_table import RecordTable
from storepulse.sources.versioned_table import VersionedTable

class KpiRefresh:
    """The tables below one folder, and how a batch changes them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.records = RecordTable(spark, os.path.join(path, "records"))
        self.sums = VersionedTable(spark, os.path.join(path, "sums"), SUMS_SCHEMA, ["store", "month"])
        self.values = VersionedTable(
            spark, os.path.join(path, "values"),
            "kpi string, store long, period date, value double", ["store"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        touched = self.records.merge(batch, version)
        if touched.isEmpty():
            return
        months = clean_rows(self.records.latest(before=version + 1, slices=touched))
        self.sums.replace(week_parts(months), touched, version)
        stores = touched.select("store").distinct()
        history = self.sums.latest(before=version + 1, slices=stores)
        self.values.replace(store_kpis(history), stores, version)
