"""The latest record of each store, date and batch, kept up to date batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_start
from storepulse.operators.facts import latest_records
from storepulse.session import checkpointed
from storepulse.sources.versioned_table import VersionedTable

RECORDS_SCHEMA = (
    "store long, month date, date date, batch int, sales double, customers long, open int, promo int, "
    "loaded_at timestamp, load_id long"
)


class RecordTable(VersionedTable):
    """The latest record of each store, date and batch, in slices of a store's month."""

    def __init__(self, spark: SparkSession, path: str, schema: str = RECORDS_SCHEMA) -> None:
        super().__init__(spark, path, schema, ["store", "month"], folders=("month",))

    def merge(self, batch: DataFrame, version: int) -> DataFrame:
        """Merge feed rows as ``version`` and return the slices that they touch. Rows without a date
        belong to no month and are left out."""
        dated = batch.filter(F.col("date").isNotNull()).withColumn("month", month_start(F.col("date")))
        touched = checkpointed(dated.select(*self.keys).distinct())
        known = self.latest(before=version, slices=touched)
        merged = latest_records(known.unionByName(dated.select(*self.columns)).drop("month"))
        self.replace(merged.withColumn("month", month_start(F.col("date"))), touched, version)
        return touched
