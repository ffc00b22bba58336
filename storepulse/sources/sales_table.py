"""The current sales table: the latest received record of each store, date and batch, with all its columns
but the remark.

Loads are merged under numbers that count up. A merge reads and rewrites only the store-months that the load
touches. As the latest record always wins, merging records twice, or in any order, gives the same table.
Merging the last load again under its number replaces it as a whole, after a stop as well as with other rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.record_table import RecordTable
from storepulse.sources.schemas import STORE_DAYS
from storepulse.sources.versioned_table import read_versions, write_version

FEED_SCHEMA = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in STORE_DAYS if field.name != "remark"
)


class SalesTable(RecordTable):
    """The current table and the rejected rows below one folder. Rows without a date are rejected, as they
    belong to no store-day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, os.path.join(path, "current"), f"{FEED_SCHEMA}, month date")
        self.reject_path = os.path.join(path, "rejects")

    def merge(self, load: DataFrame, version: int) -> DataFrame:
        write_version(load.filter(F.col("date").isNull()), self.reject_path, version, [])
        return super().merge(load, version)

    def current(self) -> DataFrame:
        return self.latest().drop("month")

    def rejected(self) -> DataFrame:
        """Rejected rows with the number of their load, ``version``."""
        return read_versions(self.spark, self.reject_path, f"{FEED_SCHEMA}, remark string")
