"""A Parquet table whose slices are replaced one batch at a time, without touching written files.

A slice is all rows of one key, such as a store. Every batch writes the slices it changes, whole, as a new
version; a slice's latest version counts, and one written without rows is gone. A batch reads only
versions before its own. So a stop at any point loses nothing: running the batch again writes the same
version again.

Every ``FOLD_EVERY`` versions the current slices are written together as one fold. Readers take the newest
fold and the versions after it, so reading does not slow down with the table's age. Versions before the
newest fold stay on disk until someone clears them out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

FOLD_EVERY = 20


def read_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All versions written below ``path``, with their number; none if there are none yet."""
    schema = f"{schema}, version long"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], schema)


def write_version(rows: DataFrame, path: str, version: int, folders: list[str]) -> None:
    """Write ``rows`` as one version, instead of what an earlier attempt wrote as the same one."""
    (
        rows.withColumn("version", F.lit(version).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version", *folders)
        .parquet(path)
    )


class VersionedTable:
    """``schema`` lists the columns, ``keys`` those that name a slice. Keys in ``folders`` (few values
    each, such as months) get folders of their own, so that reading some slices skips other files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: list[str], folders: tuple = ()
    ) -> None:
        self.spark, self.path, self.keys, self.folders = spark, path, keys, list(folders)
        self.schema = schema
        self.columns = spark.createDataFrame([], schema).columns

    def replace(self, rows: DataFrame, slices: DataFrame, version: int) -> None:
        """Make ``rows`` the whole content of ``slices`` (distinct keys) from ``version`` on."""
        self._write(rows, slices, self.path, version)
        fold = self._newest_fold(version + 1)
        if version + 1 - (fold or 0) >= FOLD_EVERY:
            known = self._read("slices", fold, version + 1)
            self._write(
                self.latest(before=version + 1),
                known.select(*self.keys).distinct(),
                os.path.join(self.path, "folds"),
                version + 1,
            )

    def _write(self, rows: DataFrame, slices: DataFrame, path: str, version: int) -> None:
        rows = rows.select(*self.columns)
        if self.folders:
            rows = rows.hint("rebalance", *self.folders)
        write_version(rows, os.path.join(path, "rows"), version, self.folders)
        # The list of slices comes last: until it is written, readers see the versions before.
        write_version(slices.select(*self.keys), os.path.join(path, "slices"), version, [])

    def _newest_fold(self, before: int | None) -> int | None:
        """Number of the newest fold, which holds the versions below that number. One that a batch wrote
        itself is not below its ``before``, so running the batch again never reads what it replaces."""
        folds = read_versions(self.spark, os.path.join(self.path, "folds", "slices"), self.schema)
        if not folds.inputFiles():
            return None
        if before is not None:
            folds = folds.filter(F.col("version") < before)
        return folds.agg(F.max("version")).first()[0]

    def _read(self, part: str, fold: int | None, before: int | None) -> DataFrame:
        """``part`` (rows or slices) of the versions that count, a fold as the last version it holds."""
        found = read_versions(self.spark, os.path.join(self.path, part), self.schema)
        if before is not None:
            found = found.filter(F.col("version") < before)
        if fold is None:
            return found
        folded = read_versions(self.spark, os.path.join(self.path, "folds", part), self.schema)
        folded = folded.filter(F.col("version") == fold).withColumn("version", F.col("version") - 1)
        return found.filter(F.col("version") >= fold).unionByName(folded)

    def latest(self, before: int | None = None, slices: DataFrame | None = None) -> DataFrame:
        """Current rows, or those before a version; all, or those of some ``slices``, which may be
        named by some of the keys only."""
        fold = self._newest_fold(before)
        known = self._read("slices", fold, before).select(*self.keys, "version")
        rows = self._read("rows", fold, before)
        if slices is not None:
            known = known.join(slices, slices.columns, "left_semi")
            for folder in set(self.folders) & set(slices.columns):
                values = [row[0] for row in slices.select(folder).distinct().collect()]
                rows = rows.filter(F.col(folder).isin(values))
        newest = known.groupBy(*self.keys).agg(F.max("version").alias("version"))
        return rows.join(newest, [*self.keys, "version"], "left_semi").select(*self.columns)
